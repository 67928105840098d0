"""Changes between the two newest stored profile documents of each direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.sources import logs


def profile_version_changes(profile_docs: DataFrame) -> DataFrame:
    """Per direction, station and weekday: the superseded mean, the newest
    mean and the change (an absent side counts 0 in the change)."""

    def version(rank: int, name: str) -> DataFrame:
        entries = logs.profile_doc_entries(logs.latest_documents(profile_docs, rank))
        return entries.groupBy("direction", "station_id", "weekday").agg(F.sum("mean_trips").alias(name))

    newest = version(1, "new_mean")
    older = version(2, "old_mean")
    superseding = logs.latest_documents(profile_docs, 2).select("direction").distinct()
    newest = newest.join(F.broadcast(superseding), "direction", "left_semi")
    old = older.select(F.col("direction").alias("_d"), F.col("station_id").alias("_s"), F.col("weekday").alias("_w"), "old_mean")
    new = newest.select("direction", "station_id", "weekday", "new_mean")
    joined = old.join(
        new,
        (F.col("_d") == F.col("direction"))
        & F.col("_s").eqNullSafe(F.col("station_id"))
        & (F.col("_w") == F.col("weekday")),
        "full_outer",
    )
    return joined.select(
        F.coalesce("_d", "direction").alias("direction"),
        F.coalesce("_s", "station_id").alias("station_id"),
        F.coalesce("_w", "weekday").alias("weekday"),
        "old_mean",
        "new_mean",
        (F.coalesce("new_mean", F.lit(0.0)) - F.coalesce("old_mean", F.lit(0.0))).alias("change"),
    )
