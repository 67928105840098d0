"""Connected components of a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for links in columns ``a`` and ``b``.

    Each round takes the smallest component among a node's neighbours and then that one's
    own component, so that long chains shrink by half. Every round is checkpointed. The
    joins are hashed on the executors, which spares the driver a broadcast in each round."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    while True:
        reached = both.join(found.select(F.col("node").alias("b"), "component").hint("shuffle_hash"), "b")
        near = reached.select(F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("was"))
        own = found.select("node", "component", F.col("component").alias("was"))
        lower = near.union(own).groupBy("node").agg(F.min("component").alias("via"), F.max("was").alias("was"))
        jump = found.select(F.col("node").alias("via"), F.col("component").alias("next"))
        new = lower.join(jump.hint("shuffle_hash"), "via").select("node", "was", F.least("via", "next").alias("component")).checkpoint()
        found = new.select("node", "component")
        if new.where("component < was").isEmpty():
            return found
