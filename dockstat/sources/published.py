"""Result tables that are replaced as a whole while others read them.

A table at ``path`` is a folder with one subfolder for each version, and beside it, at
``path_current``, the list of the versions that are complete. Readers take the last of these.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.sources.logs import _read_or_empty


def current_version(spark: SparkSession, path: str) -> int | None:
    """The number of the last complete version, if there is one."""
    return _read_or_empty(spark, f"{path}_current", "version long").agg(F.max("version")).first()[0]


def publish(table: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write ``table`` as the next version, or as the one given, and return it as stored.

    A version that was begun but not completed is written again."""
    spark = table.sparkSession
    if version is None:
        last = current_version(spark, path)
        version = 0 if last is None else last + 1
    table.write.mode("overwrite").parquet(f"{path}/{version}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(f"{path}_current")
    return spark.read.parquet(f"{path}/{version}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version."""
    return spark.read.parquet(f"{path}/{current_version(spark, path)}")


class Publisher:
    """Publishes the versions of one running job and removes those it made before the last two."""

    def __init__(self, path: str):
        self._path, self._made = path, []

    def __call__(self, table: DataFrame, version: int) -> None:
        publish(table, self._path, version)
        self._made = [made for made in self._made if made != version] + [version]
        while len(self._made) > 2:
            spark = table.sparkSession
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{self._made.pop(0)}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
