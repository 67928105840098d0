"""Where jobs keep what they write: state, logs, profile tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor, and a restarted driver, sees the same files. Only a
local-mode session without that setting gets a fresh temporary folder, which is
then registered as its checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    configured = spark.conf.get(_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_SETTING} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockstat-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/dockstat/{job}/{uuid.uuid4().hex}"
