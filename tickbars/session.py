"""Session helpers: where jobs keep the folders they write.

Jobs that land tables, quarantines, checkpoints or sinks write under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`, or the folder set
with `SparkContext.setCheckpointDir`). Only when neither is set and Spark runs
in one process, a private folder is made and registered as the checkpoint folder.
"""

import contextlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only when unset.

    After this call `DataFrame.checkpoint()` writes under the returned folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="tickbars-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a session setting another value for the duration of the block.

    A stream started in the block keeps the value, as it has a copy of the session's settings.
    """
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def micros_timestamps(spark: SparkSession):
    """Write Parquet timestamps as TIMESTAMP_MICROS for the duration of a `with` block.

    Readers push time-range filters down into row groups of such columns;
    the legacy INT96 encoding gets no pushdown. The writer only follows the
    session setting.
    """
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
