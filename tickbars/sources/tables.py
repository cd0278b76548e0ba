"""Reading the stored tables of a data folder with their explicit schemas.

A data folder holds one Parquet file or directory per table, named
`<table>.parquet`. Schemas are fixed (see `tickbars.schemas`), so a read never
infers anything and the scan only reads the columns a query keeps.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbars import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Record keys of the JSON-bearing tables, used to spread a scan that yields
# too few tasks for the CPU-heavy parse that follows.
SPREAD_KEYS = {
    "topic_records": ("partition", "offset"),
    "feed_messages": ("msg_id",),
}


# A scan is spread only when its splits would keep under a quarter of the
# cores busy: then a shuffle of its raw rows is cheap next to the parse it
# parallelises. Scans of large tables have splits enough and never shuffle.
SPREAD_BELOW = 0.25


def _too_few_splits(scan: DataFrame) -> bool:
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.rdd.getNumPartitions() < SPREAD_BELOW * cores


def spread(df: DataFrame, keys: tuple[str, ...], scan: DataFrame | None = None) -> DataFrame:
    """df, hash-partitioned by its record key when its scan gives far fewer tasks than cores.

    A large table already scans many splits and is left alone (no shuffle);
    a table stored as a few large row groups is spread so JSON parsing uses
    every core. Hash partitioning on
    the record key is deterministic, so a retried task sees the same rows.
    `scan` is a batch read of the same files, for judging a stream over them.
    """
    if not _too_few_splits(scan if scan is not None else df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    df = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
    if name in SPREAD_KEYS:
        return spread(df, SPREAD_KEYS[name])
    return df


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table of a data folder.

    Without a rate cap the first micro-batch takes every file present. The
    path is given as a pattern that only the table's name fits, which the file
    source accepts for a table in one file as well as for a folder of files.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{table_path(folder, name)[:-1]}[t]")
    if name in SPREAD_KEYS:
        batch = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
        return spread(stream, SPREAD_KEYS[name], scan=batch)
    return stream
