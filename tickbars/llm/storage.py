"""Intermediate tables of the text operators, kept in the cluster's shared folder."""

import contextlib
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.session import remove_made, work_path

_temporary: ContextVar[list[str] | None] = ContextVar("temporary tables", default=None)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession):
    """Delete at the end of the block what `stored` wrote in it; results that read from there must be written by then."""
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            remove_made(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before, and Spark knows the
    table's real size when it plans joins.
    """
    path = work_path(df.sparkSession, name)
    if _temporary.get() is not None:
        _temporary.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Column that tells rows apart by id and text, for tables whose ids may repeat or be missing.
ROW = "row_of_id_and_text"


def with_row(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the column ROW; only rows with the same id and text share a value."""
    return docs.withColumn(ROW, F.xxhash64(id_col, text_col))
