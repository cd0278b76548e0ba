"""Prepare a text corpus for training: score, deduplicate, decontaminate, mask, mix.

Each stage takes (spark, docs, folder) and returns the documents it leaves;
`run` applies them in order to a folder's documents.
"""

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm import mixing, phrases, quality, secrets, simhash
from tickbars.llm.storage import table, temporary_tables
from tickbars.session import remove_made, work_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return phrases.clean_of_benchmark(docs, table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts; every document stays."""
    return secrets.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source to target weights, with the number of copies of each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of a folder's documents.

    Each stage's result is stored for the next, and what it was made from is
    deleted, so the shared folder holds the tables of one stage at a time.
    """
    docs, made = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        if made:
            remove_made(spark, made)
        docs, made = spark.read.parquet(path), path
    return docs
