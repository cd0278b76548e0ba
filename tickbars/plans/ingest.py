"""Ingest jobs over stored vendor messages."""

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import ingest as I
from tickbars.operators import frames as fr
from tickbars.operators.bars import aggregate_bars, message_order
from tickbars.plans.bars import bars_sql
from tickbars.plans.decoding import MESSAGE_FRAMES_SQL, elements_sql, enriched_sql
from tickbars.session import work_path
from tickbars.sources.tables import read_table

log = logging.getLogger(__name__)


def publish(spark: SparkSession, folder: str, out: str) -> dict:
    """Ingest all stored messages: publish envelopes, quarantine rejects, count control messages.

    The parsed messages are persisted once and feed the three outputs.
    Published records land as a topic copy under `out/topic` (key, value,
    msg_id); a live deployment writes the same rows with
    `tickbars.sources.topic.write_topic_batch`. Returns the counts per status.
    """
    ingested = I.ingest(read_table(spark, folder, "feed_messages"), read_table(spark, folder, "symbol_directory"))
    ingested = ingested.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        I.topic_records(I.envelopes(ingested)).write.mode("errorifexists").parquet(f"{out}/topic")
        I.rejects(ingested).write.mode("errorifexists").parquet(f"{out}/quarantine")
        counts = {r[fr.STATUS]: r["n"] for r in ingested.groupBy(fr.STATUS).agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        ingested.unpersist()
    return counts


def feed_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Route, reject, enrich and publish every stored vendor message; returns the published envelopes."""
    out = out or work_path(spark, "feed-ingest")
    log.info("messages by status: %s", publish(spark, folder, out))
    published = spark.read.parquet(f"{out}/topic")
    decoded = published.select("msg_id", I.decode_envelope(F.col("value")).alias("e"))
    return decoded.select("msg_id", F.col("e.type").alias("type"), F.col("e.data").alias("trades"))


def ingest_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Feed to bars: publish enriched envelopes, read them back, aggregate 5-second bars."""
    out = out or work_path(spark, "ingest-round-trip")
    publish(spark, folder, out)
    ticks = I.published_ticks(spark.read.parquet(f"{out}/topic"))
    order = message_order(F.col("event_time"), F.col("msg_id"), F.col("position"))
    return aggregate_bars(ticks, "5 seconds", order=order)


# Reference SQL (DuckDB dialect) for the ingest jobs, used by tests.

FEED_INGEST_SQL = enriched_sql(MESSAGE_FRAMES_SQL, "msg_id", "x.msg_id = f.msg_id")

MESSAGE_TICKS_SQL = f"""
SELECT x.msg_id, x.position, x.s AS symbol, coalesce(d.company, 'Unknown') AS listed_company,
  x.p AS price, x.v AS volume, x.t AS ms
FROM ({elements_sql(MESSAGE_FRAMES_SQL, "msg_id")}) x LEFT JOIN symbol_directory d ON x.s = d.symbol
WHERE x.status = 'data' AND x.t BETWEEN -62135596800000 AND 253402300799999
"""

INGEST_ROUND_TRIP_SQL = bars_sql(5_000, ticks=MESSAGE_TICKS_SQL, order="ms, msg_id, position")
