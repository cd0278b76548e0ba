"""What the live bar stream saw: micro-batches, watermarks, late drops and emitted bars.

The live job triggers every 5 seconds, so its micro-batch k holds the
records whose broker time falls in the k-th non-empty 5-second interval.
Its watermark when batch k starts is W(k) = (largest tick event time of the
batches before k) - 5 s. A tick of batch k whose window ends at or before
W(k) is dropped as late; a window is emitted once some later watermark
reaches its end.

Computed as a batch job: one row per broker interval gets the running
maximum (a window over intervals, whose count the time span bounds, not
the data), which is joined back to the ticks by interval.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import floor_micros, width_micros
from tickbars.operators.bars import listed_bars
from tickbars.operators.frames import decode_ticks
from tickbars.operators.joins import small_side
from tickbars.plans.bars import bars_sql
from tickbars.plans.decoding import TICKS_SQL
from tickbars.session import shared_root
from tickbars.sources.tables import read_table

TRIGGER = "5 seconds"
DELAY = "5 seconds"
WIDTH = "5 seconds"


def with_watermarks(ticks: DataFrame, trigger: str = TRIGGER, delay: str = DELAY, width: str = WIDTH) -> DataFrame:
    """Ticks with batch_start, the watermark W of their batch, window_end and a late flag.

    `ticks` carries the broker `timestamp` of its record. Also returns, per
    row, the final watermark after the last batch (`_final_wm`).
    """
    trig_us, delay_us, width_us = width_micros(trigger), width_micros(delay), width_micros(width)
    staged = ticks.withColumn("_batch_us", floor_micros(F.unix_micros("timestamp"), trig_us))
    per_batch = staged.groupBy("_batch_us").agg(F.max(F.unix_micros("event_time")).alias("_max_us"))
    before = Window.orderBy("_batch_us").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_batch_us").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = per_batch.select(
        "_batch_us",
        (F.coalesce(F.max("_max_us").over(before) - delay_us, F.lit(0))).alias("_wm_us"),
        (F.coalesce(F.max("_max_us").over(everything) - delay_us, F.lit(0))).alias("_final_us"),
    )
    joined = staged.join(small_side(marks), "_batch_us")
    end_us = floor_micros(F.unix_micros("event_time"), width_us) + width_us
    return joined.select(
        *ticks.columns,
        F.timestamp_micros("_batch_us").alias("batch_start"),
        F.timestamp_micros("_wm_us").alias("watermark"),
        F.timestamp_micros(end_us).alias("window_end"),
        (end_us <= F.col("_wm_us")).alias("late"),
        F.timestamp_micros("_final_us").alias("_final_wm"),
    )


def live_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Timed ticks with their live batch, watermark and late flag.

    The decoded ticks feed both the per-batch maxima and the join back, so
    they are checkpointed once to the shared checkpoint folder: the topic is
    parsed once and the lineage is cut.
    """
    ticks = decode_ticks(read_table(spark, folder, "topic_records"), "timestamp").where(
        F.col("event_time").isNotNull()
    )
    shared_root(spark)
    return with_watermarks(ticks.checkpoint(eager=True))


def emitted_bars(live: DataFrame, directory: DataFrame) -> DataFrame:
    """The bars that the live stream wrote for `live_ticks`: late ticks dropped, open windows withheld."""
    bars = listed_bars(live.where(~F.col("late")), directory, WIDTH, extra={"last_mark": F.max("_final_wm")})
    return bars.where(F.col("trade_time") + F.expr(f"INTERVAL {WIDTH}") <= F.col("last_mark")).drop("last_mark")


def stream_live_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The bars the live 5-second-trigger stream emitted: late ticks dropped, open windows withheld."""
    return emitted_bars(live_ticks(spark, folder), read_table(spark, folder, "symbol_directory"))


def stream_late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks the live stream dropped as late, with their batch start and watermark."""
    late = live_ticks(spark, folder).where(F.col("late"))
    return late.select("partition", "offset", "position", "symbol", "event_time", "batch_start", "watermark")


def stream_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many ticks each micro-batch of the live stream brought and how many of them it dropped as late."""
    return live_ticks(spark, folder).groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if("late").alias("late_ticks")
    )


# Reference SQL (DuckDB dialect) for the live replay, used by tests.

LIVE_TICKS_SQL = f"""
WITH t AS (
  SELECT *, epoch_us(event_time) AS eus, epoch_us("timestamp") AS bus,
    epoch_us("timestamp") - ((epoch_us("timestamp") % 5000000) + 5000000) % 5000000 AS batch
  FROM ({TICKS_SQL}) WHERE event_time IS NOT NULL
), b AS (SELECT batch, max(eus) AS m FROM t GROUP BY batch),
w AS (SELECT batch,
        coalesce(max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000, 0) AS wm,
        max(m) OVER () - 5000000 AS final_wm FROM b)
SELECT t.*, w.wm, w.final_wm, eus - ((eus % 5000000) + 5000000) % 5000000 + 5000000 AS end_us
FROM t JOIN w USING (batch)
"""

STREAM_LATE_TRADES_SQL = f"""
SELECT partition, "offset", position, symbol, event_time, make_timestamp(batch) AS batch_start,
  make_timestamp(wm) AS watermark
FROM ({LIVE_TICKS_SQL}) WHERE end_us <= wm
"""

STREAM_LATE_COUNTS_SQL = f"""
SELECT make_timestamp(batch) AS batch_start, count(*) AS ticks, count(*) FILTER (end_us <= wm) AS late_ticks
FROM ({LIVE_TICKS_SQL}) GROUP BY batch
"""

STREAM_LIVE_REPLAY_SQL = "SELECT * FROM (" + bars_sql(5_000, ticks=f"""
SELECT k.*, coalesce(d.company, 'Unknown') AS listed_company, eus // 1000 AS ms, bus AS broker_us
FROM ({LIVE_TICKS_SQL}) k LEFT JOIN symbol_directory d ON k.symbol = d.symbol WHERE end_us > wm
""") + f""") WHERE epoch_us(trade_time) + 5000000 <= (SELECT max(final_wm) FROM ({LIVE_TICKS_SQL}))"""
