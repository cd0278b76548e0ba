"""Bar table jobs: load, rebuild from the topic, corrections, backfills and replays.

Each job writes a bar table (partitioned by UTC trade date) under the given
path, or a new folder under the session's shared checkpoint folder, and
returns the table's bar rows.
"""

import contextlib
import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickbars import schemas
from tickbars.functions import frames as fx
from tickbars.functions.timecols import MICROS_PER_SECOND, floor_time, utc_date
from tickbars.operators import frames as fr
from tickbars.operators.bars import aggregate_bars, rollup_bars
from tickbars.operators.symbols import company_lookup
from tickbars.plans.bars import BARS_5S_SQL, BARS_ROLLUP_1M_SQL, bars_sql, LISTED_TICKS_SQL
from tickbars.session import micros_timestamps, remove_made, work_path
from tickbars.sources.bar_table import BarTable
from tickbars.sources.named_table import NamedBarTable
from tickbars.sources.tables import read_table

DEFAULT_REPLAY_START = dt.datetime(2029, 10, 1, 16, 0, 0, tzinfo=dt.timezone.utc)


def bar_table_load(spark: SparkSession, folder: str, path: str | None = None, name: str | None = None) -> DataFrame:
    """Create the bar table (if missing) and load the stored bars into it."""
    table = BarTable(spark, path or work_path(spark, "bar-table"))
    if name:
        table.create(name)
    table.load(read_table(spark, folder, "bar_history"))
    return table.read()


def split_topic(records: DataFrame) -> DataFrame:
    """Topic records parsed once, kept with what ticks and the quarantine need.

    The raw bytes stay only on rejected records and the trades only on data
    records, so storing this keeps little more than the decoded trades.
    """
    parsed = fr.parse_records(records)
    status = F.col(fr.STATUS)
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        F.when(status == F.lit(fx.REJECTED), F.col("value")).alias("value"),
        F.when(status == F.lit(fx.DATA), F.col(fr.TRADES)).alias(fr.TRADES),
        fr.STATUS,
        fr.REASON,
    )


@contextlib.contextmanager
def landed_topic(spark: SparkSession, folder: str, root: str):
    """The split topic, stored under `root` for the duration of the block.

    Several outputs then start from files that every executor can read, so a
    lost executor costs no second parse.
    """
    path = f"{root}/parsed-{uuid.uuid4().hex[:12]}"
    parsed = split_topic(read_table(spark, folder, "topic_records"))
    try:
        with micros_timestamps(spark):
            parsed.write.parquet(path)
        yield spark.read.schema(parsed.schema).parquet(path)
    finally:
        remove_made(spark, path)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected records with value text and reason."""
    rejected = parsed.where(F.col(fr.STATUS) == F.lit(fx.REJECTED))
    return rejected.select(
        "partition", "offset", "timestamp", fx.binary_to_text(F.col("value")).alias("value"), fr.REASON
    )


def ticks_from(parsed: DataFrame, directory: DataFrame, *extra: str) -> DataFrame:
    ticks = fr.ticks_of(parsed, "partition", "offset", *extra)
    return company_lookup(ticks, directory)


def trades_to_bars(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rebuild 5-second bars from the whole topic and merge them into the stored bar table.

    The topic is parsed once for two outputs: rejected records go to a
    quarantine folder beside the table, the bars of all data frames are merged
    into the table by (symbol, trade_time).
    """
    root = path or work_path(spark, "trades-to-bars")
    table = BarTable(spark, f"{root}/bars")
    table.load(read_table(spark, folder, "bar_history"))
    with landed_topic(spark, folder, root) as parsed:
        quarantine(parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
        bars = aggregate_bars(ticks_from(parsed, read_table(spark, folder, "symbol_directory")))
        table.merge(bars, check_keys=False)
    return table.bars()


def apply_corrections(corrections: DataFrame) -> DataFrame:
    """The winning row per key over all correction batches, failing on a conflicting batch.

    Identical rows delivered twice under one batch_id count once. Two
    different rows for one key in one batch fail the query that reads the
    result, so nothing is written. Otherwise the row of the highest batch_id
    holding a key wins.
    """
    delivered = corrections.select("batch_id", *schemas.BAR_COLUMNS).distinct()
    per_batch = delivered.groupBy("batch_id", *schemas.BAR_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*schemas.BAR_COLUMNS)).alias("_row")
    )
    winners = per_batch.groupBy(*schemas.BAR_KEY).agg(
        F.max("_rows").alias("_most"), F.max_by("_row", "batch_id").alias("_row")
    )
    checked = winners.select(
        F.when(F.col("_most") > 1, F.raise_error(F.lit("a correction batch holds two different rows for one key")))
        .otherwise(F.col("_row"))
        .alias("_row")
    )
    return checked.select("_row.*")


def bar_upsert_corrections(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Apply the correction batches to the stored bars, rewriting only the dates they touch."""
    table = BarTable(spark, path or work_path(spark, "corrected-bars"))
    table.load(read_table(spark, folder, "bar_history"))
    table.merge(apply_corrections(read_table(spark, folder, "bar_corrections")), check_keys=False)
    return table.bars()


def bar_table_maintenance(spark: SparkSession, folder: str, path: str | None = None, name: str | None = None) -> DataFrame:
    """Load, correct and tidy a bar table that is read by name; returns what a reader finds there per date."""
    path = path or work_path(spark, "named-bars")
    table = NamedBarTable(spark, path, name or f"bars_{uuid.uuid4().hex[:12]}")
    table.load(read_table(spark, folder, "bar_history"))
    table.merge(apply_corrections(read_table(spark, folder, "bar_corrections")), check_keys=False)
    table.compact()
    return table.read().groupBy("trade_date").agg(
        F.count("*").alias("bars"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.sum("total_volume").alias("total_volume"),
    )


def changed_bars(stored: DataFrame, corrected: DataFrame) -> DataFrame:
    """The rows of `corrected` that are new in `stored` or differ from its row in any column."""
    old = stored.select(*schemas.BAR_KEY, F.struct(*schemas.BAR_COLUMNS).alias("_old"))
    same = F.col("_old").eqNullSafe(F.struct(*schemas.BAR_COLUMNS))
    return corrected.join(old, schemas.BAR_KEY, "left").where(~same).select(*schemas.BAR_COLUMNS)


def minute_bars_refresh(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Redo the stored one-minute bars whose 5-second bars a round of corrections changed; returns the redone bars.

    Only the minutes of changed bars are read again from the corrected table.
    They are kept beside the tables and then merged into the one-minute bars.
    """
    root = path or work_path(spark, "minute-bars")
    stored, winners = read_table(spark, folder, "bar_history"), apply_corrections(read_table(spark, folder, "bar_corrections"))
    minutes = BarTable(spark, f"{root}/minutes")
    minutes.load(_minute_bars(stored))
    changed = changed_bars(stored, winners).select("symbol", utc_minute(F.col("trade_time")).alias("minute")).distinct()
    table = BarTable(spark, f"{root}/bars")
    table.load(stored)
    table.merge(winners, check_keys=False)
    touched = table.bars().withColumn("minute", utc_minute(F.col("trade_time"))).join(changed, ["symbol", "minute"], "left_semi")
    _minute_bars(touched).write.mode("errorifexists").parquet(f"{root}/redone")
    redone = spark.read.parquet(f"{root}/redone")
    minutes.merge(redone, check_keys=False)
    return redone.drop("avg_price")


def utc_minute(time: Column) -> Column:
    return floor_time(time, 60 * MICROS_PER_SECOND)


def _minute_bars(bars: DataFrame) -> DataFrame:
    """One-minute bars in bar columns; stored bars do not tell their number of trades, so there is no mean price."""
    return rollup_bars(bars, "1 minute").withColumn("avg_price", F.lit(None).cast("double"))


def tick_landing_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Land every decoded tick in a table partitioned by UTC event date; rejects to a quarantine."""
    root = path or work_path(spark, "tick-landing")
    land_ticks(spark, folder, root)
    return spark.read.parquet(f"{root}/ticks").select(
        "partition", "offset", "position", "symbol", "company", "event_time", "price", "volume", "event_date"
    )


def land_ticks(spark: SparkSession, folder: str, root: str) -> None:
    """Write the topic's ticks by event date under `root`, and its rejected records beside them.

    Rebalancing on the date gives files of an even size: small dates share a
    task and a large one is split over many.
    """
    with landed_topic(spark, folder, root) as parsed:
        quarantine(parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
        ticks = ticks_from(parsed, read_table(spark, folder, "symbol_directory"))
        landed = ticks.withColumn("event_date", utc_date(F.col("event_time"))).hint("rebalance", "event_date")
        with micros_timestamps(spark):
            landed.sortWithinPartitions("event_date", "symbol", "event_time").write.partitionBy("event_date").parquet(f"{root}/ticks")


def bars_backfill_by_day(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rebuild the bar table from the topic one UTC day at a time.

    Ticks are landed once, partitioned by event date; each round reads one
    date's partition, aggregates its bars and merges them, then appends the
    day to a progress log. A stopped backfill resumes at the first day not
    in the log. Each landing has a folder of its own, which a second log names
    once it is complete, so a landing that stopped halfway is never read. Days
    align with windows, so rounds touch disjoint keys and the end state equals
    a one-shot rebuild.
    """
    root = path or work_path(spark, "backfill")
    table = BarTable(spark, f"{root}/bars")
    progress = f"{root}/merged-days"
    if not table.exists():
        table.load(read_table(spark, folder, "bar_history"))
    landings = _read_or_none(spark, f"{root}/landings")
    if landings is None:
        landing = f"landing-{uuid.uuid4().hex[:12]}"
        land_ticks(spark, folder, f"{root}/{landing}")
        spark.createDataFrame([(landing,)], "landing STRING").write.parquet(f"{root}/landings")
    else:
        landing = landings.first().landing
    landed = spark.read.parquet(f"{root}/{landing}/ticks")
    log = _read_or_none(spark, progress)
    done = set() if log is None else {r[0] for r in log.collect()}
    # One row per UTC day: the calendar bounds these lists.
    days = sorted(r[0] for r in landed.select("event_date").where(F.col("event_date").isNotNull()).distinct().collect())
    for day in days:
        if day in done:
            continue
        day_ticks = landed.where(F.col("event_date") == F.lit(day))
        table.merge(aggregate_bars(day_ticks), check_keys=False)
        spark.createDataFrame([(day,)], "day DATE").write.mode("append").parquet(progress)
    return table.bars()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at path, or None when nothing was committed there."""
    try:
        df = spark.read.parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def replay_from_time(
    spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_REPLAY_START, path: str | None = None
) -> DataFrame:
    """Replay the topic from a broker time and merge only whole windows from `start` on.

    Bars of windows starting before `start` may lack trades the replay did
    not read, so they are discarded instead of overwriting complete stored
    bars. `start` must lie on a 5-second boundary.
    """
    if start.tzinfo is None:
        raise ValueError("start must carry a time zone")
    if int(start.timestamp() * 1_000_000) % 5_000_000:
        raise ValueError("start must lie on a 5-second boundary")
    table = BarTable(spark, path or work_path(spark, "replay"))
    table.load(read_table(spark, folder, "bar_history"))
    records = read_table(spark, folder, "topic_records").where(F.col("timestamp") >= F.lit(start))
    parsed = split_topic(records)
    bars = aggregate_bars(ticks_from(parsed, read_table(spark, folder, "symbol_directory")))
    table.merge(bars.where(F.col("trade_time") >= F.lit(start)), check_keys=False)
    return table.bars()


# Reference SQL (DuckDB dialect) for the table jobs, used by tests.

STORED_SQL = """SELECT symbol, company, timezone('UTC', trade_time) AS trade_time, open_price, close_price,
  high_price, low_price, avg_price, total_volume, vwap FROM bar_history"""


def merged_sql(computed: str) -> str:
    return f"""
WITH c AS ({computed}), h AS ({STORED_SQL})
SELECT * FROM c
UNION ALL
SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.symbol = h.symbol AND c.trade_time = h.trade_time)
"""


BAR_TABLE_LOAD_SQL = f"SELECT *, CAST(trade_time AS DATE) AS trade_date FROM ({STORED_SQL})"

TRADES_TO_BARS_SQL = merged_sql(BARS_5S_SQL)

BARS_BACKFILL_BY_DAY_SQL = TRADES_TO_BARS_SQL

BAR_UPSERT_CORRECTIONS_SQL = merged_sql("""
SELECT symbol, company, timezone('UTC', trade_time) AS trade_time, open_price, close_price, high_price,
  low_price, avg_price, total_volume, vwap
FROM (SELECT DISTINCT * FROM bar_corrections)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_time ORDER BY batch_id DESC) = 1
""")

BAR_TABLE_MAINTENANCE_SQL = f"""
SELECT CAST(trade_time AS DATE) AS trade_date, count(*) AS bars, count(DISTINCT symbol) AS symbols,
  min(trade_time) AS first_time, max(trade_time) AS last_time, CAST(sum(total_volume) AS BIGINT) AS total_volume
FROM ({BAR_UPSERT_CORRECTIONS_SQL}) GROUP BY ALL
"""

CORRECTED_MINUTES_SQL = BARS_ROLLUP_1M_SQL.replace("FROM bar_history", f"FROM ({BAR_UPSERT_CORRECTIONS_SQL})")

MINUTE_BARS_REFRESH_SQL = f"""
WITH changed AS (SELECT * FROM ({BAR_UPSERT_CORRECTIONS_SQL}) EXCEPT SELECT * FROM ({STORED_SQL}))
SELECT m.* FROM ({CORRECTED_MINUTES_SQL}) m
WHERE EXISTS (SELECT 1 FROM changed c WHERE c.symbol = m.symbol AND epoch_us(c.trade_time) // 60000000 = epoch_us(m.trade_time) // 60000000)
"""

REPLAY_FROM_TIME_SQL = merged_sql(
    "SELECT * FROM ("
    + bars_sql(5_000, ticks=LISTED_TICKS_SQL.replace(
        "FROM topic_records", "FROM topic_records WHERE \"timestamp\" >= TIMESTAMPTZ '2029-10-01 16:00:00+00'"))
    + ") WHERE trade_time >= TIMESTAMP '2029-10-01 16:00:00'"
)

TICK_LANDING_TABLE_SQL = f"""
SELECT partition, "offset", position, symbol, listed_company AS company, event_time, price, volume,
  CAST(event_time AS DATE) AS event_date
FROM ({LISTED_TICKS_SQL.replace("WHERE k.event_time IS NOT NULL", "")})
"""
