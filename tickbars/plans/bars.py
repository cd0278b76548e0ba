"""Bar jobs: decode the trade topic, tag companies, aggregate bars.

All bars share one plan shape: a narrow decode of the topic (one JSON parse
per record), one hash aggregation with a single shuffle on (symbol, window),
then a lookup of each finished bar's company.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.timecols import floor_time, MICROS_PER_SECOND
from tickbars.operators import bars as B
from tickbars.operators.frames import decode_ticks
from tickbars.operators.symbols import watchlist_filter
from tickbars.plans.decoding import TICKS_SQL
from tickbars.sources.tables import read_table

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648


def topic_ticks(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return decode_ticks(read_table(spark, folder, "topic_records"), *extra)


def bars(spark: SparkSession, folder: str, width: str = "5 seconds") -> DataFrame:
    """Bars of `width` per symbol over all decoded ticks, companies from the directory."""
    return B.listed_bars(topic_ticks(spark, folder), read_table(spark, folder, "symbol_directory"), width)


def bars_5s(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars per symbol."""
    return bars(spark, folder, "5 seconds")


def bars_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars per symbol."""
    return bars(spark, folder, "1 minute")


def bars_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bars per symbol."""
    return bars(spark, folder, "1 hour")


def bars_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily (UTC) bars per symbol."""
    return bars(spark, folder, "1 day")


def bars_arrival_order(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars whose open and close follow arrival order.

    Windows stay on event time; open and close are the first and last ticks
    by (broker timestamp, partition, offset, position), as a single-partition
    reader of the topic would meet them.
    """
    ticks = topic_ticks(spark, folder, "timestamp")
    order = B.arrival_order(F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("position"))
    return B.listed_bars(ticks, read_table(spark, folder, "symbol_directory"), order=order)


def bars_by_envelope_company(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars grouped by symbol and the company each trade carried (no lookup)."""
    ticks = decode_ticks(read_table(spark, folder, "topic_records"))
    return B.aggregate_bars(ticks, "5 seconds")


def bars_reference_precision(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars over tick times cut to whole seconds, for open/close as well."""
    ticks = topic_ticks(spark, folder).withColumn(
        "event_time", floor_time(F.col("event_time"), MICROS_PER_SECOND)
    )
    return B.listed_bars(ticks, read_table(spark, folder, "symbol_directory"))


def bar_volume_int_check(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars whose 64-bit volume sum does not fit a 32-bit column."""
    out = bars_5s(spark, folder)
    return out.where(~F.col("total_volume").between(INT_MIN, INT_MAX)).select(
        "symbol", "trade_time", "total_volume"
    )


def watchlist_bars(spark: SparkSession, folder: str) -> DataFrame:
    """5-second bars of watchlist symbols only (exact symbol match)."""
    ticks = decode_ticks(read_table(spark, folder, "topic_records"))
    watched = watchlist_filter(ticks, read_table(spark, folder, "watchlist"))
    return B.listed_bars(watched, read_table(spark, folder, "symbol_directory"))


def bars_rollup_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars rolled up from the stored 5-second bars."""
    return B.rollup_bars(read_table(spark, folder, "bar_history"), "1 minute")


def last_bar_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored bar of every symbol.

    A hash aggregation finds each symbol's newest time; a semi-join with that
    per-symbol table picks the bars, broadcast if its real size allows.
    """
    stored = read_table(spark, folder, "bar_history")
    newest = stored.groupBy("symbol").agg(F.max("trade_time").alias("trade_time"))
    return stored.join(newest, schemas.BAR_KEY, "left_semi").select(*schemas.BAR_COLUMNS)


# Reference SQL (DuckDB dialect) for the bar jobs, used by tests. Ticks come
# from the decoding SQL; `ms` is epoch milliseconds of the event time.

LISTED_TICKS_SQL = f"""
SELECT k.*, coalesce(d.company, 'Unknown') AS listed_company, epoch_us(k.event_time) // 1000 AS ms,
  epoch_us(k."timestamp") AS broker_us
FROM ({TICKS_SQL}) k LEFT JOIN symbol_directory d ON k.symbol = d.symbol
WHERE k.event_time IS NOT NULL
"""


def bars_sql(width_ms: int, ticks: str = LISTED_TICKS_SQL, company: str = "listed_company",
              order: str = 'ms, partition, "offset", position', time_ms: str = "ms") -> str:
    return f"""
SELECT symbol, {company} AS company, make_timestamp(bucket * 1000) AS trade_time,
  first(price ORDER BY {order}) AS open_price,
  last(price ORDER BY {order}) AS close_price,
  max(price) AS high_price, min(price) AS low_price, avg(price) AS avg_price,
  CAST(sum(volume) AS BIGINT) AS total_volume,
  CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / CAST(sum(volume) AS DOUBLE) END AS vwap
FROM (SELECT *, {time_ms} - ((({time_ms}) % {width_ms}) + {width_ms}) % {width_ms} AS bucket
      FROM (SELECT *, ms - ((ms % 1000) + 1000) % 1000 AS sec_ms FROM ({ticks})))
GROUP BY symbol, {company}, bucket
"""


BARS_5S_SQL = bars_sql(5_000)
BARS_1M_SQL = bars_sql(60_000)
BARS_1H_SQL = bars_sql(3_600_000)
BARS_1D_SQL = bars_sql(86_400_000)
BARS_ARRIVAL_ORDER_SQL = bars_sql(5_000, order='broker_us, partition, "offset", position')
BARS_BY_ENVELOPE_COMPANY_SQL = bars_sql(5_000, company="company")
BARS_REFERENCE_PRECISION_SQL = bars_sql(
    5_000, order='sec_ms, partition, "offset", position', time_ms="sec_ms"
)
BAR_VOLUME_INT_CHECK_SQL = f"""
SELECT symbol, trade_time, total_volume FROM ({BARS_5S_SQL})
WHERE total_volume > 2147483647 OR total_volume < -2147483648
"""
WATCHLIST_BARS_SQL = f"""
SELECT * FROM ({BARS_5S_SQL}) WHERE symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
"""
BARS_ROLLUP_1M_SQL = """
SELECT symbol,
  last(company ORDER BY trade_time) AS company,
  make_timestamp(bucket * 1000) AS trade_time,
  first(open_price ORDER BY trade_time) AS open_price,
  last(close_price ORDER BY trade_time) AS close_price,
  max(high_price) AS high_price, min(low_price) AS low_price,
  CAST(sum(total_volume) AS BIGINT) AS total_volume,
  CASE WHEN count(w) = 1 THEN max(CASE WHEN w THEN vwap END)
       WHEN sum(CASE WHEN w THEN total_volume END) <> 0
       THEN sum(CASE WHEN w THEN vwap * total_volume END) / CAST(sum(CASE WHEN w THEN total_volume END) AS DOUBLE)
  END AS vwap
FROM (SELECT *, epoch_us(trade_time) // 1000 AS ms,
        (epoch_us(trade_time) // 1000) - (((epoch_us(trade_time) // 1000) % 60000) + 60000) % 60000 AS bucket,
        CASE WHEN vwap IS NOT NULL AND total_volume IS NOT NULL AND total_volume <> 0 THEN true END AS w
      FROM bar_history)
GROUP BY symbol, bucket
"""
LAST_BAR_PER_SYMBOL_SQL = """
SELECT symbol, company, timezone('UTC', trade_time) AS trade_time, open_price, close_price, high_price,
  low_price, avg_price, total_volume, vwap
FROM bar_history QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC) = 1
"""
