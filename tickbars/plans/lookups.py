"""Lookup jobs over the stored bar table and the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import lookups as L
from tickbars.session import work_path
from tickbars.sources.tables import read_table

DEFAULT_SYMBOL = "VLMX"
DEFAULT_START = "2029-09-25"
DEFAULT_END = "2029-09-27"


def latest_bars(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL, limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    """The newest stored bars of one symbol, newest first, at most `limit`."""
    return L.latest_bars(read_table(spark, folder, "bar_history"), symbol, limit)


def bars_between(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL,
                 start_date: str = DEFAULT_START, end_date: str = DEFAULT_END) -> DataFrame:
    """Stored bars of one symbol from start_date's to end_date's midnight, newest first."""
    return L.bars_between(read_table(spark, folder, "bar_history"), symbol, start_date, end_date)


def bars_between_whole_day(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL,
                           start_date: str = DEFAULT_START, end_date: str = DEFAULT_END) -> DataFrame:
    """As bars_between, with the whole end date included."""
    return L.bars_between(read_table(spark, folder, "bar_history"), symbol, start_date, end_date, whole_end_day=True)


def bars_json_export(spark: SparkSession, folder: str, symbol: str = DEFAULT_SYMBOL,
                     out: str | None = None) -> DataFrame:
    """One symbol's stored bars as JSON objects, also written as JSON lines to `out`."""
    bars = read_table(spark, folder, "bar_history").where(F.col("symbol") == F.lit(L.check_symbol(symbol)))
    exported = L.export_json(bars)
    out = out or work_path(spark, "bars-json")
    exported.select(F.col("json").alias("value")).write.mode("errorifexists").text(out)
    return exported


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request labelled valid or invalid with its reason and parsed arguments."""
    return L.validate_requests(read_table(spark, folder, "bar_requests")).drop("symbol")


def batch_latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """All valid by-symbol requests answered at once."""
    return L.batch_latest_bars(read_table(spark, folder, "bar_requests"), read_table(spark, folder, "bar_history"))


def batch_bars_between(spark: SparkSession, folder: str) -> DataFrame:
    """All valid by-date requests answered at once."""
    return L.batch_bars_between(read_table(spark, folder, "bar_requests"), read_table(spark, folder, "bar_history"))


# Reference SQL (DuckDB dialect) for the lookup jobs, used by tests.

_BAR_COLS_SQL = """symbol, company, timezone('UTC', trade_time) AS trade_time, open_price, close_price,
  high_price, low_price, avg_price, total_volume, vwap"""

LATEST_BARS_SQL = f"""
SELECT {_BAR_COLS_SQL} FROM bar_history WHERE symbol = 'VLMX' ORDER BY trade_time DESC LIMIT 10
"""

BARS_BETWEEN_SQL = f"""
SELECT {_BAR_COLS_SQL} FROM bar_history
WHERE symbol = 'VLMX' AND trade_time BETWEEN TIMESTAMPTZ '2029-09-25 00:00:00+00' AND TIMESTAMPTZ '2029-09-27 00:00:00+00'
"""

BARS_BETWEEN_WHOLE_DAY_SQL = f"""
SELECT {_BAR_COLS_SQL} FROM bar_history
WHERE symbol = 'VLMX' AND trade_time >= TIMESTAMPTZ '2029-09-25 00:00:00+00' AND trade_time < TIMESTAMPTZ '2029-09-28 00:00:00+00'
"""

REQUEST_VALIDATION_SQL = """
WITH parsed AS (
  SELECT request_id, route, symbol,
    CASE WHEN route = 'by_symbol' THEN
      CASE WHEN limit_arg IS NULL THEN 10
           WHEN regexp_full_match(limit_arg, '[0-9]+') THEN TRY_CAST(limit_arg AS BIGINT) END END AS limit_n,
    CASE WHEN route = 'by_date' AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(start_date AS DATE) END AS start_day,
    CASE WHEN route = 'by_date' AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(end_date AS DATE) END AS end_day
  FROM bar_requests
), reasons AS (
  SELECT *, CASE WHEN symbol IS NULL OR symbol = '' THEN 'bad_symbol'
                 WHEN route = 'by_symbol' AND limit_n IS NULL THEN 'bad_limit'
                 WHEN route = 'by_date' AND start_day IS NULL THEN 'bad_start_date'
                 WHEN route = 'by_date' AND end_day IS NULL THEN 'bad_end_date' END AS reason
  FROM parsed
)
SELECT request_id, route, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status, reason,
  limit_n, start_day, end_day
FROM reasons
"""

BATCH_LATEST_BARS_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}),
r AS (SELECT v.request_id, q.symbol, v.limit_n FROM v JOIN bar_requests q USING (request_id)
      WHERE v.status = 'valid' AND v.route = 'by_symbol'),
b AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC) AS rank FROM bar_history)
SELECT r.request_id, CAST(b.rank AS INTEGER) AS rank, b.symbol, b.company, timezone('UTC', b.trade_time) AS trade_time,
  b.open_price, b.close_price, b.high_price, b.low_price, b.avg_price, b.total_volume, b.vwap
FROM r JOIN b ON r.symbol = b.symbol AND b.rank <= r.limit_n
"""

BATCH_BARS_BETWEEN_SQL = f"""
WITH v AS ({REQUEST_VALIDATION_SQL}),
r AS (SELECT v.request_id, q.symbol, v.start_day, v.end_day FROM v JOIN bar_requests q USING (request_id)
      WHERE v.status = 'valid' AND v.route = 'by_date')
SELECT r.request_id, b.symbol, b.company, timezone('UTC', b.trade_time) AS trade_time,
  b.open_price, b.close_price, b.high_price, b.low_price, b.avg_price, b.total_volume, b.vwap
FROM r JOIN bar_history b ON r.symbol = b.symbol
 AND timezone('UTC', b.trade_time) BETWEEN CAST(r.start_day AS TIMESTAMP) AND CAST(r.end_day AS TIMESTAMP)
"""
