"""Market jobs: how prices move together, change by day, spread over a week and stood at a request."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import market as M
from tickbars.operators.bars import aggregate_bars
from tickbars.operators.frames import decode_ticks
from tickbars.operators.symbols import watchlist_filter
from tickbars.plans.bars import BARS_1H_SQL
from tickbars.plans.decoding import TICKS_SQL
from tickbars.session import shared_root, work_path
from tickbars.sources.tables import read_table


def watchlist_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely the hourly returns of each two subscribed symbols move together."""
    ticks = watchlist_filter(decode_ticks(read_table(spark, folder, "topic_records")), read_table(spark, folder, "watchlist"))
    shared_root(spark)
    returns = M.hourly_returns(aggregate_bars(ticks, "1 hour", ("symbol",)))
    return M.return_correlations(returns.checkpoint())  # read twice, and small: a row per symbol and hour


def daily_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's closing price per day and its change since the previous trading day."""
    return M.daily_price_change(read_table(spark, folder, "bar_history"))


def intraday_running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """The day's volume-weighted average price up to each stored bar."""
    return M.running_vwap(read_table(spark, folder, "bar_history"))


def price_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """The last traded price of the requested symbol at the moment of each lookup request, and its age."""
    requests = read_table(spark, folder, "bar_requests").select("request_id", "symbol", "received_at")
    ticks = M.priced_ticks(decode_ticks(read_table(spark, folder, "topic_records")), requests)
    shared_root(spark)
    return M.price_at(requests, ticks.checkpoint())  # read twice: the topic is parsed once


def price_distribution_rollup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Weekly price percentiles per symbol, answered from hourly summaries stored at `path`."""
    path = path or work_path(spark, "price-summaries")
    M.price_summaries(decode_ticks(read_table(spark, folder, "topic_records"))).write.mode("overwrite").parquet(path)
    return M.weekly_distribution(spark.read.parquet(path))


# Reference SQL (DuckDB dialect) for the market jobs, used by tests.

WATCHLIST_RETURN_CORRELATION_SQL = f"""
WITH b AS (
  SELECT symbol, trade_time, close_price FROM ({BARS_1H_SQL}) WHERE symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
), r AS (
  SELECT n.symbol, n.trade_time AS hour, n.close_price / p.close_price - 1 AS change
  FROM b n JOIN b p ON n.symbol = p.symbol AND epoch_us(n.trade_time) = epoch_us(p.trade_time) + 3600000000
  WHERE p.close_price <> 0 AND n.close_price IS NOT NULL
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.change) <> max(a.change) AND min(b.change) <> max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 3
"""

DAILY_PRICE_CHANGE_SQL = """
WITH d AS (
  SELECT symbol, CAST(timezone('UTC', trade_time) AS DATE) AS day, last(close_price ORDER BY trade_time) AS close_price
  FROM bar_history WHERE close_price IS NOT NULL GROUP BY ALL
), p AS (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM d)
SELECT *, CASE WHEN previous_close <> 0 THEN 100 * (close_price - previous_close) / previous_close END AS change_pct FROM p
"""

INTRADAY_RUNNING_VWAP_SQL = """
WITH b AS (
  SELECT symbol, timezone('UTC', trade_time) AS trade_time, close_price, total_volume, vwap,
    CASE WHEN vwap IS NOT NULL THEN total_volume END AS w
  FROM bar_history
), s AS (
  SELECT symbol, trade_time, close_price, sum(total_volume) OVER d AS day_volume, sum(vwap * w) OVER d AS pv, sum(w) OVER d AS v
  FROM b WINDOW d AS (PARTITION BY symbol, CAST(trade_time AS DATE) ORDER BY trade_time ROWS UNBOUNDED PRECEDING)
)
SELECT symbol, trade_time, close_price, CAST(day_volume AS BIGINT) AS day_volume, CASE WHEN v <> 0 THEN pv / CAST(v AS DOUBLE) END AS day_vwap FROM s
"""

PRICE_AT_REQUEST_SQL = f"""
WITH k AS (SELECT * FROM ({TICKS_SQL}) WHERE event_time IS NOT NULL AND price IS NOT NULL),
found AS (
  SELECT request_id, last(k.event_time ORDER BY k.event_time, partition, "offset", position) AS event_time,
    last(price ORDER BY k.event_time, partition, "offset", position) AS price
  FROM bar_requests r JOIN k ON r.symbol = k.symbol AND epoch_us(k.event_time) <= epoch_us(r.received_at) GROUP BY request_id
)
SELECT r.request_id, r.symbol, f.event_time, f.price, (epoch_us(r.received_at) - epoch_us(f.event_time)) // 1000 AS age_ms
FROM bar_requests r LEFT JOIN found f ON r.request_id = f.request_id
"""
