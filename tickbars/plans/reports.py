"""Report jobs: data quality, activity, reconciliation and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.operators import frames as fr
from tickbars.operators import quality as Q
from tickbars.operators.inventory import field_inventory
from tickbars.plans.bars import BARS_5S_SQL, bars_5s
from tickbars.plans.decoding import FRAMES_SQL, TICKS_SQL
from tickbars.sources.tables import read_table


def _ticks(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return fr.decode_ticks(read_table(spark, folder, "topic_records"), *extra)


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day: decoded ticks with missing or suspicious fields."""
    return Q.tick_quality(_ticks(spark, folder, "timestamp"))


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Topic values that repeat byte for byte (producer retries), with copies and trade count."""
    return Q.duplicate_values(read_table(spark, folder, "topic_records"))


def feed_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and value type of the vendor's messages, with how often and since when it is sent."""
    return field_inventory(read_table(spark, folder, "feed_messages"))


def bars_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of 5-second windows without a trade inside each symbol's trading hours."""
    return Q.trading_gaps(_ticks(spark, folder))


def topic_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each topic partition's newest records and trades trail."""
    return Q.partition_lag(read_table(spark, folder, "topic_records"), _ticks(spark, folder))


def unknown_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Traded symbols missing from the directory, with their activity."""
    return Q.unknown_symbols(_ticks(spark, folder), read_table(spark, folder, "symbol_directory"))


def company_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Listed symbols whose trades carry another (or no) company name."""
    return Q.company_mismatch(_ticks(spark, folder), read_table(spark, folder, "symbol_directory"))


def bar_sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars breaking a bar law, flagged per law."""
    return Q.bar_sanity(read_table(spark, folder, "bar_history"))


def bar_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars that differ from bars recomputed from the topic, and how."""
    return Q.reconcile(read_table(spark, folder, "bar_history"), bars_5s(spark, folder))


def topic_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: retained offsets, gaps, time range and null values."""
    return Q.offset_summary(read_table(spark, folder, "topic_records"))


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and broker hour: how far trades trail their broker time."""
    return Q.arrival_delays(_ticks(spark, folder, "timestamp"))


def intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's volume by UTC hour of day and its share of the symbol's total."""
    return Q.volume_profile(_ticks(spark, folder))


def symbol_activity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each UTC day's ten most traded symbols by volume."""
    return Q.activity_rank(_ticks(spark, folder))


def approx_distinct_symbols_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trading symbols per UTC hour."""
    return Q.distinct_symbols_per_hour(_ticks(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile price per symbol and UTC day."""
    return Q.price_quantiles(_ticks(spark, folder))


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols with at least 1% of a UTC day's ticks."""
    return Q.heavy_symbols(_ticks(spark, folder))


# Reference SQL (DuckDB dialect) for the exact reports, used by tests.

_TICKS_US_SQL = f"SELECT *, epoch_us(event_time) AS eus, epoch_us(\"timestamp\") AS bus FROM ({TICKS_SQL})"

TICK_QUALITY_REPORT_SQL = f"""
SELECT symbol, CAST(event_time AS DATE) AS event_date, count(*) AS ticks,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume,
  count(*) FILTER (WHERE volume = 0) AS zero_volume,
  count(*) FILTER (WHERE volume < 0) AS negative_volume,
  count(*) FILTER (WHERE event_time IS NULL OR abs(bus - eus) > 86400000000) AS far_from_broker
FROM ({_TICKS_US_SQL}) GROUP BY ALL
"""

DUPLICATE_FRAMES_SQL = f"""
WITH d AS (
  SELECT value, count(*) AS copies, arg_min(partition, ("timestamp", partition, "offset")) AS first_partition,
         arg_min("offset", ("timestamp", partition, "offset")) AS first_offset
  FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
)
SELECT d.first_partition, d.first_offset, d.copies,
  CASE WHEN json_type(f.js, '$.data') = 'ARRAY' THEN CAST(json_array_length(f.js, '$.data') AS INTEGER) END AS n_trades
FROM d JOIN ({FRAMES_SQL}) f ON f.partition = d.first_partition AND f."offset" = d.first_offset
"""

FEED_SCHEMA_INVENTORY_SQL = r"""
WITH v AS (
  SELECT m.msg_id, m.recv_time, t.type, replace(regexp_replace(t.fullkey[3:], '\[[0-9]+\]', '[]', 'g'), '"', '') AS path
  FROM (SELECT * FROM feed_messages WHERE CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' END) m, json_tree(m.message) t
  WHERE t.fullkey <> '$'
)
SELECT path, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                       WHEN 'DOUBLE' THEN 'decimal' ELSE lower(type) END AS json_type,
  count(*) AS occurrences, count(DISTINCT msg_id) AS messages,
  timezone('UTC', min(recv_time)) AS first_seen, timezone('UTC', max(recv_time)) AS last_seen
FROM v GROUP BY ALL
"""

UNKNOWN_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS total_volume,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM ({TICKS_SQL}) WHERE symbol NOT IN (SELECT symbol FROM symbol_directory) GROUP BY symbol
"""

COMPANY_MISMATCH_SQL = f"""
SELECT k.symbol, k.company AS carried_company, d.company AS directory_company, count(*) AS ticks
FROM ({TICKS_SQL}) k JOIN symbol_directory d ON k.symbol = d.symbol
WHERE k.company IS NULL OR k.company <> d.company GROUP BY ALL
"""

BAR_SANITY_CHECK_SQL = """
SELECT * FROM (
  SELECT symbol, timezone('UTC', trade_time) AS trade_time,
    coalesce(low_price > high_price, false) AS low_above_high,
    coalesce(open_price < low_price OR open_price > high_price, false) AS open_outside,
    coalesce(close_price < low_price OR close_price > high_price, false) AS close_outside,
    coalesce(avg_price < low_price OR avg_price > high_price, false) AS avg_outside,
    coalesce(vwap < low_price OR vwap > high_price, false) AS vwap_outside,
    vwap IS NOT NULL AND (total_volume IS NULL OR total_volume = 0) AS vwap_without_volume,
    coalesce(total_volume > 2147483647 OR total_volume < -2147483648, false) AS volume_over_int,
    epoch_us(trade_time) % 5000000 <> 0 AS off_grid
  FROM bar_history)
WHERE low_above_high OR open_outside OR close_outside OR avg_outside OR vwap_outside
   OR vwap_without_volume OR volume_over_int OR off_grid
"""

TOPIC_OFFSET_SUMMARY_SQL = """
SELECT partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time,
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_records GROUP BY partition
"""

ARRIVAL_DELAY_REPORT_SQL = f"""
SELECT symbol, make_timestamp(bus - ((bus % 3600000000) + 3600000000) % 3600000000) AS hour, count(*) AS ticks,
  count(*) FILTER (WHERE d > 5000) AS over_5s, count(*) FILTER (WHERE d > 60000) AS over_60s,
  count(*) FILTER (WHERE d < 0) AS negative, max(d) AS max_delay_ms
FROM (SELECT *, CAST(floor((bus - eus) / 1000) AS BIGINT) AS d FROM ({_TICKS_US_SQL}) WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
SELECT symbol, hour, volume, CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
                                 THEN volume / sum(volume) OVER (PARTITION BY symbol) END AS share
FROM (SELECT symbol, CAST(hour(event_time) AS INTEGER) AS hour, CAST(sum(volume) AS BIGINT) AS volume
      FROM ({TICKS_SQL}) WHERE event_time IS NOT NULL AND volume IS NOT NULL GROUP BY ALL)
"""

SYMBOL_ACTIVITY_RANK_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, symbol, volume, trades FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume DESC, CAST(symbol AS BLOB)) AS rank FROM (
    SELECT CAST(event_time AS DATE) AS day, symbol, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
    FROM ({TICKS_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL) WHERE volume IS NOT NULL)
WHERE rank <= 10
"""

BAR_RECONCILIATION_SQL = f"""
WITH c AS ({BARS_5S_SQL}), s AS (SELECT *, timezone('UTC', trade_time) AS tt FROM bar_history),
j AS (
  SELECT s.symbol, c.trade_time, s.total_volume AS stored_volume, c.total_volume AS computed_volume,
    s.close_price AS stored_close, c.close_price AS computed_close,
    list_sort(list_filter([
      CASE WHEN s.company IS DISTINCT FROM c.company THEN 'company' END,
      CASE WHEN NOT (s.open_price IS NOT DISTINCT FROM c.open_price OR coalesce(abs(s.open_price - c.open_price) <= 1e-9 * greatest(abs(s.open_price), abs(c.open_price)), false)) THEN 'open_price' END,
      CASE WHEN NOT (s.close_price IS NOT DISTINCT FROM c.close_price OR coalesce(abs(s.close_price - c.close_price) <= 1e-9 * greatest(abs(s.close_price), abs(c.close_price)), false)) THEN 'close_price' END,
      CASE WHEN NOT (s.high_price IS NOT DISTINCT FROM c.high_price OR coalesce(abs(s.high_price - c.high_price) <= 1e-9 * greatest(abs(s.high_price), abs(c.high_price)), false)) THEN 'high_price' END,
      CASE WHEN NOT (s.low_price IS NOT DISTINCT FROM c.low_price OR coalesce(abs(s.low_price - c.low_price) <= 1e-9 * greatest(abs(s.low_price), abs(c.low_price)), false)) THEN 'low_price' END,
      CASE WHEN NOT (s.avg_price IS NOT DISTINCT FROM c.avg_price OR coalesce(abs(s.avg_price - c.avg_price) <= 1e-9 * greatest(abs(s.avg_price), abs(c.avg_price)), false)) THEN 'avg_price' END,
      CASE WHEN s.total_volume IS DISTINCT FROM c.total_volume THEN 'total_volume' END,
      CASE WHEN NOT (s.vwap IS NOT DISTINCT FROM c.vwap OR coalesce(abs(s.vwap - c.vwap) <= 1e-9 * greatest(abs(s.vwap), abs(c.vwap)), false)) THEN 'vwap' END
    ], lambda x: x IS NOT NULL)) AS diff_columns
  FROM s JOIN c ON s.symbol = c.symbol AND s.tt = c.trade_time
)
SELECT * FROM j WHERE len(diff_columns) > 0
"""
