"""Bar aggregation: open, high, low, close, mean, volume and VWAP per window.

One hash aggregation with partial (map-side) and final stages: a single
shuffle on (keys, window) whatever the data size. Open and close need "the
price of the first / last tick in a given order"; `min_by` / `max_by` with a
packed DECIMAL(38,0) order key keep that inside the hash aggregation (a
struct key would force a sort-based aggregation).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.timecols import width_micros
from tickbars.operators.symbols import company_lookup

ORDER = "_order"

_KEY_TYPE = "decimal(38,0)"


def pack_order_key(parts: list[tuple[Column, int]], what: str) -> Column:
    """Pack non-negative integer columns into one DECIMAL(38,0) that sorts like the tuple.

    Each part (column, digits) must lie in [0, 10**digits); the digits add up
    to at most 38. A value outside its range fails the query rather than
    mis-order a bar.
    """
    total = sum(d for _, d in parts)
    if total > 38:
        raise ValueError(f"order key for {what} needs {total} digits, more than 38")
    key = F.lit(0).cast(_KEY_TYPE)
    in_range = F.lit(True)
    shift = total
    for col, digits in parts:
        shift -= digits
        top = 10**digits - 1
        # A BIGINT never exceeds 19 digits, so only the sign needs checking there.
        in_range = in_range & (col.between(0, top) if top < 2**63 else (col >= 0))
        key = key + col.cast(_KEY_TYPE) * F.lit(str(10**shift)).cast(_KEY_TYPE)
    return F.when(in_range, key.cast(_KEY_TYPE)).otherwise(
        F.raise_error(F.lit(f"order key of {what} out of its packed range"))
    )


def _window_ms(ts: Column, width: str) -> Column:
    """Milliseconds since the start of the window; all ticks of a bar share the window."""
    return F.pmod(F.unix_millis(ts), F.lit(width_micros(width) // 1000))


def event_order(ts: Column, partition: Column, offset: Column, position: Column, width: str) -> Column:
    """Order within a window of (event time in ms, topic partition, offset, position in the frame)."""
    return pack_order_key(
        [(_window_ms(ts, width), 9), (partition, 5), (offset, 15), (position, 9)], "event-time order"
    )


def arrival_order(broker_ts: Column, partition: Column, offset: Column, position: Column) -> Column:
    """Order of (broker time, topic partition, offset, position in the frame).

    Broker times of one window can lie any time apart, so they do not pack
    into a number; the aggregation sorts by this key instead of hashing.
    """
    return F.struct(broker_ts, partition, offset, position)


def message_order(ts: Column, msg_id: Column, position: Column, width: str = "5 seconds") -> Column:
    """Order within a window of (event time in ms, vendor message id, position in the message)."""
    return pack_order_key([(_window_ms(ts, width), 9), (msg_id, 19), (position, 9)], "message order")


# Prices are summed as decimals: decimal addition is exact, so the mean and
# the VWAP do not depend on row order or partitioning (double sums differ in
# their last bits). The product of these two types keeps the price's scale. A
# group with a price that the decimal does not hold exactly is summed as doubles.
_PRICE_TYPE = "decimal(18,10)"
_VOLUME_TYPE = "decimal(19,0)"


def bar_measures(price: Column, volume: Column, order: Column) -> list[Column]:
    """The bar measures over ticks, with exact sums for the mean and the VWAP."""
    decimal = price.try_cast(_PRICE_TYPE)
    price_dec = F.when(decimal.cast("double") == price, decimal)
    price_volume_dec = F.try_multiply(price_dec, volume.cast(_VOLUME_TYPE))
    return [
        F.min_by(price, order).alias("open_price"),
        F.max_by(price, order).alias("close_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.sum(volume).alias("total_volume"),
        F.count(price).alias("_n_price"),
        F.count(price_dec).alias("_n_price_dec"),
        F.try_sum(price_dec).alias("_sum_price_dec"),
        F.sum(price).alias("_sum_price"),
        F.count(price * volume).alias("_n_pv"),
        F.count(price_volume_dec).alias("_n_pv_dec"),
        F.try_sum(price_volume_dec).alias("_sum_pv_dec"),
        F.sum(price * volume).alias("_sum_pv"),
    ]


def _exact_or_double(n: Column, n_dec: Column, sum_dec: Column, sum_double: Column) -> Column:
    exact = (n == n_dec) & sum_dec.isNotNull()
    return F.when(exact, sum_dec.cast("double")).otherwise(sum_double)


def finish_measures() -> list[Column]:
    """avg_price, total_volume and vwap from the aggregated sums."""
    sum_price = _exact_or_double(F.col("_n_price"), F.col("_n_price_dec"), F.col("_sum_price_dec"), F.col("_sum_price"))
    sum_pv = _exact_or_double(F.col("_n_pv"), F.col("_n_pv_dec"), F.col("_sum_pv_dec"), F.col("_sum_pv"))
    return [
        F.when(F.col("_n_price") > 0, sum_price / F.col("_n_price")).alias("avg_price"),
        F.col("total_volume"),
        vwap(sum_pv, F.col("total_volume")).alias("vwap"),
    ]


def vwap(price_volume: Column, total_volume: Column) -> Column:
    """Σ(price × volume) / Σ(volume); null when the volume sum is 0 or null."""
    return F.when(total_volume != 0, price_volume / total_volume)


def aggregate_bars(
    ticks: DataFrame,
    width: str = "5 seconds",
    keys: tuple[str, ...] = ("symbol", "company"),
    order: Column | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Bars per `keys` and epoch-aligned window of `width` over event_time.

    `ticks` needs event_time, price, volume, the key columns and, unless an
    order column is given, partition, offset and position. Ticks with a null
    event_time join no window. Output: keys, trade_time (window start), the
    bar measures in bar column order and the `extra` aggregates by name.
    """
    extra = extra or {}
    if order is None:
        order = event_order(F.col("event_time"), F.col("partition"), F.col("offset"), F.col("position"), width)
    timed = ticks.where(F.col("event_time").isNotNull()).withColumn(ORDER, order)
    grouped = timed.groupBy(*keys, F.window("event_time", width).alias("_window")).agg(
        *bar_measures(F.col("price"), F.col("volume"), F.col(ORDER)), *[c.alias(name) for name, c in extra.items()]
    )
    return grouped.select(
        *keys,
        F.col("_window.start").alias("trade_time"),
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        *finish_measures(),
        *extra,
    )


def listed_bars(
    ticks: DataFrame, directory: DataFrame, width: str = "5 seconds", order: Column | None = None, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Bars per symbol and window, with companies from the directory.

    The company is looked up for finished bars: it is no part of a bar's key,
    so a renamed company never splits a bar, and it is not shuffled.
    """
    bars = aggregate_bars(ticks, width, ("symbol",), order, extra)
    return company_lookup(bars.withColumn("company", F.lit(None).cast("string")), directory).select(*schemas.BAR_COLUMNS, *(extra or {}))


def rollup_bars(bars: DataFrame, width: str = "1 minute") -> DataFrame:
    """Roll stored bars up into wider bars without rereading trades.

    open of the earliest bar, close and company of the latest, high/low as
    max/min, volumes summed, VWAP re-weighted by each bar's volume (bars whose
    VWAP or volume is null or zero volume are left out of the VWAP).
    """
    weighted = F.when(
        F.col("vwap").isNotNull() & F.col("total_volume").isNotNull() & (F.col("total_volume") != 0),
        F.struct((F.col("vwap") * F.col("total_volume")).alias("pv"), F.col("total_volume").alias("v")),
    )
    grouped = bars.withColumn("_w", weighted).groupBy(
        "symbol", F.window("trade_time", width).alias("_window")
    ).agg(
        F.max_by("company", "trade_time").alias("company"),
        F.min_by("open_price", "trade_time").alias("open_price"),
        F.max_by("close_price", "trade_time").alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum(F.col("_w.pv")).alias("_pv"),
        F.sum(F.col("_w.v")).alias("_v"),
        F.count("_w").alias("_n"),
        F.max(F.when(F.col("_w").isNotNull(), F.col("vwap"))).alias("_single"),
    )
    return grouped.select(
        "symbol",
        "company",
        F.col("_window.start").alias("trade_time"),
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        "total_volume",
        # A single weighted bar keeps its own VWAP bit for bit.
        F.when(F.col("_n") == 1, F.col("_single")).otherwise(vwap(F.col("_pv"), F.col("_v"))).alias("vwap"),
    )
