"""Data-quality and activity reports over ticks, topic records and stored bars.

Every report is a hash aggregation on a bounded-cardinality key (symbol and
day or hour, topic partition, ...) with map-side partial aggregation, so the
shuffle carries one partial row per key and task, never the raw rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_micros,
    floor_time,
    utc_date,
    utc_hour_of_day,
)
from tickbars.operators.frames import envelope_decode
from tickbars.operators.joins import small_side
from tickbars.operators.symbols import unique_directory

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def tick_quality(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC event date): ticks and counts of missing or suspicious fields.

    `ticks` carries the broker `timestamp` of its record.
    """
    far = F.col("event_time").isNull() | (
        F.abs(F.unix_micros("timestamp") - F.unix_micros("event_time")) > F.lit(MICROS_PER_DAY)
    )
    return ticks.groupBy("symbol", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("ticks"),
        _count_if(F.col("price").isNull()).alias("null_price"),
        _count_if(F.col("volume").isNull()).alias("null_volume"),
        _count_if(F.col("volume") == 0).alias("zero_volume"),
        _count_if(F.col("volume") < 0).alias("negative_volume"),
        _count_if(far).alias("far_from_broker"),
    )


def duplicate_values(records: DataFrame) -> DataFrame:
    """Record values that occur more than once, compared byte for byte.

    A first aggregation on a 64-bit hash of the value finds candidate
    values (shuffling 8 bytes per record); only records whose hash repeats
    are then grouped by their full bytes, which keeps the result exact.
    """
    hashed = records.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    grouped = candidates.groupBy("_h", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
    ).where(F.col("copies") > 1)
    firsts = grouped.select(
        F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies", "value"
    )
    decoded = envelope_decode(firsts, "copies")
    return decoded.select(
        F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"), "copies", "n_trades"
    )


def trading_gaps(ticks: DataFrame, width_us: int = 5_000_000) -> DataFrame:
    """Unbroken runs of windows without a tick inside each symbol's hours of a UTC day.

    A day has a bounded number of windows, so both orders below are over small
    groups. Numbering the windows in which anything traded tells how many of a
    run were silent: those that the numbering does not count.
    """
    start = floor_time(F.col("event_time"), width_us)
    active = ticks.where(F.col("event_time").isNotNull()).select("symbol", start.alias("start")).distinct()
    traded = active.select("start").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy(utc_date(F.col("start"))).orderBy("start"))
    )
    order = Window.partitionBy("symbol", utc_date(F.col("start"))).orderBy("start")
    steps = active.join(traded, "start").select(
        "symbol",
        F.timestamp_micros(F.unix_micros("start") + width_us).alias("gap_start"),
        F.lead("start").over(order).alias("gap_end"),
        (F.lead("number").over(order) - F.col("number") - 1).alias("others"),
    )
    empty = ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / width_us).cast("long")
    return steps.where(F.col("gap_end") > F.col("gap_start")).select(
        "symbol", "gap_start", "gap_end", empty.alias("empty_windows"), (empty - F.col("others")).alias("silent_windows")
    )


def partition_lag(records: DataFrame, ticks: DataFrame) -> DataFrame:
    """Newest broker and trade time of each topic partition, and how far they trail (in ms)."""
    newest = ticks.groupBy("partition").agg(F.max("event_time").alias("newest_trade_time"))
    by_partition = records.groupBy("partition").agg(F.max("timestamp").alias("newest_broker_time")).join(newest, "partition", "left")
    trade, broker = F.unix_micros("newest_trade_time"), F.unix_micros("newest_broker_time")
    behind = trade - broker
    return by_partition.select(
        "partition",
        "newest_broker_time",
        "newest_trade_time",
        floor_micros(behind, 1000).alias("_behind"),
        (F.max(F.unix_millis("newest_trade_time")).over(Window.partitionBy()) - F.unix_millis("newest_trade_time")).alias("behind_newest_ms"),
    ).select("partition", "newest_broker_time", "newest_trade_time", F.expr("_behind DIV 1000").alias("broker_behind_ms"), "behind_newest_ms")


def unknown_symbols(ticks: DataFrame, directory: DataFrame) -> DataFrame:
    """Tick symbols missing from the directory (exact match), with their activity."""
    listed = small_side(unique_directory(directory).select("symbol"))
    unknown = ticks.join(listed, "symbol", "left_anti")
    return unknown.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("volume").alias("total_volume"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def company_mismatch(ticks: DataFrame, directory: DataFrame) -> DataFrame:
    """Per listed symbol and carried company: ticks whose carried company is null or differs."""
    names = small_side(unique_directory(directory).withColumnRenamed("company", "directory_company"))
    joined = ticks.join(names, "symbol").where(
        F.col("company").isNull() | (F.col("company") != F.col("directory_company"))
    )
    # The directory company follows from the symbol, so grouping on it too
    # keeps the aggregation a hash aggregation of one count.
    return joined.groupBy("symbol", F.col("company").alias("carried_company"), "directory_company").agg(
        F.count(F.lit(1)).alias("ticks")
    )


def bar_sanity(bars: DataFrame) -> DataFrame:
    """Stored bars breaking at least one bar law, with one flag per law."""
    lo, hi = F.col("low_price"), F.col("high_price")

    def outside(c: str) -> Column:
        return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    flags = {
        "low_above_high": F.coalesce(lo > hi, F.lit(False)),
        "open_outside": outside("open_price"),
        "close_outside": outside("close_price"),
        "avg_outside": outside("avg_price"),
        "vwap_outside": outside("vwap"),
        "vwap_without_volume": F.col("vwap").isNotNull()
        & (F.col("total_volume").isNull() | (F.col("total_volume") == 0)),
        "volume_over_int": F.coalesce(~F.col("total_volume").between(INT_MIN, INT_MAX), F.lit(False)),
        "off_grid": F.coalesce(F.pmod(F.unix_micros("trade_time"), F.lit(5_000_000)) != 0, F.lit(False)),
    }
    flagged = bars.select("symbol", "trade_time", *[v.alias(k) for k, v in flags.items()])
    return flagged.where(F.greatest(*[F.col(k) for k in flags]))


RECONCILED = ["company", "open_price", "close_price", "high_price", "low_price", "avg_price", "total_volume", "vwap"]


def reconcile(stored: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Keys in both tables whose other bar columns differ (null equals null; doubles within rel)."""
    s = stored.select(*schemas.BAR_COLUMNS).alias("s")
    c = computed.select(*schemas.BAR_COLUMNS).alias("c")
    joined = s.join(c, (F.col("s.symbol") == F.col("c.symbol")) & (F.col("s.trade_time") == F.col("c.trade_time")))

    def differs(name: str) -> Column:
        a, b = F.col(f"s.{name}"), F.col(f"c.{name}")
        if name in ("company", "total_volume"):
            return ~F.equal_null(a, b)
        near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
        return ~(F.equal_null(a, b) | F.coalesce(near, F.lit(False)))

    names = F.array_compact(F.array(*[F.when(differs(n), F.lit(n)) for n in RECONCILED]))
    out = joined.select(
        F.col("s.symbol").alias("symbol"),
        F.col("s.trade_time").alias("trade_time"),
        F.col("s.total_volume").alias("stored_volume"),
        F.col("c.total_volume").alias("computed_volume"),
        F.col("s.close_price").alias("stored_close"),
        F.col("c.close_price").alias("computed_close"),
        F.array_sort(names).alias("diff_columns"),
    )
    return out.where(F.size("diff_columns") > 0)


def offset_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, time range, null values.

    Distinct offsets are the set bits of 64-bit maps. Offsets lie close
    together in a task, so the shuffle carries a row per 64 records or so.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("offset", F.lit(64)).cast("int"))
    per_map = records.groupBy("partition", F.shiftright("offset", 6).alias("_map")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_or(bit).alias("_offsets"),
        F.min("offset").alias("_low"),
        F.max("offset").alias("_high"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        _count_if(F.col("value").isNull()).alias("_nulls"),
    )
    low, high = F.min("_low"), F.max("_high")
    return per_map.groupBy("partition").agg(
        F.sum("_n").alias("records"),
        low.alias("min_offset"),
        high.alias("max_offset"),
        (high - low + 1 - F.sum(F.bit_count("_offsets"))).alias("missing"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.sum("_nulls").alias("null_values"),
    )


def arrival_delays(ticks: DataFrame) -> DataFrame:
    """Per (symbol, broker hour): how far trades trail their broker time."""
    timed = ticks.where(F.col("event_time").isNotNull()).withColumn(
        "_delay", F.floor((F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1000)).cast("bigint")
    )
    return timed.groupBy("symbol", floor_time(F.col("timestamp"), MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        _count_if(F.col("_delay") > 5000).alias("over_5s"),
        _count_if(F.col("_delay") > 60000).alias("over_60s"),
        _count_if(F.col("_delay") < 0).alias("negative"),
        F.max("_delay").alias("max_delay_ms"),
    )


def volume_profile(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC hour of day): volume over all days and its share of the symbol's total."""
    kept = ticks.where(F.col("event_time").isNotNull() & F.col("volume").isNotNull())
    per_hour = kept.groupBy("symbol", utc_hour_of_day(F.col("event_time")).alias("hour")).agg(
        F.sum("volume").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    return per_hour.withColumn("share", F.when(total != 0, F.col("volume") / total))


def activity_rank(ticks: DataFrame, top: int = 10) -> DataFrame:
    """Each UTC day's `top` symbols by traded volume (ties by symbol, binary order)."""
    timed = ticks.where(F.col("event_time").isNotNull())
    per_day = timed.groupBy(utc_date(F.col("event_time")).alias("day"), "symbol").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades")
    ).where(F.col("volume").isNotNull())
    order = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    ranked = per_day.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "symbol", "volume", "trades")


def distinct_symbols_per_hour(ticks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC hour: HyperLogLog++ estimate of the distinct symbols trading."""
    timed = ticks.where(F.col("event_time").isNotNull())
    return timed.groupBy(floor_time(F.col("event_time"), MICROS_PER_HOUR).alias("hour")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_approx")
    )


def price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (symbol, UTC day): approximate median and 99th percentile price (GK sketch)."""
    kept = ticks.where(F.col("event_time").isNotNull() & F.col("price").isNotNull())
    q = kept.groupBy("symbol", utc_date(F.col("event_time")).alias("day")).agg(
        F.percentile_approx("price", [0.5, 0.99], accuracy).alias("_q")
    )
    return q.select("symbol", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def heavy_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day: symbols with at least `share` of that day's ticks, with their tick counts.

    Counts come from a hash aggregation on (day, symbol), whose cardinality
    is symbols times days; the day totals are summed from those rows.
    """
    timed = ticks.where(F.col("event_time").isNotNull())
    per_symbol = timed.groupBy(utc_date(F.col("event_time")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("_n")
    )
    day_total = F.sum("_n").over(Window.partitionBy("day"))
    heavy = per_symbol.withColumn("_total", day_total).where(F.col("_n") >= F.lit(share) * F.col("_total"))
    return heavy.select("day", "symbol", F.col("_n").cast("double").alias("ticks_approx"))
