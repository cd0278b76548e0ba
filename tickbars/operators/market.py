"""Market measures over ticks and stored bars: returns, running averages, last prices, price distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import MICROS_PER_HOUR, floor_micros, floor_time, utc_date, width_micros
from tickbars.operators.joins import small_side

LEAST_HOURS = 3

#: Length of the time slots that as-of lookups are spread over; a slot of one symbol is one group of rows.
SLOT = "15 minutes"

#: Size of stored price summaries. Ranks taken from any number of merged summaries are then off by about 0.2%.
SUMMARY_K = 2000
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hourly_returns(bars: DataFrame) -> DataFrame:
    """(symbol, hour, change) of hourly bars: the close over that of the clock hour directly before, minus 1.

    Hours without a close in both, or after a close of 0, have no row.
    """
    by_time = Window.partitionBy("symbol").orderBy("trade_time")
    before = F.lag(F.struct("trade_time", "close_price")).over(by_time)
    next_hour = F.unix_micros("trade_time") - F.unix_micros(before["trade_time"]) == MICROS_PER_HOUR
    base = F.when(next_hour & (before["close_price"] != 0), before["close_price"])
    return bars.select("symbol", F.col("trade_time").alias("hour"), (F.col("close_price") / base - 1).alias("change")).where("change IS NOT NULL")


def return_correlations(returns: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """(symbol_a, symbol_b, hours, correlation) of every two symbols with returns in enough common hours.

    Returns meet hour by hour, and each task adds up the pairs of its hours
    before the pairs' sums are shuffled. The correlation is null where one
    symbol's returns in the common hours are all equal.
    """
    tasks = returns.sparkSession.sparkContext.defaultParallelism
    a = returns.select(F.col("symbol").alias("symbol_a"), "hour", F.col("change").alias("a")).repartition(tasks, "hour")
    b = returns.select(F.col("symbol").alias("symbol_b"), "hour", F.col("change").alias("b"))
    flat = (F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    sums = pairs.agg(F.count("*").alias("hours"), F.when(~flat, correlation).alias("correlation"))
    return sums.where(F.col("hours") >= least_hours)


def daily_price_change(bars: DataFrame) -> DataFrame:
    """Each symbol's close per UTC day with that of its previous trading day and the change in percent."""
    closed = bars.where("close_price IS NOT NULL").groupBy("symbol", utc_date(F.col("trade_time")).alias("day"))
    daily = closed.agg(F.max_by("close_price", "trade_time").alias("close_price"))
    previous = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("day"))
    change = F.when(F.col("previous_close") != 0, 100 * (F.col("close_price") - F.col("previous_close")) / F.col("previous_close"))
    return daily.withColumn("previous_close", previous).withColumn("change_pct", change)


def running_vwap(bars: DataFrame) -> DataFrame:
    """Each bar with its symbol's volume and volume-weighted price of the UTC day so far.

    A group is one symbol's day, which the 5-second grid bounds.
    """
    so_far = Window.partitionBy("symbol", utc_date(F.col("trade_time"))).orderBy("trade_time").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.when(F.col("vwap").isNotNull(), F.col("total_volume"))
    weights = F.sum(weight).over(so_far)
    average = F.when(weights != 0, F.sum(F.col("vwap") * weight).over(so_far) / weights)
    return bars.select("symbol", "trade_time", "close_price", F.sum("total_volume").over(so_far).alias("day_volume"), average.alias("day_vwap"))


def _slot(time: Column, slot: str) -> Column:
    return floor_micros(F.unix_micros(time), width_micros(slot)).alias("slot")


def priced_ticks(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """The timed ticks with a price of the symbols that `requests` ask for, in the columns that lookups need."""
    asked = small_side(requests.select("symbol").where("symbol IS NOT NULL").distinct())
    known = ticks.where("event_time IS NOT NULL AND price IS NOT NULL")
    return known.join(asked, "symbol", "left_semi").select("symbol", "event_time", "price", "partition", "offset", "position")


def price_at(requests: DataFrame, ticks: DataFrame, slot: str = SLOT) -> DataFrame:
    """Every request (request_id, symbol, received_at) with the last tick of its symbol at that time.

    Requests and ticks are put in one order and each request takes the tick
    before it, so no pairs are built. Order is kept within time slots, which
    spreads a busy symbol over many tasks; a request without a tick earlier in
    its own slot takes the last tick of the nearest slot before.
    """
    tick = F.struct("event_time", "price")
    place = ["partition", "offset", "position"]
    told = ticks.select("symbol", _slot(F.col("event_time"), slot), F.col("event_time").alias("at"), F.lit(0).alias("asks"), *place, tick.alias("tick"))
    asked = requests.where("symbol IS NOT NULL").select("symbol", _slot(F.col("received_at"), slot), F.col("received_at").alias("at"), F.lit(1).alias("asks"), "request_id")
    in_slot = Window.partitionBy("symbol", "slot").orderBy("at", "asks", *place).rowsBetween(Window.unboundedPreceding, 0)
    rows = told.unionByName(asked, allowMissingColumns=True).withColumn("tick", F.last("tick", ignorenulls=True).over(in_slot))
    answered = rows.where("asks = 1").select("request_id", "symbol", "slot", "tick")

    ends = told.groupBy("symbol", "slot").agg(F.max_by("tick", F.struct("at", *place)).alias("tick"))
    slots = ends.unionByName(asked.select("symbol", "slot").distinct(), allowMissingColumns=True).groupBy("symbol", "slot").agg(F.first("tick", ignorenulls=True).alias("tick"))
    earlier = Window.partitionBy("symbol").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("symbol", "slot", F.last("tick", ignorenulls=True).over(earlier).alias("carried"))
    found = answered.join(carried, ["symbol", "slot"], "left").select("request_id", F.coalesce("tick", "carried").alias("tick"))

    age = F.floor((F.unix_micros("received_at") - F.unix_micros("tick.event_time")) / 1000)
    return requests.join(found, "request_id", "left").select("request_id", "symbol", "tick.event_time", "tick.price", age.alias("age_ms"))


def price_summaries(ticks: DataFrame) -> DataFrame:
    """(symbol, hour, prices): a mergeable summary of each symbol's prices per UTC hour."""
    known = ticks.where("event_time IS NOT NULL AND price IS NOT NULL")
    hour = floor_time(F.col("event_time"), MICROS_PER_HOUR).alias("hour")
    return known.groupBy("symbol", hour).agg(F.kll_sketch_agg_double("price", SUMMARY_K).alias("prices"))


def weekly_distribution(summaries: DataFrame) -> DataFrame:
    """Ticks and price percentiles per symbol and UTC week, from hourly summaries alone."""
    day = utc_date(F.col("hour"))
    week = F.date_sub(day, F.weekday(day)).alias("week")
    merged = summaries.groupBy("symbol", week).agg(F.kll_merge_agg_double("prices").alias("prices"))
    at = lambda q: F.kll_sketch_get_quantile_double("prices", F.lit(q))
    return merged.select("symbol", "week", F.kll_sketch_get_n_double("prices").alias("ticks"), *[at(q).alias(name) for name, q in PERCENTILES.items()])
