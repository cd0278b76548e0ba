"""Bar lookups: latest bars, date ranges, JSON export and request validation.

Single lookups bind their arguments as literals (never as SQL text), so a
symbol such as `X' OR '1'='1` or `%` only matches itself. Batch lookups answer
many requests at once with equi-joins whose work grows with the answer, not
with requests times bars of a symbol.
"""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.functions.timecols import utc_date, utc_midnight

DEFAULT_LIMIT = 10

_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_symbol(symbol) -> str:
    if symbol is None or not isinstance(symbol, str) or symbol == "":
        raise ValueError("symbol must be a non-empty string")
    return symbol


def check_limit(limit) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    return limit


def parse_day(text, what: str) -> dt.date:
    """A 'YYYY-MM-DD' text as a calendar date; anything else raises ValueError."""
    if not isinstance(text, str) or not _DATE_TEXT.fullmatch(text):
        raise ValueError(f"{what} must be a date as YYYY-MM-DD")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as err:
        raise ValueError(f"{what} is not a calendar date: {text}") from err


def _utc(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _date_filter(bars: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Partition pruning on trade_date where the bars carry it."""
    if "trade_date" in bars.columns:
        return bars.where(F.col("trade_date").between(F.lit(lo), F.lit(hi)))
    return bars


def latest_bars(bars: DataFrame, symbol: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Up to `limit` newest bars of `symbol` (exact match), newest first."""
    symbol, limit = check_symbol(symbol), check_limit(limit)
    picked = bars.where(F.col("symbol") == F.lit(symbol)).select(*schemas.BAR_COLUMNS)
    return picked.orderBy(F.col("trade_time").desc()).limit(limit)


def bars_between(
    bars: DataFrame, symbol: str, start_date: str, end_date: str, whole_end_day: bool = False
) -> DataFrame:
    """Bars of `symbol` starting from start_date 00:00 UTC up to end_date 00:00 UTC inclusive.

    With whole_end_day the range runs to the end of end_date instead.
    Newest first. Start after end gives no rows.
    """
    symbol = check_symbol(symbol)
    start, end = parse_day(start_date, "start_date"), parse_day(end_date, "end_date")
    lo = F.lit(_utc(start))
    if whole_end_day:
        in_range = (F.col("trade_time") >= lo) & (F.col("trade_time") < F.lit(_utc(end + dt.timedelta(days=1))))
    else:
        in_range = F.col("trade_time").between(lo, F.lit(_utc(end)))
    picked = _date_filter(bars, start, end).where((F.col("symbol") == F.lit(symbol)) & in_range)
    return picked.select(*schemas.BAR_COLUMNS).orderBy(F.col("trade_time").desc())


def export_json(bars: DataFrame) -> DataFrame:
    """(symbol, trade_time, json): one JSON object per bar, nulls kept, times as ISO-8601 UTC."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
        "timeZone": "UTC",
    }
    return bars.select(
        "symbol", "trade_time", F.to_json(F.struct(*schemas.BAR_COLUMNS), options).alias("json")
    )


# Request validation --------------------------------------------------------

VALID = "valid"
INVALID = "invalid"


def _digits_only(text: Column) -> Column:
    return text.rlike(r"^[0-9]+\z")


def _strict_day(text: Column) -> Column:
    """A 'YYYY-MM-DD' text as a date, null when not exactly that form or not a real date."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Label every lookup request valid or invalid, with the first failing argument.

    Symbols are taken as sent (no trimming); a by-symbol limit defaults to 10
    and must be ASCII digits; by-date dates must be real YYYY-MM-DD dates.
    """
    by_symbol = F.col("route") == F.lit("by_symbol")
    by_date = F.col("route") == F.lit("by_date")
    limit_arg = F.col("limit_arg")
    limit_n = F.when(
        by_symbol,
        F.when(limit_arg.isNull(), F.lit(DEFAULT_LIMIT).cast("bigint")).when(
            _digits_only(limit_arg), F.expr("try_cast(limit_arg AS BIGINT)")
        ),
    )
    start_day = F.when(by_date, _strict_day(F.col("start_date")))
    end_day = F.when(by_date, _strict_day(F.col("end_date")))
    reason = (
        F.when(F.col("symbol").isNull() | (F.col("symbol") == F.lit("")), F.lit("bad_symbol"))
        .when(by_symbol & limit_n.isNull(), F.lit("bad_limit"))
        .when(by_date & start_day.isNull(), F.lit("bad_start_date"))
        .when(by_date & end_day.isNull(), F.lit("bad_end_date"))
    )
    return requests.select(
        "request_id",
        "route",
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(INVALID)).alias("status"),
        reason.alias("reason"),
        limit_n.alias("limit_n"),
        start_day.alias("start_day"),
        end_day.alias("end_day"),
        "symbol",
    )


def batch_latest_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Answer all valid by-symbol requests: (request_id, rank, bar) with rank 1 the newest.

    Bars are ranked inside (symbol, UTC day) groups, whose size a bar grid
    bounds, and offset by the count of the symbol's newer bars; only days
    that some request can reach are ranked. Each request expands to the
    ranks it asks for, and an equi-join on (symbol, rank) fetches them, so the
    work follows the answer size even for a symbol most requests ask about.
    """
    checked = validate_requests(requests)
    wanted = checked.where(
        (F.col("status") == F.lit(VALID)) & (F.col("route") == F.lit("by_symbol"))
    ).select("request_id", "symbol", "limit_n")
    reach = wanted.groupBy("symbol").agg(F.max("limit_n").alias("reach"))

    dated = bars.select(*schemas.BAR_COLUMNS).withColumn("_day", utc_date(F.col("trade_time")))
    per_day = dated.groupBy("symbol", "_day").agg(F.count(F.lit(1)).alias("_n"))
    newer_days = Window.partitionBy("symbol").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = per_day.join(reach, "symbol", "left_semi").withColumn(
        "_newer", F.coalesce(F.sum("_n").over(newer_days), F.lit(0))
    )
    totals = days.groupBy("symbol").agg(F.sum("_n").alias("_total"))
    needed = days.join(reach, "symbol").where(F.col("_newer") < F.col("reach")).select(
        "symbol", "_day", "_newer"
    )
    in_day = Window.partitionBy("symbol", "_day").orderBy(F.col("trade_time").desc())
    ranked = dated.join(needed, ["symbol", "_day"]).withColumn(
        "rank", (F.col("_newer") + F.row_number().over(in_day)).cast("int")
    )

    asks = wanted.join(totals, "symbol").withColumn("_upto", F.least(F.col("limit_n"), F.col("_total")))
    ranks = asks.where(F.col("_upto") >= 1).select(
        "request_id", "symbol", F.explode(F.sequence(F.lit(1), F.col("_upto").cast("int"))).alias("rank")
    )
    answered = ranks.join(ranked, ["symbol", "rank"])
    return answered.select("request_id", "rank", *schemas.BAR_COLUMNS)


def batch_bars_between(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Answer all valid by-date requests: (request_id, bar) for bars in each request's range.

    A range from start_day 00:00 to end_day 00:00 holds the whole days
    start_day .. end_day - 1 and, of end_day, only a bar at midnight. Each
    request expands to its whole days that the symbol has bars on (clipped
    to the symbol's first and last day) and an equi-join on (symbol, day)
    fetches them; the midnight bar comes from an equi-join on
    (symbol, trade_time). Every joined pair is an answer row, so the work
    follows the answer size even when most requests ask about one symbol.
    """
    checked = validate_requests(requests)
    wanted = checked.where(
        (F.col("status") == F.lit(VALID)) & (F.col("route") == F.lit("by_date"))
    ).select("request_id", "symbol", "start_day", "end_day")
    dated = bars.select(*schemas.BAR_COLUMNS).withColumn("_day", utc_date(F.col("trade_time")))
    span = dated.groupBy("symbol").agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    clipped = wanted.join(span, "symbol").select(
        "request_id",
        "symbol",
        F.greatest("start_day", "_first").alias("_from"),
        F.least(F.date_sub("end_day", 1), "_last").alias("_to"),
    )
    days = clipped.where(F.col("_from") <= F.col("_to")).select(
        "request_id", "symbol", F.explode(F.sequence("_from", "_to")).alias("_day")
    )
    whole_days = days.join(dated, ["symbol", "_day"]).select("request_id", *schemas.BAR_COLUMNS)
    midnights = wanted.where(F.col("start_day") <= F.col("end_day")).select(
        "request_id", "symbol", utc_midnight(F.col("end_day")).alias("trade_time")
    )
    end_bars = midnights.join(dated.drop("_day"), ["symbol", "trade_time"]).select(
        "request_id", *schemas.BAR_COLUMNS
    )
    return whole_days.unionByName(end_bars)
