"""Time column expressions that do not depend on the session time zone.

Everything here is integer arithmetic on microseconds since the epoch, so a
UTC day or hour is the same whatever `spark.sql.session.timeZone` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC,
# the range a timestamp can hold.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def epoch_ms_to_time(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; null when null or out of range."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def floor_micros(us: Column, width_us: int) -> Column:
    """Floor epoch microseconds to a multiple of width_us, also below zero."""
    return us - F.pmod(us, F.lit(width_us))


def floor_time(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of width_us microseconds holding ts."""
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), width_us))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date((floor_micros(us, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23 of a timestamp in UTC."""
    us = F.unix_micros(ts)
    return F.pmod(floor_micros(us, MICROS_PER_HOUR) / MICROS_PER_HOUR, F.lit(24)).cast("int")


def utc_midnight(day: Column) -> Column:
    """Timestamp of 00:00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def width_micros(width: str) -> int:
    """Microseconds of a duration such as '5 seconds', '1 minute', '1 hour', '1 day'."""
    amount, unit = width.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }[unit]
    return int(amount) * scale
