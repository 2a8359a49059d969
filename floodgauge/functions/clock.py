"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def interval_micros(seconds: float) -> int:
    """Convert an interval to whole microseconds, requiring a positive result."""
    micros = round(seconds * MICROS_PER_SECOND)
    if micros <= 0:
        raise ValueError(f"an interval must be positive, not {seconds} seconds")
    return micros


def floor_time(ts: Column | str, seconds: float) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned bucket of length ``seconds``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros(seconds))))


def shift_time(ts: Column | str, seconds: Column) -> Column:
    """Shift ``ts`` by a whole number of seconds."""
    return F.timestamp_micros(
        F.unix_micros(ts) + seconds.cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def minute_stamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyyMMddHHmm`` in UTC, for use as an export name prefix."""
    second_of_day = F.pmod(F.unix_seconds(ts), F.lit(DAY))
    hhmm = F.floor(second_of_day / HOUR) * 100 + F.floor(second_of_day % HOUR / MINUTE)
    yyyymmdd = F.replace(utc_date(ts).cast("string"), F.lit("-"))
    return F.concat(yyyymmdd, F.lpad(hhmm.cast("string"), 4, "0"))
