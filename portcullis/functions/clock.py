"""Wall-clock timestamp arithmetic.

Gateways log local time without a time zone. ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such values through the session time zone and shift those in a daylight-saving gap, so
these helpers only add and subtract intervals.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    rpad,
    sequence,
    substring_index,
    transform,
    unix_date,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY

# A Monday at midnight that precedes every possible log timestamp, so bucket indices are never negative.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def slot(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``. ``width`` must be whole seconds."""
    seconds = (ts - expr(_EPOCH_SQL)).cast("long")
    return call_function("div", seconds, lit(int(width.total_seconds())))


def slot_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return expr(_EPOCH_SQL) + lit(width) * bucket_index


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("long")


def date_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, supports the years before 1000 seen in corrupt lines."""
    return lit(day and day.isoformat()).cast("date")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one ``event_date`` row per calendar day in the inclusive range."""
    epoch_days = sequence(unix_date(start_date), unix_date(end_date))
    return explode(transform(epoch_days, date_from_unix_date)).alias("event_date")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def time_of_day(ts: Column) -> Column:
    """Format the time of day as ``HH:mm:ss.SSSSSS``."""
    time_text = substring_index(ts.cast("string"), " ", -1)
    return rpad(
        concat(time_text.substr(1, 8), lit("."), time_text.substr(10, 6)), 15, "0"
    )


def combine_date_and_time(day: Column, time_text: Column) -> Column:
    """Combine a date and a time-of-day string into a TIMESTAMP_NTZ."""
    return concat(day.cast("string"), lit(" "), time_text).cast("timestamp_ntz")
