"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def floor_time(moment: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(moment)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def steps_since_epoch(moment: Column, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized time bucket containing ``moment``; negative before 1970."""
    return F.call_function(
        "div", F.unix_micros(floor_time(moment, interval)), F.lit(to_micros(interval))
    )


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(steps_since_epoch(moment, DAY).cast("int"))


def utc_monday(moment: Column) -> Column:
    """Return the Monday that starts the UTC week containing ``moment``."""
    day = utc_date(moment)
    return F.date_sub(day, F.weekday(day))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
