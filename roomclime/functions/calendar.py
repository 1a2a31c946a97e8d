"""Calendar keys derived from wall-clock timestamps.

Loggers write local time without a time zone, stored here as ``timestamp_ntz``. ``date_trunc``,
``timestamp_diff`` and similar functions convert through the session time zone and shift timestamps
in a DST gap. They are avoided so that results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    to_date,
    trunc,
    unix_date,
    window,
)

HOURS_PER_DAY = 24
GRAINS = ("day", "week", "month", "year")


def interval_start(ts: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window of length ``minutes`` containing ``ts``.

    Spark allows only one time window per ``select`` or ``groupBy``.
    """
    return window(ts, f"{minutes} minutes")["start"]


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the hour."""
    return interval_start(ts, 60)


def period_start(ts: Column | str, grain: str) -> Column:
    """Return the start date of the day, week (Monday to Sunday), month or year of ``ts``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    day = to_date(ts)
    return day if grain == "day" else trunc(day, grain)


def week_end(week_start: Column | str) -> Column:
    """Return the Sunday of the week starting on the given Monday."""
    return date_add(week_start, 6)


def epoch_hour(ts: Column | str) -> Column:
    """Convert ``ts`` to wall-clock hours since the epoch, for hour ranges and differences."""
    return unix_date(to_date(ts)).cast("long") * HOURS_PER_DAY + hour(ts)


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return sequence(lit(0), lit(HOURS_PER_DAY - 1))


def minute_bit(ts: str) -> Column:
    """Return a ``bigint`` bitmask for the minute of ``ts``, to aggregate with ``bit_or``."""
    return call_function("shiftleft", lit(1).cast("long"), minute(ts))


def minutes_interval(minutes: int) -> Column:
    """Build an interval to add to a timestamp or compare with a timestamp difference."""
    return make_dt_interval(mins=lit(minutes))


def interval_to_minutes(interval: Column) -> Column:
    """Convert an interval, such as a timestamp difference, to minutes."""
    return interval_to_microseconds(interval) / 60_000_000


def interval_to_microseconds(interval: Column) -> Column:
    """Convert an interval to an exact integer number of microseconds."""
    return (interval.cast("decimal(20, 6)") * 1_000_000).cast("long")
