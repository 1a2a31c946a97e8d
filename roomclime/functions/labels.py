"""Display formatting for dates, times and numbers. The report uses Spanish, day-first dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    element_at,
    format_number,
    format_string,
    lit,
    lpad,
    minute,
    month,
    second,
    substring,
    to_date,
    when,
)

from roomclime.functions.calendar import week_end
from roomclime.functions.rounding import round_binary_away

# Month names used in the report. Abbreviations are the first three letters.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# Placeholder for a missing number.
NO_VALUE = "—"

# Comparison bucket key formats, whose lexicographic order is chronological.
_BUCKET_KEY_FORMATS = {
    "day": "yyyy-MM-dd",
    "week": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
}


def iso_day(day: Column | str) -> Column:
    """Format a date as ``2025-01-02``."""
    return _format_day(day, "yyyy-MM-dd")


def day_label(day: Column | str) -> Column:
    """Format a date as ``02/01/2025``."""
    return _format_day(day, "dd/MM/yyyy")


def day_short(day: Column | str) -> Column:
    """Format a date as ``02/01``."""
    return _format_day(day, "dd/MM")


def clock(ts: Column | str) -> Column:
    """Format the time of day as ``07:05``, dropping seconds."""
    return concat(_pad_two_digits(F.hour(ts)), lit(":"), _pad_two_digits(minute(ts)))


def hour_label(hour: Column) -> Column:
    """Format an hour of the day as ``07:00``."""
    return concat(_pad_two_digits(hour), lit(":00"))


def iso_minute(ts: Column | str) -> Column:
    """Format a timestamp as ``2025-01-02T07:05``."""
    return concat(iso_day(ts), lit("T"), clock(ts))


def iso_second(ts: Column | str) -> Column:
    """Format a timestamp as ``2025-01-02T07:05:00``."""
    return concat(iso_minute(ts), lit(":"), _pad_two_digits(second(ts)))


def timestamp_label(ts: Column | str) -> Column:
    """Format a timestamp as ``02/01/2025 07:05``."""
    return concat(day_label(ts), lit(" "), clock(ts))


def week_label(week_start: Column | str) -> Column:
    """Format the week starting on the given Monday as ``30/12/2024 – 05/01/2025``."""
    return concat(day_label(week_start), lit(" – "), day_label(week_end(week_start)))


def month_name(month_of_year: Column) -> Column:
    """Return the name of a month numbered 1 to 12, such as ``Enero``."""
    return element_at(lit(list(MONTH_NAMES)), month_of_year)


def month_label(day: Column | str) -> Column:
    """Format a date as ``Enero 2025``."""
    return concat(month_name(month(day)), _format_day(day, " yyyy"))


def month_short(day: Column | str) -> Column:
    """Format a date as ``Ene 2025``."""
    return concat(substring(month_name(month(day)), 1, 3), _format_day(day, " yyyy"))


def bucket_key(start: Column | str, grain: str) -> Column:
    """Return the sort key for the day, week, month or year beginning on ``start``."""
    return _format_day(start, _BUCKET_KEY_FORMATS[grain])


def bucket_label(start: Column | str, grain: str) -> Column:
    """Return the axis label for the day, week, month or year beginning on ``start``."""
    if grain == "year":
        return bucket_key(start, grain)
    return month_short(start) if grain == "month" else day_short(start)


def number_label(value: Column, decimals: int) -> Column:
    """Format with fixed decimals, ties away from zero. Negatives keep their sign, even ``-0.0``."""
    digits = format_string(f"%.{decimals}f", round_binary_away(F.abs(value), decimals))
    sign = when(value < 0, "-").otherwise("")
    return when(value.isNull(), NO_VALUE).otherwise(concat(sign, digits))


def count_label(count: Column | str) -> Column:
    """Format a count as ``12,345``."""
    return format_number(count, 0)


def _format_day(day: Column | str, pattern: str) -> Column:
    # Cast to a date first so that the session time zone cannot shift the value.
    return date_format(to_date(day), pattern)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
