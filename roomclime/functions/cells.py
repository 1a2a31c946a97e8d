"""Split CSV lines into cells and parse timestamps and numbers. Unparseable text yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

# Possessive quantifiers prevent backtracking, so even very long cells are matched in one pass.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DAY_FIRST_TIME_PATTERN = (
    r"^ *+(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d(?::\d\d)?) *+\z"
)
_ANY_TEXT_PATTERN = r"^(?s:.*+)"
_CSV_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Quoted cells may contain commas."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CSV_CELL_PATTERN))
    return when(line.contains('"'), quoted_cells).otherwise(split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a cell.

    Doubled inner quotes are not unescaped, since headers, timestamps and numbers never have them.
    """
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, substring(cell, 2, length(cell) - 2)).otherwise(cell)


def parse_time(cell: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``day/month/year hour:minute[:second]`` as a wall-clock timestamp.

    Falls back to ``other_formats`` in order, which are Spark patterns like ``yyyy-MM-dd HH:mm``.
    """
    # A single regex pass puts the fields in ISO order and discards non-matching text. The cast
    # then rejects invalid dates and times.
    iso_text = regexp_replace(
        cell, f"{_DAY_FIRST_TIME_PATTERN}|{_ANY_TEXT_PATTERN}", "$3-$2-$1 $4"
    )
    fallbacks = [_parse_formatted_time(cell, pattern) for pattern in other_formats]
    return coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def parse_number(cell: Column) -> Column:
    """Parse a decimal number. A plain cast would also accept ``68F``, ``2d`` and ``NaN``."""
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def _parse_formatted_time(cell: Column, pattern: str) -> Column:
    # Only the zone-aware parser tolerates bad input. Parse as UTC to bypass the session time zone.
    utc_ts = try_to_timestamp(concat(trim(cell), lit(" Z")), lit(f"{pattern} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(utc_ts), epoch)
