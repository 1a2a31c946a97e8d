"""Parse and validate stored or uploaded readings.

A reading is valid if it has a timestamp, a finite temperature and a finite humidity. No other
checks apply here: duplicates and impossible values are kept, because the report counts them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, struct, when

from roomclime.functions.cells import (
    finite_or_null,
    is_finite,
    parse_number,
    parse_time,
)
from roomclime.settings import MEASURES, OPTIONAL_MEASURES

# Maps each typed column to the text column it is parsed from.
TEXT_COLUMNS = {"ts": "date_text"} | {
    measure: f"{measure}_text" for measure in MEASURES
}

# Maps each rejection reason to the required column that is null.
REJECTION_REASONS = {"date": "ts", "temp": "temp", "rh": "rh"}


def is_valid() -> Column:
    """Return a predicate that is true for valid typed rows, and false or null otherwise."""
    return col("ts").isNotNull() & is_finite(col("temp")) & is_finite(col("rh"))


def valid_readings(df: DataFrame) -> DataFrame:
    """Filter typed rows to valid readings, setting NaN and infinite optional measures to null."""
    optional_cols = {
        measure: finite_or_null(col(measure)) for measure in OPTIONAL_MEASURES
    }
    return df.filter(is_valid()).withColumns(optional_cols)


def parse_cells(
    df: DataFrame, passthrough_cols: Sequence[str], time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_cols`` plus the parsed ``ts`` and measures, null where parsing fails."""
    parsed_struct = struct(
        parse_time(col(TEXT_COLUMNS["ts"]), time_formats).alias("ts"),
        *[
            parse_number(col(TEXT_COLUMNS[measure])).alias(measure)
            for measure in MEASURES
        ],
    )
    # Predicate pushdown copies a projection's expressions into every filter pushed through it.
    # A generator blocks that pushdown, so each cell is parsed only once.
    parsed = df.select(*passthrough_cols, inline(array(parsed_struct)))
    return parsed.withColumns(
        {measure: finite_or_null(col(measure)) for measure in MEASURES}
    )


def clean_uploads(upload_rows: DataFrame) -> DataFrame:
    """Parse uploaded text columns into valid readings, passing other columns through."""
    passthrough_cols = [
        name for name in upload_rows.columns if name not in TEXT_COLUMNS.values()
    ]
    return parse_cells(upload_rows, passthrough_cols).filter(is_valid())


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`parse_cells`, with ``reasons`` such as ``date|rh``."""
    reasons = [
        when(col(name).isNull(), reason) for reason, name in REJECTION_REASONS.items()
    ]
    return (
        parsed.withColumn("reasons", concat_ws("|", *reasons))
        .filter(col("reasons") != "")
        .drop("ts", *MEASURES)
    )
