"""CASE expressions keyed on a string column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when


def case_of(column: str, cases: Mapping[str, Column | float]) -> Column:
    """Look up the column's value in ``cases``, returning null if no key matches."""
    return coalesce(
        *[when(col(column) == name, value) for name, value in cases.items()]
    )
