"""Aggregates over already rounded report values: means, sums and sorted arrays."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, rint, sort_array, struct

from roomclime.functions.rounding import nearest_away


def mean_of_rounded(
    value: Column, decimals: int, window: WindowSpec | None = None
) -> Column:
    """Return the exact mean of values with at most ``decimals`` decimals, ties away from zero.

    Values are averaged as scaled integers, so the result does not depend on row order.
    """
    scale = 10**decimals
    scaled_mean = avg(rint(value * scale))
    return (
        nearest_away(scaled_mean if window is None else scaled_mean.over(window))
        / scale
        + 0.0
    )


def sum_of_rounded(value: Column, decimals: int) -> Column:
    """Return the exact sum of values with at most ``decimals`` decimals."""
    scale = 10**decimals
    return F.sum(rint(value * scale)) / scale


def collect_sorted_structs(*columns: Column | str) -> Column:
    """Collect a group's rows into an array of structs, sorted by the given columns.

    Unlike a plain ``collect_list``, the order is deterministic and null values are preserved.
    """
    return sort_array(collect_list(struct(*columns)))
