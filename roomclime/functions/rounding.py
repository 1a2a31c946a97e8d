"""The report's rounding rules.

Spark's ``round`` and ``bround`` use a double's decimal representation, so they treat 20.15 as a
tie although the stored value is slightly lower. They also allocate a ``BigDecimal`` per row.
These rules use only double arithmetic and never return negative zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

# Doubles of this magnitude or larger have no fractional part to round.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52

# Veltkamp's constant, which splits a double into two halves that multiply without error.
_DEKKER_SPLIT_FACTOR = 2.0**27 + 1


def round_binary(value: Column, decimals: int) -> Column:
    """Round the exact stored value, ties to even: 20.15 gives 20.1 and 20.25 gives 20.2."""
    scale = 10.0**decimals
    return _round_with_tiebreak(value, scale, signum(_product_error(value, scale)))


def round_binary_away(value: Column, decimals: int) -> Column:
    """Round the exact stored value, ties away from zero: 20.15 gives 20.1 and 20.25 gives 20.3."""
    scale = 10.0**decimals
    error = _product_error(value, scale)
    return _round_with_tiebreak(
        value, scale, signum(when(error == 0, value).otherwise(error))
    )


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale in double arithmetic, round ties to even and scale back: 20.15 gives 20.2."""
    scale = 10.0**decimals
    return _unscale(rint(value * scale), scale, value)


def truncate(value: Column) -> Column:
    """Truncate toward zero, returning null if the result overflows a ``bigint``."""
    return value.try_cast("long")


def nearest_away(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero. Use ``F.rint`` for ties to even."""
    return _round_to_integer(value, signum(value))


def _product_error(value: Column, scale: float) -> Column:
    """Return the floating-point rounding error of ``value * scale`` (Dekker, 1971)."""
    split_product = value * _DEKKER_SPLIT_FACTOR
    high = split_product - (split_product - value)
    return (high * scale - value * scale) + (value - high) * scale


def _round_to_integer(value: Column, tiebreak: Column) -> Column:
    """Round to the nearest integer. Ties go up if ``tiebreak`` is 1, down if -1, to even if 0."""
    nearest = rint(value)
    return when(F.abs(value - nearest) == 0.5, rint(value + tiebreak * 0.5)).otherwise(
        nearest
    )


def _round_with_tiebreak(value: Column, scale: float, tiebreak: Column) -> Column:
    return _unscale(_round_to_integer(value * scale, tiebreak), scale, value)


def _unscale(scaled: Column, scale: float, value: Column) -> Column:
    return when(
        F.abs(value) < _DOUBLE_INTEGER_THRESHOLD / scale, scaled / scale + 0.0
    ).otherwise(value)
