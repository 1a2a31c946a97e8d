"""Comfort band predicates and percentages of matching rows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, try_divide

from roomclime.settings import ComfortBand

BAND_CHECKS = ("temp", "rh", "both")


def in_band_conditions(
    band: ComfortBand, temp_col: str = "temp", rh_col: str = "rh"
) -> dict[str, Column]:
    """Return in-band predicates for temperature, humidity and both, keyed by ``BAND_CHECKS``."""
    temp_in_band = col(temp_col).between(band.t_lo, band.t_hi)
    rh_in_band = col(rh_col).between(band.h_lo, band.h_hi)
    return {"temp": temp_in_band, "rh": rh_in_band, "both": temp_in_band & rh_in_band}


def percent(
    part: Column, total: Column, round_func: Callable[[Column], Column] = rint
) -> Column:
    """Return ``part`` as a percentage of ``total``, to one decimal; ``round_func`` breaks ties.

    Both inputs are integers and there is only one division, so ties are detected exactly.
    """
    return round_func(try_divide(part.cast("double") * 1000, total)) / 10
