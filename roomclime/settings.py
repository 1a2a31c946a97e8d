"""Measures recorded by the loggers and default report settings."""

from dataclasses import dataclass

# A reading requires a timestamp, temperature (Celsius) and relative humidity (%). Dew point
# (Celsius), vapour-pressure deficit (kPa) and absolute humidity (g/m^3) are optional.
REQUIRED_MEASURES = ("temp", "rh")
OPTIONAL_MEASURES = ("dpt", "vpd", "abs_hum")
MEASURES = REQUIRED_MEASURES + OPTIONAL_MEASURES
READING_COLUMNS = ("room", "ts", *MEASURES)

# Decimal places shown in the report for means and for individual day chart points.
MEAN_DECIMALS = {"temp": 2, "rh": 1, "dpt": 2, "vpd": 3, "abs_hum": 2}
DETAIL_DECIMALS = {"temp": 1, "rh": 0, "dpt": 1, "vpd": 2, "abs_hum": 2}

# The day chart shows every fifth reading.
DEFAULT_STRIDE = 5

# The slowest loggers write once an hour, so a longer gap is an outage.
MAX_GAP_MINUTES = 60

# Room name shared by all outdoor loggers.
OUTDOOR_ROOM = "Intemperie"


@dataclass(frozen=True)
class ComfortBand:
    """Target ranges for temperature (Celsius) and relative humidity (%). Bounds are inclusive."""

    t_lo: float = 18.0
    t_hi: float = 24.0
    h_lo: float = 40.0
    h_hi: float = 60.0


DEFAULT_BAND = ComfortBand()
