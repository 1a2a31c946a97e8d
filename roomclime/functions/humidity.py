"""Derive dew point, vapour-pressure deficit and absolute humidity from temperature and humidity.

The report shows the values recorded by the loggers. Derived values are only used to validate them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, when

# The Magnus formula for saturation vapour pressure over water. Coefficients and valid
# range (degrees Celsius) are from Alduchov and Eskridge (1996).
_MAGNUS_BASE_KPA = 0.61094
_MAGNUS_SLOPE = 17.625
_MAGNUS_OFFSET = 243.04
_VALID_TEMP_RANGE = (-40.0, 50.0)

# The molar mass of water divided by the gas constant, in g*K/(m^3*kPa).
_VAPOUR_DENSITY_FACTOR = 2166.8
_KELVIN_AT_ZERO = 273.15


def derived_measures(temp: Column, rh: Column) -> dict[str, Column]:
    """Compute ``dpt``, ``vpd`` and ``abs_hum``, or null outside the formula's valid range."""
    exponent = temp * _MAGNUS_SLOPE / (temp + _MAGNUS_OFFSET)
    saturation_pressure = exp(exponent) * _MAGNUS_BASE_KPA
    vapour_pressure = saturation_pressure * rh / 100
    dew_exponent = exponent + log(rh / 100)
    measures = {
        "dpt": dew_exponent * _MAGNUS_OFFSET / (_MAGNUS_SLOPE - dew_exponent),
        "vpd": saturation_pressure - vapour_pressure,
        "abs_hum": vapour_pressure * _VAPOUR_DENSITY_FACTOR / (temp + _KELVIN_AT_ZERO),
    }
    in_valid_range = temp.between(*_VALID_TEMP_RANGE) & (rh > 0) & (rh <= 100)
    return {name: when(in_valid_range, value) for name, value in measures.items()}
