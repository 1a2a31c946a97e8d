"""Predict the probability that a room's next day is mostly outside the comfort band.

A day is uncomfortable if fewer than half of its readings are within both ranges. A logistic
regression predicts this from the in-band share of the previous day and week, and from the signed
distance between the previous day's means and the nearest bound of the band.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, date_add, greatest, lead, to_date

from roomclime.functions import figures
from roomclime.models.linear import clip_symmetric, feature_vector, with_prior
from roomclime.operators.tallies import aggregate_by_keys
from roomclime.settings import DEFAULT_BAND, ComfortBand

_RECENT_DAYS = 7

# Distance past a bound, in degrees Celsius and %, at which a day is almost surely uncomfortable.
_OUT_OF_BAND_SCALE = {"temp": 3.0, "rh": 10.0}


def aggregate_daily_comfort(
    readings: DataFrame, band: ComfortBand = DEFAULT_BAND
) -> DataFrame:
    """Build the model input: mean ``temp``, mean ``rh`` and in-band ``share`` per room and day."""
    metrics = figures.in_band_metrics(band) | figures.sum_count_metrics("temp", "rh")
    return aggregate_by_keys(
        readings, ["room", to_date("ts").alias("day")], metrics
    ).select(
        "room",
        "day",
        figures.mean("temp"),
        figures.mean("rh"),
        (col("both_inside") / col("n")).alias("share"),
    )


def train(
    daily: DataFrame, cutoff: date, model_dir: str, band: ComfortBand = DEFAULT_BAND
) -> None:
    """Fit the model on days before ``cutoff`` and save it to the new directory ``model_dir``."""
    examples = _build_examples(daily.filter(col("day") < cutoff), band)
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    regression.fit(
        with_prior(examples, len(_build_features(band)), labels=[0.0, 1.0])
    ).save(model_dir)


def score(
    daily: DataFrame, start: date, model_dir: str, band: ComfortBand = DEFAULT_BAND
) -> DataFrame:
    """Predict ``risk`` with the saved model for each day from ``start`` that follows a logged day.

    The prediction uses only earlier days. ``uncomfortable`` is the observed outcome.
    """
    examples = _build_examples(daily, band).filter(col("day") >= start)
    return (
        LogisticRegressionModel.load(model_dir)
        .transform(examples)
        .select(
            "room",
            "day",
            "uncomfortable",
            vector_to_array("probability")[1].alias("risk"),
        )
    )


def _build_examples(daily: DataFrame, band: ComfortBand) -> DataFrame:
    room_window = Window.partitionBy("room").orderBy("day")
    return (
        daily.withColumns(
            {
                "recent_share": avg("share").over(
                    room_window.rowsBetween(1 - _RECENT_DAYS, 0)
                ),
                "next_day": lead("day").over(room_window),
                "uncomfortable": lead("share").over(room_window) < 0.5,
            }
        )
        .filter(col("next_day") == date_add("day", 1))
        .select(
            "room",
            col("next_day").alias("day"),
            "uncomfortable",
            col("uncomfortable").cast("double").alias("label"),
            feature_vector(_build_features(band)).alias("features"),
        )
    )


def _build_features(band: ComfortBand) -> list[Column]:
    def scaled_band_distance(measure: str, low: float, high: float) -> Column:
        distance = greatest(low - col(measure), col(measure) - high)
        return clip_symmetric(distance / _OUT_OF_BAND_SCALE[measure], 1.0)

    return [
        col("share") - 0.5,
        col("recent_share") - 0.5,
        scaled_band_distance("temp", band.t_lo, band.t_hi),
        scaled_band_distance("rh", band.h_lo, band.h_hi),
    ]
