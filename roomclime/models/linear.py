"""Shared helpers for the linear models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, signum, when


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the MLlib ``features`` vector, imputing nulls with the neutral value 0."""
    return array_to_vector(array(*[coalesce(value, lit(0.0)) for value in features]))


def clip_symmetric(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that a sensor spike cannot distort a model."""
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)


def with_prior(
    examples: DataFrame, n_features: int, labels: Sequence[float]
) -> DataFrame:
    """Select ``features`` and ``label``, adding a pseudo-observation per feature and neutral label.

    The added rows act as a ridge penalty whose effect shrinks as the training data grows. With no
    training data, they still yield a model, which predicts the neutral outcome.
    """
    one_hot = [(col("id") == index).cast("double") for index in range(n_features)]
    prior = examples.sparkSession.range(0, n_features, numPartitions=1).select(
        feature_vector(one_hot).alias("features"),
        explode(lit(list(labels))).alias("label"),
    )
    return examples.select("features", "label").union(prior)


def fit_change_model(examples: DataFrame, n_features: int) -> LinearRegressionModel:
    """Fit single-pass least squares to a ``label`` that is a change, so zero features predict 0."""
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
    return regression.fit(with_prior(examples, n_features, labels=[0.0]))
