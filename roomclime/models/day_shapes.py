"""K-means clustering of daily temperature profiles across all rooms.

A day's profile (``shape``) is its 24 hourly means centered on the daily mean, so a cold and a warm
day with the same rise and fall share a cluster. Days with a missing hour are excluded.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    lit,
    size,
    sqrt,
    to_date,
    zip_with,
)

from roomclime.functions.calendar import HOURS_PER_DAY
from roomclime.operators.packing import pack
from roomclime.sources.scratch import cached, materialise
from roomclime.sources.store import TableStore

_SEED = 24
_PROFILES_PER_TASK = 50_000


def cluster_days(hourly: DataFrame, store: TableStore, k: int = 6) -> DataFrame:
    """Return each complete day's ``cluster`` and its ``distance`` from the cluster centroid.

    Centroids are published to the store as ``day_shapes``. The same input gives the same grouping.
    """
    assigned = _assign_clusters(materialise(day_shapes(hourly)), k)
    centroid = array(*[expr(f"avg(shape[{hour}])") for hour in range(HOURS_PER_DAY)])
    cluster_summary = assigned.groupBy("cluster").agg(
        count("*").alias("n_days"), centroid.alias("mean_shape")
    )
    draft = store.draft()
    draft.replace("day_shapes", cluster_summary)
    # Safe to broadcast: the table has at most one row per cluster.
    centroids = broadcast(draft.publish().read("day_shapes"))
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(_array_sum(squared_diffs)).alias("distance")
    return assigned.join(centroids, "cluster").select(
        "room", "day", "cluster", distance
    )


def day_shapes(hourly: DataFrame) -> DataFrame:
    """Build the mean-centered profile (``shape``) for each room and day with all 24 hours."""
    with_day = hourly.withColumn("day", to_date("hour_start"))
    daily_means = array_repeat(_array_sum(col("temp")) / HOURS_PER_DAY, HOURS_PER_DAY)
    profile = zip_with("temp", daily_means, lambda temp, mean: temp - mean)
    return (
        pack(with_day, ["room", "day"], "hour_start", {"temp": col("temp")})
        .filter(size("temp") == HOURS_PER_DAY)
        .select("room", "day", profile.alias("shape"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    n_profiles = profiles.count()
    if n_profiles == 0:
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("shape"))
    # Initialization samples by row position, so partitioning and order must be deterministic.
    partitioned = vectors.repartition(
        math.ceil(n_profiles / _PROFILES_PER_TASK), "room", "day"
    )
    k_means = KMeans(k=k, seed=_SEED, maxIter=100, tol=0.01, predictionCol="cluster")
    with cached(
        partitioned.sortWithinPartitions("room", "day").select("features")
    ) as training:
        # k-means|| initialization tends to waste clusters on days with sensor spikes, while random
        # initialization tends to miss rare profiles. Fit both and keep the lower-cost model.
        models = [
            k_means.setInitMode(mode).fit(training) for mode in ("k-means||", "random")
        ]
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 3)
    ).transform(vectors)
