"""Tests that skewed keys are distributed across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, repeat, sha2, spark_partition_id, when

from roomclime.operators.skew import (
    BROADCAST_BYTES,
    SaltedJoin,
    broadcast_if_small,
    with_position,
)
from roomclime.session import session_settings
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        collect_sorted_rows(df.select(spark_partition_id().alias("task")))
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def make_skewed_dataframe(spark, value_col):
    """Return a DataFrame of 4,000 rows, 90% of which have the key ``hot``."""
    key_col = when(col("id") % 10 > 0, "hot").otherwise(
        (col("id") % 700).cast("string")
    )
    return spark.range(0, 4000, numPartitions=16).select(
        "id", key_col.alias("key"), value_col.alias("value")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("distinct_values", [1, 500])
def test_with_position_distributes_hot_key_across_tasks(spark, distinct_values):
    skewed_df = make_skewed_dataframe(
        spark, pmod(F.hash("id"), lit(distinct_values))
    ).drop("id")
    numbered_df = with_position(skewed_df, ["key"], [col("value")])

    key_counts, expected = Counter(), []
    for key, value in collect_sorted_rows(skewed_df):
        expected.append((key, value, key_counts[key]))
        key_counts[key] += 1
    assert collect_sorted_rows(numbered_df) == expected
    assert largest_task_share(numbered_df) < 0.5


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_tasks(spark, how):
    skewed_df = make_skewed_dataframe(spark, lit(0))
    lookup_df = make_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("10", 3), ("unasked", 4)],
        "key string, answer int",
    )
    salted_df = SaltedJoin(skewed_df, key="key", identity="id")(
        skewed_df, lookup_df, ["key"], how
    )
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.25 < 0.8 < largest_task_share(unsalted_df)


def test_broadcast_if_small_uses_measured_size(spark):
    def is_broadcast(text_length: int) -> bool:
        lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        joined_df = spark.range(100).join(broadcast_if_small(lookup_df), "id")
        return "BroadcastHashJoin" in get_physical_plan(joined_df)

    with session_settings(
        spark, {BROADCAST_BYTES: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert is_broadcast(text_length=10)
        assert not is_broadcast(text_length=1000)


def test_aqe_splits_skewed_partition_when_reading_upserted_table(spark, store):
    draft = store.draft()
    draft.replace(
        "t", make_skewed_dataframe(spark, sha2(col("id").cast("string"), 256))
    )
    draft.upsert(
        "t",
        make_dataframe(
            spark, [(0, "10", "new")], "id bigint, key string, value string"
        ),
        ["key"],
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, settings):
        df = draft.publish().read("t")
        df.collect()
        assert "skew=true" in get_physical_plan(df)
