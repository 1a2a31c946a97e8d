from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from roomclime.llm import clusters


def collect_cluster_members(labels_df) -> list[list[int]]:
    clusters_df = labels_df.groupBy("component").agg(
        collect_list("node").alias("nodes")
    )
    return sorted(sorted(row.nodes) for row in clusters_df.collect())


@pytest.mark.parametrize("task_edges, n_left", [(1000, 3), (3, 5)])
def test_small_graph_is_contracted_per_partition(
    spark, monkeypatch, task_edges, n_left
):
    def components_spy(edges_df):
        partition_sizes.extend(
            size for _, size in edges_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_components(edges_df)

    partition_sizes = []
    original_components = clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", components_spy)
    # Each partition holds a four-node clique. The first two cliques share a node.
    pairs = [
        pair
        for first in (0, 3, 10)
        for pair in combinations(range(first, first + 4), 2)
    ]
    a, b = (lit(list(endpoints))[col("id")].cast("long") for endpoints in zip(*pairs))
    edges_df = spark.range(len(pairs), numPartitions=3).select(
        a.alias("a"), b.alias("b")
    )
    labels_df = clusters.components(
        edges_df.union(spark.sql("SELECT 99L, 99L")), task_edges
    )
    assert collect_cluster_members(labels_df) == [
        [0, 1, 2, 3, 4, 5, 6],
        [10, 11, 12, 13],
    ]
    assert partition_sizes == [n_left] * 3
