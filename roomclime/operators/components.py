"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roomclime.sources.scratch import materialise, materialise_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to another by an edge (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration merges every node into its
    lowest-ranked neighbour under a new pseudo-random ordering. This shrinks the graph by a constant
    factor, so even a long chain converges in a logarithmic number of iterations.
    """
    edges = _normalize_edges(edges)
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(materialise(_find_min_neighbours(edges, seed=len(mappings))))
        edges = _normalize_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        col("node").alias(column), col("component").alias("new_label")
    )
    labelled = df.join(lookup, column, "left")
    return labelled.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node")
        )

    return (
        edges.withColumn("first", least(rank_node("a"), rank_node("b")))
        .withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise_as_parquet(canonical_edges.filter("a <> b").distinct())
