"""Connected components of the text similarity graph."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomclime.llm.arrays import component_labels
from roomclime.llm.tasks import prepare_tasks
from roomclime.operators.components import connected_components
from roomclime.sources.scratch import materialise_as_parquet


def components(edges: DataFrame, task_edges: int) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to another node.

    Each task contracts its partition to star graphs, up to ``task_edges`` edges at a time. The
    stars are then merged iteratively across the cluster.
    """
    prepare_tasks(edges.sparkSession)
    edges = edges.select("a", "b").filter("a <> b")
    contracted = edges.mapInArrow(
        partial(_contract_partition, task_edges), "a long, b long"
    )
    return materialise_as_parquet(connected_components(contracted))


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    return nodes, nodes[component_labels(len(nodes), *np.split(endpoints, 2))]


def _contract_partition(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch_by_rows(batches, task_edges):
        nodes, roots = contract_to_stars(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Rebatch the input into tables of at most ``max_rows`` rows."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > max_rows:
            yield table[:max_rows]
            table = table[max_rows:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
