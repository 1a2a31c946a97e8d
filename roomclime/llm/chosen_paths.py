"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run buckets texts by one sampled shingle, their MinHash, so similar texts tend to collide. A
bucket too large for brute force is split recursively with a mean branching factor of
``1 / threshold``, so a pair at the threshold is expected to survive in one branch. Runs are
repeated until such a pair is found with the target recall, even at the maximum depth reached.
Near-duplicates would never separate, so splitting also stops once all but a few texts in a bucket
are close to its centroid.

Texts are compared by MinHash sketches, with a wide error margin. The search only has to connect
the texts of each similar pair, so it emits one edge per text and never enumerates all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count_if, explode, lit

from roomclime.llm.arrays import (
    as_binary,
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    run_bounds,
    hash_to_range,
)
from roomclime.llm.clusters import contract_to_stars
from roomclime.llm.shingles import Shingles
from roomclime.llm.tasks import release_memory
from roomclime.llm.texts import Texts
from roomclime.operators.skew import broadcast_if_small
from roomclime.sources.scratch import materialise_as_parquet

SKETCH_BYTES = 128

_CENTROID_SAMPLE_SIZE = 63
_EDGE_SCHEMA = "a long, b long, depth long"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Chosen-path search with a similarity threshold, target recall and bucket size limits.

    Each pass over the texts starts ``runs_per_pass`` runs. Buckets of up to ``brute_force_texts``
    are compared by brute force; those of up to ``task_texts`` are split within a task, and larger
    ones across the cluster.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    runs_per_pass: int = 40
    brute_force_texts: int = 128
    task_texts: int = 50_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if (
            min(
                self.shingle_words,
                self.runs_per_pass,
                self.brute_force_texts,
                self.task_texts,
            )
            < 1
        ):
            raise ValueError("counts of words, runs and texts must be at least 1")

    def signature(self, text: Column, pass_number: int) -> Column:
        """Compute a text's ``sketch`` and ``roots``, its initial bucket in each run."""
        n_seeds = SKETCH_BYTES + self.runs_per_pass
        seeds = np.arange(
            pass_number * n_seeds, (pass_number + 1) * n_seeds, dtype=np.uint64
        )

        @arrow_udf("sketch binary, roots array<long>")
        def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            release_memory()
            for batch in batches:
                for texts in Texts.of(batch).chunks():
                    yield _compute_signatures(
                        Shingles.of(texts, self.shingle_words), seeds
                    )

        return signature_udf(text)

    def likely_pairs(
        self, signatures: DataFrame, with_text: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return candidate edges (``a``, ``b``) that connect similar pairs at the target recall.

        ``signatures`` holds each ``node`` with its signature for pass 0. Later passes cover only
        nodes too deep for one pass to guarantee the recall; ``with_text`` fetches their texts.
        """
        edges, miss_prob = self.search(signatures)
        if miss_prob <= self._allowed_miss:
            return edges
        deep_nodes = (
            edges.filter(col("depth") > self._safe_depth)
            .selectExpr("a as node")
            .distinct()
        )
        retry_texts = with_text(
            deep_nodes if self._safe_depth else signatures.select("node")
        )
        for pass_number in count(1):
            signature = self.signature(col("text"), pass_number).alias("signature")
            pass_signatures = materialise_as_parquet(
                retry_texts.select("node", signature).select("node", "signature.*")
            )
            pass_edges, pass_miss_prob = self.search(pass_signatures)
            edges = edges.union(pass_edges)
            miss_prob = miss_prob * pass_miss_prob
            if miss_prob <= self._allowed_miss / 2:
                return edges

    def search(self, signatures: DataFrame) -> tuple[DataFrame, float]:
        """Run one pass and return its edges, with the ``depth`` of ``a``, and miss probability."""
        sketches = signatures.select("node", "sketch")
        paths = signatures.select("node", explode("roots").alias("path"))
        depth = 1
        edge_dfs = []
        while paths is not None:
            sizes = paths.groupBy("path").agg(
                F.count("*").alias("size"), F.min("node").alias("b")
            )
            buckets = materialise_as_parquet(sizes.filter("size > 1"))
            fits_in_task = col("size") <= self.task_texts
            members = paths.join(buckets.filter(fits_in_task), "path", "left_semi")
            partitioned_df = members.join(sketches, "node").repartition("path")
            sorted_df = partitioned_df.sortWithinPartitions("path")
            edge_dfs.append(
                sorted_df.mapInArrow(partial(self._search_batches, depth), _EDGE_SCHEMA)
            )
            if buckets.filter(~fits_in_task).isEmpty():
                paths = None
            else:
                edges, paths = self._split_crowded(
                    paths, buckets.filter(~fits_in_task), sketches
                )
                edge_dfs.append(edges.withColumn("depth", lit(depth)))
                depth += 1
        edges = materialise_as_parquet(reduce(DataFrame.unionByName, edge_dfs))
        max_depth = max(edges.agg(F.max("depth")).first()[0] or 1, depth)
        return edges, self.miss_chance(max_depth)

    def miss_chance(self, depth: int) -> float:
        """Return the probability that a pass splitting to ``depth`` misses a threshold pair."""
        match_counts = np.arange(SKETCH_BYTES + 1)
        extra_prob, n_branches = math.modf(1 / self.threshold)
        survival_prob = np.ones(len(match_counts))
        for _ in range(depth - 1):
            fail_prob = 1 - survival_prob * match_counts / SKETCH_BYTES
            survival_prob = 1 - fail_prob**n_branches * (
                1 - extra_prob + extra_prob * fail_prob
            )
        miss_prob = (1 - self.threshold * survival_prob) ** self.runs_per_pass
        miss_prob[: self._least_agreement] = 1
        return float(self._agreement_chances @ miss_prob)

    @cached_property
    def crowd_runs(self) -> int:
        """Number of single-split runs that bring the miss probability to 1% of ``1 - recall``."""
        return next(
            n for n in count(1) if (1 - self.threshold) ** n <= (1 - self.recall) / 100
        )

    @cached_property
    def _allowed_miss(self) -> float:
        """Miss probability budget, less a reserve for splitting oversized groups afterwards."""
        return 1 - self.recall - (1 - self.threshold) ** self.crowd_runs

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial PMF of the number of matching sketch bytes for a pair at the threshold."""
        n, p = SKETCH_BYTES, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    @cached_property
    def _least_agreement(self) -> int:
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 100)
        )

    @cached_property
    def _safe_depth(self) -> int:
        """Maximum depth at which one pass uses at most half of the miss probability budget."""
        return sum(
            self.miss_chance(depth) <= self._allowed_miss / 2 for depth in range(1, 32)
        )

    def _alike(self, sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
        return _count_matching_bytes(sketches, others) >= self._least_agreement

    def _central(self, sketches: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Flag texts so close to the bucket centroid that splitting would rarely separate them."""
        min_matches = (self._least_agreement + self.threshold * SKETCH_BYTES) / 2
        return _count_matching_bytes(sketches, centroids) >= min_matches

    def _children(
        self, paths: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return child paths and parent rows. Texts on a path split on the same sketch bytes."""
        extra_prob, n_branches = math.modf(1 / self.threshold)
        path_hashes = splitmix64(paths)
        counts = int(n_branches) + (path_hashes / 2.0**64 < extra_prob)
        rows = np.repeat(np.arange(len(paths)), counts)
        branches = splitmix64(
            path_hashes[rows]
            + concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
        )
        return (
            splitmix64(
                branches + sketches[rows, hash_to_range(branches, SKETCH_BYTES)]
            ),
            rows,
        )

    def _split_crowded(
        self, paths: DataFrame, oversized_buckets: DataFrame, sketches: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run one distributed step of :meth:`_search_buckets` on buckets too large for a task."""

        @arrow_udf("binary")
        def centroid_udf(samples: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _estimate_centroid(_to_sketch_matrix(sample.values)).tobytes()
                    for sample in samples
                ]
            )

        @arrow_udf("central boolean, children array<long>")
        def split_udf(path: pa.Array, sketch: pa.Array, centroid: pa.Array) -> pa.Array:
            children, rows = self._children(
                path.to_numpy().view(np.uint64), _to_sketch_matrix(sketch)
            )
            child_lists = pa.ListArray.from_arrays(
                run_bounds(rows), children.view(np.int64)
            )
            is_central = self._central(
                _to_sketch_matrix(sketch), _to_sketch_matrix(centroid)
            )
            return pa.StructArray.from_arrays(
                [is_central, child_lists], ["central", "children"]
            )

        members = paths.join(broadcast_if_small(oversized_buckets), "path").join(
            sketches, "node"
        )
        sample = members.filter(
            f"node = b OR pmod(xxhash64(node), size) < {_CENTROID_SAMPLE_SIZE}"
        )
        centroids = sample.groupBy("path").agg(
            centroid_udf(collect_list("sketch")).alias("centre")
        )
        split_df = materialise_as_parquet(
            members.join(broadcast_if_small(centroids), "path").select(
                "path", "node", "b", split_udf("path", "sketch", "centre").alias("step")
            )
        )
        # A few outliers can stay in the bucket; the exact comparison removes false positives.
        is_done = count_if(~col("step.central")) <= self.brute_force_texts
        bucket_status = broadcast_if_small(
            split_df.groupBy("path").agg(is_done.alias("is_done"))
        )
        flagged_df = split_df.join(bucket_status, "path")
        return (
            flagged_df.filter("is_done").selectExpr("node as a", "b"),
            flagged_df.filter("NOT is_done").selectExpr(
                "node", "explode(step.children) as path"
            ),
        )

    def _search_batches(
        self, depth: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_path(batches):
            paths = members["path"].to_numpy().view(np.uint64)
            nodes = members["node"].to_numpy()
            left, right, n_splits = self._search_buckets(
                paths, nodes, _to_sketch_matrix(members["sketch"])
            )
            a, b = contract_to_stars(
                np.append(nodes, nodes[left]), np.append(nodes, nodes[right])
            )
            depths = np.zeros(len(a), np.int64)
            np.maximum.at(depths, np.searchsorted(a, nodes), depth + n_splits)
            emit_mask = (a != b) | (depths > self._safe_depth)
            yield pa.record_batch(
                {"a": a[emit_mask], "b": b[emit_mask], "depth": depths[emit_mask]}
            )

    def _search_buckets(
        self, paths: np.ndarray, nodes: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge endpoints as row indices, and the number of bucket splits per row."""
        rows = np.arange(len(paths))
        edges = []
        n_splits = np.zeros(len(paths), np.int64)
        while len(rows):
            order = np.lexsort((nodes[rows], paths))
            paths, rows = paths[order], rows[order]
            bounds = run_bounds(paths)
            sizes = np.diff(bounds)
            is_small = sizes <= self.brute_force_texts
            edges += self._brute_force(
                rows[np.repeat(is_small, sizes)], sizes[is_small], sketches
            )
            needs_split = np.zeros(len(rows), bool)
            for start, stop in zip(bounds[:-1][~is_small], bounds[1:][~is_small]):
                bucket_edges = self._around_centre(
                    rows[start:stop], sketches[rows[start:stop]]
                )
                edges += bucket_edges
                needs_split[start:stop] = not bucket_edges
            n_splits[rows[needs_split]] += 1
            paths, parents = self._children(
                paths[needs_split], sketches[rows[needs_split]]
            )
            rows = rows[needs_split][parents]
        return *map(np.concatenate, zip(*edges)), n_splits

    def _brute_force(
        self, rows: np.ndarray, sizes: np.ndarray, sketches: np.ndarray
    ) -> list[tuple]:
        """Find edges in small buckets. Texts similar to a bucket's first need no other edge."""
        size = np.repeat(sizes, sizes)
        start = np.repeat(lengths_to_bounds(sizes)[:-1], sizes)
        matches_first = self._alike(sketches[rows], sketches[rows[start]])
        edges = [(rows[matches_first], rows[start[matches_first]])]
        unmatched = np.flatnonzero(~matches_first)
        for offset in range(1, size[unmatched].max(initial=0)):
            unmatched = unmatched[size[unmatched] > offset]
            left = rows[unmatched]
            right = rows[start[unmatched] + offset]
            is_similar = self._alike(sketches[left], sketches[right])
            edges.append((left[is_similar], right[is_similar]))
        return edges

    def _around_centre(self, rows: np.ndarray, sketches: np.ndarray) -> list[tuple]:
        """Return edges in one large bucket, or none if too many texts are far from its centroid."""
        is_central = self._central(sketches, _estimate_centroid(sketches))
        outliers = np.flatnonzero(~is_central)
        if len(outliers) > self.brute_force_texts:
            return []
        groups = [
            rows[is_central],
            *(rows[self._alike(sketches, sketches[row])] for row in outliers),
        ]
        return [(group, np.full_like(group, group[0])) for group in groups]


def _compute_signatures(shingles: Shingles, seeds: np.ndarray) -> pa.StructArray:
    min_hashes = shingles.min_hashes(seeds[:SKETCH_BYTES], np.uint32).ravel()
    sketches = splitmix64(min_hashes.astype(np.uint64)).astype(np.uint8)
    roots = shingles.min_hashes(seeds[SKETCH_BYTES:], np.uint64)
    roots = splitmix64(roots + splitmix64(seeds[SKETCH_BYTES:])).view(np.int64)
    row_offsets = np.arange(len(shingles.bounds))
    columns = [
        as_binary(sketches, row_offsets * SKETCH_BYTES),
        pa.ListArray.from_arrays(row_offsets * roots.shape[1], roots.ravel()),
    ]
    return pa.StructArray.from_arrays(columns, ["sketch", "roots"])


def _count_matching_bytes(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((sketches == others).view(np.uint64)).sum(axis=1)


def _estimate_centroid(sketches: np.ndarray) -> np.ndarray:
    """Return the per-byte median of sampled sketches, which is the majority value if one exists."""
    sample = sketches[:: len(sketches) // _CENTROID_SAMPLE_SIZE or 1]
    return np.sort(sample, axis=0)[len(sample) // 2]


def _to_sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Texts.of(sketches).data.reshape(-1, SKETCH_BYTES)


def _rebatch_by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by path so that no path spans two tables."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_bucket_start = run_bounds(table["path"].to_numpy())[-2]
        buffered = table[last_bucket_start:].to_batches()
        if last_bucket_start:
            yield table[:last_bucket_start]
    if buffered:
        yield pa.Table.from_batches(buffered)
