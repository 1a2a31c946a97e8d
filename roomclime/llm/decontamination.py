"""Detect benchmark contamination in training text using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. This finds all exact matches, with
their lengths and positions, without shuffling the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    col,
    concat_ws,
    greatest,
    octet_length,
    sort_array,
    struct,
)

from roomclime.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    span_mask,
    segment_indices,
    concat_ranges,
    unique_counts,
)
from roomclime.llm.shards import with_running_total
from roomclime.llm.suffix_sorting import suffix_array
from roomclime.llm.tasks import coalesce_batches, prepare_tasks
from roomclime.llm.texts import Texts, Words
from roomclime.sources.scratch import materialise_as_parquet

# Size of each broadcast benchmark block. Larger benchmarks take one pass per block.
BENCHMARK_BLOCK_BYTES = 16 * 2**20

_SHARD_BYTES = 2 * 2**20

_MATCH_SCHEMA = (
    "n_words long, hit_words array<long>, item_ids array<string>,"
    " longest_match struct<n_words: long, start: long, item_id: string, item_start: long>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    following columns are added, replacing input columns of the same name:

    - ``n_words``: the number of words in the text;
    - ``hit_words``: the zero-based positions of the words inside any matched window;
    - ``item_ids``: the ids of items with a matched window, as sorted, distinct strings;
    - ``longest_match``: the longest run of words shared with an item, however short, and its start
      position in both. Ties go to the last match; null if no word is shared;
    - ``contaminated``: whether ``hit_words`` is non-empty.

    Null and empty texts and items have no words. An item with a null id counts as contamination but
    is not listed, and duplicate items count once. Each row is searched independently, regardless of
    text length or id, so duplicate rows get identical results and empty input gives empty output.
    An empty benchmark matches nothing. Other columns pass through.
    """
    results = _match_benchmark(docs, benchmark, window, block_bytes)
    result_cols = [*results.select("found.*").columns, "contaminated"]
    passthrough_cols = [
        col("doc").getField(name).alias(name)
        for name in docs.drop(*result_cols).columns
    ]
    return results.select(
        *passthrough_cols,
        "found.*",
        (F.size("found.hit_words") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving the input columns."""
    results = _match_benchmark(docs, benchmark, window, BENCHMARK_BLOCK_BYTES)
    return results.filter(F.size("found.hit_words") == 0).select("doc.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its benchmark matches in ``found``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    prepare_tasks(docs.sparkSession)
    match_exprs = (
        _search(_BenchmarkIndex.of(block, window), docs)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    results = docs.select(struct("*").alias("doc")).withColumn(
        "found", next(match_exprs)
    )
    for match_expr in match_exprs:
        unmerged = materialise_as_parquet(results).withColumn("more", match_expr)
        results = unmerged.select(
            "doc", _merge_matches(col("found"), col("more")).alias("found")
        )
    return results


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items as one or more tables, each exceeding ``block_bytes`` by at most one item."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    size = octet_length(concat_ws(" ", "item_id", "text")).alias("size")
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    item_sizes = items.select(struct("*").alias("item"), size)
    item_offsets, total_bytes = with_running_total(item_sizes, "item", "size")
    item_offsets = materialise_as_parquet(item_offsets)
    for start in range(0, total_bytes, block_bytes):
        in_block = col("before").between(start, start + block_bytes - 1)
        yield item_offsets.filter(in_block).select("item.*").toArrow()


def _merge_matches(left: Column, right: Column) -> Column:
    def union_field(name: str) -> Column:
        return sort_array(array_union(left[name], right[name])).alias(name)

    longest = greatest(left["longest_match"], right["longest_match"]).alias(
        "longest_match"
    )
    return struct(
        left["n_words"].alias("n_words"),
        union_field("hit_words"),
        union_field("item_ids"),
        longest,
    )


def _search(benchmark_index: _BenchmarkIndex, docs: DataFrame) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(benchmark_index)

    @arrow_udf(_MATCH_SCHEMA)
    def search_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Every benchmark suffix is searched in every shard, so make shards at least as large as
        # the benchmark block.
        shard_bytes = max(_SHARD_BYTES, 4 * len(broadcast_index.value.tokens))
        for batch in coalesce_batches(batches, shard_bytes):
            for texts in Texts.of(batch).chunks(2 * shard_bytes):
                yield _ShardIndex(texts, broadcast_index.value).matches()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return search_udf.asNondeterministic()("doc.text")


def _tokenize_words(texts: Texts) -> Words:
    lower = texts.lower()
    is_letter = lower.data - np.uint8(ord("a")) < 26
    is_digit = lower.data - np.uint8(ord("0")) < 10
    return lower.words(is_letter | is_digit | (lower.data >= 0x80))


def _tokens(words: Words, vocabulary: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and text bounds. Id 0 marks out-of-vocabulary words and ends each text."""
    tokens = np.insert(
        vocabulary.find(words.prints).astype(np.int32), words.bounds[1:], 0
    )
    return tokens, words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Tokenized items sorted by id. ``windows`` holds the window length at each token, or 0."""

    item_ids: pa.StringArray
    vocabulary: KeyIndex
    tokens: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        items = items.sort_by("item_id", null_placement="at_start")
        words = _tokenize_words(Texts.of(items["text"]))
        vocabulary = KeyIndex.of(unique_counts(words.prints)[0])
        tokens, bounds = _tokens(words, vocabulary)
        windows = np.zeros(len(tokens), np.int32)
        windows[bounds[:-1]] = np.minimum(words.counts, window)
        windows[
            concat_ranges(bounds[:-1], np.maximum(words.counts - window + 1, 0))
        ] = window
        return cls(
            items["item_id"].combine_chunks(), vocabulary, tokens, bounds, windows
        )


class _ShardIndex:
    """Suffix array over a shard of documents. An out-of-vocabulary word terminates a suffix."""

    def __init__(self, texts: Texts, benchmark_index: _BenchmarkIndex):
        self._tests = benchmark_index
        self._tokens, self._bounds = _tokens(
            _tokenize_words(texts), benchmark_index.vocabulary
        )
        self._suffixes = suffix_array(self._tokens)
        self._doc_of = segment_indices(self._bounds)

    def matches(self) -> pa.StructArray:
        """Return the match results for each document."""
        lengths, item_positions, hit_lengths = np.zeros(
            (3, len(self._tokens)), np.int64
        )
        doc_items = [np.zeros(0, np.int64)]
        for length, queries, starts, ends in self._search():
            # Benchmark suffixes with the same prefix share a range, so expand only the last one.
            last = len(starts) - 1 - np.unique(starts[::-1], return_index=True)[1]
            sizes = ends[last] - starts[last]
            positions = self._suffixes[concat_ranges(starts[last], sizes)]
            lengths[positions], item_positions[positions] = length, np.repeat(
                queries[last], sizes
            )
            if (is_window := self._tests.windows[queries] == length).any():
                positions, pairs = self._hits(
                    queries[is_window], starts[is_window], ends[is_window]
                )
                hit_lengths[positions] = length
                doc_items.append(pairs)
        hit_starts = np.flatnonzero(hit_lengths)
        hits = np.flatnonzero(
            span_mask(
                len(self._tokens), hit_starts, hit_starts + hit_lengths[hit_starts]
            )
        )
        columns = {
            "n_words": np.diff(self._bounds) - 1,
            "hit_words": self._by_doc(
                self._doc_of[hits], hits - self._bounds[self._doc_of[hits]]
            ),
            "item_ids": self._item_lists(np.concatenate(doc_items)),
            "longest_match": self._longest(lengths, item_positions),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _search(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each prefix length with its matching benchmark suffixes and suffix array ranges."""
        queries = np.flatnonzero(self._tests.tokens)
        starts = np.zeros_like(queries)
        ends = np.full_like(queries, len(self._suffixes))
        length = 0
        while len(queries):
            next_tokens = self._tests.tokens[queries + length]
            starts = self._bisect(starts, ends, length, next_tokens)
            ends = self._bisect(starts, ends, length, next_tokens + 1)
            is_match = (starts < ends) & (next_tokens > 0)
            queries = queries[is_match]
            starts = starts[is_match]
            ends = ends[is_match]
            length += 1
            yield length, queries, starts, ends

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose token at ``depth`` is at least ``target``."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_less = self._tokens[self._suffixes[middle] + depth] < target[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    def _hits(
        self, queries: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matched windows and their (doc, item) pairs packed as int64."""
        starts, first_idx, inverse = np.unique(
            starts, return_index=True, return_inverse=True
        )
        sizes = ends[first_idx] - starts
        positions = self._suffixes[concat_ranges(starts, sizes)]
        window_docs, _ = unique_counts(
            segment_indices(lengths_to_bounds(sizes)) << 32 | self._doc_of[positions]
        )
        bounds = np.searchsorted(window_docs >> 32, np.arange(len(starts) + 1))
        counts = np.diff(bounds)[inverse]
        doc_indices = window_docs[concat_ranges(bounds[inverse], counts)] & 0xFFFFFFFF
        return positions, doc_indices << 32 | np.repeat(
            segment_indices(self._tests.bounds, queries), counts
        )

    def _item_lists(self, doc_items: np.ndarray) -> pa.ListArray:
        pairs, _ = unique_counts(doc_items)
        pair_table = pa.table(
            {"doc": pairs >> 32, "id": self._tests.item_ids.take(pairs & 0xFFFFFFFF)}
        )
        distinct = (
            pair_table.drop_null()
            .group_by(["doc", "id"], use_threads=False)
            .aggregate([])
        )
        ordered = distinct.sort_by([("doc", "ascending"), ("id", "ascending")])
        return self._by_doc(ordered["doc"].to_numpy(), ordered["id"].combine_chunks())

    def _longest(
        self, lengths: np.ndarray, item_positions: np.ndarray
    ) -> pa.StructArray:
        sort_keys = lengths << 32 | np.arange(len(lengths))
        best = np.maximum.reduceat(sort_keys, self._bounds[:-1]) & 0xFFFFFFFF
        items = segment_indices(self._tests.bounds, item_positions[best])
        unmatched = lengths[best] == 0
        columns = {
            "n_words": lengths[best],
            "start": best - self._bounds[:-1],
            "item_id": self._tests.item_ids.take(pa.array(items, mask=unmatched)),
            "item_start": item_positions[best] - self._tests.bounds[items],
        }
        return pa.StructArray.from_arrays(
            list(columns.values()), list(columns), mask=pa.array(unmatched)
        )

    def _by_doc(
        self, doc_indices: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(self._bounds))), values
        )
