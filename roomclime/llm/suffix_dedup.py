"""Exact substring deduplication using a distributed suffix array.

Sorting the suffix at every byte offset would shuffle the corpus many times over. Instead, each
window of ``min_bytes`` selects one position, its *anchor* (a minimizer), from its content alone, so
identical windows have the same anchor. Sorting only the anchored suffixes, about one in 190, still
finds every duplicate:

1. Each shard extracts a *context* for every anchor: the span of all windows that select it.
2. Sampled splitters range-partition the suffixes by their leading bytes into equal-sized buckets.
3. Each bucket sorts its suffixes and their reversed left contexts with multikey quicksort.
   Two contexts share a window if their forward and backward matches together are long enough.
4. A window can have a duplicate in another bucket only if it matches the splitter between them.
   These few windows are compared across buckets by their 128-bit digests. A splitter can therefore
   fall inside a run of equal suffixes, so a very frequent passage does not skew any bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from roomclime.llm import arrays
from roomclime.llm.parcels import deliver, pack, message_schema, unpack_senders, unpack
from roomclime.llm.shards import (
    Shards,
    build_result_schema,
    build_result_table,
    with_running_total,
)
from roomclime.llm.suffix_sorting import multikey_quicksort
from roomclime.llm.texts import Texts
from roomclime.sources.scratch import materialise_as_parquet

# Splitters are broadcast at 72 bytes each, so their count is capped. Past the cap, buckets grow.
MAX_BUCKETS = 2**20

_LEADING_BYTES = 64
_SORT_KEY_DTYPE = np.dtype(f"S{_LEADING_BYTES + 8}")
_SAMPLE_PER_BUCKET = 256
_ANCHORS_PER_BATCH = 2**16

# A context's byte span within its shard. ``left`` is the number of bytes before the anchor.
_CONTEXT_DTYPE = np.dtype([("start", "<u4"), ("stop", "<u4"), ("left", "<i4")])
# Sentinel for ``left``: the span is duplicated within its shard, so its bytes are not sent.
_KNOWN_REPEAT = -1
# A candidate span. It is a duplicate if its digest is empty or matches another span's digest.
_CANDIDATE_DTYPE = np.dtype(
    [("digest", "S16"), ("shard", "<u4"), ("start", "<u4"), ("stop", "<u4")]
)

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first, overlapping ones and those within one text.
    Matches never cross text boundaries. Adds ``n_bytes``, ``n_removed``, the removed ``spans`` and
    the remaining bytes as ``kept``, which is binary because a span may end inside a multi-byte
    character. Existing columns with these names are overwritten.

    Nothing is removed from null, empty or short texts, and long texts are searched in full.
    Duplicate rows match each other; ``doc_id``, null or not, does not affect the result. Other
    columns pass through, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    shards = Shards.of(docs, shard_bytes)
    windows = _AnchoredWindows(min_bytes)
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(docs, shards, windows)
    )
    suffixes_df = shards.map(
        partial(_partition_suffixes, windows, splitters),
        message_schema("contexts", "data"),
    )
    candidates_df = deliver(
        suffixes_df,
        shards.count,
        partial(_sort_bucket, windows, splitters),
        message_schema("findings"),
    )
    spans_df = deliver(
        candidates_df,
        shards.count,
        _find_cross_bucket_repeats,
        message_schema("starts", "stops"),
    )
    schema = build_result_schema(docs, _RESULT_SCHEMA)

    def deduplicate_shard(_: int, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return build_result_table(
            rows, schema, _remove_spans(Texts.of(rows["text"]), duplicates)
        )

    return shards.map_with(spans_df, deduplicate_shard, schema)


@dataclass(frozen=True)
class _AnchoredWindows:
    """Windows of ``size`` bytes, each anchored at the minimum hash of its first ``reach`` offsets."""

    size: int

    @property
    def shared(self) -> int:
        """Minimum number of bytes from the anchor to the end of a window."""
        return max(self.size // 16, 1)

    @property
    def reach(self) -> int:
        return self.size - self.shared + 1

    def contexts(self, texts: Texts) -> np.ndarray:
        """Return the span covered by each anchor's windows."""
        chunk_contexts = [np.zeros(0, _CONTEXT_DTYPE)]
        offset = 0
        for chunk in texts.chunks():
            has_window = chunk.lengths >= self.size
            range_starts = chunk.bounds[:-1][has_window]
            range_stops = chunk.bounds[1:][has_window] - self.size + 1
            is_window_start = arrays.span_mask(
                len(chunk.data), range_starts, range_stops
            )
            anchors = np.where(is_window_start, self._anchors(chunk), -1)
            bounds = arrays.run_bounds(anchors)
            is_window = anchors[bounds[:-1]] >= 0
            starts = bounds[:-1][is_window]
            stops = bounds[1:][is_window] + self.size - 1
            columns = [starts + offset, stops + offset, anchors[starts] - starts]
            chunk_contexts.append(np.rec.fromarrays(columns, _CONTEXT_DTYPE))
            offset += len(chunk.data)
        return np.concatenate(chunk_contexts)

    def _anchors(self, texts: Texts) -> np.ndarray:
        """For each position, return the leftmost minimum-hash offset among the next ``reach``."""
        uint64_view = texts.eights()
        mask = np.uint64(256 ** min(self.shared, 8) - 1)
        anchors = np.zeros(len(texts.data), np.int32)
        for start in range(0, len(anchors), 2**15):
            stop = min(start + 2**15 + self.reach - 1, len(anchors))
            minima = (
                ((uint64_view[start:stop] & mask) + 1) * arrays.GOLDEN_GAMMA >> 32 << 32
            )
            minima |= np.arange(start, stop, dtype=np.uint64)
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            anchors[start : start + len(minima)] = minima.astype(np.uint32)
        return anchors


def _sample_splitters(
    docs: DataFrame, shards: Shards, windows: _AnchoredWindows
) -> np.ndarray:
    """Pick evenly spaced suffix sort keys from a sample of documents, about one per shard."""
    n_buckets = min(shards.count, MAX_BUCKETS)
    if n_buckets == 1:
        return np.zeros(0, _SORT_KEY_DTYPE)

    def extract_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            texts = Texts.of(batch["text"])
            for contexts in _batch_contexts(windows.contexts(texts)):
                keys = _sort_keys(texts, contexts, batch_index)
                yield pa.record_batch(
                    {"key": arrays.as_binary(keys, np.arange(len(keys) + 1))}
                )

    n_suffixes = 2 * shards.n_bytes / windows.reach
    sample_df = docs.select("text").sample(
        min(1.0, n_buckets * _SAMPLE_PER_BUCKET / n_suffixes), 0
    )
    keys_df = materialise_as_parquet(
        sample_df.mapInArrow(extract_sort_keys, "key binary")
    )
    ranked_df, n_keys = with_running_total(
        keys_df.groupBy("key").count(), "key", "count"
    )
    spacing = n_keys // n_buckets + 1
    splitters = ranked_df.filter(
        f"(before + count) div {spacing} > before div {spacing}"
    ).toArrow()
    return np.sort(unpack(splitters, "key", _SORT_KEY_DTYPE))


def _batch_contexts(contexts: np.ndarray) -> list[np.ndarray]:
    """Batch contexts to bound memory use, since a run of one character has an anchor per byte."""
    return np.array_split(contexts, len(contexts) // _ANCHORS_PER_BATCH + 1)


def _sort_keys(texts: Texts, contexts: np.ndarray, salt: int) -> np.ndarray:
    """Build sort keys from each suffix's leading bytes and a pseudo-random tiebreaker."""
    anchors = contexts["start"] + contexts["left"]
    keys = np.empty((len(contexts), _SORT_KEY_DTYPE.itemsize), np.uint8)
    keys[:, :-8] = _to_padded_matrix(
        texts.data, anchors, contexts["stop"] - anchors, _LEADING_BYTES
    )
    keys.view(np.uint64)[:, -1] = arrays.splitmix64(
        (anchors + (salt << 32)).astype(np.uint64)
    )
    return keys.view(_SORT_KEY_DTYPE).ravel()


def _to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return byte strings as matrix rows, zero-padded to a multiple of eight columns."""
    width += -width % 8
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return rows


def _partition_suffixes(
    windows: _AnchoredWindows, splitters: Broadcast, shard: int, docs: pa.Table
) -> pa.Table:
    texts, messages = Texts.of(docs["text"]), []
    compress = zstandard.ZstdCompressor(1).compress
    for contexts in _batch_contexts(windows.contexts(texts)):
        strings = texts.slices(contexts["start"], contexts["stop"])
        first_indices, is_duplicate = _deduplicate_strings(
            pa.array(strings, pa.binary())
        )
        keys = _sort_keys(texts, contexts[first_indices], shard)
        buckets = np.searchsorted(splitters.value, keys, "right")
        starts, stops = arrays.merge_spans(
            contexts["start"][is_duplicate], contexts["stop"][is_duplicate]
        )
        known_repeats = np.rec.fromarrays(
            [starts, stops, np.full(len(starts), _KNOWN_REPEAT)], _CONTEXT_DTYPE
        )
        relay_buckets = np.full(len(known_repeats), shard % (len(splitters.value) + 1))
        messages.append(pack(relay_buckets, shard, contexts=known_repeats))
        messages[-1] = messages[-1].append_column(
            "data", pa.nulls(len(messages[-1]), pa.binary())
        )
        order = np.argsort(buckets)
        buckets, first_indices = buckets[order], first_indices[order]
        payloads = [
            compress(b"".join([strings[i] for i in first_indices[start:stop].tolist()]))
            for start, stop in pairwise(arrays.run_bounds(buckets))
        ]
        partitioned = pack(buckets, shard, contexts=contexts[first_indices])
        messages.append(
            partitioned.append_column("data", pa.array(payloads, pa.binary()))
        )
    return pa.concat_tables(messages)


def _deduplicate_strings(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct string and a mask of all duplicated strings."""
    codes = strings.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


def _sort_bucket(
    windows: _AnchoredWindows, splitters: Broadcast, bucket: int, parcels: pa.Table
) -> pa.Table:
    contexts = unpack(parcels, "contexts", _CONTEXT_DTYPE)
    spans = np.zeros(len(contexts), _CANDIDATE_DTYPE)
    spans["shard"] = unpack_senders(parcels, "contexts", _CONTEXT_DTYPE)
    spans["start"], spans["stop"] = contexts["start"], contexts["stop"]
    is_known = contexts["left"] == _KNOWN_REPEAT
    known_repeats, spans, left = (
        spans[is_known],
        spans[~is_known],
        contexts["left"][~is_known],
    )

    decompress = zstandard.ZstdDecompressor().decompress
    data = b"".join(map(decompress, parcels["data"].drop_null().to_pylist()))
    strings = Texts(
        np.frombuffer(data, np.uint8),
        arrays.lengths_to_bounds(spans["stop"] - spans["start"]),
    )
    first_indices, is_duplicate = _deduplicate_strings(strings.to_arrow())
    duplicates, spans, left = (
        spans[is_duplicate],
        spans[first_indices],
        left[first_indices],
    )
    suffixes = _Suffixes(
        strings.data,
        strings.bounds[first_indices] + left,
        left,
        strings.lengths[first_indices] - left,
    )

    def build_spans(
        suffix_ids: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        result = spans[suffix_ids]
        anchors = spans["start"][suffix_ids] + left[suffix_ids]
        result["start"], result["stop"] = anchors - n_before, anchors + n_after
        return result

    confirmed = np.concatenate(
        [known_repeats, duplicates, build_spans(*suffixes.shared_windows(windows))]
    )
    messages = [pack(confirmed["shard"], bucket, findings=confirmed)]
    boundary_keys = splitters.value[max(bucket - 1, 0) : bucket + 1]
    for suffix_ids, n_before, digests in suffixes.border_windows(
        windows, boundary_keys
    ):
        candidates = build_spans(suffix_ids, n_before, windows.size - n_before)
        candidates["digest"] = digests
        destinations = arrays.hash_to_range(
            digests.view(np.uint64)[::2], 4 * len(splitters.value)
        )
        messages.append(pack(destinations, bucket, findings=candidates))
    return pa.concat_tables(messages)


@dataclass(frozen=True)
class _Suffixes:
    """Distinct contexts in ``data``, with ``left`` bytes before each anchor and ``right`` after."""

    data: np.ndarray
    anchors: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def shared_windows(
        self, windows: _AnchoredWindows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return suffixes that share a window, with match lengths before and after the anchor."""
        forward_rows = _to_padded_matrix(
            self.data, self.anchors, self.right, windows.size
        )
        order = multikey_quicksort(forward_rows.view(">u8"))
        forward_rows = forward_rows[order]
        forward_lcp = _lcp_array(forward_rows)
        is_candidate = (
            np.maximum(forward_lcp, np.roll(forward_lcp, -1)) + self.left[order]
            >= windows.size
        )
        order = order[is_candidate]
        forward_lcp = _lcp_array(forward_rows[is_candidate])
        left, right = self.left[order], self.right[order]
        backward_rows = _to_padded_matrix(
            self.data[::-1], len(self.data) - self.anchors[order], left, windows.reach
        )
        backward_order = multikey_quicksort(backward_rows.view(">u8"))
        backward_lcp = _lcp_array(backward_rows[backward_order])
        rank = np.argsort(backward_order)

        max_before, max_after = np.zeros((2, len(order)), np.int64)
        for n_before in range(windows.reach):
            n_after = windows.size - n_before
            group_ids = (
                np.cumsum(forward_lcp < n_after) << 32
                | np.cumsum(backward_lcp < n_before)[rank]
            )
            in_bounds = np.flatnonzero((left >= n_before) & (right >= n_after))
            matches = in_bounds[arrays.duplicate_mask(group_ids[in_bounds])]
            max_before[matches], max_after[matches] = n_before, np.maximum(
                max_after[matches], n_after
            )
        has_match = max_after > 0
        return order[has_match], max_before[has_match], max_after[has_match]

    def border_windows(
        self, windows: _AnchoredWindows, boundary_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield possible cross-bucket duplicates as (suffix ids, bytes before anchor, digests)."""
        prefixes = _to_padded_matrix(
            self.data, self.anchors, self.right, _LEADING_BYTES
        )
        lcp = np.zeros(len(prefixes), np.int64)
        for splitter in boundary_keys.view(np.uint8).reshape(
            -1, _SORT_KEY_DTYPE.itemsize
        ):
            lcp = np.maximum(
                lcp, _common_prefix_lengths(prefixes, splitter[:_LEADING_BYTES])
            )
        max_after = np.where(
            lcp < _LEADING_BYTES, np.minimum(lcp, self.right), self.right
        )
        counts = np.maximum(self.left + max_after - windows.size + 1, 0)
        data = memoryview(self.data)
        digest = xxhash.xxh3_128_digest
        for batch in np.array_split(np.flatnonzero(counts), counts.sum() // 2**18 + 1):
            suffix_ids = np.repeat(batch, counts[batch])
            n_before = arrays.concat_ranges(
                windows.size - max_after[batch], counts[batch]
            )
            starts = (self.anchors[suffix_ids] - n_before).tolist()
            digests = b"".join(
                [digest(data[start : start + windows.size]) for start in starts]
            )
            unique_digests, first_indices = np.unique(
                np.frombuffer(digests, "S16"), return_index=True
            )
            yield suffix_ids[first_indices], n_before[first_indices], unique_digests


def _common_prefix_lengths(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    is_mismatch = rows != other_rows
    return np.where(is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), rows.shape[1])


def _lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix length with the previous row; -1 for the first."""
    return np.concatenate([[-1], _common_prefix_lengths(rows[1:], rows[:-1])])[
        : len(rows)
    ]


def _find_cross_bucket_repeats(address: int, parcels: pa.Table) -> pa.Table:
    candidates = unpack(parcels, "findings", _CANDIDATE_DTYPE)
    is_duplicate = candidates["digest"] == b""
    is_duplicate[~is_duplicate] = arrays.duplicate_mask(
        candidates["digest"][~is_duplicate]
    )
    duplicates = candidates[is_duplicate]
    return pack(
        duplicates["shard"],
        address,
        starts=duplicates["start"],
        stops=duplicates["stop"],
    )


def _remove_spans(texts: Texts, duplicates: pa.Table) -> dict:
    starts, stops = (
        unpack(duplicates, column, "<u4").astype(np.int64)
        for column in ("starts", "stops")
    )
    is_removed = arrays.span_mask(len(texts.data), starts, stops)
    starts, stops = texts.runs(is_removed)
    text_offsets = texts.bounds[arrays.segment_indices(texts.bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, stops - text_offsets], ["start", "stop"]
    )
    deduped_texts = texts.without(is_removed)
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - deduped_texts.lengths,
        "spans": pa.ListArray.from_arrays(np.searchsorted(starts, texts.bounds), spans),
        "kept": deduped_texts.to_arrow(),
    }
