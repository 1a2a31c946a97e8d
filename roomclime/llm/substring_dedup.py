"""Word-level substring deduplication using level-wise doubling of the window length.

A window can only be a duplicate if both of its halves are. The first level therefore compares all
short windows, and each later level doubles the length and compares only windows whose halves were
both duplicates. At each level, a shard shuffles its distinct fingerprints to buckets and receives
the duplicated ones back. This limits skew: even a passage found in a third of all documents reaches
its bucket at most twice per shard.

Intermediate levels are only prefilters, so they use 4-byte keys: a hash collision just keeps an
extra candidate. The final level uses 8-byte keys and an independent hash to choose the bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomclime.llm.arrays import (
    KeyIndex,
    span_mask,
    segment_indices,
    run_bounds,
    hash_to_range,
    segment_sums,
    unique_counts,
)
from roomclime.llm.parcels import deliver, pack, message_schema, unpack_senders, unpack
from roomclime.llm.shards import Shards, build_result_schema, build_result_table
from roomclime.llm.texts import Texts, Words
from roomclime.sources.scratch import materialise_as_parquet

_SHARDS_PER_BUCKET = 2


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    initial_length: int = 5,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same text.
    Windows are matched against the original input. Words are split on ASCII whitespace, and each
    removed word also loses its trailing whitespace. Adds ``n_words`` (the count before removal)
    and ``n_removed``, overwriting existing columns with these names.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort
    first and ties are broken by a hash of the text, so one of each set of duplicate rows keeps its
    words. Other columns pass through, and empty input produces empty output.

    Doubling starts at ``initial_length`` words, which affects the cost but not the result. It stops
    at ``window``, since longer repeats consist of such windows; :func:`repeat_profile` goes further.
    """
    if min(window, initial_length) < 1:
        raise ValueError("window and first_length must be at least 1")
    shards = Shards.of(docs, shard_bytes)
    level = _Level.first(min(initial_length, window), window, shards)
    duplicates_df = level.survivors(shards, None)
    while not level.decides:
        level = level.doubled()
        duplicates_df = level.survivors(shards, duplicates_df)
    schema = build_result_schema(docs, "n_words long, n_removed long")

    def deduplicate_shard(_: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
        return build_result_table(
            rows, schema, _drop_duplicate_windows(rows["text"], level, replies)
        )

    return shards.map_with(duplicates_df, deduplicate_shard, schema)


def repeat_profile(
    docs: DataFrame, initial_length: int = 5, shard_bytes: int | None = None
) -> DataFrame:
    """Count duplicate windows (``n_repeated``) per ``length``, doubling it until none remain.

    Use this to see how long the repeats are and choose a window size. Every occurrence is counted.
    Counts come from the prefilter levels, so they may be too high by a few in ten thousand.
    """
    shards = Shards.of(docs.select("doc_id", "text"), shard_bytes)
    level = _Level.first(initial_length, None, shards)
    duplicates_df = None
    profile = []
    while not (
        duplicates_df := materialise_as_parquet(level.survivors(shards, duplicates_df))
    ).isEmpty():
        counts_df = shards.map_with(duplicates_df, level.count_repeated, "n long")
        profile.append((level.length, counts_df.agg(F.sum("n")).first()[0]))
        level = level.doubled()
    return docs.sparkSession.createDataFrame(profile, "length long, n_repeated long")


@dataclass(frozen=True)
class _Level:
    """One duplicate detection pass over windows of ``length`` words; ``goal`` is the final length."""

    length: int
    goal: int | None
    n_buckets: int
    shorter: "_Level | None" = None

    @classmethod
    def first(cls, length: int, target_length: int | None, shards: Shards) -> "_Level":
        return cls(length, target_length, -(-shards.count // _SHARDS_PER_BUCKET))

    def doubled(self) -> "_Level":
        length = min(2 * self.length, self.goal or 2 * self.length)
        return _Level(length, self.goal, self.n_buckets, self)

    @property
    def decides(self) -> bool:
        return self.length == self.goal

    @property
    def key_type(self) -> type:
        return np.uint64 if self.decides else np.uint32

    def survivors(
        self, shards: Shards, prev_duplicates_df: DataFrame | None
    ) -> DataFrame:
        """Return messages that list the duplicate windows of each shard."""
        if prev_duplicates_df is None:
            candidates_df = shards.map(self.offer, message_schema("keys"))
        else:
            candidates_df = shards.map_with(
                prev_duplicates_df, self.offer, message_schema("keys")
            )
        return deliver(
            candidates_df,
            self.n_buckets,
            self.reply,
            message_schema("keys", "is_first"),
        )

    def offer(
        self, shard: int, docs: pa.Table, replies: pa.Table | None = None
    ) -> pa.Table:
        """Emit a shard's candidate keys. Keys duplicated within the shard are sent twice."""
        prev_index = self.shorter and self.shorter.index(replies)
        candidates = (
            self._candidates(words, prev_index)
            for _, words in _iter_word_chunks(docs["text"])
        )
        if self.decides:
            buckets, keys = map(np.concatenate, zip(*candidates))
            order = np.argsort(keys)
            selected = order[_first_two_occurrences_mask(keys[order])]
            return pack(buckets[selected], shard, keys=keys[selected])
        keys = np.concatenate([keys for _, keys in candidates])
        keys.sort()
        keys = keys[_first_two_occurrences_mask(keys)]
        return pack(keys >> 32, shard, keys=keys.astype(self.key_type))

    def reply(self, bucket: int, candidates: pa.Table) -> pa.Table:
        """Send duplicate keys back to their shards. The final level flags each key's first shard."""
        keys = unpack(candidates, "keys", self.key_type)
        sorted_keys = np.sort(keys)
        duplicate_keys, _ = unique_counts(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        )
        is_duplicate = KeyIndex.of(duplicate_keys).find(keys) > 0
        keys = keys[is_duplicate]
        shards = unpack_senders(candidates, "keys", self.key_type)[is_duplicate]
        run_starts = np.union1d(run_bounds(keys), run_bounds(shards))[:-1]
        keys = keys[run_starts]
        shards = shards[run_starts]
        is_first = np.zeros(len(keys), bool)
        if self.decides:
            is_first[np.unique(keys, return_index=True)[1]] = True
        return pack(shards, bucket, keys=keys, is_first=is_first)

    def index(self, replies: pa.Table) -> KeyIndex:
        """Build a key index of a shard's duplicate windows."""
        keys = unpack(replies, "keys", self.key_type).astype(np.uint64)
        if not self.decides:
            keys |= unpack_senders(replies, "keys", self.key_type).view(np.uint64) << 32
        return KeyIndex.of(keys)

    def repeated(self, words: Words, index: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of duplicate windows and their key ids in the index."""
        starts = words.window_starts(self.length)
        key_ids = index.find(self._placed(words, starts)[1])
        return starts[key_ids > 0], key_ids[key_ids > 0]

    def count_repeated(self, _: int, docs: pa.Table, replies: pa.Table) -> pa.Table:
        index = self.index(replies)
        return pa.table(
            {
                "n": [
                    len(self.repeated(w, index)[0])
                    for _, w in _iter_word_chunks(docs["text"])
                ]
            }
        )

    def _candidates(
        self, words: Words, prev_index: KeyIndex | None
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.length)
        if prev_index is not None:
            is_duplicate = np.zeros(len(words.prints), bool)
            is_duplicate[self.shorter.repeated(words, prev_index)[0]] = True
            starts = starts[
                is_duplicate[starts]
                & is_duplicate[starts + self.length - self.shorter.length]
            ]
        return self._placed(words, starts)

    def _placed(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bucket and a key that identifies its content within the shard."""
        fingerprints = words.window_prints(self.length)[starts]
        if self.decides:
            prefix_sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(words.prints)]
            )
            return (
                hash_to_range(
                    prefix_sums[starts + self.length] - prefix_sums[starts],
                    self.n_buckets,
                ),
                fingerprints,
            )
        buckets = hash_to_range(fingerprints, self.n_buckets)
        return buckets, buckets.view(np.uint64) << 32 | fingerprints & 0xFFFFFFFF


def _first_two_occurrences_mask(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True, True], sorted_keys[2:] != sorted_keys[:-2]])[
        : len(sorted_keys)
    ]


def _iter_word_chunks(column: pa.ChunkedArray) -> Iterator[tuple[Texts, Words]]:
    return ((texts, texts.words()) for texts in Texts.of(column).chunks())


def _drop_duplicate_windows(
    column: pa.ChunkedArray, level: _Level, replies: pa.Table
) -> dict:
    index = level.index(replies)
    keep_first = np.concatenate([[False], unpack(replies, "is_first", bool)])
    deduped_chunks, n_words, n_removed = [], [], []
    for texts, words in _iter_word_chunks(column):
        starts, key_ids = level.repeated(words, index)
        unique_ids, first_indices = np.unique(key_ids, return_index=True)
        duplicate_starts = np.delete(starts, first_indices[keep_first[unique_ids]])
        keep_first[unique_ids] = False
        is_removed_word = span_mask(
            len(words.prints), duplicate_starts, duplicate_starts + level.length
        )
        removed_indices = np.flatnonzero(is_removed_word)
        next_word_starts = np.append(words.starts, len(texts.data))[removed_indices + 1]
        stops = np.minimum(
            next_word_starts,
            texts.bounds[segment_indices(words.bounds, removed_indices) + 1],
        )
        is_removed_byte = span_mask(
            len(texts.data), words.starts[removed_indices], stops
        )
        deduped_chunks.append(texts.without(is_removed_byte).to_arrow())
        n_words.append(words.counts)
        n_removed.append(segment_sums(is_removed_word, words.bounds))
    text = pa.chunked_array([chunk.view(pa.string()) for chunk in deduped_chunks])
    return {
        "text": pc.if_else(column.is_null(), None, text),
        "n_words": np.concatenate(n_words),
        "n_removed": np.concatenate(n_removed),
    }
