"""A task's texts as a contiguous UTF-8 buffer, and their words as 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from roomclime.llm.arrays import (
    as_binary,
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    run_bounds,
    segment_sums,
)

# Process text in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**20

_MAX_VECTORIZED_HASH_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LENGTH_SEEDS = splitmix64(np.arange(_MAX_VECTORIZED_HASH_BYTES + 1, dtype=np.uint64))


@dataclass(frozen=True)
class Texts:
    """Texts packed into one byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty strings."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """Length of each text in bytes."""
        return np.diff(self.bounds)

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator[Texts]:
        """Yield chunks of whole texts, each exceeding ``size`` bytes by at most one text."""
        for start, stop in pairwise(run_bounds(self.bounds[:-1] // size)):
            bounds = self.bounds[start : stop + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds)

    def without(self, mask: np.ndarray) -> Texts:
        """Return a copy with the bytes selected by ``mask`` removed."""
        return Texts(
            self.data[~mask],
            self.bounds - lengths_to_bounds(segment_sums(mask, self.bounds)),
        )

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        raw = self.data.tobytes()
        return [raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]

    def eights(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the bytes of each span."""
        uint64_view = self.eights()
        lengths = stops - starts
        first_block = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = splitmix64(first_block ^ _LENGTH_SEEDS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            n_remaining = lengths[pending] - offset
            block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                n_remaining, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[n_remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : stops[span]]
            )
        return hashes

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of maximal true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(self.data) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into words using the true runs in ``word_mask``, or on ASCII whitespace by default."""
        if word_mask is None:
            word_mask = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        starts, stops = self.runs(word_mask)
        fingerprints = self.fingerprints(starts, stops)
        return Words(starts, stops, fingerprints, np.searchsorted(starts, self.bounds))

    def to_arrow(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one value per text."""
        return as_binary(self.data, self.bounds)


@dataclass(frozen=True)
class Words:
    """Byte spans and fingerprints of words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    prints: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_prints(self, length: int) -> np.ndarray:
        """Fingerprint every window of ``length`` words, including those that cross texts."""
        fingerprints, width = self.prints, 1
        while width < length:
            step = min(width, length - width)
            fingerprints = splitmix64(fingerprints[:-step]) + fingerprints[step:]
            width = width + step
        return fingerprints
