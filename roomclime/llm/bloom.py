"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to a level, roughly its logarithm, and a key of level ``q`` is inserted as the
``q`` items (key, 1) ... (key, q). A lookup probes these in order until one is absent. A level is
therefore never underestimated, and the probability of overestimating it by ``d`` decays
exponentially in ``d``.

Keys are partitioned into *slices* by their upper 32 bits. Each slice is built by one task and sized
for its own entries. All bits of an item are in one 64-bit word, so a probe is one memory access.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roomclime.llm.arrays import GOLDEN_GAMMA, splitmix64, hash_to_range
from roomclime.llm.texts import Texts

MAX_LEVEL = 255

_BITS_PER_ITEM = 5
_BIT_MASK_SEEDS = splitmix64(np.arange(2**14, dtype=np.uint64))
_BIT_MASKS = np.bitwise_or.reduce(
    [np.uint64(1) << (_BIT_MASK_SEEDS >> 6 * bit & 63) for bit in range(_BITS_PER_ITEM)]
)


def build_slice(keys: np.ndarray, levels: np.ndarray, bits_per_item: int) -> bytes:
    """Build one slice from keys and their levels. All keys must share their upper 32 bits."""
    words = np.zeros(int(levels.sum()) * bits_per_item // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_word_index_and_mask(keys, level, len(words)))
    return words.tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter slices sorted by ``numbers``. Slice ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    numbers: np.ndarray
    bounds: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, slices: pa.Table) -> LogFrequencyFilter:
        """Build a filter from a table with ``slice`` and ``bits`` columns."""
        slices = slices.sort_by("slice")
        bits = Texts.of(slices["bits"])
        return cls(
            slices["slice"].to_numpy(), bits.bounds // 8, bits.data.view(np.uint64)
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent."""
        slice_ids = (keys >> 32).view(np.int64)
        starts, ends = (
            self.bounds[np.searchsorted(self.numbers, slice_ids, side)]
            for side in ("left", "right")
        )
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(starts < ends)
        keys, starts, sizes = keys[active], starts[active], (ends - starts)[active]
        for level in range(MAX_LEVEL):
            word_idx, mask = _word_index_and_mask(keys, level, sizes)
            hits = np.flatnonzero(self.words[starts + word_idx] & mask == mask)
            if not len(hits):
                break
            active = active[hits]
            keys = keys[hits]
            starts = starts[hits]
            sizes = sizes[hits]
            levels[active] = level + 1
        return levels


def _word_index_and_mask(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys + np.uint64(level * GOLDEN_GAMMA % 2**64))
    return (
        hash_to_range(hashes, n_words),
        _BIT_MASKS[hashes.view(np.int64) & len(_BIT_MASKS) - 1],
    )
