"""Word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from roomclime.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    segment_indices,
    concat_ranges,
    run_bounds,
)
from roomclime.llm.texts import Texts

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Shingles:
    """Shingle fingerprints, including duplicates. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    prints: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> Shingles:
        """Build shingles of ``shingle_size`` consecutive words.

        A shorter text yields a single shingle, or none if it has no words.
        """
        words = texts.words()
        counts = np.maximum(
            words.counts - shingle_size + 1, np.minimum(words.counts, 1)
        )
        bounds = lengths_to_bounds(counts)
        padded = np.concatenate(
            [words.window_prints(shingle_size), np.zeros(shingle_size, np.uint64)]
        )
        fingerprints = padded[concat_ranges(words.bounds[:-1], counts)]
        short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
        fingerprints[bounds[short_texts]] = 0
        for position in range(shingle_size - 1):
            short_texts = short_texts[words.counts[short_texts] > position]
            word_hashes = words.prints[words.bounds[short_texts] + position]
            fingerprints[bounds[short_texts]] = (
                splitmix64(fingerprints[bounds[short_texts]]) + word_hashes
            )
        return cls(splitmix64(fingerprints), bounds)

    def min_hashes(self, seeds: np.ndarray, dtype: type) -> np.ndarray:
        """Return each text's MinHash signature, one value per seed; zeros if it has no shingles."""
        non_empty = self.bounds[:-1] < self.bounds[1:]
        starts = self.bounds[:-1][non_empty]
        fingerprints = self.prints.astype(dtype)
        permuted = np.empty_like(fingerprints)
        signatures = np.zeros((len(non_empty), len(seeds)), dtype)
        for seed_index, multiplier in enumerate((splitmix64(seeds) | 1).astype(dtype)):
            np.multiply(fingerprints, multiplier, out=permuted)
            signatures[non_empty, seed_index] = np.minimum.reduceat(permuted, starts)
        return signatures

    def memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (fingerprint, text index) pairs, sorted by fingerprint."""
        order = np.argsort(self.prints, kind="stable")
        fingerprints = self.prints[order]
        text_ids = segment_indices(self.bounds)[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            text_ids[1:] != text_ids[:-1]
        )
        return fingerprints[is_first], text_ids[is_first]

    def similarities(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity matrix for the texts indexed by ``rows`` and ``columns``.

        Intersection sizes are computed by matrix multiplication.
        """
        n_texts = len(self.bounds) - 1
        fingerprints, text_ids = self.memberships()
        set_sizes = np.bincount(text_ids, minlength=n_texts)
        doc_freq = np.diff(run_bounds(fingerprints))
        text_ids = text_ids[np.repeat(doc_freq > 1, doc_freq)]
        bounds = lengths_to_bounds(doc_freq[doc_freq > 1])
        intersections = np.zeros((len(rows), len(columns)))
        chunk_bounds = [
            *range(0, len(bounds) - 1, _MATRIX_CELLS // n_texts + 1),
            len(bounds) - 1,
        ]
        for start, stop in pairwise(chunk_bounds):
            incidence = np.zeros((n_texts, stop - start), np.float32)
            incidence[
                text_ids[bounds[start] : bounds[stop]],
                segment_indices(bounds[start : stop + 1]),
            ] = 1
            intersections += incidence[rows] @ incidence[columns].T
        return intersections / (
            set_sizes[rows, None] + set_sizes[columns] - intersections
        )
