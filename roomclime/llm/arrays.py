"""NumPy helpers shared by the executor-side code of several operators."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 pseudo-random permutation to 64-bit integers."""
    mixed = values + np.uint64(GOLDEN_GAMMA)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to ``[0, num_buckets)``, preserving order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_indices(
    bounds: np.ndarray, positions: np.ndarray | None = None
) -> np.ndarray:
    """Return the segment index of each given position, or of all positions by default."""
    if positions is None:
        return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.searchsorted(bounds, positions, "right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    boundaries = np.column_stack(merge_spans(starts, stops)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def component_labels(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of an array as one Arrow binary value."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class KeyIndex:
    """A vectorised hash table mapping up to ``capacity`` 64-bit keys to sequential ids from 1."""

    def __init__(self, capacity: int):
        self._bits = (2 * capacity + 1).bit_length()
        self._slots = np.zeros(1 << self._bits, np.int32)
        self._keys = np.zeros(capacity + 1, np.uint64)
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Build an index from distinct keys."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Assign the next ids to ``keys``, which must be distinct and not already indexed."""
        ids = np.arange(self.size + 1, self.size + 1 + len(keys))
        self._keys[ids] = keys
        self.size += len(keys)
        slots = self._home(keys)
        while len(ids):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = ids[is_free]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or 0 if it is not found."""
        slots = self._home(keys)
        ids = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((ids != 0) & (self._keys[ids] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._slots)
            ids[pending] = probed_ids = self._slots[slots]
            collided = (probed_ids != 0) & (self._keys[probed_ids] != keys[pending])
            pending = pending[collided]
            slots = slots[collided]
        return ids

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)
