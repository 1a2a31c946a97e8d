"""In-memory suffix sorting within a single task."""

import numpy as np

from roomclime.llm.arrays import concat_ranges, run_bounds


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort matrix rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot in one column, and only rows equal to the
    pivot advance to the next column. Each step is vectorized across all active partitions.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        columns = columns[is_active]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], columns], sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]
        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
    return order


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of non-zero tokens, sorted by their suffix up to the next 0.

    The last token must be 0. Each prefix doubling round sorts only the suffixes that are still tied.
    """
    order = np.flatnonzero(tokens)
    ends = np.flatnonzero(tokens == 0)
    lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(tokens))
    ranks = np.zeros(len(tokens), np.int64)
    positions = np.arange(len(order))
    keys = tokens[order]
    prefix_length = 1
    while len(positions):
        key_order = np.argsort(keys)
        order[positions] = suffixes = order[positions][key_order]
        bounds = run_bounds(keys[key_order])
        sizes = np.diff(bounds)
        ranks[suffixes] = np.repeat(positions[bounds[:-1]] + 1, sizes)
        is_tied = np.repeat(sizes > 1, sizes) & (lengths[suffixes] >= prefix_length)
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * (len(tokens) + 1) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
