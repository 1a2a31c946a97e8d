"""Variable-length encoding of unsigned integers using an exponential-Golomb code.

Each integer is stored as its *size* (its bit length beyond the fixed ``low`` bits) and a payload
(its bits without the leading one). Sorted input is delta-encoded. Ten thousand sorted 32-bit keys
take about 21 bits each, and a count of 1 takes two. Each segment can be decoded independently: it
holds a header, the unary-coded sizes and the payload bits.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomclime.llm.arrays import as_binary, lengths_to_bounds, concat_ranges, run_bounds
from roomclime.llm.texts import Texts

_HEADER_DTYPE = np.dtype([("rises", "?"), ("low", "u1"), ("size_bytes", "<u4")])
# Number of integers or bytes processed at a time, chosen to keep the arrays in the CPU cache.
_CHUNK_SIZE = 2**15
_ONE = np.uint64(1)


def encoded(numbers: np.ndarray, bounds: np.ndarray) -> pa.ChunkedArray:
    """Encode each segment of integers below 2**64 as one binary value. Segments must be non-empty."""
    chunk_bounds = (
        bounds[start : end + 1]
        for start, end in pairwise(run_bounds(bounds[:-1] // _CHUNK_SIZE))
    )
    chunks = [
        _encode_chunk(
            numbers[offsets[0] : offsets[-1]].astype(np.uint64), offsets - offsets[0]
        )
        for offsets in chunk_bounds
    ]
    return pa.chunked_array(chunks, pa.binary())


def decode_numbers(pieces: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode all segments and return the concatenated integers and the count per segment."""
    empty_result = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    numbers, counts = zip(
        empty_result, *map(_decode_chunk, Texts.of(pieces).chunks(_CHUNK_SIZE))
    )
    return np.concatenate(numbers), np.concatenate(counts)


def _encode_chunk(numbers: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    previous = np.roll(numbers, 1)
    previous[bounds[:-1]] = 0
    if is_sorted := np.all(previous <= numbers):
        numbers = numbers - previous
    sample = np.sort(numbers[:: len(numbers) // 256 + 1])
    n_low_bits = max(int(sample[len(sample) // 2]).bit_length() - 1, 0)
    high_bits = numbers >> n_low_bits
    # Clear the second-highest bit so float conversion cannot round up to the next power of two.
    sizes = np.frexp(high_bits & ~(high_bits >> 1))[1]

    bit_offsets, size_bounds = _compute_bit_layout(sizes + 1, bounds)
    unary_bits = np.zeros(8 * size_bounds[-1], bool)
    unary_bits[bit_offsets + sizes] = True

    widths = n_low_bits + np.maximum(sizes - 1, 0)
    bit_offsets, payload_bounds = _compute_bit_layout(widths, bounds)
    payloads = numbers & (_ONE << widths.astype(np.uint64)) - 1
    shifts = (bit_offsets & 63).view(np.uint64)
    words = np.zeros(payload_bounds[-1] // 8 + 2, np.uint64)
    np.add.at(words, bit_offsets >> 6, payloads << shifts)
    np.add.at(words[1:], bit_offsets >> 6, payloads >> 1 >> 63 - shifts)

    headers = np.zeros(len(bounds) - 1, _HEADER_DTYPE)
    headers["rises"], headers["low"], headers["size_bytes"] = (
        is_sorted,
        n_low_bits,
        np.diff(size_bounds),
    )
    return pc.binary_join_element_wise(
        as_binary(headers, np.arange(len(bounds))),
        as_binary(np.packbits(unary_bits), size_bounds),
        as_binary(words.view(np.uint8), payload_bounds),
        b"",
    )


def _decode_chunk(pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts = pieces.bounds[:-1]
    headers = (
        pieces.data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    starts = starts + _HEADER_DTYPE.itemsize
    size_bytes = headers["size_bytes"].astype(np.int64)

    stop_bit_offsets = np.flatnonzero(
        np.unpackbits(pieces.data[concat_ranges(starts, size_bytes)]).view(bool)
    )
    unary_bounds = 8 * lengths_to_bounds(size_bytes)
    bounds = np.searchsorted(stop_bit_offsets, unary_bounds)
    counts = np.diff(bounds)
    sizes = np.diff(stop_bit_offsets, prepend=0) - 1
    sizes[bounds[:-1]] = stop_bit_offsets[bounds[:-1]] - unary_bounds[:-1]

    widths = np.repeat(headers["low"], counts) + np.maximum(sizes - 1, 0)
    bit_offsets = _align_bit_offsets(
        lengths_to_bounds(widths), bounds, starts + size_bytes
    )
    padding = np.zeros(16 - len(pieces.data) % 8, np.uint8)
    words = np.concatenate([pieces.data, padding]).view(np.uint64)
    shifts = (bit_offsets & 63).view(np.uint64)
    leading_bits = _ONE << widths.view(np.uint64)
    payloads = (
        words[bit_offsets >> 6] >> shifts
        | words[1:][bit_offsets >> 6] << 1 << 63 - shifts
    )
    numbers = payloads & leading_bits - 1 | leading_bits * (sizes > 0)

    prefix_sums = np.cumsum(numbers)
    prefix_sums -= np.repeat(prefix_sums[bounds[:-1]] - numbers[bounds[:-1]], counts)
    return np.where(np.repeat(headers["rises"], counts), prefix_sums, numbers), counts


def _compute_bit_layout(
    widths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the field bit offsets and segment byte bounds, with every segment byte-aligned."""
    bit_offsets = lengths_to_bounds(widths)
    byte_bounds = lengths_to_bounds((np.diff(bit_offsets[bounds]) + 7) // 8)
    return _align_bit_offsets(bit_offsets, bounds, byte_bounds[:-1]), byte_bounds


def _align_bit_offsets(
    bit_offsets: np.ndarray, bounds: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Shift the bit offsets of contiguous fields so each segment starts at its given byte offset."""
    return bit_offsets[:-1] + np.repeat(
        8 * byte_offsets - bit_offsets[bounds[:-1]], np.diff(bounds)
    )
