import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomclime.llm.arrays import lengths_to_bounds
from roomclime.llm.number_codes import decode_numbers, encoded

BOUNDARY_VALUES = [
    2**bits - delta for bits in range(65) for delta in (0, 1) if 2**bits - delta < 2**64
]
NUMBERS = (
    st.integers(0, 3) | st.integers(0, 2**64 - 1) | st.sampled_from(BOUNDARY_VALUES)
)


def encode_pieces(pieces: list[list[int]]) -> pa.ChunkedArray:
    numbers = np.array([number for piece in pieces for number in piece], np.uint64)
    return encoded(
        numbers, lengths_to_bounds(np.array([len(piece) for piece in pieces], np.int64))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS, min_size=1)))
def test_separately_encoded_pieces_round_trip_in_any_order(pieces):
    sorted_pieces = [sorted(piece) for piece in pieces]
    payloads = [
        *encode_pieces(pieces).to_pylist(),
        *encode_pieces(sorted_pieces).to_pylist(),
    ][::-1]
    numbers, counts = decode_numbers(pa.chunked_array([payloads], pa.binary()))
    expected = (pieces + sorted_pieces)[::-1]
    assert numbers.tolist() == [number for piece in expected for number in piece]
    assert counts.tolist() == [len(piece) for piece in expected]


@pytest.mark.parametrize(
    ("limit", "order", "most_bits"), [(2**32, np.sort, 21), (2, np.array, 2.1)]
)
def test_sorted_keys_and_small_counts_encode_compactly(limit, order, most_bits):
    pieces = order(np.random.default_rng(0).integers(limit, size=(20, 10_000)))
    payloads = encode_pieces(pieces.tolist())
    assert 8 * sum(map(len, payloads.to_pylist())) < most_bits * pieces.size
    assert np.array_equal(decode_numbers(payloads)[0], pieces.ravel())
