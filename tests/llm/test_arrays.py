"""The routines that run inside tasks, against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roomclime.llm.arrays import KeyIndex, component_labels, span_mask
from roomclime.llm.suffix_sorting import multikey_quicksort, suffix_array
from roomclime.llm.texts import Texts
from tests.llm.corpora import split_words

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
pair_lists = st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)))


def columns(rows) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, 2).T


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2), min_size=4, max_size=4)))
def test_multikey_quicksort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 4)
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(rows)))
    assert keys[order].tolist() == sorted(rows)


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 2, 2]), max_size=200))
def test_suffix_array(tokens):
    tokens = [*tokens, 0]
    suffixes = {
        at: tokens[at : tokens.index(0, at)] for at, token in enumerate(tokens) if token
    }
    order = suffix_array(np.array(tokens)).tolist()
    assert sorted(order) == list(suffixes)
    assert [suffixes[at] for at in order] == sorted(suffixes.values())


@hypothesis_settings
@given(pair_lists)
def test_spans_cover_their_union(spans):
    spans = [sorted(span) for span in spans]
    expected = {place for start, stop in spans for place in range(start, stop)}
    assert set(np.flatnonzero(span_mask(30, *columns(spans)))) == expected


@hypothesis_settings
@given(pair_lists)
def test_components_are_named_after_their_least_node(edges):
    expected = list(range(30))
    for a, b in edges:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if label == high else label for label in expected]
    assert component_labels(30, *columns(edges)).tolist() == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), unique=True))
def test_an_index_numbers_its_keys_and_no_others(keys):
    half = len(keys) // 2
    found = KeyIndex.of(np.array(keys[:half], np.uint64)).find(
        np.array(keys, np.uint64)
    )
    assert found.tolist() == [*range(1, half + 1)] + [0] * (len(keys) - half)


@hypothesis_settings
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a" * 8, "é", "\0", " ", "\n"])).map("".join)
    )
)
def test_words_have_equal_fingerprints_only_if_they_are_equal(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:])
    words = texts.words()
    expected = [split_words(text) for text in strings]
    found = [word.decode() for word in texts.slices(words.starts, words.stops)]
    assert (found, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(found)) == len(set(words.prints)) == len(set(zip(found, words.prints)))
    )
