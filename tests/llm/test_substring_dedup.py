import hashlib
import random
from collections import Counter

import pytest

from roomclime.llm import queries
from roomclime.llm.substring_dedup import remove_repeated_windows, repeat_profile
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, split_words
from tests.support import get_physical_plan, collect_sorted_rows


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)]


def brute_force_substring_dedup(rows, window_size: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for pos, window in enumerate(windows(words, window_size)):
            if window in seen:
                removed_positions.update(range(pos, pos + window_size))
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), deduped_text))
    return expected


@pytest.mark.parametrize(
    ("size", "first", "shard_bytes"),
    [(20, 5, 10**7), (20, 5, 9000), (7, 1, 50_000), (1, 5, 50_000)],
)
def test_matches_brute_force(spark, size, first, shard_bytes):
    rows = corpora.generate_corpus_with_duplicates()
    result = remove_repeated_windows(
        create_documents_df(spark, rows), size, first, shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    ]
    assert sorted(actual) == brute_force_substring_dedup(rows, size)
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b\nc\n z\n"), (3, "z a b c ")]
    result = remove_repeated_windows(create_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\ty\n\nz\n"),
        (3, "z "),
    ]


def test_null_id_sorts_first_and_one_duplicate_row_keeps_its_text(spark):
    rows = [(-5, "a b c"), (None, "a b c"), *[(7, "d e f")] * 3, (7, None)]
    result = remove_repeated_windows(
        create_documents_df(spark, rows), window=3, shard_bytes=30
    )
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        [(None, "a b c"), (-5, ""), (7, "d e f"), (7, ""), (7, ""), (7, None)]
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_conflicting_columns(create_documents_df(spark, [(1, "text")]))
    corpora.assert_passed_through(remove_repeated_windows(docs), "n_words", "n_removed")
    assert remove_repeated_windows(docs.limit(0)).collect() == []
    assert repeat_profile(docs.limit(0)).collect() == []


def test_profile_doubles_window_size_until_no_window_repeats(spark):
    rng = random.Random(0)
    short = corpora.generate_text(rng, 12)
    long = corpora.generate_text(rng, 45)
    texts = [
        corpora.generate_text(rng, 30) + passage
        for passage in (short, short, short, long, long)
    ]
    expected = []
    for size in (10, 20, 40):
        counts = Counter(
            window for text in texts for window in windows(split_words(text), size)
        )
        expected.append((size, sum(count for count in counts.values() if count > 1)))
    assert (
        collect_sorted_rows(
            repeat_profile(create_documents_df(spark, enumerate(texts)), 10, 500)
        )
        == expected
    )


def test_query_on_sample_shuffles_texts_once(spark, sample_dir):
    result = queries.substring_dedup(spark, sample_dir)
    assert collect_sorted_rows(result.collect()) == [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force_substring_dedup(
            corpora.read_sample_rows(sample_dir), 20
        )
    ]
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
