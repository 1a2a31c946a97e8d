"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from difflib import SequenceMatcher

import pytest

from roomclime.llm import queries
from roomclime.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import corpora
from tests.llm.corpora import create_documents_df
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, ngram_size: int) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[i : i + ngram_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in rows:
        words = words_of(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    item_ids |= item_ids_by_ngram[words[i : i + length]]
        expected.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, item_ids - {None})),
                bool(hit_positions),
            )
        )
    return collect_sorted_rows(expected)


def make_benchmark(spark, items):
    return make_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(("size", "block_bytes"), [(10, 10**6), (3, 10**6), (10, 1500)])
def test_matches_brute_force_ngram_lookup(spark, size, block_bytes):
    rng = random.Random(size)
    rows = corpora.generate_corpus_with_duplicates()
    excerpts = [
        text[rng.randrange(50) :][: rng.choice([20, 70, 200])] for _, text in rows[:40]
    ]
    items = [
        *enumerate(text.replace(" ", " - ").replace("w", "W") for text in excerpts)
    ]
    items += [
        (100, "ab " * 12),
        (3, "ONE!"),
        (None, "two words"),
        (101, None),
        (102, "?!"),
        items[0],
    ]
    rows += [rows[0], (None, "One"), (None, "two, words")]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        make_benchmark(spark, items),
        size,
        block_bytes,
    )
    actual = collect_sorted_rows(
        result_df, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )
    assert actual == brute_force_contamination(rows, items, size)


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_reports_longest_match_length_and_offsets(spark, block_bytes):
    rng = random.Random(0)
    texts, items = (
        [corpora.generate_text(rng, 30, vocabulary=3) for _ in range(n)]
        for n in (20, 4)
    )
    docs_df = create_documents_df(spark, enumerate([*texts, "nothing shared"]))
    result_df = find_contamination(
        docs_df, make_benchmark(spark, enumerate(items)), block_bytes=block_bytes
    )
    *matches, unmatched = [
        row.longest_match for row in result_df.orderBy("doc_id").collect()
    ]
    assert unmatched is None
    for words, (length, start, item_id, item_start) in zip(
        map(words_of, texts), matches
    ):
        matchers = [
            SequenceMatcher(None, words, words_of(item_text), False)
            for item_text in items
        ]
        assert length == max(matcher.find_longest_match().size for matcher in matchers)
        assert (
            words[start:][:length]
            == words_of(items[int(item_id)])[item_start:][:length]
        )


def test_matches_do_not_cross_document_or_item_boundaries(spark):
    docs_df = (
        create_documents_df(spark, [(1, "a b"), (2, "c d"), (3, "c d e f")])
        .coalesce(1)
        .orderBy("doc_id")
    )
    benchmark_df = make_benchmark(spark, [(1, "a b c d"), (2, "e f g h")])
    assert drop_contaminated(docs_df, benchmark_df, window=3).count() == 3


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, [(1, "clean"), (2, "a leak"), (3, None)])
    )
    benchmark_df = make_benchmark(spark, [(1, "Leak")])
    corpora.assert_passed_through(
        find_contamination(docs_df, benchmark_df), "n_words", "contaminated"
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    corpora.assert_passed_through(clean_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (3,)],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_query_matches_reference_on_sample_data_without_shuffle(spark, sample_dir):
    rows = corpora.read_sample_rows(sample_dir)
    items = corpora.read_sample_rows(sample_dir, "benchmark")
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(result_df, *result_df.columns[:6]) == [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, ids, contaminated in brute_force_contamination(
            rows, items, 10
        )
    ]
    assert "Exchange" not in get_physical_plan(result_df)
