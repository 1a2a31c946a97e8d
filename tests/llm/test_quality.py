import random
from collections import Counter

import pytest

from roomclime.llm import queries
from roomclime.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, split_words
from tests.support import get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD_TEXT = " ".join(f"the word{i}" for i in range(30))


def brute_force_quality_metrics(rows) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        windows = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        counts = Counter(windows)
        repeated_positions = {
            pos + n
            for pos, window in enumerate(windows)
            if counts[window] > 1
            for n in range(5)
        }
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        expected.append((doc_id, *metrics, len(repeated_positions)))
    return collect_sorted_rows(expected)


def test_counts_match_brute_force(spark):
    rows = corpora.generate_corpus_with_duplicates()
    rows += [
        rows[0],
        (None, "<a> & #1 $5 *|%"),
        (1, corpora.generate_text(random.Random(0), 100_000, 8)),
    ]
    assert collect_sorted_rows(
        assess_quality(create_documents_df(spark, rows)), *COUNT_COLUMNS
    ) == brute_force_quality_metrics(rows)


def test_each_default_rule_reports_its_violation(spark):
    # Each text deliberately violates exactly one rule.
    invalid_texts = {
        "words": "far too short",
        "repeat_word_ratio": f"{GOOD_TEXT} {GOOD_TEXT}",
        "word_length": GOOD_TEXT.replace("word", "word" * 9),
        "symbol_ratio": GOOD_TEXT.replace(" the", " | the"),
        "stop_word_ratio": GOOD_TEXT.replace("the", "buy"),
        "duplicate_line_ratio": GOOD_TEXT.replace(" the", "\nread on\nthe"),
        "words_per_line": "\n".join(f"item{i}" for i in range(20)),
    }
    result = assess_quality(
        create_documents_df(spark, enumerate([GOOD_TEXT, *invalid_texts.values()]))
    )
    actual = [
        row[1:] for row in collect_sorted_rows(result, "doc_id", "broken_rules", "kept")
    ]
    assert actual == [([], True)] + [([metric], False) for metric in invalid_texts]


def test_bounds_are_inclusive_and_short_texts_can_be_exempt(spark):
    rules = [QualityRule("symbol_ratio", minimum=0.1, maximum=0.2, from_words=5)]
    texts = ["# b c d e", "# # c d e", "# b c d e f g h i j", "a b c d e", "# #", None]
    filtered_docs = drop_low_quality(
        create_documents_df(spark, enumerate(texts)), rules
    )
    assert collect_sorted_rows(filtered_docs, "doc_id") == [(0,), (2,), (4,), (5,)]
    assert drop_low_quality(
        create_documents_df(spark, enumerate(texts)), []
    ).count() == len(texts)
    with pytest.raises(ValueError, match="colour"):
        QualityRule("colour")


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, [(1, GOOD_TEXT), (2, None)])
    )
    corpora.assert_passed_through(assess_quality(docs), "n_words", "kept")
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 1").collect()
    assert assess_quality(docs.limit(0)).collect() == []


def test_query_on_sample_uses_no_python_udfs_or_shuffle(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    expected = brute_force_quality_metrics(corpora.read_sample_rows(sample_dir))
    assert collect_sorted_rows(result, *COUNT_COLUMNS, "base_failed") == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected
    ]
    assert result.filter("base_failed and kept").isEmpty()
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_filter_decisions_match_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_docs = (
        queries.quality_rules(spark, sample_dir)
        .filter("not base_failed")
        .join(labels, "doc_id")
    )
    decisions = collect_sorted_rows(labelled_docs, "kept", "quality")
    assert sum(kept == bool(quality) for kept, quality in decisions) > 0.98 * len(
        decisions
    )
