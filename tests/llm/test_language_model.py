import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from roomclime.llm import queries
from roomclime.llm.bloom import LogFrequencyFilter, build_slice
from roomclime.llm.language_model import (
    NgramConfig,
    evaluate_model,
    score_documents,
    train_model,
    unigram_baseline,
)
from roomclime.llm.tasks import SHARD_BYTES_CONF
from roomclime.session import session_settings
from tests.llm import corpora
from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

END_TOKEN = None


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_baseline_scores(rows, is_training) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    return expected


def compute_exact_lookup_scores(
    train_texts: list[str], texts: list[str], config: NgramConfig
) -> list[float]:
    """Compute reference scores from the quantised n-gram counts, without Bloom filter error."""

    def iter_ngrams(text):
        tokens = (END_TOKEN, *tokenize(text))
        for stop in range(2, len(tokens) + 1):
            yield [
                tokens[stop - n : stop] for n in range(1, min(config.order, stop) + 1)
            ]

    def quantised_count(ngram) -> float:
        min_count = 1 if len(ngram) == 1 else config.min_count
        if counts[ngram] < min_count:
            return 0
        return 1.5 * min_count * 2 ** int(math.log2(counts[ngram] / min_count)) - 0.5

    def log_prob(unigram, *higher_order_ngrams) -> float:
        prob = (quantised_count(unigram) + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for ngram in higher_order_ngrams:
            if context_count := quantised_count(ngram[:-1]):
                weight = (
                    config.weight
                    * context_count
                    / (context_count + config.half_trust_count)
                )
                prob = (
                    weight * quantised_count(ngram) / context_count
                    + (1 - weight) * prob
                )
        return math.log10(prob)

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    return [sum(log_prob(*ngrams) for ngrams in iter_ngrams(text)) for text in texts]


def make_predictable_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a 50-word Markov chain in which each word has two successors."""
    words = [rng.randrange(50)]
    while len(words) < n_words:
        words.append((7 * words[-1] + rng.choice([1, 2])) % 50)
    return " ".join(f"W{word}" for word in words)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(200_000, dtype=np.uint64) + (3 << 32)
    levels = np.arange(len(keys)) % 5
    slices = pa.table(
        {"slice": [3], "bits": [build_slice(keys, levels, NgramConfig().bits_per_item)]}
    )
    errors = LogFrequencyFilter.of(slices).levels(keys) - levels
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.025 and np.mean(errors > 1) < 0.001
    assert not LogFrequencyFilter.of(slices).levels(keys + (1 << 32)).any()


@pytest.mark.parametrize("min_count", [1, 2])
@pytest.mark.parametrize("broadcast_bytes", [2**30, 0])
def test_scores_match_exact_count_lookup(spark, broadcast_bytes, min_count):
    rng = random.Random(0)
    train_texts = [
        make_predictable_text(rng, 60) for _ in range(40)
    ] + corpora.EDGE_CASE_TEXTS
    texts = [*train_texts[30:], make_predictable_text(rng, 200).lower(), "never seen"]
    config = NgramConfig(min_count=min_count, bits_per_item=50_000)
    model = train_model(
        create_documents_df(spark, enumerate(train_texts)), config, shard_bytes=3000
    )
    scored_df = score_documents(
        create_documents_df(spark, enumerate(texts)), model, broadcast_bytes
    )
    expected = enumerate(compute_exact_lookup_scores(train_texts, texts, config))
    assert_same_rows(scored_df.select("doc_id", "score"), expected, 1e-9)
    assert ("CoGroups" in get_physical_plan(scored_df)) == (broadcast_bytes == 0)


def test_model_beats_baseline_on_held_out_text_but_not_shuffled_text(spark):
    rng = random.Random(0)
    texts = [make_predictable_text(rng, 100) for _ in range(220)]
    shuffled = [" ".join(rng.sample(text.split(), 100)) for text in texts[200:]]
    docs_df = create_documents_df(spark, enumerate(texts + shuffled))
    is_training = col("doc_id") < 200
    scored_df = unigram_baseline(
        score_documents(docs_df, train_model(docs_df.filter(is_training))), is_training
    )
    gains = [
        row.score - row.base_score for row in scored_df.orderBy("doc_id").collect()
    ]
    assert min(gains[200:220]) > 80 and max(gains[220:]) < 0


def test_unigram_baseline_matches_local_reference(spark):
    rows = corpora.generate_corpus_with_duplicates()
    rows += [rows[0], rows[1], (None, "ONE one")]
    result_df = unigram_baseline(
        create_documents_df(spark, rows), col("doc_id") % 2 == 0, shard_bytes=20_000
    )
    assert_same_rows(
        result_df,
        compute_baseline_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
        1e-9,
    )


def test_evaluation_computes_both_scores_in_single_pass(spark, plans_run):
    rows = corpora.generate_corpus_with_duplicates()
    docs_df = create_documents_df(
        spark, [*rows, rows[0], (rows[1][0], "other"), (None, "ONE one")]
    )
    is_training = col("doc_id") % 2 == 0
    with session_settings(spark, {SHARD_BYTES_CONF: "50000"}):
        model = train_model(docs_df.filter(is_training))
        plans_run.clear()
        evaluated_df = evaluate_model(docs_df, model, is_training)
    plans = [*plans_run, get_physical_plan(evaluated_df)]
    assert sum(bool(re.search("InArrow|EvalPython", plan)) for plan in plans) == 1
    assert "Join" not in plans[-1]
    expected_df = unigram_baseline(score_documents(docs_df, model), is_training)
    assert_same_rows(evaluated_df, expected_df.select(*evaluated_df.columns))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, [(1, "text"), (None, None)])
    )
    empty_model = train_model(docs_df.limit(0))
    scored_df = score_documents(docs_df, empty_model)
    corpora.assert_passed_through(scored_df, "score")
    corpora.assert_passed_through(unigram_baseline(docs_df, lit(False)), "n_tokens")
    evaluated_df = evaluate_model(docs_df.union(docs_df), empty_model, lit(False))
    corpora.assert_passed_through(evaluated_df, "n_tokens", "score")
    assert (
        collect_sorted_rows(evaluated_df, "doc_id", "score")
        == [(None, 0.0)] * 2 + [(1, 0.0)] * 2
    )
    assert unigram_baseline(scored_df.limit(0), lit(True)).collect() == []


def test_query_trains_on_singleton_ngrams(spark, tmp_path):
    words = [f"word{i}" for i in range(200)]
    train_text = " ".join(words)
    texts = [" ".join(words), " ".join(reversed(words))]
    folds = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 for doc_id in range(50)}
    held_out_ids = [doc_id for doc_id, fold in folds.items() if fold == 1]
    rows = [(min(folds.keys() - held_out_ids), train_text), *zip(held_out_ids, texts)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.language_model_scores(spark, str(tmp_path)).filter("held_out")
    scores = [score for _, score in collect_sorted_rows(result_df, "doc_id", "score")]
    expected = compute_exact_lookup_scores(
        [train_text], texts, NgramConfig(min_count=1)
    )
    # The Bloom filter overestimates about 2% of the counts.
    assert scores == pytest.approx(expected, rel=0.01)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    result_df = queries.language_model_scores(spark, sample_dir)
    expected = compute_baseline_scores(
        corpora.read_sample_rows(sample_dir), is_training
    )
    assert_same_rows(result_df.drop("held_out", "score"), expected, 1e-9)
    for row in result_df.collect():
        assert (
            row.held_out != is_training(row.doc_id)
            and -8 * row.n_tokens < row.score < 0
        )
