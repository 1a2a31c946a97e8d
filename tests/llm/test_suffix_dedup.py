import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from roomclime.llm import queries, suffix_dedup
from roomclime.llm.parcels import deliver
from roomclime.llm.suffix_dedup import remove_repeated_strings
from tests.llm import corpora
from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted_rows


def brute_force_suffix_dedup(rows, min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[pos : pos + min_length])
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[hash(text[pos : pos + min_length])] > 1:
                duplicate_mask[pos : pos + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append(
            (doc_id, len(text), len(text) - len(deduped_bytes), spans, deduped_bytes)
        )
    return collect_sorted_rows(expected)


def assert_matches_brute_force(spark, rows, min_length: int, shard_bytes: int) -> None:
    result = remove_repeated_strings(
        create_documents_df(spark, rows), min_length, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.spans)), r.kept)
        for r in result
    ]
    assert collect_sorted_rows(actual) == brute_force_suffix_dedup(rows, min_length)


@pytest.mark.parametrize(
    ("size", "shard_bytes"), [(400, 10**7), (400, 9000), (50, 20_000), (1, 10**5)]
)
def test_matches_brute_force(spark, size, shard_bytes):
    assert_matches_brute_force(
        spark, corpora.generate_corpus_with_duplicates(), size, shard_bytes
    )


@pytest.mark.parametrize("size", [12, 20, 33])
def test_handles_two_letter_alphabet_across_many_buckets(spark, size):
    rng = random.Random(size)
    rows = [
        (n, "".join(rng.choices("ab", [5, 1], k=rng.randrange(200)))) for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, size, shard_bytes=300)


def test_duplicates_require_min_length_and_never_span_documents(spark):
    passage = corpora.generate_text(random.Random(1), 200).replace("é", "e")
    short = passage[:399]
    exact = passage[400:800]
    halves = (passage[800:1000], passage[1000:1200])
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{exact}>",
        f"[{exact}]",
        *halves,
        "".join(halves),
    ]
    result = remove_repeated_strings(create_documents_df(spark, enumerate(texts)))
    assert [n for _, n in collect_sorted_rows(result, "doc_id", "n_removed")] == [
        0,
        0,
        400,
        400,
        0,
        0,
        0,
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    def deliver_spy(payloads, *args):
        if "contexts" in payloads.columns:
            bucket_sizes.extend(
                collect_sorted_rows(
                    payloads.groupBy("address").agg(F.sum(length("contexts")))
                )
            )
        return deliver(payloads, *args)

    bucket_sizes, rng = [], random.Random(0)
    monkeypatch.setattr(suffix_dedup, "deliver", deliver_spy)
    passage = corpora.generate_text(rng, 58)
    rows = [(n, f"{rng.random()}{passage}{rng.random()}") for n in range(600)]
    assert_matches_brute_force(spark, rows, 400, shard_bytes=20_000)
    assert len(bucket_sizes) > 8
    assert (
        max(size for _, size in bucket_sizes)
        < sum(size for _, size in bucket_sizes) / 4
    )


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    first, second = (corpora.generate_text(random.Random(seed), 100) for seed in (1, 2))
    assert_matches_brute_force(
        spark,
        [(1, first), (1, first), (1, second), (None, second[:450]), (None, None)],
        400,
        500,
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_conflicting_columns(create_documents_df(spark, [(1, "text")]))
    corpora.assert_passed_through(
        remove_repeated_strings(docs), "n_bytes", "n_removed", "spans", "kept"
    )
    assert remove_repeated_strings(docs.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == [
        (*counts, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, spans, deduped_bytes in brute_force_suffix_dedup(
            corpora.read_sample_rows(data_dir), 400
        )
    ]
