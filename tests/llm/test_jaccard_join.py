import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count_if

from roomclime.llm import neighbourhoods, queries
from roomclime.llm.chosen_paths import ChosenPathSearch
from roomclime.llm.jaccard_join import drop_near_duplicates, similarity_classes
from roomclime.llm.neighbourhoods import TaskLimits
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_pairs(
    rows, threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    """Compute similarity classes and link counts by comparing all pairs that share a shingle.

    Document IDs must be unique.
    """
    doc_ids_by_shingle = defaultdict(list)
    shingle_counts = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = split_words(text)
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        shingle_counts[doc_id] = len(shingles)
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    intersection_sizes = Counter()
    for ids, count in Counter(map(tuple, doc_ids_by_shingle.values())).items():
        intersection_sizes.update(dict.fromkeys(combinations(ids, 2), count))
    classes, n_links = {doc_id: doc_id for doc_id in shingle_counts}, Counter()
    for (a, b), count in intersection_sizes.items():
        if count / (shingle_counts[a] + shingle_counts[b] - count) >= threshold:
            n_links.update((a, b))
            low, high = sorted((classes[a], classes[b]))
            if low < high:
                classes = {
                    key: low if value == high else value
                    for key, value in classes.items()
                }
    return [(doc_id, class_id, n_links[doc_id]) for doc_id, class_id in classes.items()]


def check_jaccard_join(
    spark, rows, search=ChosenPathSearch(), task=TaskLimits()
) -> list[tuple]:
    actual = collect_sorted_rows(
        similarity_classes(create_documents_df(spark, rows), search, task)
    )
    assert actual == brute_force_jaccard_pairs(
        rows, search.threshold, search.shingle_words
    )
    return actual


def make_near_duplicates(
    rng: random.Random, n_texts: int, edit_counts: list[int]
) -> list[str]:
    text = generate_text(rng, 150)
    return [
        replace_random_words(rng, text, rng.choice(edit_counts)) for _ in range(n_texts)
    ]


def fill_template(template: list[str], positions: list[int], value: object) -> str:
    """Build a synthetic document, replacing the words at ``positions`` with ``<value>-<index>``."""
    return " ".join(
        f"{value}-{i}" if i in positions else word for i, word in enumerate(template)
    )


@pytest.fixture
def pairs_compared(monkeypatch) -> list[int]:
    """Capture the number of exact similarity comparisons in each tile."""

    def compare_spy(tiles_df, search):
        side_counts = [count_if(col("block") == col(side)) for side in ("low", "high")]
        by_tile = tiles_df.groupBy("component", "run", "sample", "low", "high")
        counts.extend(
            row.n
            for row in by_tile.agg(
                (side_counts[0] * side_counts[1]).alias("n")
            ).collect()
        )
        return original_compare(tiles_df, search)

    counts = []
    original_compare = neighbourhoods.compare_tiles
    monkeypatch.setattr(neighbourhoods, "compare_tiles", compare_spy)
    return counts


@pytest.mark.parametrize(
    "search", [ChosenPathSearch(), ChosenPathSearch(threshold=0.5, shingle_words=2)]
)
def test_matches_brute_force_pairwise_comparison(spark, search):
    assert (
        max(
            n_links
            for *_, n_links in check_jaccard_join(
                spark, corpora.generate_corpus_with_duplicates(), search
            )
        )
        > 1
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(300):
        words = [f"{pair}-{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    assert sum(n_links for *_, n_links in check_jaccard_join(spark, rows)) == 300


def test_dense_clusters_and_chains_exceeding_task_limits(spark, as_if_huge):
    rng = random.Random(0)
    words = split_words(generate_text(rng, 400))
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts = (
        make_near_duplicates(rng, 80, [0, 1, 1, 2, 3])
        + chain
        + ["the same short text"] * 100
    )
    search = ChosenPathSearch(brute_force_texts=8, task_texts=60)
    check_jaccard_join(
        spark, list(enumerate(texts)), search, TaskLimits(texts=16, edges=150)
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(search, tile):
        raise AssertionError("texts were compared")

    monkeypatch.setattr(neighbourhoods, "_compare_blocks", fail_if_called)
    docs_df = create_documents_df(
        spark, enumerate(make_near_duplicates(random.Random(0), 1500, [1]))
    )
    result_df = similarity_classes(docs_df, task=TaskLimits(texts=100))
    assert set(collect_sorted_rows(result_df, "class_id", "n_links")) == {(0, 1499)}


def test_templated_texts_are_compared_via_representative(spark, pairs_compared):
    template = [f"word{i}" for i in range(49)]
    # Similarity within each variant is, in order: at the threshold, below, above and well below.
    variants = [[20], [0, 20], [0], [20, 30]]
    texts = [fill_template(template, variants[i % 4], i) for i in range(400)]
    same_value_texts = [fill_template(template, [20, 48], i) for i in range(8)]
    rows = list(enumerate(texts + texts[:30] + same_value_texts))
    check_jaccard_join(spark, rows, task=TaskLimits(texts=32))
    assert sum(pairs_compared) < 10 * len(rows)


def test_comparisons_scale_linearly_with_chain_length(spark, pairs_compared):
    n_texts = 1500
    words = [f"word{i}" for i in range(4 * n_texts + 104)]
    docs_df = create_documents_df(
        spark, [(i, " ".join(words[4 * i :][:104])) for i in range(n_texts)]
    )
    assert collect_sorted_rows(
        similarity_classes(docs_df, task=TaskLimits(texts=64))
    ) == [(i, 0, min(i, 2) + min(n_texts - 1 - i, 2)) for i in range(n_texts)]
    # Each shingle appears in at most 25 texts.
    assert sum(pairs_compared) <= ChosenPathSearch().crowd_runs * 25 * n_texts


def test_chain_with_near_duplicates_and_templated_texts(spark):
    words = [f"word{i}" for i in range(1700)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 1600, 8)]
    templated = [
        fill_template(words[:100], [0, 30, 60][: 1 + i % 3], i) for i in range(240)
    ]
    check_jaccard_join(
        spark,
        list(enumerate(chain + templated + templated[:9])),
        task=TaskLimits(texts=16),
    )


def test_repeats_passes_until_target_recall(spark, monkeypatch):
    def search_spy(self, signatures_df):
        pass_results.append(original_search(self, signatures_df))
        return pass_results[-1]

    pass_results = []
    original_search = ChosenPathSearch.search
    monkeypatch.setattr(ChosenPathSearch, "search", search_spy)
    check_jaccard_join(
        spark,
        corpora.generate_corpus_with_duplicates(1, n_docs=40),
        ChosenPathSearch(runs_per_pass=3),
    )
    assert [miss_prob for _, miss_prob in pass_results] == pytest.approx(
        [0.2**3] * 2, rel=0.01
    )


def test_only_texts_from_deep_buckets_are_searched_again(spark, monkeypatch):
    def search_spy(self, signatures_df):
        input_counts.append(signatures_df.count())
        return original_search(self, signatures_df)

    input_counts = []
    original_search = ChosenPathSearch.search
    rng = random.Random(0)
    monkeypatch.setattr(ChosenPathSearch, "search", search_spy)
    shared_prefix = generate_text(rng, 70)
    texts = [
        shared_prefix + generate_text(rng, rng.randrange(5, 60)) for _ in range(300)
    ]
    texts += [generate_text(rng, 30) for _ in range(700)]
    check_jaccard_join(
        spark,
        list(enumerate(texts)),
        ChosenPathSearch(runs_per_pass=20, brute_force_texts=2),
    )
    assert input_counts[0] == 1000 and 0 < max(input_counts[1:]) <= 300


def test_handles_null_ids_duplicate_ids_and_blank_texts(spark):
    rows = [
        (None, "a b"),
        (4, "a  b"),
        (4, "a  b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        create_documents_df(spark, [*rows, (4, "b a"), (7, " "), (8, " ")])
    )
    assert collect_sorted_rows(similarity_classes(docs_df)) == collect_sorted_rows(
        [(None, 4, 2), (4, 4, 2), (4, 4, 2), (None, None, 1), (None, None, 1)]
        + [(doc_id, doc_id, 0) for doc_id in range(4, 9)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    corpora.assert_passed_through(deduped_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == collect_sorted_rows(
        [(4, "a  b"), (None, "c"), (5, None), (6, None), (4, "b a"), (7, " "), (8, " ")]
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_pairs(corpora.read_sample_rows(sample_dir))
    assert collect_sorted_rows(queries.jaccard_classes(spark, sample_dir)) == expected
