"""Test the pipeline on a synthetic corpus with one case targeting each stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roomclime.llm.queries import WORD_TOKENIZER
from roomclime.sources.scratch import materialise_as_parquet
from tests.llm import corpora
from tests.llm.corpora import reference_token_ids
from tests.support import make_arrow_table, make_dataframe, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

RNG = random.Random(0)
A, B, C, D, PASSAGE, LEAK = (
    "".join(f"the w{RNG.random()} " for _ in range(size))
    for size in (100, 80, 80, 80, 30, 8)
)
TEXTS = {
    1: A,
    2: "too short",
    3: None,
    4: A,
    5: A + "nearly",
    6: B + PASSAGE,
    7: PASSAGE + C,
    8: PASSAGE,
    9: D + LEAK.upper(),
}


def write_tables(data_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(rows + rows[:1], SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(1, LEAK)], "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path, TEXTS)
    docs = corpora.with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    expected_dtypes, remaining_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise_as_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        remaining_ids.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert remaining_ids == [
        [1, 1, 4, 5, 6, 7, 8, 9],
        [1, 6, 7, 8, 9],
        [1, 6, 7, 9],
        [1, 6, 7],
    ]
    corpora.assert_passed_through(docs)
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in ((1, A), (6, B + PASSAGE), (7, C))
    ]


def test_run_packs_remaining_documents(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, write_tables(tmp_path, TEXTS))
    packed_ids = [
        token
        for *_, ids in collect_sorted_rows(pieces, "sequence_id", "offset", "ids")
        for token in ids
    ]
    texts = (A, B + PASSAGE, C)
    assert packed_ids == [
        token
        for text in texts
        for token in (*reference_token_ids(WORD_TOKENIZER, text), 1)
    ]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", ["jaccard_join", "substring_dedup", "decontamination"])
def test_downstream_stages_preserve_rows_with_null_or_empty_text(spark, tmp_path, name):
    docs = make_dataframe(
        spark, [(None,), (1, None, "en"), (1, "", "en", "web", 0)], SCHEMA
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    assert collect_sorted_rows(
        stage(spark, docs, write_tables(tmp_path, {}))
    ) == collect_sorted_rows(docs)
