"""Compare token IDs and counts with the output of the tokenizers library on unsplit texts."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roomclime.llm import queries
from roomclime.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from roomclime.llm.texts import Texts
from roomclime.llm.token_counts import count_tokens, find_single_token_strings
from roomclime.llm.tokenizing import Encoder, tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, reference_token_ids
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​﻿̸́",
    *"aZ9.,'<=|>é漢Σİ\0\N{SEEDLING}",
    *(
        "  ",
        "\n\n",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
    ),
]


@cache
def small_encoder(name: str) -> Encoder:
    """Return an encoder with a cache small enough to overflow frequently."""
    return Encoder(Path(tokenizer_path(name)).read_bytes(), capacity=16)


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    result = encoder.encode(Texts.of(pa.array(texts, pa.string())), end_id=7)
    return [result.ids[start:stop].tolist() for start, stop in pairwise(result.bounds)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_splitting_text_preserves_token_ids(name, texts):
    assert encode_texts(small_encoder(name), texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_all_triples_of_edge_case_fragments_match_reference(name):
    texts = [f"x{a}{b}{c}y" for a in FRAGMENTS for b in FRAGMENTS for c in FRAGMENTS]
    assert encode_texts(small_encoder(name), texts) == [
        [*reference_token_ids(name, text), 7] for text in texts
    ]


def test_unknown_tokenizer_config_falls_back_to_unsplit_texts():
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config).encode())
    text = "One, two.\nThree"
    assert encode_texts(encoder, [text]) == [[*encoder.tokenizer.encode(text).ids, 7]]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == ["a", "ab", "b", "bc", "c"]
    result = count_tokens(
        create_documents_df(spark, [(1, "ab"), (2, "abc")]),
        str(tmp_path / "tiny.json"),
        1,
    )
    assert collect_sorted_rows(result, "n_tokens", "over_limit") == [
        (1, False),
        (2, True),
    ]


def expected_counts(name: str, rows) -> list[tuple]:
    counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    return collect_sorted_rows((*row, row[2] > 512) for row in counts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_counts_match_reference_for_edge_case_rows(spark, name):
    rows = corpora.generate_corpus_with_duplicates()
    rows += [rows[0], (None, "no id")]
    result = count_tokens(create_documents_df(spark, rows), tokenizer_path(name))
    assert collect_sorted_rows(result.drop("text")) == expected_counts(name, rows)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpora.with_conflicting_columns(create_documents_df(spark, [(1, "text")]))
    result = count_tokens(docs, tokenizer_path(BYTE_TOKENIZER))
    corpora.assert_passed_through(result, "n_bytes", "n_tokens", "over_limit")
    assert (
        count_tokens(
            create_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_query_on_sample_uses_one_python_udf_and_no_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = queries.token_counts(spark, data_dir)
    assert collect_sorted_rows(result) == expected_counts(
        BYTE_TOKENIZER, corpora.read_sample_rows(data_dir)
    )
    assert get_physical_plan(result).count(
        "Python"
    ) == 1 and "Exchange" not in get_physical_plan(result)
