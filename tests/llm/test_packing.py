import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from roomclime.llm import queries
from roomclime.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from roomclime.llm.queries import WORD_TOKENIZER
from roomclime.llm.tokenizing import tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import token_checksum, create_documents_df, reference_token_ids
from tests.support import collect_sorted_rows


def collect_packed_pieces(docs, config: PackingConfig, **options) -> list:
    pieces = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), 1, config, **options)
    return pieces.orderBy("sequence_id", "offset").collect()


def check_pieces(pieces: list, rows, max_tokens: int) -> float:
    """Assert that all tokens are packed contiguously in doc_id order. Return the padding ratio."""
    ids_by_doc = {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1] for doc_id, text in rows
    }
    seq_lengths, doc_offsets = Counter(), Counter()
    for piece in pieces:
        assert (piece.offset, piece.start) == (
            seq_lengths[piece.sequence_id],
            doc_offsets[piece.doc_id],
        )
        assert piece.length > 0 and piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == token_checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        seq_lengths[piece.sequence_id] += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert list(doc_offsets.items()) == sorted(
        (doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()
    )
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= max_tokens
    )
    return 1 - seq_lengths.total() / (len(seq_lengths) * max_tokens)


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_have_minimum_cost(seed):
    def compute_cost(cuts) -> float:
        paddings = 20 - np.diff(cuts)
        return (
            paddings.sum() + sum(map(penalties.get, cuts[1:]))
            if paddings.min() >= 0
            else np.inf
        )

    rng = random.Random(seed)
    positions = np.cumsum([0] + [rng.randint(1, 12) for _ in range(10)])
    penalties = {pos: rng.choice([0, 3, 9, 30]) for pos in positions}
    optimal_cuts = find_optimal_cuts(positions, np.array(list(penalties.values())), 20)
    candidates = [
        (0, *inner, positions[-1])
        for n in range(10)
        for inner in combinations(positions[1:-1], n)
    ]
    assert tuple(optimal_cuts) in candidates and compute_cost(optimal_cuts) == min(
        map(compute_cost, candidates)
    )


@pytest.mark.parametrize("max_tokens", [16, 512])
def test_pieces_reconstruct_every_document(spark, max_tokens):
    rows = corpora.generate_corpus_with_duplicates(n_docs=40)
    docs = create_documents_df(spark, rows)
    config = PackingConfig(max_tokens)
    pieces = collect_packed_pieces(docs, config, shard_bytes=30_000)
    check_pieces(pieces, rows, max_tokens)
    assert all(token_checksum(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert pieces == collect_packed_pieces(
        docs.repartition(3, "text"), config, shard_bytes=30_000
    )


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark):
    def get_piece_lengths(texts: list[str], config: PackingConfig) -> list[list[int]]:
        by_sequence = defaultdict(list)
        for piece in collect_packed_pieces(
            create_documents_df(spark, enumerate(texts)), config
        ):
            by_sequence[piece.sequence_id].append(piece.length)
        return list(by_sequence.values())

    texts = ["a a a a a", "a a a . a a a", "a a a a a"]
    assert get_piece_lengths(texts, PackingConfig(10, sentence_penalty=11)) == [
        [6],
        [8],
        [6],
    ]
    assert get_piece_lengths(texts, PackingConfig(10, sentence_penalty=9)) == [
        [6, 4],
        [4, 6],
    ]
    assert get_piece_lengths(
        ["a a a a a a . a a a a a"], PackingConfig(10, run_on_tokens=1)
    ) == [[7], [6]]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, [(3, "a"), (3, "a"), (None, None)])
    )
    pieces = [
        (piece.doc_id, piece.offset, piece.length)
        for piece in collect_packed_pieces(docs, PackingConfig())
    ]
    assert pieces == [(None, 0, 1), (3, 1, 2), (3, 3, 2)]
    assert (
        collect_sorted_rows(collect_packed_pieces(docs.limit(0), PackingConfig())) == []
    )


def test_builds_padded_sequences_from_pieces(spark):
    docs = create_documents_df(spark, [(2, "a a a"), (None, None), (1, "a a")])
    config = PackingConfig(5)
    pieces = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), 1, config)
    (a_id,) = reference_token_ids(WORD_TOKENIZER, "a")
    assert collect_sorted_rows(build_padded_sequences(pieces, 0, config)) == [
        (0, [1, a_id, a_id, 1, 0], 4, [None, 1], [1, 3]),
        (1, [a_id, a_id, a_id, 1, 0], 4, [2], [4]),
    ]
    assert build_padded_sequences(pieces.limit(0), 0, config).collect() == []


def test_query_has_low_padding_ratio_on_sample(spark, sample_dir):
    pieces = (
        queries.sequence_packing(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert check_pieces(pieces, corpora.read_sample_rows(sample_dir), 2048) < 0.015
