"""Pack documents, in id order, into fixed-length training sequences.

Ending a sequence at a document boundary is free, at a sentence boundary incurs a penalty, and
inside a long sentence incurs a higher one. Dynamic programming selects the cuts that minimise
padding plus penalties. Each shard is packed independently, which adds at most one partially
filled sequence in about 1,500.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)

from roomclime.llm.arrays import lengths_to_bounds, segment_indices, concat_ranges
from roomclime.llm.shards import Shards, with_running_total
from roomclime.llm.texts import Texts
from roomclime.llm.tokenizing import (
    EncodedTexts,
    Encoder,
    checksums,
    get_encoder,
    broadcast_tokenizer,
)
from roomclime.operators.skew import broadcast_if_small
from roomclime.sources.scratch import materialise_as_parquet

_ENDS_SENTENCE = np.isin(np.arange(256), [*b".!?\n"])

_PIECE_SCHEMA = (
    "shard long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    Long sentences get a candidate cut every ``run_on_tokens`` tokens.
    """

    max_tokens: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    run_on_tokens: int = 32

    def __post_init__(self):
        if min(self.max_tokens, self.run_on_tokens) < 1:
            raise ValueError("max_tokens and run_on_tokens must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    with_ids: bool = True,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. Each row has ``doc_id``, ``start`` (position among the
    document's ``doc_tokens`` tokens), ``length``, ``sequence_id`` (contiguous from 0), ``offset``
    (position in the sequence), the checksum ``ids_crc32``, and the token ``ids``. If ``with_ids``
    is false, ``ids`` is omitted and only the packing plan is returned.

    ``end_id`` is appended to each document, so a null or empty text yields a one-token piece. Long
    documents span as many sequences as needed. Rows with null or duplicate ids are packed normally,
    and extra columns are ignored. Null ids sort first and ties are broken by a hash of the text, so
    the result does not depend on the partitioning. Empty input produces no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_shard(shard_id: int, shard_docs: pa.Table) -> pa.Table:
        pieces = _pack_shard(
            shard_docs, get_encoder(tokenizer_broadcast.value), end_id, config, with_ids
        )
        return pieces.add_column(0, "shard", [np.full(len(pieces), shard_id)])

    shards = Shards.of(docs.select(col("doc_id").cast("long"), "text"), shard_bytes)
    pieces = materialise_as_parquet(
        shards.map(pack_shard, _PIECE_SCHEMA + ", ids array<int>" * with_ids)
    )
    sequence_counts = pieces.groupBy("shard").agg(
        (F.max("sequence_id") + 1).alias("sequences")
    )
    shard_offsets, _ = with_running_total(sequence_counts, "shard", "sequences")
    return (
        pieces.join(broadcast_if_small(shard_offsets), "shard")
        .withColumn("sequence_id", col("before") + col("sequence_id"))
        .drop(*shard_offsets.columns)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into one row per ``sequence_id``.

    ``input_ids`` holds ``n_tokens`` tokens, right-padded with ``pad_id``. ``doc_ids`` and
    ``lengths`` describe the pieces in order, as needed to build a per-document attention mask.
    Null ids are preserved in the list. Empty input produces no rows.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = array_repeat(
        lit(pad_id), (config.max_tokens - col("n_tokens")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def find_optimal_cuts(
    candidates: np.ndarray, penalties: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Return the cut positions that minimise padding plus penalties, including both endpoints.

    Padding up to a position is ``max_tokens`` per sequence minus the token count, which does not
    depend on the cuts. The best predecessor is therefore the cheapest cut within ``max_tokens``, a
    sliding-window minimum that a monotonic queue gives in constant time. Ties go to the latest cut,
    so that earlier sequences fill first.
    """
    positions = candidates.tolist()
    predecessors = [0] * len(positions)
    min_queue = deque([(0, 0)])
    for cut, penalty in enumerate(penalties.tolist()[1:], 1):
        while positions[min_queue[0][1]] < positions[cut] - max_tokens:
            min_queue.popleft()
        cost, predecessors[cut] = min_queue[0]
        cost += max_tokens + penalty
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, cut))
    selected = [len(positions) - 1]
    while selected[-1]:
        selected.append(predecessors[selected[-1]])
    return candidates[selected[::-1]]


def _pack_shard(
    docs: pa.Table, encoder: Encoder, end_id: int, config: PackingConfig, with_ids: bool
) -> pa.Table:
    ids, lengths, sentence_ends = [], [], []
    for texts in Texts.of(docs["text"]).chunks():
        encoded = encoder.encode(texts, end_id)
        sentence_ends.append(_find_sentence_ends(encoded) + sum(map(len, ids)))
        ids.append(encoded.ids)
        lengths.append(np.diff(encoded.bounds))
    ids, lengths, sentence_ends = map(np.concatenate, (ids, lengths, sentence_ends))
    doc_bounds = lengths_to_bounds(lengths)
    cuts = find_optimal_cuts(
        *_find_candidate_cuts(doc_bounds, sentence_ends, config), config.max_tokens
    )
    bounds = np.union1d(doc_bounds, cuts)
    doc_indices = segment_indices(doc_bounds, bounds[:-1])
    sequence_ids = segment_indices(cuts, bounds[:-1])
    pieces = {
        "doc_id": docs["doc_id"].take(doc_indices),
        "start": bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(bounds),
        "ids_crc32": checksums(ids, bounds),
        "doc_tokens": lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": bounds[:-1] - cuts[sequence_ids],
    }
    if with_ids:
        pieces["ids"] = pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
    return pa.table(pieces)


def _find_sentence_ends(encoded: EncodedTexts) -> np.ndarray:
    """Return token positions after sentence terminators and newlines, except at a text's end."""
    pieces = encoded.pieces
    terminator_indices = np.flatnonzero(
        _ENDS_SENTENCE[pieces.texts.data[pieces.cuts[1:] - 1]]
    )
    text_indices = segment_indices(pieces.bounds, terminator_indices)
    ends = encoded.ids_before_piece[terminator_indices + 1] + text_indices
    return ends[ends < encoded.bounds[text_indices + 1] - 1]


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in ascending order, and the penalty for each."""
    boundaries = np.union1d(doc_bounds, sentence_ends)
    step = min(config.run_on_tokens, config.max_tokens)
    n_forced = (np.diff(boundaries) - 1) // step
    forced_cuts = np.repeat(boundaries[:-1], n_forced) + step * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    candidates = np.sort(np.concatenate([boundaries, forced_cuts]))
    penalties = np.full(len(candidates), config.truncation_penalty)
    penalties[np.searchsorted(candidates, sentence_ends)] = config.sentence_penalty
    penalties[np.searchsorted(candidates, doc_bounds)] = 0
    return candidates, penalties
