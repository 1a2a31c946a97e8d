"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Texts are tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
The end token also serves as the context for the first token of a text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, struct, when

from roomclime.llm.arrays import (
    splitmix64,
    concat_ranges,
    run_bounds,
    hash_to_range,
    segment_sums,
    unique_counts,
)
from roomclime.llm.bloom import MAX_LEVEL, LogFrequencyFilter, build_slice
from roomclime.llm.parcels import (
    reply_with_numbers,
    group_evenly,
    deliver,
    pack_numbers,
    message_schema,
    unpack_numbers,
)
from roomclime.llm.shards import Shards, build_result_schema, build_result_table
from roomclime.llm.tasks import coalesce_batches, prepare_tasks, resolve_shard_bytes
from roomclime.llm.texts import Texts
from roomclime.sources.scratch import eager_shuffle_cleanup, materialise_as_parquet

BROADCAST_FILTER_BYTES = 96 * 2**20

_END_TOKEN = 0
_SLICE_SCHEMA = "slice int, bits binary, n_distinct long, n_total long"
_BASELINE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@dataclass(frozen=True)
class NgramConfig:
    """Hyperparameters of an n-gram model.

    All n-grams are stored by default. Multi-word n-grams that occur fewer than ``min_count`` times
    are scored as unseen. Counts are quantised into levels a factor of ``base`` apart. Each order is
    interpolated with the next lower one using a weight of at most ``weight``, which reaches half
    that value for a context seen ``half_trust_count`` times.
    """

    order: int = 3
    min_count: int = 1
    base: float = 2.0
    bits_per_item: int = 10
    weight: float = 0.5
    half_trust_count: float = 100.0

    def __post_init__(self):
        if (
            min(self.order, self.min_count, self.bits_per_item) < 1
            or self.half_trust_count <= 0
        ):
            raise ValueError(
                "order, min_count, bits_per_item and half_trust_count must be positive"
            )
        if self.base <= 1 or not 0 <= self.weight < 1:
            raise ValueError("base must exceed 1, and weight lie in [0, 1)")

    def least_counts(self, order: int) -> np.ndarray:
        """Return the minimum count of each quantisation level, starting at level 1."""
        thresholds = [1.0 if order == 1 else float(self.min_count)]
        while len(thresholds) <= MAX_LEVEL:
            thresholds.append(np.ceil(min(thresholds[-1] * self.base, 2.0**63)))
        return np.array(thresholds)

    def typical_counts(self, order: int) -> np.ndarray:
        """Return the midpoint of each level's count range, starting at level 0."""
        thresholds = self.least_counts(order)
        return np.concatenate([[0.0], (thresholds[:-1] + thresholds[1:] - 1) / 2])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its filter ``slices``, their total size ``n_bytes``, and its scorer."""

    slices: DataFrame
    n_bytes: int
    reader: _NgramScorer


def train_model(
    docs: DataFrame, form: NgramConfig = NgramConfig(), shard_bytes: int | None = None
) -> LanguageModel:
    """Count the n-grams of every ``text`` and store their quantised counts.

    Counts are pre-aggregated within each task, so frequent n-grams do not skew the shuffle.
    A null or empty text counts as one end token, long texts are not truncated, and rows are not
    deduplicated. Other columns are ignored. Empty input produces a model with no counts.
    """
    prepare_tasks(docs.sparkSession)
    shard_bytes = resolve_shard_bytes(docs.sparkSession, shard_bytes)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    keys = _NgramKeyEncoder(form.order, n_bytes // shard_bytes + 1)
    counts = docs.select("text").mapInArrow(
        partial(_count_ngrams, keys, shard_bytes), message_schema("keys", "counts")
    )
    slice_builder = partial(_build_filter_slice, keys, form)
    with eager_shuffle_cleanup(docs.sparkSession):
        slices = materialise_as_parquet(
            deliver(counts, keys.n_slices, slice_builder, _SLICE_SCHEMA)
        )
    is_unigram_slice = col("slice") < keys.slices_per_order
    totals = slices.agg(
        F.sum(octet_length("bits")),
        F.sum(when(is_unigram_slice, col("n_total"))),
        F.sum(when(is_unigram_slice, col("n_distinct"))),
    )
    filter_bytes, n_tokens, n_distinct = (total or 0 for total in totals.first())
    return LanguageModel(
        slices.select("slice", "bits"),
        filter_bytes,
        _NgramScorer(keys, form, n_tokens, n_distinct),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_FILTER_BYTES
) -> DataFrame:
    """Add or replace the ``score`` column with the log10 probability of each text.

    A filter of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the documents. For a
    larger filter, lookups are shuffled to its slices instead, with identical results. A null or
    empty text is scored as a single end token. Scores are finite even if the model was trained on
    no documents, and depend only on the text, not on its id or duplicates. Other columns pass
    through. Empty input produces empty output.
    """
    scorer = model.reader
    if model.n_bytes > broadcast_bytes:
        return _score_by_shuffle(docs, model)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        LogFrequencyFilter.of(model.slices.toArrow())
    )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                scorer.scores(Texts.of(batch), broadcast_filter.value.levels)
            )

    return docs.withColumn("score", score("text"))


def evaluate_model(
    docs: DataFrame, model: LanguageModel, is_training: Column
) -> DataFrame:
    """Compute the :func:`unigram_baseline` and the model's ``score`` for each row.

    Returns one row per input row, including duplicates and rows with a null id or text. Columns
    other than ``text`` pass through unless a result column has the same name. The documents are
    sharded once for both scores, and the filter is never broadcast, regardless of its size.
    """
    return _evaluate_documents(docs, is_training, model=model)


def unigram_baseline(
    docs: DataFrame, is_training: Column, shard_bytes: int | None = None
) -> DataFrame:
    """Replace ``text`` with a baseline score computed from exact unigram counts.

    The counts ``c`` come from the rows where ``is_training`` is true. Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (N) and ``base_score``, the sum of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, for V distinct training tokens. The
    vocabulary stays distributed: each shard requests the totals of its words from hash buckets.
    """
    return _evaluate_documents(docs, is_training, shard_bytes)


def _evaluate_documents(
    docs: DataFrame,
    is_training: Column,
    shard_bytes: int | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Compute each row's unigram baseline, plus its model score if ``model`` is given."""
    passthrough = struct("*").dropFields("text").alias("doc")
    flagged_docs = docs.select(
        passthrough, "doc_id", "text", is_training.alias("trains")
    )
    shards = Shards.of(flagged_docs.fillna({"trains": False}), shard_bytes)
    requests = shards.map(
        partial(_count_words, shards.count), message_schema("words", "counts")
    )
    responses = deliver(
        requests, shards.count, _aggregate_word_counts, message_schema("totals")
    )
    result_columns = _BASELINE_COLUMNS
    stats_ddl = "n_tokens long, n_known long, log_counts double, share double"
    scorer = model and model.reader
    if model:
        responses = responses.unionByName(
            _probe_filter_levels(shards, model), allowMissingColumns=True
        )
        result_columns = (*result_columns, "score")
        stats_ddl = f"{stats_ddl}, score double"
    schema = build_result_schema(flagged_docs.select("doc", "trains"), stats_ddl)

    def evaluate_shard(_: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
        scores = _score_shard(scorer, rows, replies) if scorer else {}
        return build_result_table(
            rows, schema, _compute_unigram_stats(rows, replies) | scores
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        doc_stats = materialise_as_parquet(
            shards.map_with(responses, evaluate_shard, schema)
        )
    # Each occurrence of a word contributes 1 / c, so the shares sum to the vocabulary size.
    train_totals = (
        doc_stats.filter("trains").agg(F.sum("n_tokens"), F.sum("share")).first()
    )
    n_tokens, n_distinct = (round(total or 0) for total in train_totals)
    log_total = math.log10(n_tokens + 0.5 * (n_distinct + 1))
    baseline_exprs = {
        "train_tokens": lit(n_tokens).cast("long"),
        "base_score": col("log_counts") - col("n_tokens") * log_total,
    }
    return _flatten_doc(doc_stats.withColumns(baseline_exprs), result_columns)


def _flatten_doc(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Flatten the ``doc`` struct and append ``result_columns``, dropping same-named fields."""
    doc_fields = df.select("doc.*").drop(*result_columns).columns
    return df.select(
        *[col("doc").getField(name).alias(name) for name in doc_fields], *result_columns
    )


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the offsets that delimit each text's tokens."""
    words = texts.lower().words()
    return np.insert(
        words.prints, words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class _NgramKeyEncoder:
    """Encodes n-grams as filter keys, using a separate range of slices for each order."""

    order: int
    slices_per_order: int

    @property
    def n_slices(self) -> int:
        return self.order * self.slices_per_order

    def ending_at(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order, the key of the n-gram ending at each token and a validity mask."""
        positions = concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
        hashes = np.zeros_like(tokens)
        for context_len in range(self.order):
            # The array finishes with an end token, so rolling also puts one before the first text.
            hashes = splitmix64(np.roll(hashes, 1) + tokens)
            slice_ids = (
                hash_to_range(hashes, self.slices_per_order)
                + context_len * self.slices_per_order
            )
            yield slice_ids.view(
                np.uint64
            ) << 32 | hashes & 0xFFFFFFFF, positions + 1 >= context_len

    def tallied(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per order, the sorted distinct n-gram keys and their counts."""
        keys_by_chunk = [
            [keys[is_valid] for keys, is_valid in self.ending_at(*_tokens(chunk))]
            for chunk in texts.chunks()
        ]
        return (unique_counts(np.concatenate(parts)) for parts in zip(*keys_by_chunk))


@dataclass(frozen=True)
class _NgramScorer:
    """Scores texts from filter levels by interpolating smoothed unigrams with higher orders."""

    keys: _NgramKeyEncoder
    form: NgramConfig
    n_tokens: int
    n_distinct: int

    def scores(
        self, texts: Texts, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        parts = [
            self._chunk_scores(*_tokens(chunk), lookup_levels)
            for chunk in texts.chunks()
        ]
        return np.concatenate([np.zeros(0), *parts])

    def _chunk_scores(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        def estimate_counts(keys: np.ndarray, order: int) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            return self.form.typical_counts(order)[lookup_levels(unique_keys)][inverse]

        ngrams = self.keys.ending_at(tokens, bounds)
        counts = estimate_counts(next(ngrams)[0], 1)
        probs = np.minimum(
            (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1)), 1
        )
        for order, (keys, is_valid) in enumerate(ngrams, 2):
            context_counts = np.roll(counts, 1) * is_valid
            # An n-gram is no more frequent than its prefix or suffix. This bound avoids most
            # lookups and false positives.
            counts = np.minimum(counts, context_counts)
            candidates = np.flatnonzero(counts)
            counts[candidates] = np.minimum(
                counts[candidates], estimate_counts(keys[candidates], order)
            )
            weight_per_count = self.form.weight / (
                context_counts + self.form.half_trust_count
            )
            probs = (
                weight_per_count * counts
                + (1 - weight_per_count * context_counts) * probs
            )
        return segment_sums(np.log10(probs), bounds)


def _count_ngrams(
    keys: _NgramKeyEncoder, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for column in coalesce_batches((batch["text"] for batch in batches), shard_bytes):
        for texts in Texts.of(column).chunks(2 * shard_bytes):
            for unique_keys, counts in keys.tallied(texts):
                entries = {"keys": unique_keys.astype(np.uint32), "counts": counts}
                yield from pack_numbers(unique_keys >> 32, 0, **entries).to_batches()


def _build_filter_slice(
    keys: _NgramKeyEncoder, form: NgramConfig, number: int, parcels: pa.Table
) -> pa.Table:
    entries = np.sort(
        unpack_numbers(parcels, "keys") << 32 | unpack_numbers(parcels, "counts")
    )
    bounds = run_bounds(entries >> 32)
    counts = segment_sums((entries & 0xFFFFFFFF).view(np.int64), bounds)
    thresholds = form.least_counts(number // keys.slices_per_order + 1)[:MAX_LEVEL]
    unique_keys = entries[bounds[:-1]] >> 32 | np.uint64(number << 32)
    bits = build_slice(
        unique_keys, np.searchsorted(thresholds, counts, "right"), form.bits_per_item
    )
    stats = {"n_distinct": len(counts), "n_total": counts.sum()}
    return pa.Table.from_pylist([{"slice": np.int32(number), "bits": bits} | stats])


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    def score(_: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
        return build_result_table(rows, schema, _score_shard(scorer, rows, replies))

    shards = Shards.of(docs)
    schema = build_result_schema(docs, "score double")
    scorer = model.reader
    return shards.map_with(_probe_filter_levels(shards, model), score, schema)


def _probe_filter_levels(shards: Shards, model: LanguageModel) -> DataFrame:
    """Look up each shard's keys in the filter slices and return replies with their ``levels``."""
    keys = model.reader.keys

    def build_requests(shard: int, rows: pa.Table) -> pa.Table:
        lookup_keys = _shard_keys(keys, rows)
        return pack_numbers(
            lookup_keys >> 32, shard, keys=lookup_keys.astype(np.uint32)
        )

    def probe_slice(number, filter_slice, slice_requests):
        def lookup_levels(low_bits: np.ndarray) -> np.ndarray:
            return LogFrequencyFilter.of(filter_slice).levels(
                low_bits | number[0].as_py() << 32
            )

        return reply_with_numbers(
            slice_requests, "keys", number[0].as_py(), levels=lookup_levels
        )

    requests = shards.map(build_requests, message_schema("keys"))
    grouped_slices = group_evenly(model.slices, "slice", keys.n_slices)
    cogrouped = grouped_slices.cogroup(group_evenly(requests, "address", keys.n_slices))
    return cogrouped.applyInArrow(probe_slice, message_schema("levels"))


def _shard_keys(keys: _NgramKeyEncoder, docs: pa.Table) -> np.ndarray:
    """Return a shard's sorted distinct keys across all n-gram orders."""
    return np.concatenate(
        [unique_keys for unique_keys, _ in keys.tallied(Texts.of(docs["text"]))]
    )


def _score_shard(scorer: _NgramScorer, docs: pa.Table, replies: pa.Table) -> dict:
    keys = _shard_keys(scorer.keys, docs)
    levels = unpack_numbers(replies, "levels").astype(np.uint8)
    scores = scorer.scores(
        Texts.of(docs["text"]),
        lambda lookup_keys: levels[np.searchsorted(keys, lookup_keys)],
    )
    return {"score": scores}


def _build_shard_vocabulary(
    docs: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted vocabulary, each token's index into it, and the text offsets."""
    tokens, bounds = _tokens(Texts.of(docs["text"]))
    return *np.unique(tokens, return_inverse=True), bounds


def _count_words(n_buckets: int, shard: int, docs: pa.Table) -> pa.Table:
    words, token_ids, bounds = _build_shard_vocabulary(docs)
    is_training = np.repeat(docs["trains"].to_numpy(), np.diff(bounds))
    counts = np.bincount(token_ids[is_training], minlength=len(words))
    return pack_numbers(
        hash_to_range(words, n_buckets), shard, words=words, counts=counts
    )


def _aggregate_word_counts(bucket: int, parcels: pa.Table) -> pa.Table:
    """Reply to each request with the global counts of its words, in request order."""

    def sum_counts(words: np.ndarray) -> np.ndarray:
        _, inverse = np.unique(words, return_inverse=True)
        return np.bincount(inverse, unpack_numbers(parcels, "counts")).astype(np.int64)[
            inverse
        ]

    return reply_with_numbers(parcels, "words", bucket, totals=sum_counts)


def _compute_unigram_stats(docs: pa.Table, replies: pa.Table) -> dict:
    _, token_ids, bounds = _build_shard_vocabulary(docs)
    totals = unpack_numbers(replies, "totals")
    return {
        "n_tokens": np.diff(bounds),
        "n_known": segment_sums((totals > 0)[token_ids], bounds),
        "log_counts": segment_sums(np.log10(totals + 0.5)[token_ids], bounds),
        "share": segment_sums((1 / np.maximum(totals, 1))[token_ids], bounds),
    }
