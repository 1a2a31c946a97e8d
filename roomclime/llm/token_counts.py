"""Token counting with a fast path for single-token words.

A word in the vocabulary is not always encoded as that token, since the merge rules may never
produce it. Each vocabulary string is therefore verified with the tokenizer once, on the driver.
Pre-tokens that match a verified string count as one token and skip the merge step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from tokenizers import Tokenizer, decoders

from roomclime.llm.arrays import KeyIndex, segment_sums
from roomclime.llm.texts import Texts
from roomclime.llm.tokenizing import Encoder, get_encoder, broadcast_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``. A special token that
    appears literally in a text counts as one token. Null and empty texts have a count of 0.

    Rows are counted independently, regardless of text length or id, so duplicate rows get equal
    counts and empty input produces empty output. Existing columns with the output names are
    overwritten, and all others pass through.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    single_tokens = Texts.of(
        pa.array(
            find_single_token_strings(Tokenizer.from_file(tokenizer_file)), pa.string()
        )
    )
    # The broadcast costs eight bytes per vocabulary entry.
    fingerprints_bc = spark.sparkContext.broadcast(
        single_tokens.fingerprints(single_tokens.bounds[:-1], single_tokens.bounds[1:])
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder(tokenizer_bc.value)
        single_token_index = KeyIndex.of(fingerprints_bc.value)
        for batch in batches:
            for texts in Texts.of(batch).chunks():
                yield pa.array(
                    _count_tokens_per_text(texts, encoder, single_token_index)
                )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts_df = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf("text")}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def find_single_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    decode = (tokenizer.decoder or decoders.ByteLevel()).decode
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = sorted(
        {decode([token.removesuffix(word_suffix)]) for token in tokenizer.get_vocab()}
    )
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return [text for text, encoding in zip(strings, encodings) if len(encoding) == 1]


def _count_tokens_per_text(
    texts: Texts, encoder: Encoder, single_token_index: KeyIndex
) -> np.ndarray:
    pre_tokens = encoder.pieces(texts)
    counts = np.ones(len(pre_tokens.prints), np.int64)
    unmatched_indices = np.flatnonzero(single_token_index.find(pre_tokens.prints) == 0)
    counts[unmatched_indices] = encoder.count(pre_tokens, unmatched_indices)
    return segment_sums(counts, pre_tokens.bounds)
