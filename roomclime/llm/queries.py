"""Queries that run the operators with default settings on a data directory's ``documents`` table.

Each query reports on every document, with digests in place of texts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from roomclime.llm import language_model, token_files
from roomclime.llm.decontamination import find_contamination
from roomclime.llm.jaccard_join import similarity_classes
from roomclime.llm.licenses import scan_licenses
from roomclime.llm.packing import pack_documents
from roomclime.llm.quality import BASE_RULES, assess_quality
from roomclime.llm.substring_dedup import remove_repeated_windows
from roomclime.llm.suffix_dedup import remove_repeated_strings
from roomclime.llm.tables import read_corpus_table
from roomclime.llm.token_counts import count_tokens
from roomclime.llm.tokenizing import tokenizer_path
from roomclime.sources.scratch import new_scratch_path

# Tokenizer file names, relative to TOKENIZER_DIR, and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_strings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of every piece."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer, WORD_END_ID, with_ids=False
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and licence notices in each document."""
    return scan_licenses(_read_texts(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than 512 tokens."""
    return count_tokens(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    ).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text counts and quality rule results for each document.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    base_measures = lit([rule.measure for rule in BASE_RULES])
    return assess_quality(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("broken_rules", base_measures).alias("base_failed"),
        *("kept", "n_stop_words", "n_lines"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce("longest_match.n_words", lit(0)).alias("longest_match_words"),
        col("longest_match.start").alias("longest_match_start"),
        col("longest_match.item_id").alias("longest_match_item"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count (Jaccard 0.8, five-word shingles)."""
    return similarity_classes(_read_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on an 80% split and with a word-count baseline."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = _read_texts(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    is_training = ~col("held_out")
    model = language_model.train_model(docs.filter(is_training))
    return language_model.evaluate_model(docs, model, is_training)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return per-document removal statistics."""
    text = coalesce("text", lit(""))
    normalised_text = trim(
        regexp_replace(text, r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and report on each document."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(
        _read_texts(spark, data_dir), tokenizer, BYTE_END_ID, output_dir
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
