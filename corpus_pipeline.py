"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
Extra columns pass through regardless of name, including nulls. Long texts are never truncated,
and empty input yields empty output at every stage. The first stage drops null and empty texts and
the second drops duplicate rows, but every stage accepts them, as described in its docstring.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from roomclime.llm.decontamination import drop_contaminated
from roomclime.llm.jaccard_join import drop_near_duplicates
from roomclime.llm.packing import pack_documents
from roomclime.llm.quality import drop_low_quality
from roomclime.llm.queries import WORD_END_ID, WORD_TOKENIZER
from roomclime.llm.substring_dedup import remove_repeated_windows
from roomclime.llm.tables import read_corpus_table
from roomclime.llm.tokenizing import tokenizer_path
from roomclime.session import build_session
from roomclime.sources.scratch import materialise_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts.

    Only the text is checked, so duplicate rows get the same result and null ids have no effect.
    """
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null ids rank last, and identical rows are reduced to one. Texts without words are all kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word windows, and drop documents that lose all their words.

    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged, including
    null and empty texts. Null ids sort first, and one copy of each duplicate row is kept intact.
    """
    passthrough_struct = struct("*").dropFields("text").alias("doc")
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", passthrough_struct)
    )
    columns = {name: col("doc").getField(name) for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.select(*[column.alias(name) for name, column in columns.items()])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows get the same result, and null ids have no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids in document id order, as segments of sequences of up to 2,048 tokens.

    Duplicate rows are packed too. Null ids sort first, and a null text yields a single end token.
    """
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), WORD_END_ID)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean and pack documents for training."
    )
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
