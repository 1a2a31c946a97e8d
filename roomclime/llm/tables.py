"""Reader for corpus tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roomclime.sources.filesystem import escape_glob_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents`` or ``benchmark`` table, inferring the schema from its files."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))
