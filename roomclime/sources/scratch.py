"""Fault-tolerant storage for intermediate results, so jobs survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from roomclime.session import is_local, session_settings
from roomclime.sources.filesystem import escape_glob_path

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="roomclime-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/roomclime/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared scratch directory."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, for iterative jobs.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after a dozen
    iterations Spark spends minutes on million-digit numbers. A Parquet table reports its real size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as it finishes.

    Otherwise, shuffle files accumulate across steps until the next garbage collection.
    """
    return session_settings(spark, {_SHUFFLE_CLEANUP: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
