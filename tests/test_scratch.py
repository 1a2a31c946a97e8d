"""Tests that intermediate results are stored in the shared scratch directory or can be recomputed."""

from unittest.mock import Mock

import pytest

from roomclime.sources.scratch import (
    cached,
    materialise,
    new_scratch_path,
    get_scratch_dir,
    materialise_as_parquet,
)


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=settings)


def test_materialise_creates_reliable_checkpoint_independent_of_source(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before\n")
    checkpointed_df = materialise(spark.read.text(str(source)))
    source.write_text("after!\n")
    assert checkpointed_df.first().value == "before"
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_tables_are_written_to_unique_paths_under_scratch_dir(spark):
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    files = materialise_as_parquet(spark.range(3)).inputFiles()
    assert files
    assert all(get_scratch_dir(spark).removeprefix("file:") in file for file in files)


def test_scratch_dir_is_read_from_session_config():
    assert (
        get_scratch_dir(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_dir(make_mock_session(master, {}))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(InterruptedError), cached(df):
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert not df.storageLevel.useDisk
