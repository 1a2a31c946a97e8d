import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from roomclime.operators.skew import BROADCAST_BYTES, SKEW_THRESHOLD_ROWS
from roomclime.queries.catalogue import QUERIES
from roomclime.session import build_session, session_settings
from roomclime.sources.store import TableStore
from tests import awkward
from tests.support import get_physical_plan, collect_sorted_rows, parse_row_timestamps


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward.write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale query plans by lowering the skew threshold and disabling broadcasts."""
    settings = {
        SKEW_THRESHOLD_ROWS: "40",
        BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a catalogue query on the given ``readings`` and other tables."""

    def run_query(
        name: str, readings: list[tuple], **tables: list[tuple]
    ) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp(name)
        awkward.write_rows(
            data_dir, {"readings": parse_row_timestamps(readings)} | tables
        )
        return collect_sorted_rows(QUERIES[name](spark, str(data_dir)))

    return run_query


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every write, checkpoint and collect during a test."""
    plans, df_class = [], type(spark.range(0))

    def spy_on(cls: type, method_name: str) -> None:
        def wrapper(self, *args, **kwargs):
            plans.append(
                get_physical_plan(self._df if cls is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        original_method = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, wrapper)

    for cls, method_names in {
        DataFrameWriter: "save parquet",
        df_class: "checkpoint collect",
    }.items():
        for method_name in method_names.split():
            spy_on(cls, method_name)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
