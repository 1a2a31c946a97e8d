"""Tests that every query with a reference SQL statement matches its result in DuckDB."""

from pathlib import Path

import pytest

from roomclime.queries import sql
from roomclime.queries.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_reference_sql,
)

QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in Path(sql.__file__).parent.glob("*.sql")}
)


def assert_matches_reference(spark, name: str, data_dir: str) -> None:
    actual = QUERIES[name](spark, data_dir)
    expected = run_reference_sql(name, data_dir)
    assert actual.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_sample_data(spark, sample_dir, name):
    assert_matches_reference(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_edge_cases(spark, awkward_dir, name):
    assert_matches_reference(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_sql_dependency_can_be_overridden(awkward_dir, tmp_path):
    uses_directive = "-- uses: valid_readings = valid_uploads, room_summary"
    (tmp_path / "uploaded.sql").write_text(
        f"{uses_directive}\nSELECT sum(n) FROM room_summary\n"
    )
    total = run_sql(sql.load_statement("uploaded", tmp_path), awkward_dir)
    assert collect_sorted_rows(total) == [
        (run_reference_sql("valid_uploads", awkward_dir).num_rows,)
    ]
