"""Tests for CSV field parsing. The malformed values are synthetic."""

import pytest
from pyspark.sql.functions import col, transform

from roomclime.functions.cells import (
    finite_or_null,
    parse_number,
    parse_time,
    split_cells,
    unquote,
)
from roomclime.session import session_settings
from tests.support import parse_ts, make_dataframe


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def read(spark, texts, parser) -> dict:
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parses_day_first_timestamps_without_shifting(spark):
    expected = {
        "01/02/2026 00:00": parse_ts("2026-02-01 00:00"),
        "13/2/2026 7:05:09": parse_ts("2026-02-13 07:05:09"),
        "  29/02/2024 23:59:59 ": parse_ts("2024-02-29 23:59:59"),
        "9/3/2025 2:30": parse_ts("2025-03-09 02:30"),
        "10/10/1582 12:00": parse_ts("1582-10-10 12:00"),
    }
    assert read(spark, expected, parse_time) == expected


def test_invalid_timestamps_parse_to_null(spark):
    invalid_dates = [
        "31/02/2026 0:00",
        "0/1/2026 0:00",
        "1/13/2026 0:00",
        "1/1/0000 0:00",
    ]
    invalid_times = ["1/1/2026 24:00", "1/1/2026 9:60", "1/1/2026 9:00:60"]
    unsupported_formats = [
        "2024-06-03 10:15",
        "03/06/24 10:15",
        "1/1/2026",
        "1/1/2026 9:00 p. m.",
    ]
    malformed = [
        "",
        " ",
        None,
        "1/1/2026 9:00\n",
        "x\n1/1/2026 9:00",
        "\t1/1/2026 9:00",
        "$1",
    ]
    texts = invalid_dates + invalid_times + unsupported_formats + malformed
    assert read(spark, texts, parse_time) == dict.fromkeys(texts)


def test_parses_additional_timestamp_formats(spark):
    expected = {
        "1/2/2026 0:00": parse_ts("2026-02-01 00:00"),
        " 2025-03-09 02:30 ": parse_ts("2025-03-09 02:30"),
        "03.11.2024 1:30 AM": parse_ts("2024-11-03 01:30"),
        "2025-02-30 10:00": None,
        "2025-3-9 2:30": None,
        "2025-03-09 02:30 junk": None,
    }
    formats = ["yyyy-MM-dd HH:mm", "dd.MM.yyyy h:mm a"]
    assert read(spark, expected, lambda cell: parse_time(cell, formats)) == expected


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "21": 21.0,
        "+21.": 21.0,
        ".5": 0.5,
        " -3.5 ": -3.5,
        "2.1E+01": 21.0,
        "1e-400": 0.0,
    }
    invalid = [
        "19,6",
        "68F",
        "2d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1 2",
        ".",
        "",
        "21\n",
        None,
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "\N{ARABIC-INDIC DIGIT TWO}", "1" * 50_000 + "x"]
    )
    assert (
        read(spark, expected, lambda cell: finite_or_null(parse_number(cell)))
        == expected
    )


def test_splits_lines_on_unquoted_commas(spark):
    long_cell = 'a,"" ' * 20_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c,"",",",': ["a,b", "c", "", ",", ""],
        '"say ""a,b""",1': ['say ""a,b""', "1"],
        f'"{long_cell}",2': [long_cell, "2"],
    }
    assert (
        read(spark, expected, lambda line: transform(split_cells(line), unquote))
        == expected
    )
