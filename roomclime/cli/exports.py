"""Commands that read a directory of CSV exports."""

from argparse import ArgumentParser, Namespace
from dataclasses import astuple
from datetime import date

from pyspark.sql import SparkSession

from roomclime.operators.ingest import archive_lines
from roomclime.plans.export import export_report
from roomclime.plans.ingest import ingest_files, ingest_rooms, quarantine_lines
from roomclime.plans.refresh import refresh_report, refresh_rooms
from roomclime.settings import DEFAULT_BAND, DEFAULT_STRIDE, ComfortBand
from roomclime.sources.csv_files import CsvFiles
from roomclime.sources.scratch import cached
from roomclime.sources.store import TableStore
from roomclime.sources.tables import read_room_list


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the nine report tables from the rooms' CSV files."""
    refresh_report(
        **_job(spark, args), stride=args.stride, band=ComfortBand(*args.band)
    )


def _run_refresh_rooms(spark: SparkSession, args: Namespace) -> None:
    """Rebuild only the listed rooms of a published report."""
    refresh_rooms(**_job(spark, args))


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export each room's full report as one JSON line, and print the output path."""
    band = ComfortBand(*args.band)
    print(
        export_report(
            **_job(spark, args), stride=args.stride, band=band, days=args.days
        )
    )


def _run_ingest_rooms(spark: SparkSession, args: Namespace) -> None:
    """Load the listed rooms' CSV files into one table of readings."""
    rooms = read_room_list(spark, args.room_list)
    ingest_rooms(
        rooms, _load_csv_files(spark, args), TableStore(spark, args.output), args.strict
    )


def _run_ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Load every CSV file in a directory as a sorted time series, regardless of the room list."""
    ingest_files(_load_csv_files(spark, args), TableStore(spark, args.output))


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """List every CSV line rejected during ingestion, with its location and rejection reasons."""
    with cached(archive_lines(_load_csv_files(spark, args))) as lines:
        quarantine_lines(lines, TableStore(spark, args.output), args.time_formats)


def _load_csv_files(spark: SparkSession, args: Namespace) -> CsvFiles:
    return CsvFiles.from_folder(spark, args.input, args.time_formats)


def _job(spark: SparkSession, args: Namespace) -> dict:
    return {
        "room_list": read_room_list(spark, args.room_list),
        "input_dir": args.input,
        "output_dir": args.output,
        "strict": args.strict,
        "time_formats": args.time_formats,
    }


def _add_room_list_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "room_list", help="CSV or Parquet file of entry_no, room and file_path"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail if a file lacks a header"
    )


def _add_io_args(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="folder of CSV files")
    parser.add_argument("output", help="folder in which the tables are published")
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        dest="time_formats",
        metavar="PATTERN",
        help='also read times like "yyyy-MM-dd HH:mm"; may be repeated',
    )


def _add_settings_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stride",
        type=int,
        default=DEFAULT_STRIDE,
        help="keep every n-th reading in the day detail (default: %(default)s)",
    )
    parser.add_argument(
        "--band",
        type=float,
        nargs=4,
        default=astuple(DEFAULT_BAND),
        metavar=("T_LO", "T_HI", "H_LO", "H_HI"),
        help="comfortable temperature and humidity (default: %(default)s)",
    )


def _add_date_range_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="use only the readings of these days, given like 2026-01-31",
    )


# Maps each command to its handler, followed by the functions that add its arguments.
COMMANDS = {
    "refresh": (_run_refresh, _add_room_list_args, _add_io_args, _add_settings_args),
    "refresh-rooms": (_run_refresh_rooms, _add_room_list_args, _add_io_args),
    "export": (
        _run_export,
        _add_room_list_args,
        _add_io_args,
        _add_settings_args,
        _add_date_range_arg,
    ),
    "ingest-rooms": (_run_ingest_rooms, _add_room_list_args, _add_io_args),
    "ingest-files": (_run_ingest_files, _add_io_args),
    "quarantine": (_run_quarantine, _add_io_args),
}
