"""Commands that load uploads into tables in streaming or batch mode."""

from argparse import ArgumentError, ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomclime.operators.cleaning import clean_uploads, valid_readings
from roomclime.plans import incremental
from roomclime.plans.live_report import merge_into_report
from roomclime.plans.retention import store_history
from roomclime.sources.scratch import cached
from roomclime.sources.store import TableStore
from roomclime.sources.tables import read_parquet
from roomclime.streaming import alerts, cards, cutoff, ingest, report, series
from roomclime.streaming.uploads import run_available_now, read_uploads, start

_STREAMS = {
    "ingest": ingest.ingest_stream,
    "report": report.report_stream,
    "hourly": series.hourly_stream,
    "hourly-cutoff": cutoff.hourly_cutoff_stream,
    "weekly": series.weekly_stream,
    "comparison": series.comparison_stream,
    "day-vs-typical": series.day_vs_typical_stream,
    "home-cards": cards.home_cards_stream,
    "alerts": alerts.alerts_stream,
}

_MERGED_TABLES = {
    "readings": incremental.store_readings,
    "hourly": incremental.store_hourly,
    "detail": incremental.store_detail,
    "day_bands": incremental.store_day_bands,
    "report": partial(merge_into_report, batch_name="history"),
}
_STORED_TABLES = _MERGED_TABLES | {"history": store_history}


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream uploads from a directory to keep tables up to date."""
    build_stream = _STREAMS[args.name]
    if args.name == "day-vs-typical":
        typical_df = TableStore(spark, _get_required_arg(args, "report")).read(
            "typical_day"
        )
        build_stream = partial(build_stream, typical=typical_df)
    uploads = read_uploads(spark, args.inbox, args.format, args.files_per_batch)
    stream = build_stream(uploads, TableStore(spark, args.output))
    if args.every is None:
        run_available_now(spark, stream)
    else:
        start(spark, stream.trigger(processingTime=args.every)).awaitTermination()


def _run_store(spark: SparkSession, args: Namespace) -> None:
    """Publish a table from historical readings, for later incremental merges or retention."""
    _STORED_TABLES[args.table](
        TableStore(spark, args.output), _load_history(spark, args)
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of uploads into a table published by the store command. Idempotent."""
    store = TableStore(spark, args.output)
    uploads = clean_uploads(read_parquet(spark, args.uploads, "upload_rows"))
    match args.table:
        case "readings":
            incremental.upsert_uploads(store, uploads)
        case "hourly":
            incremental.merge_into_hourly(
                store, uploads, _get_required_arg(args, "batch")
            )
        case "detail":
            incremental.backfill_detail(store, _load_history(spark, args), uploads)
        case "day_bands":
            incremental.merge_into_day_bands(
                store, uploads, _get_required_arg(args, "batch")
            )
        case "report":
            with cached(uploads):
                merge_into_report(store, uploads, _get_required_arg(args, "batch"))


def _load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return valid_readings(
        read_parquet(spark, _get_required_arg(args, "history"), "readings")
    )


def _get_required_arg(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise ArgumentError(None, f"this needs --{option}")
    return getattr(args, option)


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument("inbox", help="folder in which uploads appear")
    parser.add_argument("output", help="folder in which the tables are published")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--every", help='keep running, like "1 minute" (default: catch up, stop)'
    )
    parser.add_argument(
        "--report", help="for day-vs-typical: the report with the typical day"
    )


def _add_store_args(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=_STORED_TABLES)
    parser.add_argument("history", help="Parquet files of readings")
    parser.add_argument("output", help="folder in which the table is published")


def _add_merge_args(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=_MERGED_TABLES)
    parser.add_argument("uploads", help="Parquet files of upload_rows")
    parser.add_argument("output", help="folder in which the table is published")
    parser.add_argument(
        "--batch", help="for hourly, day_bands and report: a name; counts once"
    )
    parser.add_argument(
        "--history", help="for detail: all readings before these uploads"
    )


# Maps each command to its handler, followed by the functions that add its arguments.
COMMANDS = {
    "stream": (_run_stream, _add_stream_args),
    "store": (_run_store, _add_store_args),
    "merge": (_run_merge, _add_merge_args),
}
