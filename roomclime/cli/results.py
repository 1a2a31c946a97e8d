"""Commands for running queries and for inspecting and maintaining published tables."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from roomclime.plans.changes import publish_changes
from roomclime.plans.export import export_by_month
from roomclime.plans.retention import retire
from roomclime.queries.catalogue import QUERIES
from roomclime.sources.store import TableStore


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.order_by:
        result = result.orderBy(args.order_by, ascending=not args.descending)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """List the tables that a job has published, or show the first rows of one."""
    snapshot = TableStore(spark, args.store).snapshot()
    if args.table is None:
        for name in snapshot:
            print(name, *snapshot.folders(name), sep="\t")
    else:
        snapshot.read(args.table).show()


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each updated table into one directory, and print the unused directories."""
    store = TableStore(spark, args.store)
    store.compact()
    for folder in store.unused_folders():
        print(folder)


def _run_export_months(spark: SparkSession, args: Namespace) -> None:
    """Export a published report as JSON Lines partitioned by month, and print the output path."""
    print(
        export_by_month(
            TableStore(spark, args.store).snapshot(), TableStore(spark, args.output)
        )
    )


def _run_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish a report's changes since an earlier version, and show the first rows."""
    publish_changes(TableStore(spark, args.store), args.since, args.until).show()


def _run_retire(spark: SparkSession, args: Namespace) -> None:
    """Replace historical readings before the cutoff date with hourly aggregates."""
    retire(TableStore(spark, args.store), args.cutoff)


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    parser.add_argument("data_dir", help="folder of <table>.parquet")
    parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    parser.add_argument("--descending", action="store_true")
    parser.add_argument(
        "--output", help="new folder for the result (default: show some rows)"
    )


def _add_store_arg(parser: ArgumentParser) -> None:
    parser.add_argument("store", help="output folder of a job")


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("table", nargs="?")


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="folder in which the export is published")


def _versions(parser: ArgumentParser) -> None:
    parser.add_argument("since", type=int, help="a version; they are numbered from 1")
    parser.add_argument("until", type=int, nargs="?", help="default: the latest")


def _add_cutoff_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "cutoff", type=date.fromisoformat, help="first day to keep, like 2026-01-01"
    )


# Maps each command to its handler, followed by the functions that add its arguments.
COMMANDS = {
    "query": (_run_query, _add_query_args),
    "show": (_run_show, _add_store_arg, _table),
    "compact": (_run_compact, _add_store_arg),
    "export-months": (_run_export_months, _add_store_arg, _add_output_arg),
    "changes": (_run_changes, _add_store_arg, _versions),
    "retire": (_run_retire, _add_store_arg, _add_cutoff_arg),
}
