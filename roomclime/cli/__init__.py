"""Build temperature and humidity reports from logger exports."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roomclime.cli import exports, results, uploads
from roomclime.plans.ingest import IngestError
from roomclime.session import build_session
from roomclime.sources.store import NotPublishedError, ReservedTableError

# Errors the user can fix, reported as a message without a traceback.
_INPUT_ERRORS = (
    argparse.ArgumentError,
    OSError,
    IngestError,
    NotPublishedError,
    ReservedTableError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="roomclime", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_builders) in (
        exports.COMMANDS | uploads.COMMANDS | results.COMMANDS
    ).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_builders:
            add_args(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("roomclime").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except _INPUT_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
