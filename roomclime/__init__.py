"""Temperature and humidity reports for any number of rooms, built on Spark."""

from roomclime.operators.cleaning import clean_uploads, valid_readings
from roomclime.plans.export import export_report
from roomclime.plans.refresh import refresh_report
from roomclime.session import build_session
from roomclime.settings import ComfortBand
from roomclime.sources.store import TableStore

__all__ = [
    "ComfortBand",
    "TableStore",
    "build_session",
    "clean_uploads",
    "export_report",
    "refresh_report",
    "valid_readings",
]
