"""Common inputs shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roomclime.operators.cleaning import clean_uploads, valid_readings
from roomclime.operators.detail import daily_detail
from roomclime.operators.rollups import hourly_rollup
from roomclime.settings import REQUIRED_MEASURES
from roomclime.sources.scratch import new_scratch_path
from roomclime.sources.store import TableStore
from roomclime.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the stored history."""
    return valid_readings(read_table(spark, data_dir, "readings"))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid uploaded rows as typed readings."""
    return clean_uploads(read_table(spark, data_dir, "upload_rows"))


def hourly(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REQUIRED_MEASURES
) -> DataFrame:
    """Aggregate the stored history by hour, by default for temperature and humidity only."""
    return hourly_rollup(readings(spark, data_dir), columns)


def read_detail_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored history to detail points, with temperature and humidity only."""
    return daily_detail(readings(spark, data_dir), measures=REQUIRED_MEASURES)


def create_scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, new_scratch_path(spark, prefix))
