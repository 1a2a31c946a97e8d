"""Distribute this library to the Python workers on the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from roomclime.sources.filesystem import Folder
from roomclime.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package sources to current and future executors, once per application.

    Skipped if the package was loaded from an archive, as with ``--py-files``: executors have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"{_PACKAGE_DIR.name}-sources.zip"
    folder.create_bytes(name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri()}/{name}")
    _shipped_app_ids.add(sc.applicationId)
