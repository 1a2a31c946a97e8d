"""Incremental jobs that merge new and late uploads into stored tables, writing only changed rows.

Each ``store_*`` function does a table's initial load from the history, and the function after it
updates that table. ``uploads`` are valid readings from
:func:`roomclime.operators.cleaning.clean_uploads`. Every update is safe to retry if interrupted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, to_date, when

from roomclime.functions import figures
from roomclime.functions.calendar import hour_start
from roomclime.functions.figures import Metric, Metrics
from roomclime.operators import sketches
from roomclime.operators.detail import daily_detail
from roomclime.operators.rollups import merge_hours, mergeable_hours
from roomclime.operators.skew import broadcast_if_small
from roomclime.settings import DEFAULT_STRIDE, READING_COLUMNS
from roomclime.sources.scratch import materialise, materialise_as_parquet
from roomclime.sources.store import Batch, NotPublishedError, TableStore

# Partition by day and room so that a batch reads only the affected partitions.
_PARTITION_COLUMNS = ["day", "room"]
_DAY_KEYS = ["room", "day"]
_HOUR_KEYS = [*_DAY_KEYS, "hour_start"]
_TIMESTAMP_KEYS = [*_HOUR_KEYS, "ts"]
_HOUR_OF_DAY_KEYS = ["room", "hour"]

# Uploaded rows with the same room and timestamp are deduplicated by keeping the highest version.
_VERSION_TYPE = "struct<received_at: timestamp_ntz, upload_id: bigint, line_no: bigint>"

_HOURLY_VALUES = ("n", "n_uploaded", "temp", "rh", "temp_min", "temp_max")


def store_readings(store: TableStore, readings: DataFrame) -> None:
    """Publish ``readings`` as the initial history into which uploads are later upserted."""
    history = _with_version(readings, lit(None)).withColumn("origin", lit("stored"))
    _publish_table(store, "readings", history, _PARTITION_COLUMNS)


def upsert_uploads(store: TableStore, uploads: DataFrame) -> None:
    """Upsert the latest upload per room and timestamp, replacing all stored rows with that key.

    Stored rows keep their upload version, so batches can arrive out of order or be replayed.
    Only stored rows in the hours affected by the batch are shuffled.
    """
    batch = materialise_as_parquet(
        _with_version(uploads, struct("received_at", "upload_id", "line_no"))
    )
    latest_first = Window.partitionBy(*_TIMESTAMP_KEYS).orderBy(desc("version"))
    # Deduplication and the join with the stored rows share one shuffle.
    latest_uploads = batch.withColumn("age", row_number().over(latest_first)).filter(
        "age = 1"
    )
    draft = store.draft()
    affected_hours = broadcast_if_small(batch.select(*_HOUR_KEYS).distinct())
    stored = (
        draft.read("readings", only=affected_hours)
        .select(*_TIMESTAMP_KEYS, "origin", col("version").alias("stored_version"))
        .distinct()
    )
    origin = when(col("origin") != "inserted", "updated").otherwise("inserted")
    changes = (
        latest_uploads.join(stored, _TIMESTAMP_KEYS, "left")
        .filter("stored_version is null or stored_version < version")
        .withColumn("origin", origin)
        .drop("age", "stored_version")
    )
    draft.upsert("readings", changes, _TIMESTAMP_KEYS)
    draft.publish()


def read_stored_readings(store: TableStore) -> DataFrame:
    """Return current readings with their ``origin``: ``stored``, ``updated`` or ``inserted``."""
    return store.snapshot().reconciled("readings").select(*READING_COLUMNS, "origin")


def store_hourly(store: TableStore, readings: DataFrame) -> None:
    """Publish the ``hourly`` table, including the exact sums needed for later merges."""
    hours = mergeable_hours(
        readings, _hourly_aggregates(uploaded=False), _HOURLY_VALUES
    )
    _publish_table(store, "hourly", _with_day(hours), _PARTITION_COLUMNS)


def merge_into_hourly(store: TableStore, uploads: DataFrame, batch_name: str) -> None:
    """Add uploads to the hourly aggregates as extra readings. Idempotent per ``batch_name``."""
    draft = store.draft()
    batch = Batch(f"hourly/{batch_name}")
    if draft.has_applied(batch):
        return
    metrics = _hourly_aggregates(uploaded=True)
    incoming = materialise(_with_day(mergeable_hours(uploads, metrics, _HOURLY_VALUES)))
    stored = draft.read("hourly", only=broadcast_if_small(incoming.select(*_HOUR_KEYS)))
    merged = merge_hours(stored.unionByName(incoming), metrics, _HOURLY_VALUES)
    draft.upsert("hourly", _with_day(merged), _HOUR_KEYS)
    draft.publish(batch)


def read_stored_hourly(store: TableStore) -> DataFrame:
    """Return current hourly values. ``n`` counts all readings, ``n_uploaded`` only uploaded ones."""
    return store.read("hourly").select("room", "hour_start", *_HOURLY_VALUES)


def store_detail(
    store: TableStore, readings: DataFrame, stride: int = DEFAULT_STRIDE
) -> None:
    """Publish the ``detail`` table. ``rebuilt`` flags days later replaced by a backfill."""
    draft = store.draft()
    draft.replace(
        "detail", daily_detail(readings, stride).withColumn("rebuilt", lit(False))
    )
    draft.properties["detail_stride"] = stride
    draft.publish()


def backfill_detail(
    store: TableStore, history: DataFrame | TableStore, uploads: DataFrame
) -> None:
    """Downsample each affected room-day again, since one late row shifts all subsequent points.

    ``history`` holds all readings received before these uploads. A DataFrame is scanned once. For
    a store written by :func:`store_readings`, only the affected days' partitions are read.
    """
    draft = store.draft()
    if "detail" not in draft:
        raise NotPublishedError(f"no detail has been stored in {store.root}")
    day = to_date("ts").alias("day")
    late_readings = materialise(uploads.select(*READING_COLUMNS))
    affected_days = broadcast_if_small(late_readings.select("room", day).distinct())
    if isinstance(history, TableStore):
        existing = history.snapshot().read("readings", only=affected_days)
    else:
        # This lower bound lets the scan skip data from before the earliest affected day.
        first_day = late_readings.agg(
            to_date(F.min("ts")).cast("timestamp_ntz")
        ).scalar()
        recent = history.filter(col("ts") >= first_day).select(*READING_COLUMNS, day)
        existing = recent.join(affected_days, _DAY_KEYS, "left_semi")
    combined = materialise_as_parquet(
        existing.select(*READING_COLUMNS).unionByName(late_readings)
    )
    rebuilt = daily_detail(combined, draft.properties["detail_stride"])
    draft.upsert("detail", rebuilt.withColumn("rebuilt", lit(True)), _DAY_KEYS)
    draft.publish()


def store_day_bands(store: TableStore, readings: DataFrame) -> None:
    """Publish ``day_bands``: a percentile sketch for each room and hour of the day."""
    _publish_table(store, "day_bands", sketches.day_band_sketches(readings), ["room"])


def merge_into_day_bands(
    store: TableStore, uploads: DataFrame, batch_name: str
) -> None:
    """Merge uploads into the sketches without reading history. Idempotent per ``batch_name``."""
    draft = store.draft()
    batch = Batch(f"day_bands/{batch_name}")
    if draft.has_applied(batch):
        return
    incoming = materialise(sketches.day_band_sketches(uploads))
    stored = draft.read(
        "day_bands", only=broadcast_if_small(incoming.select(*_HOUR_OF_DAY_KEYS))
    )
    merged = sketches.merge_day_band_sketches(stored.unionByName(incoming))
    draft.upsert("day_bands", merged, _HOUR_OF_DAY_KEYS)
    draft.publish(batch)


def _with_version(readings: DataFrame, version: Column) -> DataFrame:
    hour = hour_start("ts").alias("hour_start")
    typed_version = version.cast(_VERSION_TYPE).alias("version")
    return _with_day(readings.select(*READING_COLUMNS, hour, typed_version))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", to_date("hour_start"))


def _hourly_aggregates(uploaded: bool) -> Metrics:
    n_uploaded = {"n_uploaded": Metric(lit(int(uploaded)), F.sum)}
    return (
        figures.count()
        | n_uploaded
        | figures.sum_count_metrics("temp", "rh")
        | figures.min_max_metrics("temp")
    )


def _publish_table(
    store: TableStore, name: str, df: DataFrame, partition_by: list[str]
) -> None:
    draft = store.draft()
    draft.partition(name, partition_by)
    draft.replace(name, df)
    draft.forget_batches(f"{name}/")
    draft.publish()
