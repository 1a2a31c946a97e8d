"""A versioned table store with atomic multi-table commits.

Data files are immutable. Each write is an ordinary Spark write to a new directory, a *layer*,
and becomes visible only once a versioned manifest references it::

    <root>/_versions/0000000002.json
    <root>/hourly_rollup/layer=0000000001-5f3a…/part-….parquet
    <root>/hourly_rollup/layer=0000000002-c07e…/part-….parquet

A failed job therefore leaves the last version readable and needs no rollback, and an upsert writes
only the changed rows. A store supports one writer at a time. Nothing is ever deleted;
:meth:`TableStore.unused_folders` lists the directories that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, substring_index, xxhash64
from pyspark.sql.types import StringType, StructType

from roomclime.operators.skew import fits_broadcast
from roomclime.session import run_concurrently
from roomclime.sources.filesystem import Folder, escape_glob_path
from roomclime.sources.partitioning import (
    PartitionLevel,
    repartition_for_write,
    prune_partitions,
)
from roomclime.sources.scratch import materialise_as_parquet

# Tiered compaction: this many layers of one tier are merged into one layer of the next, so a
# table has O(log n) layers after n updates.
LAYERS_PER_TIER = 8

_LAYER_COLUMN = "layer"
_VERSIONS_DIR = "_versions"


class NotPublishedError(LookupError):
    """The requested table or version has not been published in the store."""


class ReservedTableError(ValueError):
    """A job tried to write to a table reserved by another job."""


class Batch(NamedTuple):
    """Identifies an input batch. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Layer:
    """The output of one write: an upsert on ``key``, or an append if the key is empty.

    ``tier`` is the compaction level. It is None for a full write, which tiered compaction skips.
    """

    name: str
    key: list[str]
    tier: int | None


@dataclass(frozen=True)
class _Table:
    schema: dict
    file_format: str
    layers: list[_Layer]
    levels: list[PartitionLevel]

    @classmethod
    def from_json(cls, table: dict) -> _Table:
        layers = [_Layer(**layer) for layer in table["layers"]]
        levels = [PartitionLevel(**level) for level in table.get("levels", [])]
        return cls(table["schema"], table["file_format"], layers, levels)

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    def updates(self) -> Iterator[tuple[Sequence[str], list[str]]]:
        """Yield each distinct upsert key with the names of the update layers that use it."""
        updates = [layer for layer in self.layers[1:] if layer.key]
        for key in sorted({tuple(layer.key) for layer in updates}):
            yield key, [layer.name for layer in updates if tuple(layer.key) == key]


class Snapshot:
    """A consistent view of a store's tables at one published version.

    ``properties`` holds JSON metadata published with the tables, such as their settings.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self._spark = spark
        self._root = root
        self._versions = Folder(spark, f"{root}/{_VERSIONS_DIR}")
        filename = self._versions.last_name(
            "*.json" if version is None else f"{version:010d}.json"
        )
        if version is not None and not filename:
            raise NotPublishedError(
                f"no version {version} has been published in {root}"
            )
        manifest = json.loads(self._versions.read_text(filename)) if filename else {}
        self.version: int = manifest.get("version", 0)
        self.properties: dict = manifest.get("properties", {})
        self._applied: dict[str, int] = manifest.get("applied", {})
        self._reserved: dict[str, str] = manifest.get("reserved", {})
        tables = manifest.get("tables", {})
        self._tables = {name: _Table.from_json(table) for name, table in tables.items()}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this version already includes the batch, so a retry must skip it."""
        return self._applied.get(batch.source, -1) >= batch.number

    def folders(self, name: str) -> list[str]:
        """Return a table's layer directories, oldest first. A replaced table has exactly one."""
        return [self._folder(name, layer) for layer in self._table(name).layers]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally semi-joined to ``only`` on the latter's columns.

        The filter is applied before layers are merged, so other rows are never shuffled. For a
        partitioned table, it also prunes partitions.
        """
        return self._read_layers(name, self._table(name), only)

    def reconciled(self, name: str) -> DataFrame:
        """Return the same rows as :meth:`read`, optimised for large or repeated table scans.

        Updates are merged eagerly and materialised in shared scratch storage. Only rows that
        overlap an update are shuffled; the rest are read from their original files, in file order.
        """
        table = self._table(name)
        rows = all_rows = self._all_layers(name, table)
        for key, layer_names in table.updates():
            updates = all_rows.filter(col(_LAYER_COLUMN).isin(layer_names))
            disjoint, overlap = _split_by_updates(rows, updates, key, table.levels)
            rows = disjoint.union(
                materialise_as_parquet(_without_superseded(overlap, updates, key))
            )
        return rows.select(*table.columns)

    def _table(self, name: str) -> _Table:
        if name not in self._tables:
            raise NotPublishedError(
                f"no table {name!r} has been published in {self._root}"
            )
        return self._tables[name]

    def _folder(self, name: str, layer: _Layer) -> str:
        return f"{self._root}/{name}/{_LAYER_COLUMN}={layer.name}"

    def _all_layers(self, name: str, table: _Table) -> DataFrame:
        """Read all rows, including superseded ones, with their layer and partition columns."""
        schema = StructType.fromJson(table.schema)
        for partition_column in (
            _LAYER_COLUMN,
            *[level.name for level in table.levels],
        ):
            if partition_column not in table.columns:
                schema.add(partition_column, StringType())
        return self._spark.read.load(
            [escape_glob_path(self._folder(name, layer)) for layer in table.layers],
            format=table.file_format,
            schema=schema,
            basePath=f"{self._root}/{name}",
        )

    def _read_layers(
        self, name: str, table: _Table, only: DataFrame | None = None
    ) -> DataFrame:
        filtered = all_rows = self._all_layers(name, table)
        if only is not None:
            pruned = prune_partitions(all_rows, table.levels, only)
            filtered = pruned.join(only, only.columns, "left_semi")
        rows = filtered
        for key, names in table.updates():
            source = (
                filtered if only is None or set(only.columns) <= set(key) else all_rows
            )
            rows = _without_superseded(
                rows, source.filter(col(_LAYER_COLUMN).isin(names)), key
            )
        return rows.select(*table.columns)


class Draft(Snapshot):
    """An uncommitted store version. It reads its own writes; others see them after ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._job: str | None = None
        self._partition_columns: dict[str, Sequence[str]] = {}

    def partition(self, name: str, columns: Sequence[str]) -> None:
        """Set the partition columns to use if this draft creates or replaces the table.

        See :mod:`roomclime.sources.partitioning`. Later updates keep the existing partitioning.
        """
        self._partition_columns[name] = columns

    def reserve(self, job: str, table_names: Iterable[str]) -> None:
        """Write as ``job`` and give it exclusive write access to these tables from now on.

        Use this for tables that must stay consistent, such as a result and its partial aggregates.
        """
        self._job = job
        self._reserved = dict.fromkeys(table_names, job) | self._reserved

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite a table with ``rows``, as ``parquet``, ``json`` or ``text``."""
        self._require_access(name)
        self._write_whole(name, rows, self._new_table(name, rows, file_format))

    def compact(self, name: str) -> None:
        """Rewrite a table's current rows as one layer."""
        self._write_whole(name, self.read(name), self._table(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a table, creating it if it does not exist."""
        self.upsert(name, rows, key=[])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing all existing rows with a matching ``key``.

        The key must be non-null but need not be unique: ``["room"]`` replaces all rows of a room.
        """
        self._require_access(name)
        key = list(key)
        table = self._tables.get(name) or self._new_table(name, rows, "parquet")
        _validate_schema(name, StructType.fromJson(table.schema), rows.schema)
        layers = [*table.layers, self._write(name, rows, table, key, tier=0)]
        while _is_full_tier(latest := layers[-LAYERS_PER_TIER:]):
            merged = self._read_layers(name, replace(table, layers=latest))
            layers[-LAYERS_PER_TIER:] = [
                self._write(name, merged, table, key, latest[0].tier + 1)
            ]
        self._tables[name] = replace(table, layers=layers)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self._spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def upsert_all(self, tables: Mapping[str, DataFrame], key: Sequence[str]) -> None:
        """Upsert into several tables concurrently, using the same key."""
        run_concurrently(
            self._spark, [partial(self.upsert, *table, key) for table in tables.items()]
        )

    def forget_batches(self, source_prefix: str) -> None:
        """Reset batch tracking for matching sources, allowing a replay after a table rebuild."""
        for source in [
            source for source in self._applied if source.startswith(source_prefix)
        ]:
            del self._applied[source]

    def publish(self, batch: Batch | None = None) -> Snapshot:
        """Commit all writes atomically, record their input batch, and return the new snapshot.

        Raises ``FileExistsError`` if another writer has published since the draft was opened.
        """
        if batch is not None:
            self._applied[batch.source] = batch.number
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties,
            "applied": self._applied,
            "reserved": self._reserved,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self._versions.create_text(f"{version:010d}.json", json.dumps(manifest))
        return Snapshot(self._spark, self._root)

    def _require_access(self, name: str) -> None:
        if (owner := self._reserved.get(name, self._job)) != self._job:
            raise ReservedTableError(
                f"{name!r} in {self._root} is kept by {owner}; use a new folder"
            )

    def _new_table(self, name: str, rows: DataFrame, file_format: str) -> _Table:
        levels = [
            PartitionLevel.of(rows, column)
            for column in self._partition_columns.get(name, ())
        ]
        return _Table(rows.schema.jsonValue(), file_format, [], levels)

    def _write_whole(self, name: str, rows: DataFrame, table: _Table) -> None:
        layer = self._write(name, rows, table, key=[], tier=None)
        self._tables[name] = replace(table, layers=[layer])

    def _write(
        self,
        name: str,
        rows: DataFrame,
        table: _Table,
        key: list[str],
        tier: int | None,
    ) -> _Layer:
        # Layer names sort in write order. The random suffix prevents a restarted job from
        # colliding with orphaned files from the failed attempt.
        existing = self._tables[name].layers if name in self else []
        layer_number = int(existing[-1].name.partition("-")[0]) + 1 if existing else 1
        layer = _Layer(f"{layer_number:010d}-{uuid.uuid4().hex}", key, tier)
        repartition_for_write(rows, table.levels).write.save(
            self._folder(name, layer),
            format=table.file_format,
            partitionBy=[level.name for level in table.levels],
            ignoreNullFields=False,
        )
        return layer


class TableStore:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at ``version``, defaulting to the latest."""
        return Snapshot(self.spark, self.root, version)

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(name)

    def draft(self) -> Draft:
        """Open a draft based on the latest version."""
        return Draft(self.spark, self.root)

    def compact(self) -> Snapshot:
        """Compact each multi-layer table into a single Parquet directory."""
        draft = self.draft()
        to_compact = [name for name in draft if len(draft.folders(name)) > 1]
        run_concurrently(
            self.spark, [partial(draft.compact, name) for name in to_compact]
        )
        return draft.publish()

    def unused_folders(self) -> list[str]:
        """List obsolete and orphaned layer directories that the latest version does not reference.

        They are safe to delete once no job is writing and no reader holds an older snapshot.
        """
        latest = self.snapshot()
        referenced = {folder for name in latest for folder in latest.folders(name)}
        layers = Folder(self.spark, self.root).matches(f"*/{_LAYER_COLUMN}=*")
        return sorted({f"{self.root}/{layer}" for layer in layers} - referenced)


def _without_superseded(
    rows: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    update_keys = updates.select(*key, _LAYER_COLUMN).distinct().alias("newer")
    same_key = [col(f"stored.{column}") == col(f"newer.{column}") for column in key]
    is_older = col(f"stored.{_LAYER_COLUMN}") < col(f"newer.{_LAYER_COLUMN}")
    return rows.alias("stored").join(update_keys, [*same_key, is_older], "left_anti")


def _split_by_updates(
    rows: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    levels: Sequence[PartitionLevel],
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into unaffected and possibly superseded rows, without shuffling them.

    The updates to each partition, such as a room and day, span a range of the last key column. A
    row is unaffected if it is outside that range or at least as new as those updates. Hash
    collisions only widen a range. If the ranges are too many to broadcast, all rows are treated
    as possibly superseded.
    """
    partition_hash = xxhash64(
        lit(0), *[level.column for level in levels if level.column in key]
    )
    update_ranges = materialise_as_parquet(
        updates.groupBy(partition_hash.alias("_place")).agg(
            F.min(key[-1]).alias("_first"),
            F.max(key[-1]).alias("_last"),
            F.max(_layer_number()).alias("_newest"),
        )
    )
    if not fits_broadcast(update_ranges):
        return rows.limit(0), rows
    overlaps_update = [
        partition_hash == col("_place"),
        col(key[-1]).between(col("_first"), col("_last")),
        _layer_number() < col("_newest"),
    ]
    join_ranges = partial(rows.join, broadcast(update_ranges), overlaps_update)
    return join_ranges("left_anti"), join_ranges("left_semi")


def _layer_number() -> Column:
    return substring_index(_LAYER_COLUMN, "-", 1).cast("long")


def _is_full_tier(layers: list[_Layer]) -> bool:
    uniform = all(
        (layer.key, layer.tier) == (layers[-1].key, layers[-1].tier) for layer in layers
    )
    return uniform and len(layers) == LAYERS_PER_TIER


def _validate_schema(name: str, expected: StructType, actual: StructType) -> None:
    def get_typed_columns(schema: StructType) -> set[str]:
        return {field.simpleString() for field in schema}

    if mismatched := get_typed_columns(expected) ^ get_typed_columns(actual):
        raise ValueError(
            f"rows for {name!r} differ from the table in {sorted(mismatched)}"
        )
