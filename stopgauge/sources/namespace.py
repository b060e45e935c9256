"""Versioned publishing of tables and views that never exposes partial writes.

Every write goes to a new directory, and the catalog is updated once the write is complete::

    LOCATION/TABLE/v000002-1f3a9c/part-*.parquet
    LOCATION/TABLE/v000002-1f3a9c/_receipt.json     manifest; written last to commit the version

As a result, an interrupted job leaves the previous version readable, a job can overwrite a table
that it reads, and later sessions can discover committed versions without a metastore. This module
never deletes data: ``superseded_folders`` lists what a retention policy may remove. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import logging
import re
import uuid
from dataclasses import asdict, dataclass, field
from graphlib import TopologicalSorter
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stopgauge.errors import MissingTableError, StopgaugeError
from stopgauge.sources.scratch import new_scratch_path, write_with_metrics
from stopgauge.sources.storage import StoragePath

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"

_MANIFEST_SUFFIX = "_receipt.json"
_BATCH_MARKER = "_SUCCESS"
_READERS = "_readers"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a published relation: a table's ``columns`` and ``path``, or a view's ``query``.

    A view also has a ``path`` if it is pinned to a specific table version.
    """

    columns: str | None = None
    path: str | None = None
    query: str | None = None
    batched: bool = False
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingTable:
    """A table version that is written but not yet published. ``rows`` reads the written data."""

    name: str
    path: str
    rows: DataFrame
    row_count: int


class Namespace:
    """A catalog database, created if it does not exist, whose tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = StoragePath(spark, location)
        self._receipts: dict[str, Manifest] = {}
        self._batches: dict[str, dict[int, str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_literal(self.folder.uri)}"
        )
        self._attach_finished()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Namespace:
        """Create an empty, temporary namespace scoped to the Spark application."""
        name = f"{label}_{uuid.uuid4().hex[:12]}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, name)
        return cls(spark, name, new_scratch_path(spark, label))

    @classmethod
    def in_warehouse(cls, spark: SparkSession, name: str) -> Namespace:
        """Open or create a persistent namespace in the session's warehouse directory."""
        return cls(
            spark,
            name,
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{_validate_identifier(name)}.db",
        )

    def __contains__(self, name: str) -> bool:
        return name in self._receipts

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the relation's quoted, database-qualified SQL name."""
        return f"`{self.name}`.`{_validate_identifier(name)}`"

    def require(self, name: str) -> None:
        """Raise ``MissingTableError`` if no table or view has been published as ``name``."""
        if name not in self:
            raise MissingTableError(
                f"there is no table {name} in namespace {self.name}"
            )

    def receipt(self, name: str) -> Manifest:
        """Return the latest published manifest for ``name``."""
        self.require(name)
        return self._receipts[name]

    def draft(self, name: str, df: DataFrame) -> PendingTable:
        """Write the table's next version without publishing it, so that it can be validated first."""
        path = self._new_version(name).uri
        row_count = write_with_metrics(df, path, count=count("*"))["count"]
        return PendingTable(
            name, path, self.spark.read.schema(df.schema).parquet(path), row_count
        )

    def publish(self, pending: PendingTable, **notes: Any) -> None:
        """Publish a pending table as the current version and store ``notes`` in its manifest."""
        manifest = Manifest(_build_columns_ddl(pending.rows), pending.path, notes=notes)
        self._finish(pending.name, StoragePath(self.spark, pending.path), manifest)
        log.info("%s.%s: %d rows", self.name, pending.name, pending.row_count)

    def replace(self, name: str, df: DataFrame, **notes: Any) -> int:
        """Write and publish ``df`` as the table's new version and return the row count."""
        pending = self.draft(name, df)
        self.publish(pending, **notes)
        return pending.row_count

    def link(self, name: str, path: str, columns: str | None = None) -> None:
        """Publish existing Parquet data as an external table, without copying it."""
        columns = columns or _build_columns_ddl(self.spark.read.parquet(path))
        manifest = Manifest(columns, StoragePath(self.spark, path).uri)
        self._finish(name, self._new_version(name), manifest)

    def create_view(
        self,
        name: str,
        query: str,
        reading: tuple[Namespace, str] | None = None,
        **notes: Any,
    ) -> None:
        """Publish a SQL query as a view and store ``notes`` in its manifest.

        ``reading`` is the namespace and table whose current files the query depends on. That namespace
        will not list those files as superseded while the view references them.
        """
        path = None
        if reading:
            source, table = reading
            path = source.receipt(table).path
            reader_marker = (
                source.folder
                / _READERS
                / hashlib.sha256(self.folder.uri.encode()).hexdigest()
            )
            if not reader_marker.exists():
                reader_marker.write_text(self.folder.uri)
        manifest = Manifest(path=path, query=query, notes=notes)
        if self._receipts.get(name) != manifest:
            self._finish(name, self._new_version(name), manifest)

    def batch_ids(self, name: str) -> list[int]:
        """Return the batch IDs of a batched table, oldest first."""
        return sorted(self._batches.get(name, ()))

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the most recently appended batch, which indicates a replay.

        An earlier ID means that a stream has lost its checkpoint. This raises an error, because
        skipping its batches would lose rows and appending them would create duplicates.
        """
        last_batch_id = max(self.batch_ids(name), default=-1)
        if batch_id < last_batch_id:
            raise StopgaugeError(
                f"{self.name}.{name} is at batch {last_batch_id}, but was given {batch_id}"
            )
        return batch_id == last_batch_id

    def append(
        self, name: str, df: DataFrame, batch_id: int, *, whole: bool = False
    ) -> None:
        """Append ``df`` to the table as partition ``batch_id``. A replayed batch is ignored.

        If ``whole`` is true, the batch replaces all previous batches.
        """
        if self.has_batch(name, batch_id):
            return
        if name not in self:
            version_dir = self._new_version(name)
            self._finish(
                name,
                version_dir,
                Manifest(_build_columns_ddl(df), version_dir.uri, batched=True),
            )
        manifest = self.receipt(name)
        if not manifest.batched or manifest.columns != _build_columns_ddl(df):
            raise StopgaugeError(
                f"{self.name}.{name} does not take batches of {_build_columns_ddl(df)}"
            )
        batch_type = "whole" if whole else "part"
        path = f"{manifest.path}/{batch_id:012d}-{batch_type}-{uuid.uuid4().hex[:6]}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._set_partitions(
            name, {**({} if whole else self._batches[name]), batch_id: path}
        )

    def superseded_folders(self) -> list[str]:
        """List data directories that no published table or view references: old versions and abandoned writes."""
        live_paths = {manifest.path for manifest in self._receipts.values()}
        for reader_marker in self.folder.glob(f"{_READERS}/*"):
            reader_dir = StoragePath(
                self.spark, (self.folder / reader_marker).read_text()
            )
            live_paths.update(
                manifest.path
                for manifest in _load_latest_manifests(reader_dir).values()
            )
        live_paths.update(
            path
            for batch_paths in self._batches.values()
            for path in batch_paths.values()
        )
        write_markers = self.folder.glob("*/v*/{_SUCCESS,_temporary}")
        write_markers += self.folder.glob("*/v*/*/{_SUCCESS,_temporary}")
        return sorted(
            {f"{self.folder}/{marker.rpartition('/')[0]}" for marker in write_markers}
            - live_paths
        )

    def _new_version(self, name: str) -> StoragePath:
        table_dir = self.folder / _validate_identifier(name)
        latest_version = max(
            (
                int(dir_name[1:].split("-")[0])
                for dir_name in table_dir.glob("v[0-9]*-*")
            ),
            default=0,
        )
        return table_dir / f"v{latest_version + 1:06d}-{uuid.uuid4().hex[:6]}"

    def _finish(self, name: str, version_dir: StoragePath, manifest: Manifest) -> None:
        self._refuse_if_managed(self.qualified(name))
        (version_dir / _MANIFEST_SUFFIX).write_text(json.dumps(asdict(manifest)))
        self._register(name, manifest)

    def _attach_finished(self) -> None:
        """Sync the catalog with the latest committed version of each table and view in storage."""
        manifests = _load_latest_manifests(self.folder)
        dependencies = {
            name: [
                other
                for other in manifests
                if self.qualified(other) in (manifest.query or "")
            ]
            for name, manifest in manifests.items()
        }
        for name in TopologicalSorter(dependencies).static_order():
            try:
                self._register(name, manifests[name])
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                    raise
                log.warning(
                    "view %s.%s reads a namespace that is not open", self.name, name
                )

    def _register(self, name: str, manifest: Manifest) -> None:
        relation = self.qualified(name)
        catalog = self.spark.catalog
        if catalog.tableExists(relation):
            self._refuse_if_managed(relation)
            is_view = catalog.getTable(relation).tableType == "VIEW"
            if is_view != bool(manifest.query):
                self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {relation}")
        if manifest.query:
            self.spark.sql(f"CREATE OR REPLACE VIEW {relation} AS {manifest.query}")
        else:
            self._point_table_at(relation, manifest)
        self._receipts[name] = manifest
        self._batches.pop(name, None)
        if manifest.batched:
            self._set_partitions(name, self._finished_batches(manifest.path))

    def _point_table_at(self, table: str, manifest: Manifest) -> None:
        columns, partition_clause = manifest.columns, ""
        if manifest.batched:
            columns = f"{columns}, {BATCH_COLUMN} bigint"
            partition_clause = f"PARTITIONED BY ({BATCH_COLUMN})"
        location_clause = f"LOCATION {_quote_literal(manifest.path)}"
        if self.spark.catalog.tableExists(table):
            if (
                self.spark.table(table).dtypes
                == self.spark.createDataFrame([], columns).dtypes
            ):
                self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {partition_clause} {location_clause}"
        )

    def _refuse_if_managed(self, table: str) -> None:
        """Raise if the table is managed, since replacing it would delete files this library does not own."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "MANAGED"
        ):
            raise StopgaugeError(
                f"{table} exists and was not published by this library"
            )

    def _finished_batches(self, path: str) -> dict[int, str]:
        batch_paths: dict[int, str] = {}
        for marker in StoragePath(self.spark, path).glob(f"*/{_BATCH_MARKER}"):
            folder = marker.split("/")[0]
            batch_id, batch_type, _ = folder.split("-")
            if batch_type == "whole":
                batch_paths.clear()
            batch_paths[int(batch_id)] = f"{path}/{folder}"
        return batch_paths

    def _set_partitions(self, name: str, batch_paths: dict[int, str]) -> None:
        """Sync the catalog's partitions with ``batch_paths``, repairing any state left by an interrupted job."""
        table = self.qualified(name)
        registered_ids = {
            int(row[0].partition("=")[2])
            for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        add_specs = [
            f"PARTITION ({BATCH_COLUMN} = {batch_id}) LOCATION {_quote_literal(batch_paths[batch_id])}"
            for batch_id in batch_paths.keys() - registered_ids
        ]
        drop_specs = [
            f"PARTITION ({BATCH_COLUMN} = {batch_id})"
            for batch_id in registered_ids - batch_paths.keys()
        ]
        if add_specs:
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(add_specs)}"
            )
        if drop_specs:
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {', '.join(drop_specs)}"
            )
        self._batches[name] = batch_paths


def _load_latest_manifests(folder: StoragePath) -> dict[str, Manifest]:
    latest_paths = {
        path.split("/")[0]: path for path in folder.glob(f"*/v*/{_MANIFEST_SUFFIX}")
    }
    return {
        name: Manifest(**json.loads((folder / path).read_text()))
        for name, path in latest_paths.items()
    }


def _drop_scratch_database(name: str) -> None:
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a usable name: use letters, digits and underscores"
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_columns_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in df.dtypes
    )
