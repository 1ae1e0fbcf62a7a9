"""Atomic commits across multiple Parquet tables.

A job writes its output to new folders and then publishes a small versioned manifest, which lists the
folders that make up each table and records each job's progress. Readers use the latest manifest,
so partial writes from a failed job are never visible. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecard.operators.ranges import with_bloom_filters
from duecard.parallel import run_concurrently
from duecard.schema import ARCHIVE_NAMES, CATALOG_KINDS, ID, STORED_SCHEMAS
from duecard.sources.files import Folder, normalize_file_uri
from duecard.sources.layout import BucketedLibrary, is_arranged
from duecard.sources.library import Library, empty_table, table_path
from duecard.sources.scratch import COMPACT_PARQUET, scratch_path

_log = logging.getLogger(__name__)

# Maximum rows per file in a range-partitioned table. Bounds how many rows a single-row update rewrites.
ROWS_PER_RANGE = 1 << 20


@dataclass(frozen=True)
class Append:
    """Append rows to a table, matching columns by name. Existing rows are not rewritten."""

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Replace the entire table with these rows."""

    rows: DataFrame


@dataclass(frozen=True)
class ReplaceFiles:
    """Replace the given `files` of a table with rows that are range-partitioned by `key`. See `rewrites`."""

    rows: DataFrame
    files: Sequence[str]
    key: Sequence[str]


@dataclass(frozen=True)
class ReplacePartitions:
    """Write rows partitioned on `by`, replacing the entire table or just the partitions listed in `only`."""

    rows: DataFrame
    by: str
    only: Sequence[date | int] | None = None

    def keeps(self, folder_name: str) -> bool:
        return self.only is not None and folder_name not in {
            f"{self.by}={value}" for value in self.only
        }


Change = Append | Replace | ReplaceFiles | ReplacePartitions


@dataclass(frozen=True)
class Update:
    """The pending output of one job step: changes keyed by table name, and progress metadata."""

    changes: Mapping[str, Change]
    progress: Mapping[str, Any] = field(default_factory=dict)


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. No changes were published, so the job is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """Table state and job progress as of one commit."""

    warehouse: Warehouse
    version: int
    tables: Mapping[str, dict]
    progress: Mapping[str, Any]

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If `schema` is given, it overrides the stored schema and a missing table reads as empty."""
        if name not in self.tables and schema:
            return empty_table(self.warehouse.spark, schema)
        schema = schema or self.tables[name]["schema"]
        if not (folders := self.folders(name)):
            return empty_table(self.warehouse.spark, schema)
        reader = self.warehouse.spark.read.schema(schema)
        if not self.tables[name].get("partitioned"):
            return reader.option("recursiveFileLookup", True).parquet(*folders)
        return (
            reader.option("basePath", self._resolve(name))
            .parquet(*folders)
            .select(StructType.fromDDL(schema).names)
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's folder and file paths. Any Parquet reader gets exactly the table's rows from them."""
        return [self._resolve(folder) for folder in self.tables[name]["folders"]]

    @cached_property
    def library(self) -> Library:
        """The library of live tables. Its `lifetime` view also includes archived rows."""
        return Library(
            self._library_table,
            self._archived_rows,
            any(name in self.tables for name in CATALOG_KINDS),
        )

    def commit(
        self, changes: Mapping[str, Change], progress: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Write the changes, then atomically publish them with `progress` as the next version."""
        return self.stage(changes)._publish({}, progress or {})

    def stage(self, changes: Mapping[str, Change]) -> Snapshot:
        """Stage changes for a job's next step. They are invisible to other readers until the result is committed."""
        write_tasks = (
            partial(self._write, name, change) for name, change in changes.items()
        )
        staged_entries = dict(
            zip(changes, run_concurrently(self.warehouse.spark, *write_tasks))
        )
        return Snapshot(
            self.warehouse,
            self.version,
            {**self.tables, **staged_entries},
            self.progress,
        )

    def _publish(
        self, tables: Mapping[str, dict], progress: Mapping[str, Any]
    ) -> Snapshot:
        manifest = {
            "tables": {**self.tables, **tables},
            "progress": {**self.progress, **progress},
        }
        try:
            self.warehouse.manifests.publish_text(
                _manifest_name(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.warehouse.root} has moved on from version {self.version}"
            ) from error
        _log.info("published version %d of %s", self.version + 1, self.warehouse.root)
        return Snapshot(self.warehouse, self.version + 1, **manifest)

    def _write(self, name: str, change: Change) -> dict:
        """Write one change to a new folder and return the table's updated manifest entry."""
        folder = f"{name}/commit={self.version + 1}-{uuid4().hex[:12]}"
        path = self._resolve(folder)
        if name in self.tables and not isinstance(change, Replace):
            entry, df = self.tables[name], _conform_to_schema(
                change.rows, self.tables[name]["schema"]
            )
        else:
            entry, df = {"schema": _schema_ddl(change.rows), "folders": []}, change.rows

        if isinstance(change, ReplacePartitions):
            df = (
                df
                if change.only is None
                else df.filter(F.col(change.by).isin(*change.only))
            )
            df.hint("rebalance", change.by).write.partitionBy(change.by).parquet(path)
            partitions = Folder(self.warehouse.spark, path).subfolders()
            retained = [
                existing
                for existing in entry["folders"]
                if change.keeps(existing.rpartition("/")[2])
            ]
            return {
                **entry,
                "partitioned": True,
                "folders": retained + [f"{folder}/{part}" for part in partitions],
            }

        if isinstance(change, ReplaceFiles):
            id_columns = (
                column
                for column, dtype in df.dtypes
                if column in change.key and dtype == ID
            )
            writer = df.write.options(
                maxRecordsPerFile=ROWS_PER_RANGE, **COMPACT_PARQUET
            )
            with_bloom_filters(writer, *id_columns).parquet(path)
            retained = (
                self._without_files(name, change.files)
                if change.files
                else entry["folders"]
            )
            return {**entry, "key": list(change.key), "folders": [*retained, folder]}

        df.write.options(**COMPACT_PARQUET).parquet(path)
        return {**entry, "folders": [*entry["folders"], folder]}

    def _without_files(self, name: str, removed: Sequence[str]) -> list[str]:
        """Return a table's paths excluding `removed`: unaffected folders, plus the remaining files of the others."""
        root = f"{Folder(self.warehouse.spark, self.warehouse.root).address()}/"
        manifest_paths, removed = set(self.tables[name]["folders"]), {
            file.removeprefix(root) for file in removed
        }
        table_files = {
            normalize_file_uri(uri).removeprefix(root)
            for uri in self.table(name).inputFiles()
        }
        if not removed <= table_files:
            raise ValueError(f"not files of {name}: {sorted(removed - table_files)}")
        files_by_folder, retained = defaultdict(set), []
        for file in table_files:
            files_by_folder[file.rpartition("/")[0]].add(file)
        for folder, files in sorted(files_by_folder.items()):
            retained += (
                [folder]
                if folder in manifest_paths and files.isdisjoint(removed)
                else sorted(files - removed)
            )
        return retained

    def _archived_rows(self, name: str) -> DataFrame | None:
        return (
            self.table(ARCHIVE_NAMES[name], STORED_SCHEMAS[name])
            if ARCHIVE_NAMES.get(name) in self.tables
            else None
        )

    def _library_table(self, name: str) -> DataFrame:
        df = self.table(name, STORED_SCHEMAS[name])
        if name == "catalog_names":
            # A loaded library stores the three name lookups as separate tables.
            for lookup_name in (
                lookup_name
                for lookup_name in CATALOG_KINDS
                if lookup_name in self.tables
            ):
                lookup_df = self.table(lookup_name).toDF("name_id", "name")
                df = df.unionByName(
                    lookup_df.withColumn("kind", F.lit(CATALOG_KINDS[lookup_name]))
                )
        return df

    def _resolve(self, folder: str) -> str:
        """Resolve a manifest path. Managed folders are relative to the root; adopted ones are absolute URIs."""
        return folder if ":/" in folder else f"{self.warehouse.root}/{folder}"


class Warehouse:
    """A folder of tables that jobs update through commits, one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.manifests = Folder(spark, f"{self.root}/_manifests")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that is cleaned up with the other scratch tables."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def adopt(self, folder: str) -> Warehouse:
        """Initialize the warehouse from the library in `folder`, unless it already has a commit.

        The source files are read in place and are never copied or modified. If `folder` is itself a
        warehouse, the library tables from its latest snapshot are used.
        """
        snapshot = self.latest()
        if snapshot.version == 0:
            snapshot._publish(
                _library_manifest_entries(
                    self.spark, Folder(self.spark, folder).address()
                ),
                {},
            )
        return self

    def replace_library(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Replace the current library with the twelve declared tables and any additional tables given."""
        return self.stage_library(tables).commit({})

    def stage_library(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Stage the changes for `replace_library`. Other readers cannot see them until the result is committed."""
        snapshot = self.latest()
        obsolete = snapshot.tables.keys() & {"catalog_names", *ARCHIVE_NAMES.values()}
        truncated = {
            name: empty_table(self.spark, snapshot.tables[name]["schema"])
            for name in obsolete
        }
        return snapshot.stage(
            {name: Replace(df) for name, df in {**tables, **truncated}.items()}
        )

    def latest(self) -> Snapshot:
        return self.snapshot(self._latest_version())

    def snapshot(self, version: int) -> Snapshot:
        """Return the snapshot at the given version. Version 0 is the empty warehouse."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self,
            version,
            **json.loads(self.manifests.read_text(_manifest_name(version))),
        )

    def compact(self, *names: str) -> Snapshot:
        """Compact each table's commit folders into a single folder, preserving any key ordering."""
        snapshot = self.latest()

        def build_rewrite(df: DataFrame, key: Sequence[str] | None) -> Change:
            files = [normalize_file_uri(uri) for uri in df.inputFiles()]
            return ReplaceFiles(df.orderBy(*key), files, key) if key else Replace(df)

        sort_keys = {name: snapshot.tables[name].get("key") for name in names}
        return snapshot.commit(
            {
                name: build_rewrite(snapshot.table(name), key)
                for name, key in sort_keys.items()
            }
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass(frozen=True)
class JobTable:
    """A warehouse table maintained by a job. It reads as empty until the job's first write."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table(self.name, self.schema)

    def lacking(self, snapshot: Snapshot, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in this table. Files below the minimum key in `df` are skipped."""
        if self.name not in snapshot.tables:
            return df
        min_key = df.agg(F.min(key)).first()[0]
        return df.join(
            self.read(snapshot).filter(F.col(key) >= F.lit(min_key)), key, "left_anti"
        )


def open_library(spark: SparkSession, folder: str) -> Library:
    """Open the full library in `folder` for reading.

    A warehouse is read at its latest snapshot, including archived rows. Any other folder is read as
    plain or bucketed `NAME.parquet` tables.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.manifests.exists():
        return warehouse.latest().library.lifetime
    return (
        BucketedLibrary(spark, folder)
        if is_arranged(spark, folder)
        else Library.from_folder(spark, folder)
    )


def _library_manifest_entries(spark: SparkSession, uri: str) -> dict[str, dict]:
    """Build manifest entries that reference the tables of the library at `uri` by absolute URI."""
    source = Warehouse(spark, uri).latest()
    if source.version == 0:
        return {
            name: {"schema": ddl, "folders": [table_path(uri, name)]}
            for name, ddl in STORED_SCHEMAS.items()
        }
    return {
        name: entry | {"folders": source.folders(name)}
        for name, entry in source.tables.items()
        if name in (*STORED_SCHEMAS, *CATALOG_KINDS, *ARCHIVE_NAMES.values())
    }


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)


def _conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    if sorted(df.columns) != sorted(schema.names):
        raise ValueError(f"expected the columns {schema.names}, got {df.columns}")
    return df.to(schema)
