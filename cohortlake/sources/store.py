"""Parquet tables with atomic multi-table commits.

Spark writes each change to a new folder. A small JSON manifest then lists the folders that make up every
table, and creating that file is the commit. Readers never see partial writes, a failed job leaves the last
commit intact, and of two writers that start from the same commit only one succeeds. The last guarantee
requires a rename that fails if the destination exists, as on HDFS; on other storage, run one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from cohortlake.errors import CheckFailed, ConcurrentCommit
from cohortlake.operators.bloom import bloom_semi_join
from cohortlake.operators.joins import anti_join, union_by_name
from cohortlake.operators.ranking import first_per_key
from cohortlake.session import configure
from cohortlake.sources.files import FileSystemClient, TemporaryFolder
from cohortlake.sources.folder import create_local_df

MAX_PATCHES = 8
MAX_FOLDERS = 32

# Up to this total patch size, patch keys are broadcast so that reads don't shuffle the base data.
LIGHT_PATCH_BYTES = 64 * 2**20


@dataclass(frozen=True)
class _Table:
    """Merge-on-read table metadata. For each key, the latest of ``patches`` overrides the base rows in ``folders``."""

    schema: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    patch_bytes: int = 0


class TableStore:
    """A folder of versioned tables with a shared commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.files = FileSystemClient(spark, str(root))
        self.root = self.files.qualified(str(root))

    def locate(self, folder: str) -> str:
        """Resolve a folder's full path. Managed folders are relative to the root so that the store can be moved."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def latest(self) -> "Snapshot":
        """Return the latest snapshot, or an empty one at version 0 if there are no commits."""
        path = self.files.last_match(f"{self.root}/commits/*.json")
        return self._snapshot(path) if path else Snapshot(self, 0, {}, {})

    def as_of(self, version: int) -> "Snapshot":
        """Return the snapshot at the given version."""
        return self._snapshot(self.commit_path(version))

    def _snapshot(self, path: str) -> "Snapshot":
        commit = json.loads(self.files.read_text(path))
        tables = {name: _Table(**table) for name, table in commit["tables"].items()}
        return Snapshot(self, commit["version"], tables, commit["notes"])

    def published(self) -> "Snapshot":
        """Return the latest snapshot, raising ``CheckFailed`` if there are no commits."""
        latest = self.latest()
        if not latest.version:
            raise CheckFailed(f"Nothing has been committed to {self.root} yet.")
        return latest


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, isolated from later commits."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        tables: Mapping[str, _Table],
        notes: Mapping[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.notes = dict(notes)
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(name, lambda df: df)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def having_key(self, name: str, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Semi-join a table with ``keys_df`` on ``columns``, applying patches only to the matching rows."""
        return self._rows(name, lambda df: bloom_semi_join(df, keys_df, *columns))

    def is_heavily_patched(self, name: str) -> bool:
        """Return whether the patches are too large to broadcast, so full reads shuffle until compaction."""
        return self._tables[name].patch_bytes > LIGHT_PATCH_BYTES

    def folders(self, name: str) -> list[str]:
        """Return the folders of an append-only table, or an empty list if it doesn't exist."""
        return list(self._tables[name].folders) if name in self else []

    def split(
        self, name: str, known_folders: Collection[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split an append-only table into the rows in ``known_folders`` and the rows appended since."""
        table = self._tables[name]
        known = [folder for folder in table.folders if folder in known_folders]
        appended = [folder for folder in table.folders if folder not in known_folders]
        return self._read(table, known), self._read(table, appended)

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Start a transaction. Its files are deleted on exit unless it is committed inside the block."""
        draft = Draft(
            self,
            self.store.files.temporary_folder(
                f"{self.store.root}/data", f"v{self.version + 1}"
            ),
        )
        try:
            yield draft
        finally:
            draft.close()

    def _rows(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = self._tables[name]
        base_df = filter_rows(self._read(table, table.folders))
        if not table.patches:
            return base_df
        patch_keys = self._read(table, table.patches).select(*table.key)
        if not self.is_heavily_patched(name):
            patch_keys = broadcast(patch_keys)
        return anti_join(base_df, patch_keys, *table.key).unionByName(
            filter_rows(self._patched_rows(table))
        )

    def _read(self, table: _Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *map(self.store.locate, folders)
        )

    def _patched_rows(self, table: _Table) -> DataFrame:
        if len(table.patches) == 1:
            return self._read(table, table.patches)
        versions = union_by_name(
            self._read(table, [folder]).selectExpr("*", f"{patch_index} AS _patch")
            for patch_index, folder in enumerate(table.patches)
        )
        return first_per_key(versions, table.key, "_patch DESC").drop("_patch")


class Draft(Snapshot):
    """A snapshot with uncommitted changes, visible only to the writer. Threads may modify different tables."""

    def __init__(self, base: Snapshot, folder: TemporaryFolder):
        super().__init__(base.store, base.version, base._tables, base.notes)
        self._base = base
        self._folder = folder
        self._may_be_committed = False

    def adopt(self, name: str, schema: str, *locations: str) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        self._tables[name] = _Table(
            schema,
            [FileSystemClient(self.spark, path).qualified(path) for path in locations],
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        self._tables[name] = _Table(schema, [self._write(name, df)])
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        if name not in self:
            return self.replace(name, df)
        table = self._tables[name]
        folder = self._write(name, self._conforming(name, df))
        self._tables[name] = replace(table, folders=[*table.folders, folder])
        return self._read(table, [folder])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by writing it as a patch instead of rewriting the table. Its keys must be unique."""
        if name not in self:
            self.replace(name, df)
            return
        self._set_patches(
            name,
            key,
            [
                *self._tables[name].patches,
                self._write(name, self._conforming(name, df)),
            ],
        )
        table = self._tables[name]
        if len(table.patches) <= MAX_PATCHES:
            return
        if 4 * table.patch_bytes < self._size(table.folders):
            self._set_patches(name, key, [self._write(name, self._patched_rows(table))])
        else:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Rewrite a table into one folder of evenly sized files."""
        self.replace(name, self[name].hint("rebalance"))

    def merge_small_folders(self) -> None:
        """For each table that exceeds ``MAX_FOLDERS``, compact the smaller half of its folders into one."""
        for name, table in list(self._tables.items()):
            if len(table.folders) > MAX_FOLDERS:
                largest_first = sorted(
                    table.folders, key=lambda folder: self._size([folder]), reverse=True
                )
                large_folders = largest_first[: MAX_FOLDERS // 2]
                small_folders = largest_first[MAX_FOLDERS // 2 :]
                merged_folder = self._write(
                    name, self._read(table, small_folders).hint("rebalance")
                )
                self._tables[name] = replace(
                    table, folders=[*large_folders, merged_folder]
                )

    def commit(self, **notes: Any) -> Snapshot:
        """Commit all changes atomically. No new version is created if nothing changed."""
        notes = self.notes | notes
        if self._tables == self._base._tables and notes == self.notes:
            return self._base
        version = self.version + 1
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        manifest = json.dumps(
            {"version": version, "notes": notes, "tables": tables}, indent=1
        )
        # An interrupted publish may still have created the commit, so its data files must not be deleted.
        self._may_be_committed = True
        self._folder.keep()
        if not self.store.files.publish_text(self.store.commit_path(version), manifest):
            self._may_be_committed = False
            raise ConcurrentCommit(
                f"{self.store.root} already has a version {version}."
            )
        return Snapshot(self.store, version, self._tables, notes)

    def close(self) -> None:
        if not self._may_be_committed:
            self._folder.remove()

    def _set_patches(self, name: str, key: Sequence[str], patches: list[str]) -> None:
        table = self._tables[name]
        self._tables[name] = replace(
            table, key=list(key), patches=patches, patch_bytes=self._size(patches)
        )

    def _conforming(self, name: str, df: DataFrame) -> DataFrame:
        """Enforce the table schema, so that a missing or incompatible column fails on write rather than on read."""
        schema = StructType.fromDDL(self._tables[name].schema)
        return df.select(*schema.names).to(schema)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{self._folder.path}/{name}-{uuid4().hex[:8]}"
        df.write.parquet(folder, compression="zstd")
        return folder.removeprefix(f"{self.store.root}/")

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            FileSystemClient(self.spark, path).size(path)
            for path in map(self.store.locate, folders)
        )
