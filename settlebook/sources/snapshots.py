"""Atomic multi-table commits for Parquet, so a failed job never leaves the store inconsistent.

Every write goes to a new directory. A snapshot is a small versioned JSON manifest that lists the
directories of each table, and it is written last. Readers use the latest manifest, so they never
see uncommitted data. Nothing is overwritten or deleted: earlier snapshots stay readable for audits
and share unchanged directories. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import call_function, col, lit

from settlebook.operators.ordering import first_per_key
from settlebook.schemas import Schema, to_ddl, empty_table
from settlebook.sources import filesystem
from settlebook.workspace import run_concurrently

_INDEX_FOLDER = "snapshots"
_WRITTEN_IN = "written_in"

# Upserts append only the changed rows (merge-on-read). The table is compacted after this many.
UPSERTS_BETWEEN_REWRITES = 16


@dataclass
class Snapshot:
    """A point-in-time view of a store's tables. Version 0 is an empty store with no commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self, name: str) -> list[str]:
        """Return the full paths of a table's data directories."""
        return [f"{self.root}/{folder}" for folder in self.tables[name]["folders"]]

    def parts(self, name: str) -> list[str]:
        """Return a partitioned table's partition labels, or an empty list if it does not exist."""
        return sorted(
            {
                _parse_partition_label(folder)
                for folder in self.tables.get(name, {}).get("folders", [])
            }
        )

    def read(
        self,
        name: str,
        default_schema: Schema | None = None,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the partitions in ``parts``.

        If the table does not exist, return an empty DataFrame with ``default_schema``, or raise
        ``LookupError`` if none is given.
        """
        if name not in self.tables:
            if default_schema is None:
                raise LookupError(
                    f"No table {name} in snapshot {self.version} of {self.root}"
                )
            return empty_table(self.spark, default_schema)
        metadata = self.tables[name]
        folders = [
            folder
            for folder in self.folders(name)
            if parts is None or _parse_partition_label(folder) in parts
        ]
        if not folders:
            return empty_table(self.spark, metadata["schema"])
        df = self.spark.read.schema(to_ddl(metadata["schema"])).parquet(*folders)
        if "key" not in metadata:
            return df
        if len(folders) == 1:
            return df.drop(_WRITTEN_IN)
        if first_by := metadata.get("first_by"):
            # Each key has at most one row per upsert, so window partitions stay small.
            key_window = Window.partitionBy(*metadata["key"])
            merged_cols = {
                column: call_function(agg_func, column)
                .over(key_window)
                .cast(metadata["schema"][column])
                for column, agg_func in (metadata["merge"] or {}).items()
            }
            return first_per_key(
                df.drop(_WRITTEN_IN).withColumns(merged_cols), metadata["key"], first_by
            )
        if metadata["merge"]:
            agg_exprs = (
                call_function(agg_func, column)
                .cast(metadata["schema"][column])
                .alias(column)
                for column, agg_func in metadata["merge"].items()
            )
            return df.groupBy(*metadata["key"]).agg(*agg_exprs)
        return first_per_key(df, metadata["key"], -col(_WRITTEN_IN)).drop(_WRITTEN_IN)

    def draft(self) -> Draft:
        """Start a draft of the next version from a copy of this snapshot's metadata."""
        return Draft(
            self.spark, self.root, self.version + 1, dict(self.tables), dict(self.notes)
        )


class Draft(Snapshot):
    """An uncommitted snapshot. Its writes are visible only to itself until it is published."""

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a table or report, relative to the store root."""
        return f"{name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._add(name, df, [])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._add(name, df, self._held(name))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        merge: Mapping[str, str] | None = None,
        first_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` on ``key`` and return the written rows, read back from storage.

        A new row replaces the existing one, unless ``merge`` maps each non-key column to an
        aggregate function, such as ``sum``, that combines the two. With ``first_by``, the row with
        the lower value in that column is kept, and only the columns in ``merge`` are aggregated.
        """
        version = lit(self.version)
        if len(self._held(name)) >= UPSERTS_BETWEEN_REWRITES:
            self._add(name, self.read(name).withColumn(_WRITTEN_IN, version - 1), [])
        written_df = self._add(
            name, df.withColumn(_WRITTEN_IN, version), self._held(name)
        )
        self.tables[name].update(key=list(key), merge=merge, first_by=first_by)
        return written_df.drop(_WRITTEN_IN)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        cleared: Iterable[str] = (),
    ) -> None:
        """Overwrite only the partitions present in ``df``, partitioning by ``partition_col``.

        Partition values must be plain labels, as they are used in directory names. Partitions
        listed in ``cleared`` are dropped even if ``df`` has no rows for them.
        """
        new_folders = self._write_parts(name, df, partition_col)
        self._swap_parts(
            name, df, {*cleared, *map(_parse_partition_label, new_folders)}, new_folders
        )

    def append_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        cleared: Iterable[str] = (),
    ) -> None:
        """Like ``replace_parts``, but partitions keep their existing rows unless in ``cleared``."""
        self._swap_parts(
            name, df, set(cleared), self._write_parts(name, df, partition_col)
        )

    def keep_as(self, name: str, alias: str) -> None:
        """Register the table's current state under ``alias`` without copying any data."""
        self.tables[alias] = self.tables[name]

    def adopt(self, other: Snapshot, *names: str) -> None:
        """Copy the metadata of the given tables from another draft of the same store."""
        self.tables.update({name: other.tables[name] for name in names})

    def publish(self, **notes: Any) -> Snapshot:
        """Atomically commit all pending writes, storing ``notes`` as metadata for the next run."""
        manifest = {"tables": dict(self.tables), "notes": {**self.notes, **notes}}
        filesystem.write_text_atomically(
            self.spark,
            f"{self.root}/{_INDEX_FOLDER}",
            _index_file_name(self.version),
            json.dumps(manifest, indent=1),
        )
        return Snapshot(self.spark, self.root, self.version, **manifest)

    def _held(self, name: str) -> list[str]:
        return self.tables[name]["folders"] if name in self.tables else []

    def _write_parts(
        self, name: str, df: DataFrame, partition_col: Column
    ) -> list[str]:
        folder = self.new_folder(name)
        path = f"{self.root}/{folder}"
        df.withColumn("part", partition_col).write.partitionBy("part").parquet(path)
        return [
            f"{folder}/{partition_folder}"
            for partition_folder in filesystem.list_names(self.spark, path)
        ]

    def _swap_parts(
        self, name: str, df: DataFrame, dropped_parts: set[str], new_folders: list[str]
    ) -> None:
        retained_folders = [
            folder
            for folder in self._held(name)
            if _parse_partition_label(folder) not in dropped_parts
        ]
        self.tables[name] = {
            "schema": dict(df.dtypes),
            "folders": [*retained_folders, *new_folders],
        }

    def _add(self, name: str, df: DataFrame, retained_folders: list[str]) -> DataFrame:
        folder = self.new_folder(name)
        schema = dict(df.dtypes)
        df.write.parquet(f"{self.root}/{folder}")
        self.tables[name] = {"schema": schema, "folders": [*retained_folders, folder]}
        return self.spark.read.schema(to_ddl(schema)).parquet(f"{self.root}/{folder}")


def _parse_partition_label(folder: str) -> str:
    return folder.rpartition("/part=")[2]


def _index_file_name(version: int) -> str:
    return f"{version:06d}.json"


def open_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot:
    """Open the given snapshot version of the store at ``root``, defaulting to the latest."""
    manifest_folder = f"{root}/{_INDEX_FOLDER}"
    if version is None:
        manifest_names = filesystem.list_names(spark, manifest_folder)
        version = max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=0
        )
    if version == 0:
        return Snapshot(spark, root)
    manifest = json.loads(
        filesystem.read_text(spark, f"{manifest_folder}/{_index_file_name(version)}")
    )
    return Snapshot(spark, root, version, **manifest)


def publish_tables(root: str, **tables: DataFrame) -> Snapshot:
    """Overwrite the given tables of the store at ``root`` in a single atomic commit."""
    spark = next(iter(tables.values())).sparkSession
    draft = open_snapshot(spark, root).draft()
    run_concurrently(
        spark, *(partial(draft.replace, name, df) for name, df in tables.items())
    )
    return draft.publish()
