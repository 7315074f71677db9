"""Backfill a streaming job from the input tables. Safe to rerun after interruption or completion."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from settlebook.schemas import INPUT_TABLES, require_columns
from settlebook.sources import filesystem
from settlebook.sources.snapshots import Snapshot, open_snapshot
from settlebook.streaming.runner import run_until_caught_up
from settlebook.workspace import run_concurrently

# Split even small tables into this many micro-batches to limit reprocessing after a failure.
_MIN_BATCHES = 3


def backfill(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    job: Callable[..., Sequence[DataStreamWriter]],
    root: str,
    max_batch_bytes: int = 2**36,
    state_partitions: int | None = None,
) -> Snapshot:
    """Run ``job`` on all unprocessed files, passing it one stream per table and ``root``.

    A table stored as a directory is streamed in place, and new files are picked up by the next
    call. A streaming source cannot read a single file, so a single-file table is split into
    ``<root>/inbox`` once. ``state_partitions`` is fixed by the first call and defaults to the
    number of shuffle partitions.
    """
    stream_readers = (
        partial(_read_table_stream, spark, folder, name, root, max_batch_bytes)
        for name in tables
    )
    run_until_caught_up(
        spark,
        job(*run_concurrently(spark, *stream_readers), root=root),
        state_partitions,
    )
    return open_snapshot(spark, root)


def _read_table_stream(
    spark: SparkSession, folder: str, name: str, root: str, max_batch_bytes: int
) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    static_df = spark.read.parquet(path)
    if not filesystem.is_folder(spark, path):
        path = _split_table_if_needed(static_df, f"{root}/inbox", name)
    batch_bytes = min(
        max_batch_bytes, filesystem.get_size_bytes(spark, path) // _MIN_BATCHES + 1
    )
    stream_df = (
        spark.readStream.schema(static_df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    return require_columns(stream_df, INPUT_TABLES[name], name).select(
        *INPUT_TABLES[name]
    )


def _split_table_if_needed(df: DataFrame, inbox_folder: str, name: str) -> str:
    """Split a table into files once and return their directory, created atomically so it is complete."""
    spark = df.sparkSession
    path = f"{inbox_folder}/{name}"
    if not filesystem.exists(spark, path):
        staging_path = f"{inbox_folder}/_{uuid.uuid4().hex}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _MIN_BATCHES)
        ).parquet(staging_path)
        filesystem.move_into_place(spark, staging_path, path)
    return path
