"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from settlebook.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Step = TypeVar("Step")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, reachable from every executor, that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="settlebook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that has no output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and joins multiply estimates. With iterative
    joins they soon have millions of digits, and query planning stalls. The data is written to a
    new folder, which is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "intermediate")
    df.write.parquet(path)
    filesystem.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Like ``materialize_with_stats``, but partitioned by ``partition_col`` to allow partition pruning."""
    spark = df.sparkSession
    path = new_work_folder(spark, "intermediate")
    df.write.partitionBy(partition_col).parquet(path)
    filesystem.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def prefetch_steps(spark: SparkSession, steps: Iterator[Step]) -> Iterator[Step]:
    """Yield the results of ``steps`` in order, prefetching the next one in a background thread."""
    fetch_next = inheritable_thread_target(spark)(lambda: next(steps, None))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (result := future.result()) is not None:
            future = pool.submit(fetch_next)
            yield result
