"""Stream Parquet files from an inbox folder and apply each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from settlebook.schemas import INPUT_TABLES, to_ddl
from settlebook.sources import filesystem
from settlebook.sources.snapshots import Draft, open_snapshot

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State has a row for every order or document, so use RocksDB to keep it off the heap, with changelog
# checkpointing so that each batch saves only its changes. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def read_inbox(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files under ``<inbox>/<table>`` recursively as a stream."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return reader.options(**options).parquet(f"{inbox}/{table}")


def write_to_store(
    changes: DataFrame, root: str, apply_batch: Callable[[Draft, DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that uses ``apply_batch`` to publish each micro-batch as a new snapshot of ``root``.

    The snapshot records its batch ID, which makes the write idempotent. If the query fails between
    publishing and committing its checkpoint, Spark replays the batch and it is not applied again.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = open_snapshot(batch.sparkSession, root)
        last_batch_id = snapshot.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The stream's progress in {root} is behind the tables stored there"
            )
        if batch_id == last_batch_id:
            # A replayed batch must still be executed to update the aggregation state.
            batch.write.format("noop").mode("append").save()
            return
        draft = snapshot.draft()
        apply_batch(draft, batch)
        draft.publish(batch_id=batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(publish_batch)
    return writer.option("checkpointLocation", f"{root}/progress")


def upsert_to_store(
    changes: DataFrame,
    root: str,
    table: str,
    key_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    merge: Mapping[str, str] | None = None,
    first_by: str | None = None,
) -> DataStreamWriter:
    """Return a writer that transforms each micro-batch and upserts it with ``Draft.upsert``.

    ``transform`` must return one row per key. By default the table mirrors the streaming aggregate ``changes``.
    """
    return write_to_store(
        changes,
        root,
        lambda draft, batch: draft.upsert(
            table, transform(batch), key_cols, merge, first_by
        ),
    )


def relay_through_log(
    changes: DataFrame,
    root: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that logs each transformed micro-batch exactly once, and a stream that reads the log.

    This lets a job run a stateful operator after a step that it cannot follow within a single query.
    """
    spark = changes.sparkSession
    log_path = f"{root}/relay"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staging_path = f"{root}/relay-staging/{uuid.uuid4().hex}"
        batch_path = f"{log_path}/batch-{batch_id}"
        transform(batch).write.parquet(staging_path)
        if not filesystem.exists(spark, batch_path):
            filesystem.move_into_place(spark, staging_path, batch_path)

    filesystem.make_folder(spark, log_path)
    writer = changes.writeStream.outputMode("update").foreachBatch(write_batch)
    log_stream = (
        spark.readStream.schema(transform(changes).schema)
        .option("recursiveFileLookup", True)
        .parquet(log_path)
    )
    return writer.option("checkpointLocation", f"{root}/relay-progress"), log_stream


def run_until_caught_up(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Run the writers sequentially over all available input. A later call resumes from their checkpoints.

    ``state_partitions`` is fixed by the first call, and defaults to the number of shuffle partitions.
    """
    settings = {
        name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
    }
    if state_partitions:
        settings[SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
    for writer in writers:
        # A query copies the session config when it starts, so the override is only needed until then.
        with _QUERY_START_LOCK, _override_settings(spark, settings):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
