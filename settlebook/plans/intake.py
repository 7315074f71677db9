"""Load raw inputs into typed tables. Rejected records go to ``quarantine`` with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from settlebook.operators.documents import (
    flag_duplicates,
    find_duplicate_numbers,
    parse_documents,
)
from settlebook.operators.joins import lookup
from settlebook.plans.reconciliation import find_invalid_document_times
from settlebook.schemas import INPUT_TABLES
from settlebook.sources import archives, workbooks
from settlebook.sources.landing import find_unreadable_files
from settlebook.sources.snapshots import Draft, Snapshot, open_snapshot, publish_tables
from settlebook.workspace import run_concurrently, materialize

QUARANTINE_TABLE = "quarantine"
REGISTRY_TABLE = "report_registry"

_TRANSACTIONS = "transactions"
_DELIVERIES = "deliveries"
_CLAIMED_FILES = "claimed_files"
_DELIVERY_SCHEMA = {"bank_order_id": "bigint", "file_no": "bigint", "load_no": "int"}
_FILE_SCHEMA = {"file_no": "bigint", "landed_at": "timestamp", "content_hash": "bigint"}


def load_erp_documents(erp_docs: DataFrame, root: str) -> Snapshot:
    """Parse the raw ERP exports and label each row with an ``outcome``.

    The first version of each document (``loaded`` or ``undated``) is written to ``documents``,
    partitioned by export month. ``unnumbered`` and ``repeated`` rows are quarantined.
    """
    spark = erp_docs.sparkSession
    outcome = (
        when(isnull("doc_no"), "unnumbered")
        .when(col("repeated"), "repeated")
        .when(isnull("doc_ts"), "undated")
        .otherwise("loaded")
    )
    flagged = flag_duplicates(erp_docs, materialize(find_duplicate_numbers(erp_docs)))
    is_rejected = isnull("doc_no") | col("repeated")
    accepted, rejected = (
        parse_documents(flagged.filter(condition))
        .withColumn("outcome", outcome)
        .drop("repeated")
        for condition in (~is_rejected, is_rejected)
    )
    draft = open_snapshot(spark, root).draft()
    run_concurrently(
        spark,
        lambda: draft.replace_parts("documents", accepted, col("export_month")),
        lambda: draft.replace(QUARANTINE_TABLE, rejected),
        lambda: draft.replace("invalid_dates", find_invalid_document_times(erp_docs)),
    )
    return draft.publish()


def load_export_workbooks(workbook_files: DataFrame, root: str) -> Snapshot:
    """Load ERP export workbooks into ``exported_rows``."""
    decoded = materialize(workbooks.decode_exports(workbook_files))
    return publish_tables(
        root,
        exported_rows=workbooks.exported_rows(decoded),
        quarantine=find_unreadable_files(decoded, "workbooks"),
    )


def import_ledger_workbooks(workbook_files: DataFrame, root: str) -> Snapshot:
    """Load manually maintained ledger workbooks into ``documents`` and ``postings``."""
    decoded = materialize(workbooks.decode_ledgers(workbook_files))
    return publish_tables(
        root,
        documents=workbooks.ledger_documents(decoded),
        postings=workbooks.ledger_postings(decoded),
        labels_without_period=workbooks.labels_without_period(decoded),
        quarantine=find_unreadable_files(decoded, "workbooks"),
    )


def load_order_report(reports: DataFrame, root: str) -> Snapshot:
    """Load the zipped order report into ``order_lines``, with parse errors in ``unreadable_fields``."""
    decoded = materialize(archives.decode_order_reports(reports))
    return publish_tables(
        root,
        order_lines=archives.parse_priced_order_lines(decoded),
        unreadable_fields=archives.find_unreadable_order_fields(decoded),
        quarantine=find_unreadable_files(decoded, "report_archives"),
    )


def load_payout_reports(reports: DataFrame, root: str, load_no: int = 0) -> Snapshot:
    """Load zipped payout reports into the tables that ``read_settlements`` reads."""
    draft = open_snapshot(reports.sparkSession, root).draft()
    add_payout_reports(draft, reports, load_no)
    return draft.publish()


def add_payout_reports(
    draft: Draft, reports: DataFrame, load_no: int = 0, source: str = "report_archives"
) -> None:
    """Upsert each payout's latest readable delivery, unless the same or a newer one is stored.

    Deliveries are ordered by ``load_no``, then by ``file_no``, which may restart with each load.
    There are too many payouts to partition by payout. Instead, ``deliveries`` tracks each payout's
    current file, so a redelivery supersedes the earlier rows without rewriting other payouts.
    """
    decoded = materialize(archives.decode_payout_reports(reports))
    load_no_col = lit(load_no)
    version = struct("load_no", "file_no")
    stored_versions = read_deliveries(draft).select(
        "bank_order_id", version.alias("held")
    )
    newer_deliveries = (
        archives.get_latest_payout_deliveries(decoded)
        .withColumn("load_no", load_no_col)
        .join(stored_versions, "bank_order_id", "left")
        .filter(isnull("held") | (col("held") < version))
        .drop("held")
    )

    def write_transactions() -> None:
        accepted = draft.upsert(_DELIVERIES, newer_deliveries, ["bank_order_id"])
        transactions = archives.parse_payout_transactions(decoded).withColumn(
            "load_no", load_no_col
        )
        draft.append(_TRANSACTIONS, _filter_by_deliveries(transactions, accepted))

    unreadable_files = find_unreadable_files(decoded, source)
    run_concurrently(
        draft.spark,
        write_transactions,
        lambda: quarantine_files(draft, unreadable_files, load_no),
    )


def quarantine_files(
    draft: Draft, unreadable_files: DataFrame, load_no: int = 0
) -> None:
    """Upsert ``unreadable_files`` into the quarantine table, keeping entries from earlier loads."""
    entries = unreadable_files.withColumn("load_no", lit(load_no))
    draft.upsert(QUARANTINE_TABLE, entries, ["source", "file_no", "load_no"])


def filter_unclaimed_files(
    snapshot: Snapshot, files: DataFrame, load_no: int
) -> DataFrame:
    """Return the landed ``files`` not claimed by another load, without decompressing them."""
    other_loads = [
        partition
        for partition in snapshot.parts(_CLAIMED_FILES)
        if partition != str(load_no)
    ]
    claimed = snapshot.read(_CLAIMED_FILES, _FILE_SCHEMA, parts=other_loads)
    return (
        _with_content_hash(files)
        .join(claimed, list(_FILE_SCHEMA), "left_anti")
        .select(*files.columns)
    )


def claim_files(draft: Draft, load_no: int, *tables: DataFrame) -> None:
    """Record the files in the landing ``tables`` as claimed by load ``load_no``."""
    files = reduce(
        DataFrame.union,
        (_with_content_hash(table).select(*_FILE_SCHEMA) for table in tables),
    )
    draft.replace_parts(_CLAIMED_FILES, files, lit(load_no))


def read_deliveries(snapshot: Snapshot) -> DataFrame:
    """Read the current file and load number of each payout that has a readable report."""
    return snapshot.read(_DELIVERIES, _DELIVERY_SCHEMA)


def read_settlements(snapshot: Snapshot) -> DataFrame:
    """Read the transactions from each payout's latest readable delivery."""
    return _filter_by_deliveries(
        snapshot.read(_TRANSACTIONS), read_deliveries(snapshot)
    ).drop("load_no")


def merge_report_ids(registry: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge each payout's first landed report ID into the registry and label the ``action`` taken.

    Existing IDs are never overwritten. The landed ID is used only for a failed request (null ID)
    or a payout missing from the registry.
    """
    landed_ids = (
        archives.filter_payout_archives(reports)
        .filter(isnotnull("bank_order_id"))
        .groupBy("bank_order_id")
        .agg(min_by("report_id", "file_no").alias("landed_id"))
    )
    stored_ids = registry.select(
        "bank_order_id", "report_id", lit(True).alias("is_stored")
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(isnotnull("report_id"), "kept")
        .when(isnotnull("landed_id"), "repaired")
        .otherwise("still_missing")
    )
    return stored_ids.join(landed_ids, "bank_order_id", "full").select(
        "bank_order_id",
        coalesce("report_id", "landed_id").alias("report_id"),
        action.alias("action"),
    )


def update_report_registry(
    reports: DataFrame, root: str, initial: DataFrame | None = None
) -> Snapshot:
    """Merge landed reports into the stored registry, seeding a new one from ``initial`` if given."""
    snapshot = open_snapshot(reports.sparkSession, root)
    if initial is None or REGISTRY_TABLE in snapshot.tables:
        initial = snapshot.read(REGISTRY_TABLE, INPUT_TABLES[REGISTRY_TABLE])
    draft = snapshot.draft()
    draft.replace(REGISTRY_TABLE, merge_report_ids(initial, reports))
    return draft.publish()


def _with_content_hash(files: DataFrame) -> DataFrame:
    return files.withColumn("content_hash", xxhash64("file_bytes"))


def _filter_by_deliveries(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    matched = lookup(transactions, deliveries, list(_DELIVERY_SCHEMA), "left_semi")
    return matched.select(*transactions.columns)
