"""Batch jobs exposed as named queries. Each reads a folder of input tables and returns its result.

Jobs publish to ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from settlebook.functions.dates import shift_months
from settlebook.functions.labels import period_code
from settlebook.operators.columns import fill_missing
from settlebook.operators.ordering import with_row_number
from settlebook.plans import (
    intake,
    ledger,
    reconciliation,
    replay,
    validation,
)
from settlebook.schemas import MONEY
from settlebook.sources.landing import read_landed_archives, read_landed_workbooks
from settlebook.sources.snapshots import Snapshot, open_snapshot, publish_tables
from settlebook.sources.tables import (
    has_table,
    read_table,
    read_table_or_empty,
    read_tables,
)
from settlebook.workspace import run_concurrently, new_work_folder

_VERDICT_COLUMNS = ("doc_no", "order_id", "market_amount", "total", "verdict")
_STATUS_COLUMNS = ("doc_no", "order_id", "market_amount", "status", "total", "verdict")


def reconcile(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check whether the marketplace paid the order amount for each sales document.

    Input rows with unparseable dates are published to ``invalid_dates``.
    """
    erp_docs, lines, settlements, authors = read_tables(
        spark, folder, "erp_docs", "order_lines", "settlements", "authors"
    )
    root = output or new_work_folder(spark, "reconciliation")
    verdicts, _ = run_concurrently(
        spark,
        lambda: reconciliation.reconcile(erp_docs, lines, settlements, authors),
        lambda: publish_tables(
            root, invalid_dates=reconciliation.invalid_dates(erp_docs, lines)
        ),
    )
    return verdicts


def reconcile_all_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile documents against all payouts in ``bank_orders``, not only those refunds reference."""
    return reconciliation.reconcile_all_payouts(
        *read_tables(
            spark, folder, "erp_docs", "order_lines", "settlements", "bank_orders"
        )
    )


def replay_monthly_closes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ledger by closing each exported month in order, resuming an interrupted run."""
    snapshot = replay.replay_monthly_closes(
        spark, folder, output or new_work_folder(spark, "ledger")
    )
    return ledger.read_ledger_with_verdicts(snapshot).select(*_VERDICT_COLUMNS)


def unpivot_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize a ledger from the manual sheet and return the postings unpivoted from its cells."""
    sheet = read_table(spark, folder, "saved_ledger")
    migrated = ledger.migrate_sheet(sheet, output or new_work_folder(spark, "ledger"))
    return ledger.read_postings(migrated).withColumn(
        "amount", col("amount").cast(MONEY)
    )


def migrate_ledger_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialize a ledger for later closes from manual ledger workbooks and return its verdicts."""
    root = output or new_work_folder(spark, "ledger")
    migrated = ledger.migrate_workbooks(read_landed_workbooks(spark, folder), root)
    return ledger.read_ledger_with_verdicts(migrated).select(
        *_STATUS_COLUMNS, "comment_text"
    )


def append_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append newly exported documents, leaving existing rows unchanged, and return all with row numbers."""
    sheet, erp_docs = read_tables(spark, folder, "saved_ledger", "erp_docs")
    migrated = ledger.migrate_sheet(sheet, output or new_work_folder(spark, "ledger"))
    documents = ledger.read_documents(ledger.append_documents(migrated, erp_docs))
    output_columns = (
        "doc_ts",
        "report_month",
        "order_id",
        "erp_amount",
        "author",
        "comment_text",
    )
    origin = when(
        col("position.batch_no") == ledger.SHEET_BATCH_NO, "ledger"
    ).otherwise("export")
    numbered = with_row_number(
        documents.select("doc_no", "position", *output_columns), ["position"], "row_no"
    )
    return numbered.select("doc_no", "row_no", origin.alias("origin"), *output_columns)


def replace_periods(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    paid_from: date = date(2025, 1, 1),
    paid_to: date = date(2025, 2, 28),
) -> DataFrame:
    """Repost the periods of the payouts in a date range and return all postings with their ``origin``."""
    sheet, settlements, bank_orders = read_tables(
        spark, folder, "saved_ledger", "settlements", "bank_orders"
    )
    migrated = ledger.migrate_sheet(sheet, output or new_work_folder(spark, "ledger"))
    reposted, affected_columns = ledger.repost_payouts(
        migrated, settlements, bank_orders, paid_from, paid_to
    )
    is_reposted = period_code("period", col("kind")).isin(
        [column.code for column in affected_columns]
    )
    origin = when(is_reposted, "reposted").otherwise("kept")
    return ledger.read_postings(reposted).withColumn("origin", origin)


def update_report_registry(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Record the IDs of landed payout reports in the registry so they are not requested again."""
    snapshot = intake.update_report_registry(
        read_landed_archives(spark, folder),
        output or new_work_folder(spark, "registry"),
        initial=read_table_or_empty(spark, folder, "report_registry"),
    )
    return snapshot.read(intake.REGISTRY_TABLE)


def load_erp_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw ERP exports as typed documents and return every row with its ``outcome``."""
    erp_docs = read_table(spark, folder, "erp_docs")
    snapshot = intake.load_erp_documents(
        erp_docs, output or new_work_folder(spark, "documents")
    )
    all_rows = snapshot.read("documents").unionByName(
        snapshot.read(intake.QUARANTINE_TABLE)
    )
    return all_rows.select(
        "seq",
        "outcome",
        "doc_no",
        "doc_ts",
        "report_month",
        "order_id",
        "erp_amount",
        "author",
    )


def scan_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the rows of the ERP export workbooks, each with its file and row number."""
    root = output or new_work_folder(spark, "exports")
    return intake.load_export_workbooks(
        read_landed_workbooks(spark, folder), root
    ).read("exported_rows")


def import_ledger_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load legacy manual ledger workbooks and return the postings parsed from their columns."""
    root = output or new_work_folder(spark, "old-ledgers")
    return intake.import_ledger_workbooks(
        read_landed_workbooks(spark, folder), root
    ).read("postings")


def scan_order_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the lines of the zipped order report, each with its file and record number."""
    root = output or new_work_folder(spark, "order-lines")
    return intake.load_order_report(read_landed_archives(spark, folder), root).read(
        "order_lines"
    )


def scan_settlements(
    spark: SparkSession, folder: str, output: str | None = None, load_no: int = 0
) -> DataFrame:
    """Load the zipped payout reports, keeping each payout's latest readable delivery.

    Pass a higher ``load_no`` when loading a later table whose file numbers restart.
    """
    root = output or new_work_folder(spark, "settlements")
    snapshot = intake.load_payout_reports(
        read_landed_archives(spark, folder), root, load_no
    )
    return intake.read_settlements(snapshot)


def validate_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the pre-close data quality checks, publish failing rows and return counts per rule."""
    return validation.validate_inputs(
        spark, folder, output or new_work_folder(spark, "validation")
    )
