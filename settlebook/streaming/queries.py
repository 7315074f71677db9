"""The streaming jobs as named queries: each processes all available input in a folder and stops.

Output tables and checkpoints are stored in ``output``. Rerunning with the same ``output``, after a
failure or when more files have landed, resumes from the checkpoint. If ``output`` is omitted, a new
folder is created under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources.tables import read_table
from settlebook.streaming import jobs
from settlebook.streaming.backfill import backfill
from settlebook.workspace import new_work_folder


def stream_settlement_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each order's accruals and returns per month from a stream of transactions."""
    job = partial(
        jobs.settlement_postings, bank_orders=read_table(spark, folder, "bank_orders")
    )
    root = output or new_work_folder(spark, "postings")
    return backfill(spark, folder, ["settlements"], job, root).read(jobs.POSTINGS)


def stream_document_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each document's first version and cancellation status from a stream of exports."""
    root = output or new_work_folder(spark, "documents")
    snapshot = backfill(spark, folder, ["erp_docs"], jobs.document_intake, root)
    return jobs.read_current_documents(snapshot, read_table(spark, folder, "authors"))


def stream_order_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order from a stream of overlapping report pulls."""
    root = output or new_work_folder(spark, "orders")
    return backfill(spark, folder, ["order_pulls"], jobs.order_refresh, root).read(
        jobs.ORDERS
    )


def stream_payment_verdicts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each order's payment classification from streams of order lines and transactions."""
    root = output or new_work_folder(spark, "verdicts")
    snapshot = backfill(
        spark, folder, ["order_lines", "settlements"], jobs.payment_verdicts, root
    )
    return snapshot.read(jobs.VERDICTS)


def stream_overdue_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain alerts for orders that went three months without an accrual."""
    job = partial(
        jobs.overdue_orders, bank_orders=read_table(spark, folder, "bank_orders")
    )
    root = output or new_work_folder(spark, "alerts")
    return backfill(spark, folder, ["order_lines", "settlements"], job, root).read(
        jobs.ALERTS
    )


def stream_weekly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each shop's sales and refunds per sliding seven-day window from a stream of order lines."""
    root = output or new_work_folder(spark, "weekly-sales")
    return backfill(spark, folder, ["order_lines"], jobs.weekly_sales, root).read(
        jobs.WEEKLY_SALES
    )


def stream_report_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain totals per payout and order from a stream of report archives, handling redeliveries."""
    root = output or new_work_folder(spark, "settlements")
    return jobs.read_posted_reports(
        backfill(spark, folder, ["report_archives"], jobs.report_archives, root)
    )
