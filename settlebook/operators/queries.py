"""Named queries for inspecting the output of each individual step of a close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from settlebook.functions.amounts import line_amount
from settlebook.functions.dates import parse_doc_timestamp, shift_months
from settlebook.functions.labels import KINDS, PeriodColumn
from settlebook.operators import documents, orders, payouts, postings
from settlebook.schemas import MONEY_SUM
from settlebook.sources.tables import read_table, read_tables


def dedupe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and parse the exports, keeping the first version of each numbered document."""
    return documents.prepare_documents(read_table(spark, folder, "erp_docs"))


def filter_order_window(
    spark: SparkSession, folder: str, run_date: date = date(2025, 5, 31)
) -> DataFrame:
    """Return the order lines that a close on the run date would use, with their amounts."""
    lines, campaigns = read_tables(spark, folder, "order_lines", "campaigns")
    amount = line_amount().cast(MONEY_SUM).alias("line_amount")
    recent_lines = orders.filter_order_window(lines, campaigns, run_date)
    return recent_lines.select(
        "seq", "order_id", "campaign_id", "order_date", "qty", "price", amount
    )


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its amount, points, status and refund payout."""
    return orders.summarize_orders(read_table(spark, folder, "order_lines"))


def attach_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Join each numbered export row, including duplicates, to its order summary."""
    erp_docs, lines = read_tables(spark, folder, "erp_docs", "order_lines")
    numbered_docs = documents.drop_unnumbered(erp_docs).select(
        "order_id", "seq", "doc_no"
    )
    return orders.join_orders(numbered_docs, orders.summarize_orders(lines))


def refresh_columns(
    spark: SparkSession, folder: str, run_date: date = date(2025, 2, 28)
) -> DataFrame:
    """Preview how recent orders would update the manual ledger's amounts and statuses."""
    sheet, lines, campaigns = read_tables(
        spark, folder, "saved_ledger", "order_lines", "campaigns"
    )
    saved_docs = documents.drop_unnumbered(sheet).withColumn(
        "saved", struct("market_amount", "status")
    )
    recent_orders = orders.summarize_orders(
        orders.filter_order_window(lines, campaigns, run_date)
    )
    return orders.refresh_columns(saved_docs, recent_orders).selectExpr(
        "seq",
        "doc_no",
        "order_id",
        "market_amount",
        "status",
        "market_amount IS DISTINCT FROM saved.market_amount AS amount_changed",
        "status IS DISTINCT FROM saved.status AS status_changed",
    )


def distinct_bank_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the payouts that documents reference through refunds, with their periods."""
    referenced = payouts.get_referenced_bank_orders(
        *read_tables(spark, folder, "erp_docs", "order_lines")
    )
    return referenced.selectExpr(
        "bank_order_id",
        "paid_on AS bank_order_date",
        "period",
        "first_seq",
        "document_rows",
    )


def pending_bank_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the payouts referenced by documents whose report still needs to be requested."""
    erp_docs, lines, registry = read_tables(
        spark, folder, "erp_docs", "order_lines", "report_registry"
    )
    return payouts.get_pending_bank_orders(
        payouts.get_referenced_bank_orders(erp_docs, lines), registry
    )


def referenced_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions of the payouts referenced by documents, with their periods."""
    erp_docs, lines, settlements = read_tables(
        spark, folder, "erp_docs", "order_lines", "settlements"
    )
    return payouts.join_settlements_to_payouts(
        settlements, payouts.get_referenced_bank_orders(erp_docs, lines)
    )


def attach_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Post the accruals and returns of the referenced payouts to the documents, by period."""
    deduped_docs = documents.deduplicate_documents(
        read_table(spark, folder, "erp_docs"), "order_id"
    )
    return postings.build_settlement_postings(
        deduped_docs, referenced_settlements(spark, folder)
    )


def settlement_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum accruals and returns per bank-listed payout and order."""
    settlements, bank_orders = read_tables(spark, folder, "settlements", "bank_orders")
    return payouts.aggregate_settlements(
        payouts.join_settlements_to_bank_orders(settlements, bank_orders)
    )


def cancel_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's status, cancelled where a manager re-entered an imported order."""
    erp_docs, lines, authors = read_tables(
        spark, folder, "erp_docs", "order_lines", "authors"
    )
    deduped_docs = documents.deduplicate_documents(erp_docs, "order_id", "author")
    updated_docs = documents.cancel_superseded(
        deduped_docs, authors, orders.summarize_orders(lines)
    )
    return updated_docs.select("doc_no", "order_id", "author", "manager_docs", "status")
