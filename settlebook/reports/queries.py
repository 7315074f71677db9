"""Named queries that run each report on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.reports import documents, estimates, payments, payouts, receivables
from settlebook.sources.tables import read_table, read_tables

_MARKETPLACE_TABLES = ("order_lines", "settlements", "bank_orders")


def verdict_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count correctly paid, overpaid and underpaid orders by month and shop, with subtotals."""
    return payments.summarize_verdicts(
        *read_tables(spark, folder, "order_lines", "settlements")
    )


def explain_payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each order's payment gap into accruals, refunds and compensations."""
    return payments.explain_payment_gaps(
        *read_tables(spark, folder, "order_lines", "settlements")
    )


def top_underpaid_orders(
    spark: SparkSession, folder: str, places: int = 20
) -> DataFrame:
    """Rank the largest shortfalls per shop and month, to be claimed from the marketplace."""
    tables = read_tables(spark, folder, "order_lines", "settlements", "erp_docs")
    return payments.top_underpaid_orders(*tables, places)


def receivables_aging(
    spark: SparkSession, folder: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Group each shop's outstanding receivables into aging buckets as of a given date."""
    return receivables.receivables_aging(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES), as_of
    )


def order_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's running balance after every payout."""
    return receivables.order_running_balance(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES)
    )


def receivables_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Roll forward each shop's marketplace receivables balance by month."""
    return receivables.receivables_rollforward(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES)
    )


def collection_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative cash collections for each monthly order cohort."""
    return receivables.compute_collection_cohorts(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES)
    )


def allocate_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its documents so ledger totals do not double-count."""
    tables = read_tables(
        spark, folder, "erp_docs", "order_lines", "settlements", "authors"
    )
    return receivables.allocate_order_payments(*tables)


def last_payout_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amount omitted when only the last payout of each period is posted."""
    return payouts.find_overwritten_payouts(
        *read_tables(spark, folder, "erp_docs", "order_lines", "settlements")
    )


def unreferenced_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """List the payouts that a month-end close cannot find via refund references, with the reason."""
    tables = read_tables(spark, folder, "erp_docs", "order_lines", "settlements")
    return payouts.unreferenced_payouts(*tables)


def bank_reference_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the payouts with missing, invalid or conflicting dates in the order report."""
    return payouts.find_bank_reference_conflicts(
        *read_tables(spark, folder, "order_lines", "bank_orders")
    )


def payout_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Split each payout into amounts for documented, undocumented, unknown and null order IDs."""
    tables = read_tables(
        spark, folder, "settlements", "bank_orders", "erp_docs", "order_lines"
    )
    return payouts.payout_tie_out(*tables)


def period_points(spark: SparkSession, folder: str) -> DataFrame:
    """Show whether each document is credited with its order's loyalty points."""
    return documents.get_points_outcomes(
        *read_tables(spark, folder, "erp_docs", "order_lines")
    )


def erp_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents whose ERP amount differs from the marketplace amount."""
    return documents.find_erp_amount_mismatches(
        *read_tables(spark, folder, "erp_docs", "order_lines")
    )


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """List the changes in re-exported documents that the ledger ignores."""
    return documents.find_ignored_corrections(read_table(spark, folder, "erp_docs"))


def double_counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the orders whose payments are counted on multiple documents."""
    tables = read_tables(spark, folder, "erp_docs", "settlements", "authors")
    return documents.find_double_counted_orders(*tables)


def document_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the ranges of document numbers missing from all exports."""
    return documents.document_number_gaps(read_table(spark, folder, "erp_docs"))


def ledger_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Preview which cells of the manually maintained ledger would change on reposting."""
    tables = read_tables(spark, folder, "saved_ledger", "settlements", "bank_orders")
    return documents.find_ledger_restatements(*tables)


def approx_orders_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct orders paid or refunded per period and to date."""
    return estimates.approx_orders_per_period(
        *read_tables(spark, folder, "settlements", "bank_orders")
    )


def approx_payout_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of days from order to first payout for each shop."""
    return estimates.approx_payout_delay_quantiles(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES)
    )


def approx_dominant_keys(
    spark: SparkSession, folder: str, share: float = 0.001
) -> DataFrame:
    """Find hot keys: orders and payouts with a disproportionate share of the transactions."""
    return estimates.approx_dominant_keys(
        read_table(spark, folder, "settlements"), share
    )


def estimate_verdict_shares(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the shares of correctly paid, overpaid and underpaid orders, sampling by order ID."""
    tables = read_tables(spark, folder, "order_lines", "settlements")
    return estimates.estimate_verdict_shares(*tables, fraction)


def audit_sample(
    spark: SparkSession,
    folder: str,
    first_point: int = 250_000,
    interval: int = 500_000,
) -> DataFrame:
    """Select a monetary-unit audit sample of documents, weighted by amount."""
    return estimates.audit_sample(
        read_table(spark, folder, "erp_docs"), first_point, interval
    )
