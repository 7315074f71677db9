"""Reconcile the full history in a single batch, without a stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from settlebook.functions.amounts import coalesce_zero
from settlebook.functions.dates import parse_bank_date, parse_doc_timestamp
from settlebook.functions.labels import POINTS, SETTLEMENT_KINDS
from settlebook.functions.verdicts import classify_payment
from settlebook.operators import payouts
from settlebook.operators.documents import (
    cancel_superseded,
    deduplicate_documents,
    prepare_documents,
)
from settlebook.operators.layout import history_cells
from settlebook.operators.orders import (
    join_orders,
    group_by_order,
    summarize_orders,
    order_amount_aggs,
)
from settlebook.operators.postings import collect_period_columns
from settlebook.sources.wide_report import write_wide_report
from settlebook.workspace import run_concurrently, materialize, materialize_with_stats


def reconcile(
    erp_docs: DataFrame, lines: DataFrame, settlements: DataFrame, authors: DataFrame
) -> DataFrame:
    """Check whether the marketplace paid the order amount for each document.

    ``total`` sums the order's transactions in the payouts referenced by refunds, plus its points
    if the document has a valid date. An integration document that a manager re-entered is
    cancelled.
    """
    orders = materialize_with_stats(summarize_orders(lines).drop("line_count"))
    referenced_payouts = payouts.resolve_bank_order_references(
        erp_docs, orders.filter(isnotnull("bank_order_id"))
    )
    order_payments = payouts.sum_settlements_per_order(
        payouts.join_settlements_to_payouts(settlements, referenced_payouts)
    )
    return (
        cancel_superseded(prepare_documents(erp_docs), authors, orders, order_payments)
        .withColumn("total", coalesce_zero("settled") + _credited_points())
        .select(
            "doc_no",
            "order_id",
            "erp_amount",
            "market_amount",
            "status",
            "total",
            classify_payment(),
        )
    )


def reconcile_all_payouts(
    erp_docs: DataFrame,
    lines: DataFrame,
    settlements: DataFrame,
    bank_orders: DataFrame,
) -> DataFrame:
    """Like ``reconcile``, but include every payout in ``bank_orders``, even if no refund references it."""
    documents = deduplicate_documents(erp_docs, "doc_ts", "order_id")
    order_payments = group_by_order(
        payouts.join_settlements_to_bank_orders(settlements, bank_orders)
    ).agg(*payouts.accrual_and_return_aggs(), F.max("paid_on").alias("last_paid_on"))
    orders = (
        group_by_order(lines)
        .agg(*order_amount_aggs())
        .join(order_payments, "order_id", "full")
    )
    amount_columns = {
        "accrued": coalesce_zero("accrued"),
        "returned": coalesce_zero("returned"),
        "points": _credited_points(),
    }
    return (
        join_orders(
            documents.withColumn("doc_ts", parse_doc_timestamp("doc_ts")), orders
        )
        .withColumns(amount_columns)
        .withColumn("total", expr("accrued + returned + points"))
        .select(
            "doc_no",
            "order_id",
            "market_amount",
            *amount_columns,
            "total",
            "last_paid_on",
            classify_payment(),
        )
    )


def export_wide_ledger(
    erp_docs: DataFrame,
    lines: DataFrame,
    settlements: DataFrame,
    bank_orders: DataFrame,
    path: str,
) -> None:
    """Write the full history as the accountants' wide report to ``path``, which must be a new folder.

    Each month with settlements gets an accrual column and a return column. Each month with
    documents gets a points column.
    """
    transactions = payouts.join_settlements_to_bank_orders(settlements, bank_orders)
    reported_payouts = payouts.filter_payouts_with_transactions(
        payouts.get_listed_payouts(bank_orders), settlements
    )
    documents, settlement_columns = run_concurrently(
        erp_docs.sparkSession,
        lambda: materialize(prepare_documents(erp_docs).drop("author")),
        lambda: collect_period_columns(reported_payouts, "period", SETTLEMENT_KINDS),
    )
    columns = sorted(
        [*settlement_columns, *collect_period_columns(documents, "doc_ts", [POINTS])]
    )
    ledger = history_cells(documents, lines, transactions).withColumn(
        "verdict", classify_payment()
    )
    # Materialize first: a global sort samples its input, which would run these joins twice.
    write_wide_report(materialize(ledger), columns, "seq", path)


def find_invalid_document_times(erp_docs: DataFrame) -> DataFrame:
    """Return the exported rows whose ``doc_ts`` is non-null but cannot be parsed."""
    return _find_unparseable_values(
        erp_docs, "erp_docs", "doc_ts", parse_doc_timestamp("doc_ts")
    )


def invalid_dates(erp_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the rows with unparseable dates, which can cause points or payouts to be missed."""
    invalid_bank_dates = _find_unparseable_values(
        lines, "order_lines", "bank_order_date", parse_bank_date("bank_order_date")
    )
    return find_invalid_document_times(erp_docs).unionByName(invalid_bank_dates)


def _find_unparseable_values(
    df: DataFrame, table: str, field: str, parsed: Column
) -> DataFrame:
    return df.filter(isnotnull(field) & parsed.isNull()).select(
        lit(table).alias("source_table"),
        "seq",
        lit(field).alias("field"),
        col(field).alias("text"),
    )


def _credited_points() -> Column:
    return coalesce_zero(when(isnotnull("doc_ts"), col("points")))
