"""Resolve payouts (bank orders) from refund references and aggregate their transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero
from settlebook.functions.dates import format_iso, parse_bank_date, payout_period
from settlebook.functions.labels import ACCRUAL, RETURN, is_kind
from settlebook.operators.documents import drop_unnumbered
from settlebook.operators.joins import lookup
from settlebook.operators.orders import group_by_order, get_refund_references


def get_first_document_per_order(documents: DataFrame) -> DataFrame:
    """Return the first ``seq`` and the count of numbered rows per order, including duplicates."""
    return group_by_order(drop_unnumbered(documents)).agg(
        F.min("seq").alias("first_seq"), count("*").alias("document_rows")
    )


def deduplicate_bank_orders(
    references: DataFrame, sort_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per bank order, with the date and ``sort_col`` of its first reference.

    ``paid_on`` and ``period`` are null if that reference has no valid date, even if later ones do.
    """
    return (
        references.filter(isnotnull("bank_order_id"))
        .groupBy("bank_order_id")
        .agg(
            F.min(sort_col).alias(sort_col),
            min_by("bank_order_date", sort_col).alias("bank_order_date"),
            *extra_aggs,
        )
        .withColumn("paid_on", parse_bank_date("bank_order_date"))
        .withColumn("period", payout_period("paid_on"))
    )


def get_referenced_bank_orders(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the refund payouts referenced by the documents' orders, if they have a valid date."""
    return resolve_bank_order_references(documents, get_refund_references(lines))


def resolve_bank_order_references(
    documents: DataFrame, references: DataFrame
) -> DataFrame:
    """Like ``get_referenced_bank_orders``, but with precomputed refund references per order."""
    document_refs = get_first_document_per_order(documents).join(references, "order_id")
    payouts = deduplicate_bank_orders(
        document_refs, "first_seq", F.sum("document_rows").alias("document_rows")
    )
    return payouts.filter(isnotnull("paid_on")).drop("bank_order_date")


def get_listed_payouts(bank_orders: DataFrame) -> DataFrame:
    """Return the payouts listed by the bank, each with the ``period`` it settles."""
    return bank_orders.select(
        "bank_order_id", "paid_on", payout_period("paid_on").alias("period")
    )


def filter_payouts_with_transactions(
    payouts: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Keep the payouts that have at least one transaction."""
    return payouts.join(settlements.select("bank_order_id").distinct(), "bank_order_id")


def get_last_payout_per_period(
    payouts: DataFrame, sort_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each period's last bank order by ``sort_col``, not by date, with any extra aggregates."""
    last_bank_order = max_by("bank_order_id", sort_col).alias("bank_order_id")
    return payouts.groupBy("period").agg(last_bank_order, *extra_aggs)


def get_pending_bank_orders(payouts: DataFrame, registry: DataFrame) -> DataFrame:
    """Return payouts with no report ID and their ISO request time. Failed requests are retried."""
    requests = registry.select(
        "bank_order_id", "report_id", lit(True).alias("requested")
    )
    reason = when(col("requested"), "request_failed").otherwise("never_requested")
    return (
        payouts.join(requests, "bank_order_id", "left")
        .filter(isnull("report_id"))
        .select(
            "bank_order_id",
            format_iso(col("paid_on")).alias("request_time"),
            reason.alias("reason"),
        )
    )


def join_settlements_to_payouts(
    settlements: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Inner-join transactions to the given payouts, adding ``paid_on`` and ``period``."""
    payout_dates = payouts.select("bank_order_id", "paid_on", "period")
    return lookup(settlements, payout_dates, "bank_order_id", "inner")


def join_settlements_to_bank_orders(
    settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Inner-join transactions to the payouts listed by the bank, using the bank's dates."""
    return join_settlements_to_payouts(settlements, get_listed_payouts(bank_orders))


def accrual_and_return_aggs() -> list[Column]:
    """Return aggregates for ``accrued`` and ``returned``. Returned amounts keep their source sign."""
    return [
        sum_money("amount", is_kind(ACCRUAL)).alias("accrued"),
        sum_money("amount", is_kind(RETURN)).alias("returned"),
    ]


def aggregate_settlements(transactions: DataFrame) -> DataFrame:
    """Sum accruals and returns per payout and order from ``join_settlements_to_payouts`` output."""
    return (
        group_by_order(transactions, "bank_order_id", "period")
        .agg(*accrual_and_return_aggs(), count("*").alias("transactions"))
        .select(
            "bank_order_id", "order_id", "period", "accrued", "returned", "transactions"
        )
    )


def sum_settlements_per_order(settlements: DataFrame) -> DataFrame:
    """Sum each order's accruals and returns as ``settled``."""
    return group_by_order(settlements).agg(sum_money("amount").alias("settled"))


def with_received_amount(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Add ``received``, the sum of points and all settlements, to order profiles."""
    joined = orders.join(sum_settlements_per_order(settlements), "order_id", "left")
    return joined.withColumn("received", col("points") + coalesce_zero("settled")).drop(
        "settled"
    )


def with_shortfall(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Add ``accrued`` (null if there are no accruals) and ``shortfall`` to order profiles.

    Returns are excluded because money refunded to a buyer cannot be claimed.
    """
    accruals = group_by_order(settlements.filter(is_kind(ACCRUAL))).agg(
        sum_money("amount").alias("accrued")
    )
    joined = orders.join(accruals, "order_id", "left")
    return joined.withColumn("shortfall", col("cash_due") - coalesce_zero("accrued"))


def with_payout_delay(
    orders: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Add ``delay_days`` to order profiles: days to the first bank-listed accrual, or null."""
    accruals = join_settlements_to_bank_orders(
        settlements.filter(is_kind(ACCRUAL)), bank_orders
    )
    first_payouts = group_by_order(accruals).agg(
        F.min("paid_on").alias("first_paid_on")
    )
    joined = orders.join(first_payouts, "order_id", "left")
    return joined.withColumn("delay_days", datediff("first_paid_on", "order_date"))
