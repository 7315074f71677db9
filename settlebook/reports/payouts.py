"""Reports on payouts that a month-end close misses, misdates or cannot match to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    when,
    zeroifnull,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero
from settlebook.functions.dates import month_start, parse_bank_date
from settlebook.operators import payouts
from settlebook.operators.documents import deduplicate_documents
from settlebook.operators.joins import lookup
from settlebook.operators.orders import group_by_order, get_refund_references


def find_overwritten_payouts(
    erp_docs: DataFrame, lines: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return each period's last payout and the count and total of the payouts it would overwrite."""
    net_amounts = (
        settlements.filter(isnotnull("order_id"))
        .groupBy("bank_order_id")
        .agg(F.sum("amount").alias("net"))
    )
    last_payouts = payouts.get_last_payout_per_period(
        payouts.get_referenced_bank_orders(erp_docs, lines).join(
            net_amounts, "bank_order_id", "left"
        ),
        "first_seq",
        coalesce_zero(max_by("net", "first_seq")).alias("kept_amount"),
        count("*").alias("all_payouts"),
        sum_money("net").alias("all_amount"),
    )
    return last_payouts.selectExpr(
        "period",
        "bank_order_id",
        "kept_amount",
        "all_payouts - 1 AS erased_payouts",
        "all_amount - kept_amount AS erased_amount",
    )


def unreferenced_payouts(
    erp_docs: DataFrame, lines: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return the reported payouts that a month-end close never reads, with the reason for each."""
    reported_payouts = settlements.groupBy("bank_order_id").agg(
        count("*").alias("transactions"),
        count_distinct("order_id").alias("order_count"),
        sum_money("amount").alias("net_amount"),
    )
    payouts_in_lines = lines.select(
        "bank_order_id", lit(True).alias("named")
    ).distinct()
    references = get_refund_references(lines).join(
        payouts.get_first_document_per_order(erp_docs), "order_id", "left"
    )
    referenced_payouts = payouts.deduplicate_bank_orders(
        references, "first_seq", count("*").alias("referring_orders")
    )
    reason = (
        when(isnull("named"), "never_named")
        .when(isnull("referring_orders"), "not_first_reference")
        .when(isnull("first_seq"), "no_document")
        .otherwise("undated")
    )
    return (
        reported_payouts.join(referenced_payouts, "bank_order_id", "left")
        .filter(isnull("paid_on"))
        .join(payouts_in_lines, "bank_order_id", "left")
        .select(
            "bank_order_id",
            reason.alias("reason"),
            "transactions",
            "order_count",
            "net_amount",
        )
    )


def find_bank_reference_conflicts(
    lines: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Return payouts whose order line dates are invalid, inconsistent or differ from the bank's."""
    line_counts_by_date = (
        lines.filter(isnotnull("bank_order_id"))
        .groupBy("bank_order_id", parse_bank_date("bank_order_date").alias("day"))
        .agg(count("*").alias("lines"))
    )
    date_stats = line_counts_by_date.groupBy("bank_order_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(isnull("day"), col("lines")).otherwise(0)).alias("undated_lines"),
        count("day").alias("distinct_dates"),
        F.min("day").alias("earliest_date"),
        F.max("day").alias("latest_date"),
    )
    first_month = month_start(least("earliest_date", "paid_on"))
    last_month = month_start(greatest("latest_date", "paid_on"))
    return (
        date_stats.join(
            bank_orders.select("bank_order_id", "paid_on"), "bank_order_id", "left"
        )
        .filter(
            "undated_lines > 0 OR distinct_dates > 1 OR earliest_date IS DISTINCT FROM paid_on"
        )
        .withColumn("period_at_risk", ~first_month.eqNullSafe(last_month))
    )


def payout_tie_out(
    settlements: DataFrame,
    bank_orders: DataFrame,
    erp_docs: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Split each payout's total by whether its transactions match an order and a document."""
    documented_orders = deduplicate_documents(erp_docs, "order_id").selectExpr(
        "order_id", "true AS documented"
    )
    known_orders = group_by_order(
        documented_orders.unionByName(
            lines.selectExpr("order_id", "false AS documented")
        )
    ).agg(bool_or("documented").alias("documented"))
    amount_conditions = {
        "documented_amount": col("documented"),
        "undocumented_amount": ~col("documented"),
        "unknown_order_amount": isnull("documented") & isnotnull("order_id"),
        "no_order_amount": isnull("order_id"),
        "net_amount": None,
    }
    order_totals = settlements.groupBy("bank_order_id", "order_id").agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    payout_totals = (
        lookup(order_totals, known_orders, "order_id")
        .groupBy("bank_order_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            *(
                sum_money("amount", condition).alias(name)
                for name, condition in amount_conditions.items()
            ),
        )
    )
    return payout_totals.join(bank_orders, "bank_order_id", "full").select(
        "bank_order_id",
        "paid_on",
        zeroifnull("transactions").alias("transactions"),
        *(coalesce_zero(name).alias(name) for name in amount_conditions),
    )
