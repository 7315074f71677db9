"""Order payment reconciliation reports. Unlike the ledger, these count each order once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    grouping,
    lit,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero
from settlebook.functions.labels import ACCRUAL, RETURN, is_kind
from settlebook.operators.documents import drop_unnumbered
from settlebook.operators.orders import group_by_order, build_order_profiles
from settlebook.operators.payouts import with_received_amount, with_shortfall


def summarize_verdicts(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Aggregate the counts and amounts of correctly paid, overpaid and underpaid orders.

    Returns one row per month and shop, subtotals by month and by shop, and a grand total.
    """
    gap = col("received") - col("market_amount")
    count_conditions = {
        "ok_orders": gap == 0,
        "overpaid_orders": gap > 0,
        "underpaid_orders": gap < 0,
    }
    amount_aggs = {
        "due": sum_money("market_amount"),
        "received": sum_money("received"),
        "shortfall": sum_money(-gap, gap < 0),
        "excess": sum_money(gap, gap > 0),
    }
    monthly_shop_totals = (
        with_received_amount(build_order_profiles(lines), settlements)
        .groupBy("order_month", "campaign_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            *(agg.alias(name) for name, agg in amount_aggs.items()),
        )
    )

    # Roll up from the finest grain to avoid expanding the order rows once per grouping set.
    rollup_aggs = [
        *(zeroifnull(F.sum(name)).alias(name) for name in count_conditions),
        *(sum_money(name).alias(name) for name in amount_aggs),
    ]
    grain = (
        when(grouping("campaign_id") == 1, "month")
        .when(grouping("order_month") == 1, "campaign")
        .otherwise("month_campaign")
    )
    keys = ["order_month", "campaign_id"]
    grouped_totals = monthly_shop_totals.groupingSets(
        [keys, keys[:1], keys[1:]], *keys
    ).agg(grain.alias("grain"), *rollup_aggs)
    grand_total = monthly_shop_totals.agg(lit("all").alias("grain"), *rollup_aggs)
    summary = grouped_totals.unionByName(grand_total, allowMissingColumns=True)
    return summary.select("grain", *keys, *count_conditions, *amount_aggs)


def compute_payment_gaps(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return the overpaid and underpaid order profiles with their ``gap`` and its components."""
    amount = col("amount")
    settlement_totals = group_by_order(settlements).agg(
        count_if(is_kind(ACCRUAL)).alias("accrual_rows"),
        sum_money(amount, is_kind(ACCRUAL)).alias("accrued"),
        sum_money(amount, is_kind(RETURN) & (amount < 0)).alias("refunds"),
        sum_money(amount, is_kind(RETURN) & (amount > 0)).alias("compensations"),
    )
    gap_components = {
        "accrual_rows": zeroifnull("accrual_rows"),
        "accrual_gap": coalesce_zero("accrued") - col("cash_due"),
        "refunds": coalesce_zero("refunds"),
        "compensations": coalesce_zero("compensations"),
    }
    return (
        orders.join(settlement_totals, "order_id", "left")
        .withColumns(gap_components)
        .withColumn("gap", expr("accrual_gap + refunds + compensations"))
        .filter("gap <> 0")
    )


def explain_payment_gaps(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Break down the gap of each overpaid or underpaid order and classify its main ``cause``.

    A gap caused only by returns is not grounds for a claim against the marketplace.
    """
    cause = (
        when(col("accrual_gap") == 0, "returns_only")
        .when(col("accrual_rows") == 0, "never_accrued")
        .when(col("accrual_gap") < 0, "short_accrual")
        .otherwise("excess_accrual")
    )
    return compute_payment_gaps(build_order_profiles(lines), settlements).select(
        "order_id",
        col("market_amount").alias("due"),
        "accrual_gap",
        "refunds",
        "compensations",
        "gap",
        cause.alias("cause"),
    )


def top_underpaid_orders(
    lines: DataFrame, settlements: DataFrame, erp_docs: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` orders by shortfall per shop and month, each with its first document."""
    # Spark applies the rank limit within each task before the shuffle, so large shops cause no skew.
    rank_window = Window.partitionBy("order_month", "campaign_id").orderBy(
        desc("shortfall"), "order_id"
    )
    top_orders = (
        with_shortfall(build_order_profiles(lines), settlements)
        .filter("shortfall > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    first_docs = group_by_order(drop_unnumbered(erp_docs)).agg(
        min_by("doc_no", "seq").alias("doc_no")
    )
    return top_orders.join(first_docs, "order_id", "left").select(
        "order_id", "order_month", "campaign_id", "place", "shortfall", "doc_no"
    )
