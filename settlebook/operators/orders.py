"""Filter marketplace order lines, aggregate them by order and refresh documents from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull

from settlebook.functions.aggregates import first_non_null, sum_money
from settlebook.functions.amounts import line_amount
from settlebook.functions.dates import month_start, shift_months
from settlebook.operators.joins import lookup

# Orders receive late updates, so each close reprocesses a lookback window of this many months.
ORDER_WINDOW_MONTHS = 3


def group_by_order(df: DataFrame, *extra_keys: Column | str) -> GroupedData:
    """Group by ``order_id`` and any extra keys, excluding rows with a null order ID."""
    return df.filter(isnotnull("order_id")).groupBy("order_id", *extra_keys)


def get_distinct_order_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null order IDs in ``df``."""
    return df.select("order_id").filter(isnotnull("order_id")).distinct()


def filter_order_window(
    lines: DataFrame,
    campaigns: DataFrame,
    run_date: date,
    months: int = ORDER_WINDOW_MONTHS,
) -> DataFrame:
    """Keep lines of in-scope shops dated in the ``months`` up to ``run_date``, bounds inclusive."""
    recent_lines = lines.filter(
        col("order_date").between(shift_months(run_date, -months), run_date)
    )
    in_scope = campaigns.filter("in_scope").select("campaign_id")
    return recent_lines.join(in_scope, "campaign_id", "left_semi").select(
        *lines.columns
    )


def order_amount_aggs() -> list[Column]:
    """Return aggregates for the order total, ``market_amount``, and the part paid in ``points``."""
    return [
        sum_money(line_amount()).alias("market_amount"),
        sum_money("points").alias("points"),
    ]


def order_first_value_aggs() -> list[Column]:
    """Return aggregates for order status and refund payout. Values may come from different lines."""
    return [
        first_non_null(name) for name in ("status", "bank_order_id", "bank_order_date")
    ]


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Return one row per order with its line count, amount, points, status and refund payout."""
    return group_by_order(lines).agg(
        count("*").alias("line_count"), *order_amount_aggs(), *order_first_value_aggs()
    )


def get_refund_references(lines: DataFrame) -> DataFrame:
    """Return the refund payout of each order that has one. Only refunded lines are shuffled."""
    refunded_lines = lines.filter(
        "bank_order_id IS NOT NULL OR bank_order_date IS NOT NULL"
    )
    return (
        group_by_order(refunded_lines)
        .agg(first_non_null("bank_order_id"), first_non_null("bank_order_date"))
        .filter(isnotnull("bank_order_id"))
    )


def build_order_profiles(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build one row per order for reporting, with any extra aggregates.

    Each order takes the earliest date and the first non-null shop among its lines.
    ``cash_due`` is the order amount minus points, which is the expected payout total.
    """
    orders = group_by_order(lines).agg(
        *order_amount_aggs(),
        F.min("order_date").alias("order_date"),
        first_non_null("campaign_id"),
        *extra_aggs,
    )
    return orders.withColumns(
        {
            "order_month": month_start("order_date"),
            "cash_due": expr("market_amount - points"),
        }
    )


def join_orders(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join documents to orders. Each document gets its order's full, unprorated values."""
    return lookup(documents, orders, "order_id")


def refresh_columns(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Update the columns that documents share with ``orders``. Nulls never overwrite a value."""
    shared_cols = [
        name
        for name in orders.columns
        if name in documents.columns and name != "order_id"
    ]
    updates = orders.select("order_id", *shared_cols).withColumnsRenamed(
        {name: f"latest_{name}" for name in shared_cols}
    )
    update_exprs = {name: coalesce(f"latest_{name}", name) for name in shared_cols}
    return (
        join_orders(documents, updates)
        .withColumns(update_exprs)
        .select(*documents.columns)
    )
