"""Estimate historical payout rates and forecast cash collections from orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    product,
    sequence,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero, safe_divide
from settlebook.functions.dates import month_index
from settlebook.operators.orders import build_order_profiles
from settlebook.operators.payouts import join_settlements_to_bank_orders, with_shortfall
from settlebook.reports.receivables import (
    aggregate_cohort_payments,
    build_order_cohorts,
)
from settlebook.workspace import materialize


def fit_payout_rate(lines_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Fit ``rate`` in accrued = rate × cash due by least squares, per shop and month."""
    cash_due = col("cash_due").cast("double")
    accrued = col("accrued").cast("double")
    return (
        with_shortfall(build_order_profiles(lines_df), settlements_df)
        .filter("cash_due > 0 AND accrued IS NOT NULL")
        .groupBy("campaign_id", "order_month")
        .agg(
            count("*").alias("order_count"),
            (F.sum(cash_due * accrued) / F.sum(cash_due * cash_due)).alias("rate"),
            sum_money("shortfall").alias("deducted"),
        )
    )


def forecast_collections(
    lines_df: DataFrame, settlements_df: DataFrame, bank_orders: DataFrame, as_of: date
) -> DataFrame:
    """Forecast total net collections for each monthly order cohort using the chain-ladder method.

    Age-to-age development factors are estimated from older cohorts. Each cohort's collections to
    date are multiplied by the factors for all of its remaining ages.
    """
    cohorts_df = build_order_cohorts(lines_df).filter(col("cohort_month") <= as_of)
    payments_df = join_settlements_to_bank_orders(
        settlements_df, bank_orders.filter(col("paid_on") <= as_of)
    )
    current_age = month_index(lit(as_of)) - month_index("cohort_month")
    ages = explode(sequence(lit(0), current_age))
    cohort_window = Window.partitionBy("cohort_month").orderBy("age_months")

    # The development triangle has one row per cohort month and age, so downstream data stays small.
    triangle_df = materialize(
        cohorts_df.select("cohort_month")
        .distinct()
        .withColumn("age_months", ages)
        .join(
            aggregate_cohort_payments(cohorts_df, payments_df),
            ["cohort_month", "age_months"],
            "left",
        )
        .withColumn("collected", coalesce_zero(F.sum("amount").over(cohort_window)))
        .withColumn("collected_next", lead("collected").over(cohort_window))
    )
    development_factor = coalesce(
        safe_divide(F.sum("collected_next"), F.sum("collected")), lit(1.0)
    )
    cumulative_factor = product("factor").over(Window.orderBy(desc("age_months")))
    factors_df = (
        triangle_df.filter(isnotnull("collected_next"))
        .groupBy("age_months")
        .agg(development_factor.alias("factor"))
        .select("age_months", cumulative_factor.alias("to_final"))
    )
    expected_total = col("collected").cast("double") * coalesce("to_final", lit(1.0))
    return (
        triangle_df.filter(isnull("collected_next"))
        .join(factors_df, "age_months", "left")
        .select(
            "cohort_month",
            "age_months",
            "collected",
            expected_total.alias("expected_total"),
        )
    )
