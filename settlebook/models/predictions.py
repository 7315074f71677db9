"""Predictions for recent orders, using models trained on orders before a cutoff date.

Features use only data available when an order is placed. Statuses, refund references and payouts
would cause target leakage, so they are used only as labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from settlebook.models.classifier import (
    category,
    fit_and_score,
    log2_bucket,
    steps,
    words,
)
from settlebook.operators.joins import lookup
from settlebook.operators.orders import build_order_profiles
from settlebook.operators.payouts import with_payout_delay, with_shortfall
from settlebook.workspace import materialize

# Number of paid orders at which a shop's median delay and the global median have equal weight.
_ORDERS_FOR_HALF_WEIGHT = 2


def predict_refunds(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict refund probability from product, price and shop for lines on or after ``cutoff``."""
    is_refunded = isnotnull("bank_order_id") | isnotnull("bank_order_date")
    features_df = lines.withColumns(
        {"refunded": is_refunded, "price_class": log2_bucket("price")}
    )
    encoders = {
        "offer_id": words,
        "offer_name": words,
        "campaign_id": category,
        "price_class": steps,
    }
    scored = fit_and_score(*_split_by_cutoff(features_df, cutoff), "refunded", encoders)
    return scored.select("seq", "refunded", "probability")


def predict_underpayment(
    lines: DataFrame, settlements: DataFrame, cutoff: date
) -> DataFrame:
    """Predict underpayment probability from size and shop for orders on or after ``cutoff``.

    Orders with no accrual yet have a null label and are excluded from training.
    """
    orders = build_order_profiles(
        lines,
        log2_bucket(count("*") ** 2).alias("length_class"),
        log2_bucket(F.max("price")).alias("price_class"),
    )
    features_df = with_shortfall(orders, settlements).withColumns(
        {
            "short_paid": when(isnotnull("accrued"), col("shortfall") > 0),
            "has_points": col("points") > 0,
            "worth_class": log2_bucket("market_amount"),
        }
    )
    encoders = {
        "campaign_id": category,
        "has_points": category,
        "length_class": steps,
        "price_class": steps,
        "worth_class": steps,
    }
    dataset = materialize(
        features_df.select("order_id", "order_date", "short_paid", *encoders)
    )
    train_df, test_df = _split_by_cutoff(dataset, cutoff)
    scored = fit_and_score(
        train_df.filter(isnotnull("short_paid")),
        test_df,
        "short_paid",
        encoders,
        width=2**14,
    )
    return scored.select("order_id", "short_paid", "probability")


def predict_payout_delay(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the days until the first accrual for orders on or after ``cutoff``.

    Payment terms are set per shop and a few orders are delayed by months, so the prediction is
    the shop's median, which minimizes absolute error. Estimates for shops with little history
    are shrunk toward the global median.
    """
    delays = with_payout_delay(build_order_profiles(lines), settlements, bank_orders)
    train_df, test_df = _split_by_cutoff(
        materialize(
            delays.select("order_id", "order_date", "campaign_id", "delay_days")
        ),
        cutoff,
    )
    # An exact median keeps one counter per distinct delay, so memory is bounded by the date range.
    median = F.median("delay_days")
    global_median = train_df.agg(zeroifnull(median)).first()[0]
    weight = count("delay_days") / (count("delay_days") + _ORDERS_FOR_HALF_WEIGHT)
    shop_effects = train_df.groupBy("campaign_id").agg(
        (weight * (median - global_median)).alias("shop_effect")
    )
    return lookup(test_df, shop_effects, "campaign_id").select(
        "order_id",
        col("delay_days").alias("actual_days"),
        (zeroifnull("shop_effect") + global_median).alias("predicted_days"),
    )


def _split_by_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("order_date") < cutoff), df.filter(col("order_date") >= cutoff)
