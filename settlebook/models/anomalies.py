"""Rank payouts by anomaly score to prioritize manual review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    percentile,
    sqrt,
    struct,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero, safe_divide
from settlebook.functions.labels import RETURN, is_kind
from settlebook.operators.joins import lookup
from settlebook.operators.ordering import with_row_number
from settlebook.operators.orders import group_by_order
from settlebook.workspace import materialize

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


@dataclass(frozen=True)
class Signal:
    """A metric whose high values are anomalous. ``least_spread`` floors its scale when payouts barely vary."""

    name: str
    value: str
    least_spread: float


# Shrink shares for payouts with few transactions, where a single row can dominate the total.
_DAMPING = "transactions / (transactions + 5)"
SIGNALS = (
    Signal("size", "log1p(gross_amount)", 0.25),
    Signal("returns", f"return_share * {_DAMPING}", 0.05),
    Signal("unassigned", f"unassigned_share * {_DAMPING}", 0.05),
    Signal("late_payment", "asinh(order_wait_days / 30)", 0.15),
    Signal("late_report", "asinh(report_lag_days)", 0.5),
)
# Z-score assigned to a payout that is missing from either the bank or the marketplace data.
_ONE_SIDED_SCORE = 4.0


def build_payout_profiles(
    settlements_df: DataFrame, bank_orders: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Compute size, composition and delay metrics for every payout in the bank orders or settlements."""
    abs_amount = F.abs("amount")
    order_totals_df = settlements_df.groupBy("bank_order_id", "order_id").agg(
        count("*").alias("transactions"),
        F.sum("amount").alias("net"),
        F.sum(abs_amount).alias("gross"),
        sum_money(abs_amount, is_kind(RETURN)).alias("returned"),
        F.max("landed_at").alias("landed_at"),
    )
    # A recurring order has lines on multiple dates, so its payment delay cannot be determined.
    order_date = when(F.min("order_date") == F.max("order_date"), F.min("order_date"))
    orders_df = group_by_order(lines_df).agg(
        order_date.alias("order_date"), lit(True).alias("known")
    )
    reported_df = (
        lookup(order_totals_df, orders_df, "order_id")
        .groupBy("bank_order_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("net").alias("net"),
            sum_money("gross").alias("gross_amount"),
            safe_divide(F.sum("returned"), F.sum("gross")).alias("return_share"),
            safe_divide(sum_money("gross", isnull("known")), F.sum("gross")).alias(
                "unassigned_share"
            ),
            avg(unix_date("order_date")).alias("mean_order_day"),
            floor(unix_seconds(F.max("landed_at")) / 86400).alias("landing_day"),
        )
    )
    paid_day = unix_date("paid_on")
    return reported_df.join(bank_orders, "bank_order_id", "full").select(
        "bank_order_id",
        "paid_on",
        zeroifnull("transactions").alias("transactions"),
        coalesce_zero("net").alias("net_amount"),
        "gross_amount",
        "return_share",
        "unassigned_share",
        (paid_day - col("mean_order_day")).alias("order_wait_days"),
        (col("landing_day") - paid_day).alias("report_lag_days"),
    )


def score_payout_anomalies(
    settlements_df: DataFrame, bank_orders: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and ``place`` (rank) to the ``build_payout_profiles`` output.

    Each signal is converted to a robust z-score around its median, so outliers do not shift the
    baseline. The anomaly score is the Euclidean norm of the positive z-scores.
    """
    profiles_df = materialize(
        build_payout_profiles(settlements_df, bank_orders, lines_df)
    )
    # Rounding shares and logarithms to two decimals leaves few distinct values, so exact deciles are cheap.
    deciles = profiles_df.agg(
        *(
            percentile(F.round(expr(s.value), 2), [0.1, 0.5, 0.9]).alias(s.name)
            for s in SIGNALS
        )
    ).first()
    z_scores = {
        signal.name: _robust_z_score(signal, deciles[signal.name]) for signal in SIGNALS
    }
    z_scores["unlisted"] = isnull("paid_on").cast("double") * _ONE_SIDED_SCORE
    z_scores["report_missing"] = (col("transactions") == 0).cast(
        "double"
    ) * _ONE_SIDED_SCORE

    score = sqrt(sum(z_score**2 for z_score in z_scores.values()))
    top_signal = greatest(
        *(
            struct(value.alias("value"), lit(name).alias("name"))
            for name, value in z_scores.items()
        )
    )
    scored_df = profiles_df.withColumns(
        {
            "anomaly_score": F.round(score, 4),
            "main_reason": when(top_signal["value"] > 0, top_signal["name"]),
        }
    )
    return with_row_number(scored_df, [desc("anomaly_score"), "bank_order_id"], "place")


def _robust_z_score(signal: Signal, deciles: list[float] | None) -> Column:
    p10, median, p90 = deciles or (0.0, 0.0, 0.0)
    scale = max((p90 - p10) / _INTERDECILE_RANGE_SIGMAS, signal.least_spread)
    return greatest((expr(signal.value) - median) / scale, lit(0.0))
