"""Cluster orders with payment gaps by their gap components to identify recurring causes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    cbrt,
    col,
    concat_ws,
    count,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from settlebook.functions.aggregates import sum_money
from settlebook.operators.orders import build_order_profiles
from settlebook.operators.payouts import with_payout_delay
from settlebook.reports.payments import compute_payment_gaps
from settlebook.workspace import materialize

# Number of quantization steps on each side of 0 for a scaled gap component.
_QUANTIZATION_STEPS = 20
# Gaps of at most this many currency units are treated as rounding differences.
_ROUNDING_LIMIT = 1
_PATTERN_COLUMNS = ["accrual_shape", "refund_shape", "compensation_shape", "rounding"]


def cluster_payment_gaps(
    lines: DataFrame,
    settlements: DataFrame,
    bank_orders: DataFrame,
    num_clusters: int,
    seed: int = 0,
) -> DataFrame:
    """Return each mispaid order with its cluster, ranked by size, and the likely ``cause``.

    Gap components are normalized by the order's cash due, so they are independent of order size.
    K-means runs on the distinct patterns, weighted by order count.
    """
    accrual_gap = col("accrual_gap")
    is_rounding = (accrual_gap != 0) & (F.abs(accrual_gap) <= _ROUNDING_LIMIT)
    features = (
        _scale_gap_component(when(is_rounding, 0).otherwise(accrual_gap)),
        _scale_gap_component(-col("refunds")),
        _scale_gap_component(col("compensations")),
        is_rounding.cast("double"),
    )
    orders = with_payout_delay(build_order_profiles(lines), settlements, bank_orders)
    gaps = materialize(
        compute_payment_gaps(orders, settlements).select(
            "order_id",
            col("market_amount").alias("due"),
            "gap",
            "accrual_gap",
            "refunds",
            "compensations",
            "delay_days",
            *(feature.alias(name) for name, feature in zip(_PATTERN_COLUMNS, features)),
        )
    )
    patterns = gaps.groupBy(*_PATTERN_COLUMNS).agg(
        count("*").alias("orders"), F.sum("gap").alias("gap")
    )
    clustered = _assign_clusters(patterns, num_clusters, seed)

    centroids = clustered.groupBy("cluster").agg(
        F.sum("orders").alias("cluster_orders"),
        sum_money("gap").alias("cluster_gap"),
        *(
            (F.sum(col(name) * col("orders")) / F.sum("orders")).alias(name)
            for name in _PATTERN_COLUMNS
        ),
    )
    size_window = Window.orderBy(desc("cluster_orders"), *_PATTERN_COLUMNS)
    summaries = centroids.select(
        "cluster",
        row_number().over(size_window).alias("cluster_no"),
        _describe_cause().alias("cause"),
        "cluster_orders",
        "cluster_gap",
    )
    cluster_lookup = (
        clustered.select(*_PATTERN_COLUMNS, "cluster")
        .join(summaries, "cluster")
        .drop("cluster")
    )
    # Safe to broadcast: quantization yields fewer than 40,000 patterns for any number of orders.
    return gaps.join(broadcast(cluster_lookup), _PATTERN_COLUMNS).drop(
        *_PATTERN_COLUMNS
    )


def _scale_gap_component(component: Column) -> Column:
    """Normalize a gap component by the cash due and quantize it within [-1, 1].

    The cube root spreads out small ratios, so a 3% fee is well separated from a zero gap.
    """
    ratio = component.cast("double") / greatest(
        F.abs("cash_due"), F.abs(component), lit(1)
    ).cast("double")
    return F.round(cbrt(ratio) * _QUANTIZATION_STEPS) / _QUANTIZATION_STEPS


def _assign_clusters(patterns: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    sorted_df = patterns.repartition(2, *_PATTERN_COLUMNS).sortWithinPartitions(
        *_PATTERN_COLUMNS
    )
    features_df = materialize(
        sorted_df.withColumn("features", array_to_vector(array(*_PATTERN_COLUMNS)))
    )
    if num_clusters < 2 or features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=num_clusters, seed=seed, weightCol="orders", predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df)


def _describe_cause() -> Column:
    """Derive a cause label from a cluster's centroid."""
    accrual, refund, compensation = (F.pow(name, 3) for name in _PATTERN_COLUMNS[:3])
    label = concat_ws(
        "+",
        when(col("rounding") > 0.5, "rounding")
        .when(accrual < -0.75, "unpaid")
        .when(accrual < -0.15, "partly_unpaid")
        .when(accrual < -0.005, "fee_deducted")
        .when(accrual > 0.15, "paid_twice")
        .when(accrual > 0.005, "small_excess"),
        when(refund > 0.75, "full_refund").when(refund > 0.05, "partial_refund"),
        when(compensation > 0.01, "compensation"),
    )
    return when(label == "", "mixed").otherwise(label)
