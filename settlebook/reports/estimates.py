"""Quick looks from sketches and samples, for when an exact answer is not worth its shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from settlebook.functions.amounts import coalesce_zero, safe_divide
from settlebook.functions.verdicts import OK, OVERPAID, UNDERPAID, classify_payment
from settlebook.operators.documents import deduplicate_documents
from settlebook.operators.ordering import running_totals
from settlebook.operators.orders import build_order_profiles
from settlebook.operators.payouts import (
    join_settlements_to_bank_orders,
    with_payout_delay,
    with_received_amount,
)
from settlebook.schemas import MONEY, MONEY_SUM

# 2**15 registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
# A quantile's rank is off by at most one part in this many.
_QUANTILE_ACCURACY = 10_000
# Frequency sketches are merged in this many tasks first, so that no task receives them all.
_SKETCH_MERGE_GROUPS = 64


def approx_orders_per_period(
    settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """About how many orders were paid or refunded in each period, and up to and including it."""
    transactions = join_settlements_to_bank_orders(
        settlements.filter(isnotnull("order_id")), bank_orders
    )
    periods = transactions.groupBy("period", "kind").agg(
        count("*").alias("transactions"),
        hll_sketch_agg("order_id", _DISTINCT_SKETCH_BITS).alias("orders"),
    )
    to_date = hll_union_agg("orders").over(Window.partitionBy("kind").orderBy("period"))
    return periods.select(
        "period",
        "kind",
        "transactions",
        hll_sketch_estimate("orders").alias("order_count"),
        hll_sketch_estimate(to_date).alias("orders_to_date"),
    )


def approx_payout_delay_quantiles(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Each shop's median, 90th and 99th percentile of the days from order to first accrual."""
    waits = with_payout_delay(build_order_profiles(lines), settlements, bank_orders)
    quantiles = percentile_approx("delay_days", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        waits.filter(isnotnull("delay_days"))
        .groupBy("campaign_id")
        .agg(count("*").alias("order_count"), quantiles.alias("days"))
        .selectExpr(
            "campaign_id",
            "order_count",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_dominant_keys(settlements: DataFrame, share: float) -> DataFrame:
    """The orders and payouts that hold at least ``share`` of all transactions, in one pass.

    A frequent-items sketch tracking ``m`` keys miscounts by under ``3.5 / m`` of the rows. It is
    sized to make that a tenth of ``share``: no key above the share is missed, and none below
    eight tenths of it is listed.
    """
    tolerance = share / 10
    tracked = math.ceil(3.5 / tolerance)
    listed = math.ceil(2 / share)
    keys = ("order_id", "bank_order_id")
    sketches = settlements.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate({key}, {tracked})").alias(key)
            for key in keys
        ),
    )
    most_frequent = (
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({key}, {tracked}), {listed})"
        ).alias(key)
        for key in keys
    )
    return (
        sketches.groupBy(lit(True).alias("everything"))
        .agg(F.sum("rows").alias("total_transactions"), *most_frequent)
        .unpivot("total_transactions", keys, "key_name", "items")
        .selectExpr(
            "key_name",
            "inline(items) AS (key_value, transactions)",
            "total_transactions",
        )
        .filter(isnotnull("key_value"))
        .filter(col("transactions") >= col("total_transactions") * (share - tolerance))
    )


def estimate_verdict_shares(
    lines: DataFrame, settlements: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """The shares of correct, over- and underpaid orders in a random sample of whole orders.

    The draw is a hash of the order id. So it repeats, and both tables pick the same orders
    before anything is shuffled.
    """
    draw = xxhash64("order_id", lit(seed)) / 2.0**64 + 0.5
    picked = draw < fraction
    sample = with_received_amount(
        build_order_profiles(lines.filter(picked)), settlements.filter(picked)
    )
    verdict = classify_payment("received")
    verdicts = (OK, OVERPAID, UNDERPAID)
    counts = (count_if(verdict == name).alias(name) for name in verdicts)
    return (
        sample.agg(count("*").alias("sample_size"), *counts)
        .unpivot("sample_size", verdicts, "verdict", "sampled_orders")
        .withColumn("share", safe_divide(col("sampled_orders"), col("sample_size")))
        .drop("sample_size")
    )


def audit_sample(erp_docs: DataFrame, first_point: int, interval: int) -> DataFrame:
    """A monetary-unit sample: the documents in which the running total passes a selection point."""
    weights = deduplicate_documents(erp_docs, "order_id", "erp_amount").select(
        "doc_no",
        "order_id",
        "seq",
        coalesce_zero(F.abs("erp_amount"), MONEY).alias("weight"),
    )
    totals = running_totals(
        weights.filter("weight > 0"), [], ["seq"], {"so_far": col("weight")}
    )

    def points_up_to(total: str) -> str:
        return f"if({total} < {first_point:d}, 0, ({total} - {first_point:d}) div {interval:d} + 1)"

    hits = expr(f"{points_up_to('so_far')} - {points_up_to('(so_far - weight)')}")
    running_total = col("so_far").cast(MONEY_SUM).alias("running_total")
    return totals.select(
        "doc_no", "order_id", "weight", running_total, hits.alias("hits")
    ).filter("hits > 0")
