"""Named queries that run the models on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.models import anomalies, cash, gap_patterns, predictions
from settlebook.sources.tables import read_table, read_tables

_CUTOFF = date(2025, 9, 1)
_MARKETPLACE_TABLES = ("order_lines", "settlements", "bank_orders")


def predict_refunds(
    spark: SparkSession, folder: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Score recent order lines by refund probability, as a basis for a returns reserve."""
    return predictions.predict_refunds(read_table(spark, folder, "order_lines"), cutoff)


def predict_underpayment(
    spark: SparkSession, folder: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Score recent orders by underpayment probability, to prioritize them for review."""
    tables = read_tables(spark, folder, "order_lines", "settlements")
    return predictions.predict_underpayment(*tables, cutoff)


def predict_payout_delay(
    spark: SparkSession, folder: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Predict the number of days until the first payout for recent orders."""
    return predictions.predict_payout_delay(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES), cutoff
    )


def fit_payout_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of cash due that is actually accrued, per shop and month."""
    return cash.fit_payout_rate(
        *read_tables(spark, folder, "order_lines", "settlements")
    )


def forecast_collections(
    spark: SparkSession, folder: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Forecast each month's final collections from the collection history of earlier months."""
    return cash.forecast_collections(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES), as_of
    )


def cluster_payment_gaps(
    spark: SparkSession, folder: str, clusters: int = 12
) -> DataFrame:
    """Cluster mispaid orders into recurring patterns, such as fees, rounding and partial refunds."""
    return gap_patterns.cluster_payment_gaps(
        *read_tables(spark, folder, *_MARKETPLACE_TABLES), clusters
    )


def score_payout_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payouts by anomaly score, based on size, returns, unassigned amounts and delay."""
    tables = read_tables(spark, folder, "settlements", "bank_orders", "order_lines")
    return anomalies.score_payout_anomalies(*tables)
