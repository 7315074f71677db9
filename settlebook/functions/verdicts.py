"""Reconciliation verdicts: classify payments by comparing the amounts received and due."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

OK = "ok"
OVERPAID = "overpaid"
UNDERPAID = "underpaid"
UNKNOWN = "unknown"


def classify_payment(
    received_col: str = "total", due_col: str = "market_amount"
) -> Column:
    """Compare two amount columns exactly and return the ``verdict``; unknown if either is null."""
    received = col(received_col)
    due = col(due_col)
    return (
        when(received < due, UNDERPAID)
        .when(received > due, OVERPAID)
        .when(received == due, OK)
        .otherwise(UNKNOWN)
        .alias("verdict")
    )
