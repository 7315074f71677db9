"""Named queries that run the matching jobs on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from settlebook.matching import links, lookalikes, relinking
from settlebook.sources.tables import read_table, read_tables


def relink_documents(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Suggest an order for each unlinked document, matching by number or by amount and date."""
    return relinking.relink_documents(
        *read_tables(spark, folder, "erp_docs", "order_lines"), max_days
    )


def lookalike_document_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate ledger documents whose numbers match only after normalization."""
    return lookalikes.lookalike_document_numbers(read_table(spark, folder, "erp_docs"))


def missed_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """List documents that were not cancelled only because an author name was mistyped."""
    return lookalikes.missed_cancellations(
        *read_tables(spark, folder, "erp_docs", "authors")
    )


def document_order_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by shared orders and re-exported numbers for review."""
    return links.document_order_clusters(read_table(spark, folder, "erp_docs"))


def discover_payouts(
    spark: SparkSession, folder: str, month: date = date(2025, 1, 1)
) -> DataFrame:
    """Find all payouts transitively reachable from a month's documents through settlement reports."""
    erp_docs_df, lines_df, settlements_df = read_tables(
        spark, folder, "erp_docs", "order_lines", "settlements"
    )
    return links.discover_payouts(
        erp_docs_df.filter(col("export_month") == month), lines_df, settlements_df
    )
