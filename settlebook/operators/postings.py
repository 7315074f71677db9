"""Postings: ledger amounts in long format, one row per document, period and kind.

An order's full amounts are posted to each of its documents, so summing across documents
double-counts orders that have more than one. Zero amounts are not posted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, year

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import parse_amount
from settlebook.functions.labels import POINTS, PeriodColumn
from settlebook.operators.joins import lookup
from settlebook.operators.orders import group_by_order
from settlebook.schemas import LEDGER_POSTINGS


def aggregate_order_postings(transactions: DataFrame) -> DataFrame:
    """Sum dated transactions per order, period and kind, dropping zero totals."""
    totals = group_by_order(transactions, "period", "kind").agg(
        sum_money("amount").alias("amount")
    )
    return totals.filter("amount <> 0")


def build_settlement_postings(
    documents: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Post each order's accruals and returns to its documents, using one join for all periods."""
    doc_keys = documents.select("doc_no", "order_id")
    return lookup(
        doc_keys, aggregate_order_postings(transactions), "order_id", "inner"
    ).select(*LEDGER_POSTINGS)


def build_points_postings(documents: DataFrame, period: Column) -> DataFrame:
    """Post the loyalty ``points`` of the given documents to ``period``."""
    return documents.filter("points <> 0").select(
        "doc_no",
        period.alias("period"),
        lit(POINTS).alias("kind"),
        col("points").alias("amount"),
    )


def sum_postings_per_document(postings: DataFrame) -> DataFrame:
    """Sum each document's postings across all periods and kinds as ``total``."""
    return postings.groupBy("doc_no").agg(sum_money("amount").alias("total"))


def select_period_columns(column_names: Iterable[str]) -> list[PeriodColumn]:
    """Return the period columns among a sheet's column names, in report order."""
    return sorted(column for column in map(PeriodColumn.named, column_names) if column)


def collect_period_columns(
    df: DataFrame, period_col: str, kinds: Sequence[str]
) -> list[PeriodColumn]:
    """Return a period column for each of ``kinds`` and each month in ``df``, in report order.

    Only distinct months are collected to the driver, so the result is bounded by the date range.
    """
    months = (
        df.filter(isnotnull(period_col))
        .select(year(period_col), F.month(period_col))
        .distinct()
    )
    return sorted(
        PeriodColumn.of(*month, kind) for month in months.collect() for kind in kinds
    )


def unpivot_period_cells(sheet: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot a wide sheet's period columns into rows of period, kind and raw ``cell`` value."""
    cell_structs = ", ".join(
        f"(DATE '{column.period}', '{column.kind}', CAST({column.name} AS STRING))"
        for column in select_period_columns(sheet.columns)
    )
    cell_array = f"CAST(array({cell_structs}) AS ARRAY<STRUCT<period: DATE, kind: STRING, cell: STRING>>)"
    return sheet.selectExpr(*id_cols, f"inline({cell_array})")


def unpivot_ledger(sheet: DataFrame) -> DataFrame:
    """Unpivot a wide sheet's period cells into postings. Non-numeric cells are treated as 0."""
    # Most cells are a literal 0, so filter them out before parsing.
    cells = unpivot_period_cells(sheet, "doc_no").filter("cell <> '0'")
    amounts = cells.withColumn("amount", parse_amount(col("cell")))
    return amounts.filter("amount <> 0").select(*LEDGER_POSTINGS)


def non_numeric_cells(sheet: DataFrame) -> DataFrame:
    """Return the non-blank period cells of a wide sheet that cannot be parsed as numbers."""
    cells = unpivot_period_cells(sheet, "seq", "doc_no").filter(
        "trim(cell) NOT IN ('', '0')"
    )
    return cells.filter(parse_amount(col("cell")).isNull())
