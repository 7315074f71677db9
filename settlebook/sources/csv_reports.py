"""Readers for marketplace reports that were unzipped before landing, using Spark's CSV source.

Fields are read as strings and selected by header. Files read together must have the same column
order: Spark binds by position, so a mismatched file fails the read rather than swapping columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from settlebook.functions.amounts import normalize_id
from settlebook.operators.columns import conform_columns
from settlebook.operators.ordering import with_file_row_number
from settlebook.sources import archives


def scan_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order lines under ``folder``, with ``seq`` ordered by file path, then record."""
    raw_df = (
        _build_csv_reader(spark, archives.ORDER_MEMBER)
        .csv(folder)
        .select("*", "_metadata.file_path")
    )
    conformed_df = conform_columns(
        raw_df, {**archives.ORDER_HEADERS, "file_path": "file_path"}
    )
    lines_df = with_file_row_number(
        conformed_df.withColumns(archives.order_line_casts()), "file_path", "seq"
    )
    return lines_df.select("seq", *archives.ORDER_HEADERS.values())


def scan_settlement_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read transactions from the payout reports in ``<folder>/bank_order_id=<id>/``."""
    column_mapping = {"bank_order_id": "bank_order_id", **archives.SETTLEMENT_HEADERS}
    member_dfs = (
        conform_columns(
            _build_csv_reader(spark, member, partitioned=True).csv(folder),
            column_mapping,
        ).withColumn("kind", lit(kind))
        for kind, member in archives.SETTLEMENT_MEMBERS.items()
    )
    bank_order_id = normalize_id(col("bank_order_id").cast("string"))
    return (
        reduce(DataFrame.unionByName, member_dfs)
        .withColumns({**archives.transaction_casts(), "bank_order_id": bank_order_id})
        .select("bank_order_id", "kind", "order_id", "amount")
    )


def _build_csv_reader(
    spark: SparkSession, file_name: str, partitioned: bool = False
) -> DataFrameReader:
    return spark.read.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        pathGlobFilter=file_name,
        recursiveFileLookup=not partitioned,
    )
