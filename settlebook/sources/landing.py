"""Read downloaded files as DataFrames of binary content, from Parquet tables or raw files.

Raw files are numbered in arrival order and must use this directory layout::

    workbooks/erp/**                      workbooks/ledger/**
    report_archives/orders/**             report_archives/settlement/<bank order id>/**
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    unix_millis,
    when,
)

from settlebook.schemas import INPUT_TABLES
from settlebook.sources.tables import has_table, read_table

_FILES_PER_MILLISECOND = 1_000_000


def read_landed_workbooks(
    spark: SparkSession, folder: str, table: str = "workbooks"
) -> DataFrame:
    """Read the workbooks table, falling back to raw files under ``table`` with the same columns."""
    if has_table(spark, folder, table):
        return read_table(spark, folder, table, like="workbooks")
    files_df = _read_raw_files(spark, folder, table)
    return files_df.withColumn("book_kind", get("steps", 0)).select(
        *INPUT_TABLES["workbooks"]
    )


def read_landed_archives(
    spark: SparkSession, folder: str, table: str = "report_archives"
) -> DataFrame:
    """Read the archives table, falling back to raw ``<report id>.zip`` files under ``table``."""
    if has_table(spark, folder, table):
        return read_table(spark, folder, table, like="report_archives")
    metadata_cols = {
        "report_kind": get("steps", 0),
        "bank_order_ref": when(size("steps") > 2, get("steps", 1)),
        "report_id": regexp_replace(element_at("steps", -1), r"\.zip\z", ""),
    }
    files_df = _read_raw_files(spark, folder, table)
    return files_df.withColumns(metadata_cols).select(*INPUT_TABLES["report_archives"])


def find_unreadable_files(decoded_df: DataFrame, table: str) -> DataFrame:
    """Return the files in a landing table that failed to decode, each with a ``reason``."""
    failed_df = decoded_df.filter(isnotnull("problem"))
    return failed_df.select(
        lit(table).alias("source"), "file_no", col("problem").alias("reason")
    )


def _read_raw_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(f"{folder}/{table}").select(
        regexp_extract("path", f".*/{re.escape(table)}/(.*)", 1).alias("file_path"),
        col("modificationTime").alias("landed_at"),
        col("content").alias("file_bytes"),
    )
    # Derive file_no from the landing time so it stays stable as more files arrive, here or in
    # another month's directory. Only the file metadata is sorted, not the contents.
    tie_breaker = row_number().over(
        Window.partitionBy("landed_at").orderBy("file_path")
    )
    file_no = unix_millis("landed_at") * _FILES_PER_MILLISECOND + tie_breaker
    numbered_df = files_df.join(
        files_df.select("file_path", file_no.alias("file_no")), "file_path"
    )
    return numbered_df.withColumn("steps", split("file_path", "/"))
