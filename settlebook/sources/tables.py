"""Readers for the input tables, each a Parquet dataset at ``<folder>/<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlebook.schemas import INPUT_TABLES, empty_table, require_columns
from settlebook.sources import filesystem
from settlebook.workspace import run_concurrently


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in ``folder``."""
    return filesystem.exists(spark, f"{folder}/{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, like: str | None = None
) -> DataFrame:
    """Read a table and validate its columns, so a missing column is not silently read as nulls.

    For a table with a custom name, ``like`` names the declared schema to validate against.
    """
    return require_columns(
        spark.read.parquet(f"{folder}/{name}.parquet"), INPUT_TABLES[like or name], name
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables with ``read_table``, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, or return an empty one if it is missing, as state is before the first run."""
    if has_table(spark, folder, name):
        return read_table(spark, folder, name)
    return empty_table(spark, INPUT_TABLES[name])
