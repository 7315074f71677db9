"""Aggregates with the ledger's null semantics. All combine map-side, so hot keys stay cheap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, min_by, when, xxhash64

from settlebook.functions.amounts import coalesce_zero


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum, optionally filtered by ``where``, or 0 if there are no values."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce_zero(F.sum(amount))


def first_non_null(col_name: str, order_col: str = "seq") -> Column:
    """Return the first non-null value by ``order_col``, keeping the column name."""
    return min_by(col_name, when(isnotnull(col_name), col(order_col))).alias(col_name)


def last_non_null(col_name: str, order_col: str) -> Column:
    """Return the last non-null value by ``order_col``, keeping the column name."""
    return max_by(col_name, when(isnotnull(col_name), col(order_col))).alias(col_name)


def group_checksum(*col_names: str) -> Column:
    """Compute a 64-bit checksum of the given columns per group, independent of row order."""
    # xxhash64 skips nulls, so hash null flags too to detect a value shifting between columns.
    row_hash = xxhash64(*col_names, *map(isnull, col_names))
    return xxhash64(F.sum(row_hash.cast("decimal(20,0)")))
