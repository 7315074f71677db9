"""Conform tables from different sources to a common schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import NumericType, StringType

from settlebook.schemas import Schema, SchemaError


def conform_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    missing = [name for name in column_mapping if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
    return df.select(*(f"`{name}`" for name in column_mapping)).toDF(
        *column_mapping.values()
    )


def ensure_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add missing ``schema`` columns as typed nulls, leaving existing columns unchanged."""
    missing = [name for name in schema if name not in df.columns]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {schema[name]}) AS {name}" for name in missing)
    )


def fill_missing(
    df: DataFrame, exclude: Collection[str] = ("comment_text",)
) -> DataFrame:
    """Fill numeric and string nulls with 0. For reports only: persisted state keeps its nulls."""
    zero = lit(0)
    fill_exprs = {
        field.name: coalesce(field.name, zero.cast(field.dataType.simpleString()))
        for field in df.schema
        if field.nullable
        and field.name not in exclude
        and isinstance(field.dataType, (NumericType, StringType))
    }
    return df.withColumns(fill_exprs)
