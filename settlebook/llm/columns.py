"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with the empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how ``body`` references it.

    Otherwise, an expression referenced inside a higher-order function is re-evaluated per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of ``df``, quoted to support names containing dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_hash(df: DataFrame, seed: int) -> Column:
    """Compute a seeded 64-bit hash of all columns, for a deterministic pseudorandom ordering."""
    hashable_cols = [
        column.cast("string") if "map<" in dtype or "variant" in dtype else column
        for column, (_, dtype) in zip(all_columns(df), df.dtypes)
    ]
    return xxhash64(lit(seed), *hashable_cols)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*all_columns(df)).alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_row`` and keep ``extra_cols``, which overwrite fields of the same name."""
    row = col("row")
    for name in extra_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
