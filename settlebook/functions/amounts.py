"""Amount and identifier helpers. Amounts are exact decimals, so equality comparisons are safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from settlebook.schemas import MONEY, MONEY_SUM

# Match plain decimal notation only: Spark's cast would also accept "1e3" or a leading tab.
_NUMERIC_TEXT = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_WHOLE_NUMBER_TEXT = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half up to the cent. Invalid input (``1 250,50``) returns null."""
    return when(text.rlike(_NUMERIC_TEXT), text.try_cast(MONEY))


def coerce_amount(text: Column) -> Column:
    """Parse a manually edited cell as an amount, defaulting to 0 if missing or invalid."""
    return coalesce_zero(parse_amount(text), MONEY)


def normalize_id(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer id. Spreadsheets convert ids to floats, so ``9001.0`` parses as 9001."""
    return regexp_extract(text, _WHOLE_NUMBER_TEXT, 1).try_cast(integer_type)


def round_amount(amount: Column | str, money_type: str = MONEY) -> Column:
    """Round half to even to whole currency units, returning null on overflow."""
    return bround(amount).try_cast(money_type)


def coalesce_zero(amount: Column | str, money_type: str = MONEY_SUM) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0)).cast(money_type)


def line_amount() -> Column:
    """Return the order line total (quantity times price), or null if either is missing."""
    return col("qty") * col("price")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
