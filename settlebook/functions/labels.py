"""Names of the ledger's period columns: ``accrual_2025_04`` or ``2025 Апрель Начисления``."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    initcap,
    lit,
    make_date,
    nullifzero,
    regexp_extract,
    trim,
    when,
)

from settlebook.functions.dates import month_index

ACCRUAL, RETURN, POINTS = KINDS = ("accrual", "return", "points")
SETTLEMENT_KINDS = (ACCRUAL, RETURN)

# Posting kind labels and month names as they appear in the accounting spreadsheets.
KIND_LABELS = {ACCRUAL: "Начисления", RETURN: "Возвраты", POINTS: "Баллы"}
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)

# Sentinel sort keys that place unparseable labels last.
UNKNOWN_YEAR = 9999
UNKNOWN_MONTH = 13
UNKNOWN_KIND = 99

_PERIOD_LABEL_PATTERN = r"\A([0-9]{4})\p{IsWhite_Space}*([А-я]+)"
_COLUMN_NAME = re.compile(rf"({'|'.join(KINDS)})_([0-9]{{4}})_(0[1-9]|1[0-2])")


@dataclass(frozen=True, order=True)
class PeriodColumn:
    """A ledger column for one month and posting kind. ``code`` sorts in report column order."""

    code: int

    @classmethod
    def of(cls, year: int, month: int, kind: str) -> PeriodColumn:
        return cls((year * 12 + month - 1) * len(KINDS) + KINDS.index(kind))

    @classmethod
    def named(cls, name: str) -> PeriodColumn | None:
        """Parse a column name like ``return_2024_09``, or return None if it does not match."""
        match = _COLUMN_NAME.fullmatch(name)
        return cls.of(int(match[2]), int(match[3]), match[1]) if match else None

    @property
    def year(self) -> int:
        return self.code // len(KINDS) // 12

    @property
    def month(self) -> int:
        return self.code // len(KINDS) % 12 + 1

    @property
    def kind(self) -> str:
        return KINDS[self.code % len(KINDS)]

    @property
    def period(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.year:04d}_{self.month:02d}"

    @property
    def header(self) -> str:
        return f"{self.year} {MONTH_NAMES[self.month - 1]} {KIND_LABELS[self.kind]}"


def is_kind(kind: str) -> Column:
    """Return a predicate matching settlements or postings of the given kind."""
    return col("kind") == kind


def period_code(period: Column | str, kind: Column) -> Column:
    """Compute ``PeriodColumn.code`` for each row."""
    kind_index = (
        when(kind == ACCRUAL, 0).when(kind == RETURN, 1).when(kind == POINTS, 2)
    )
    return month_index(period) * len(KINDS) + kind_index


def month_name(month: Column) -> Column:
    """Map a month number (1-12) to its capitalized Russian name."""
    return element_at(lit(list(MONTH_NAMES)), month)


def normalize_month_text(text: Column) -> Column:
    """Trim and capitalize a raw month name."""
    return initcap(trim(text))


def month_number(text: Column) -> Column:
    """Map a Russian month name (case-insensitive) to 1-12, or null if unrecognized."""
    position = array_position(lit(list(MONTH_NAMES)), normalize_month_text(text))
    return nullifzero(position).cast("int")


def period_label(period: Column | str, kind: str) -> Column:
    """The header of a period's column, such as ``2025 Апрель Баллы``."""
    return concat_ws(
        " ", F.year(period), month_name(F.month(period)), lit(KIND_LABELS[kind])
    )


def parse_label_kind(label: Column) -> Column:
    """Return the first kind whose keyword appears in the header, or null for non-period columns."""
    return coalesce(
        *(when(label.contains(keyword), kind) for kind, keyword in KIND_LABELS.items())
    )


def _parse_label_year(label: Column) -> Column:
    return regexp_extract(label, _PERIOD_LABEL_PATTERN, 1).try_cast("int")


def _parse_label_month(label: Column) -> Column:
    return month_number(regexp_extract(label, _PERIOD_LABEL_PATTERN, 2))


def label_period(label: Column) -> Column:
    """Parse the period from a header's prefix, or return null if the year or month is invalid."""
    return make_date(
        nullifzero(_parse_label_year(label)), _parse_label_month(label), lit(1)
    )


def parse_period_label(label: Column) -> dict[str, Column]:
    """Parse a header into the sort keys ``label_year``, ``label_month`` and ``kind_rank``."""
    year = _parse_label_year(label)
    kind_rank = array_position(lit(list(KINDS)), parse_label_kind(label)).cast("int")
    return {
        "label_year": coalesce(year, lit(UNKNOWN_YEAR)),
        "label_month": coalesce(_parse_label_month(label), lit(UNKNOWN_MONTH)),
        "kind_rank": coalesce(when(year.isNotNull(), kind_rank), lit(UNKNOWN_KIND)),
    }
