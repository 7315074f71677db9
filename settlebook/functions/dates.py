"""Day-first date parsing and monthly periods, independent of the current time and time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    lit,
    regexp_replace,
    timestamp_add,
    trunc,
    when,
)

# The ERP and the marketplace write day.month.year, and the ERP adds hour:minute:second.
_DAY_FIRST = r"([0-9]{1,2})\.([0-9]{1,2})\.((?!0000)[0-9]{4})"
_TIME_OF_DAY = r" [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _to_year_first(text: Column | str, time_pattern: str) -> Column:
    """Rewrite a day-first date as year-first for casting. Non-matching input becomes ``--``."""
    full_pattern = rf"(?s)\A(?:{_DAY_FIRST}({time_pattern})|.*)\z"
    return regexp_replace(text, full_pattern, "$3-$2-$1$4")


def parse_doc_timestamp(text: Column | str) -> Column:
    """``02.04.2025 9:05:00`` as a zoneless timestamp; null unless that moment exists."""
    return _to_year_first(text, _TIME_OF_DAY).try_cast("timestamp_ntz")


def parse_bank_date(text: Column | str) -> Column:
    """Parse text like ``31.05.2025`` as a date, or return null if invalid."""
    return _to_year_first(text, "").try_cast("date")


def parse_date_serial(text: Column) -> Column:
    """Parse a spreadsheet serial date as ``timestamp_ntz``, to the second; null if out of range."""
    epoch = date(1899, 12, 30)
    days = text.try_cast("double")
    in_range = (days > 0) & (days < (date.max - epoch).days)
    seconds = F.round(when(in_range, days) * 86400).cast("bigint")
    return timestamp_add("SECOND", seconds, lit(epoch).cast("timestamp_ntz"))


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, the canonical representation of a period."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def payout_period(paid_on: Column | str) -> Column:
    """Return the period a payout settles, which is the month before the payment date."""
    return add_months(month_start(paid_on), -1)


def format_iso(date_col: Column) -> Column:
    """Midnight of the day as report requests write it, ``2025-05-31T00:00:00Z``."""
    return concat(date_col.cast("string"), lit("T00:00:00Z"))


def shift_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def month_end(day: date) -> date:
    """Return the last day of the month."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
