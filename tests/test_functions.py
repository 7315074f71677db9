"""Tests for column expressions, covering edge cases in manually entered data."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from settlebook.functions import amounts, dates, labels
from settlebook.functions.labels import PeriodColumn
from settlebook.functions.verdicts import classify_payment


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input string to its expected value."""

    def assert_results(expression, cases):
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert dict(input_df.select("text", expression(col("text"))).collect()) == cases

    return assert_results


def test_parse_doc_timestamp_requires_valid_value_and_exact_format(check, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    invalid = [
        "31.04.2025 10:00:00",
        "1.4.2025 24:00:00",
        "1.4.2025 9:00:60",
        "1.4.25 9:00:00",
    ]
    invalid += [
        "1.4.2025",
        "2025-04-01 09:00:00",
        " 1.4.2025 9:0:0",
        "1.4.2025 9:0:0\n",
        "",
        None,
    ]
    valid = {
        "02.04.2025 9:05:00": datetime(2025, 4, 2, 9, 5),
        "29.2.2024 0:0:0": datetime(2024, 2, 29),
        # This time falls in Berlin's DST gap, which must not affect parsing.
        "30.03.2025 02:30:00": datetime(2025, 3, 30, 2, 30),
    }
    check(dates.parse_doc_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_parse_bank_date_requires_valid_value_and_exact_format(check):
    invalid = [
        "29.02.2025",
        "14.05.25",
        "2025-05-14",
        "1.5.2025 0:0:0",
        "1.1.0000",
        "١.٥.٢٠٢٥",
        "",
    ]
    valid = {"31.05.2025": date(2025, 5, 31), "5.3.2025": date(2025, 3, 5)}
    check(dates.parse_bank_date, {**valid, **dict.fromkeys(invalid)})


def test_payout_period_is_previous_month(check):
    cases = {
        "2025-03-31": date(2025, 2, 1),
        "2025-01-01": date(2024, 12, 1),
        None: None,
    }
    check(lambda text: dates.payout_period(text.cast("date")), cases)


def test_format_iso_returns_midnight_regardless_of_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    check(
        lambda text: dates.format_iso(text.cast("date")),
        {"2025-05-31": "2025-05-31T00:00:00Z"},
    )


def test_parse_date_serial_has_second_precision(check):
    valid = {
        "45047": datetime(2023, 5, 1),
        "45047.7500115741": datetime(2023, 5, 1, 18, 0, 1),
    }
    check(
        dates.parse_date_serial,
        {**valid, **dict.fromkeys(["0", "1e30", "NaN", "May", None])},
    )


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2025, 5, 31), -3) == date(2025, 2, 28)
    assert dates.shift_months(date(2025, 2, 28), -3) == date(2024, 11, 28)
    assert dates.shift_months(date(2023, 12, 31), 2) == date(2024, 2, 29)


def test_amount_parsing_accepts_only_plain_decimals_and_rounds_half_up(check):
    valid = {
        " 12.345 ": Decimal("12.35"),
        "-0.005": Decimal("-0.01"),
        "+7": 7,
        "007": 7,
    }
    invalid = ["1 250,50", "NaN", "1e3", "5.", ".5", "\t5", "-", "", "9" * 17, None]
    check(amounts.parse_amount, {**valid, **dict.fromkeys(invalid)})
    check(amounts.coerce_amount, {**valid, **dict.fromkeys(invalid, 0)})


def test_normalize_id_accepts_only_integers_in_range(check):
    valid = {"9001.0": 9001, " +9001.000 ": 9001, "-4": -4, f"{2**63 - 1}.0": 2**63 - 1}
    check(
        amounts.normalize_id,
        {**valid, **dict.fromkeys(["9001.5", str(2**63), "9e3", "", None])},
    )
    check(lambda text: amounts.normalize_id(text, "int"), {"2.0": 2, str(2**31): None})


def test_round_amount_rounds_half_to_even(check):
    cases = {"1000.50": 1000, "501.50": 502, "-2.50": -2, "0.51": 1, None: None}
    check(lambda text: amounts.round_amount(text.cast("decimal(18,2)")), cases)


def test_classify_payment_compares_cents_exactly(spark):
    payments_df = spark.sql(
        "SELECT 0.10 + 0.20 AS total, explode(array(0.30, 0.29, 0.31, NULL)) AS market_amount"
    )
    verdicts = [row.verdict for row in payments_df.select(classify_payment()).collect()]
    assert verdicts == ["ok", "overpaid", "underpaid", "unknown"]


def test_month_number_is_case_insensitive(check):
    check(
        labels.month_number,
        {" апрель ": 4, "МАЙ": 5, "Декабрь": 12, "Мая": None, "May": None},
    )


def test_labels_sort_by_year_month_and_kind_with_unparseable_last(check):
    cases = {
        "2023 Май Начисления": (2023, 5, 1),
        "2023МАЙ Баллы и Возвраты": (2023, 5, 2),
        "2024\xa0 январь Баллы (правка)": (2024, 1, 3),
        "2023 Мая Баллы": (2023, 13, 3),
        "2023 МайБаллы": (2023, 13, 3),
        "2023 Май итого": (2023, 5, 99),
        "2023 May Баллы": (9999, 13, 99),
        "Возвраты 2023": (9999, 13, 99),
    }
    check(lambda label: struct(*labels.parse_period_label(label).values()), cases)


def test_period_column_matches_spark_expressions(check):
    column = PeriodColumn.named("points_2025_04")
    assert (column.period, column.kind) == (date(2025, 4, 1), "points")
    assert (column.name, column.header) == ("points_2025_04", "2025 Апрель Баллы")
    assert (
        PeriodColumn.named("return_2025_04")
        < column
        < PeriodColumn.named("accrual_2025_05")
    )
    assert PeriodColumn.named("points_2025_13") is None

    date_str = "2025-04-30"
    check(
        lambda text: labels.period_label(text.cast("date"), "points"),
        {date_str: column.header},
    )
    check(
        lambda text: labels.period_code(text.cast("date"), lit("points")),
        {date_str: column.code},
    )
    check(
        labels.label_period, {column.header: column.period, "2025 Апреля Баллы": None}
    )
