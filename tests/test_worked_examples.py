"""Test report and matching queries against hand-calculated results, independently of their reference SQL."""

from datetime import date

import pytest

from settlebook.catalog import discover_queries
from tests.support.awkward import AUTHORS
from tests.support.tables import make_records, collect_tuples, write_tables


def day(month, day_of_month=1):
    return date(2025, month, day_of_month)


def make_order_lines(columns, *rows):
    return [{"qty": 1, **line} for line in make_records(columns, *rows)]


# Payout n is paid on the 15th of month n.
MONTHLY_PAYOUTS = [
    {"bank_order_id": month, "paid_on": day(month, 15)} for month in range(1, 13)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path, authors=AUTHORS, bank_orders=MONTHLY_PAYOUTS, **tables
        )
        return collect_tuples(discover_queries()[name](spark, data_dir))

    return run_query


def test_order_payments_are_allocated_to_oldest_claims_first(run):
    documents = make_records(
        "doc_no order_id erp_amount author",
        *[("A", 1, 100, "bot"), ("B", 1, 60, "manager"), ("C", 1, 50, "clerk")],
        *[
            ("D", 2, 10, "bot"),
            ("E", 2, -5, "bot"),
            ("F", 3, 10, "bot"),
            ("G", None, 10, "bot"),
        ],
    )
    settlements = make_records(
        "bank_order_id order_id amount", (1, 1, 70), (1, 2, 25), (1, 3, -4)
    )
    assert run(
        "allocate_order_payments",
        erp_docs=documents,
        order_lines=make_order_lines("order_id points", (1, 10)),
        settlements=settlements,
    ) == [
        *[("A", 1, 0, 0, 0, 0), ("B", 1, 60, 60, 0, 0), ("C", 1, 50, 20, 30, 0)],
        *[("D", 2, 10, 10, 0, 0), ("E", 2, 0, 0, 0, 15), ("F", 3, 10, 0, 10, -4)],
    ]


def test_shop_balance_carries_forward_through_inactive_months(run):
    order_lines = make_order_lines(
        "order_id price points order_date campaign_id",
        (1, 100, 10, day(1, 9), 5),
        (2, 9, 0, day(1), None),
    )
    settlements = make_records(
        "bank_order_id kind order_id amount",
        (2, "accrual", 1, 50),
        (4, "return", 1, -20),
        (99, "accrual", 1, 7),
    )
    assert run(
        "receivables_rollforward", order_lines=order_lines, settlements=settlements
    ) == [
        (5, day(1), 0, 100, 10, 50, 0, 40),
        (5, day(2), 40, 0, 0, 0, 0, 40),
        (5, day(3), 40, 0, 0, 0, -20, 60),
    ]


def test_collections_forecast_uses_chain_ladder_method(run):
    # The development factor is (150 + 300) / (100 + 200) from age 0 to 1, and 180 / 150 from age 1 to 2.
    settlements = make_records(
        "bank_order_id order_id amount",
        *[
            (10, 1, 100),
            (11, 1, 50),
            (12, 1, 30),
            (11, 2, 200),
            (12, 2, 100),
            (12, 3, 10),
        ],
    )
    order_lines = make_order_lines(
        "order_id order_date", (1, day(10)), (2, day(11, 30)), (3, day(12))
    )
    assert run(
        "forecast_collections", order_lines=order_lines, settlements=settlements
    ) == [
        (day(10), 2, 180, pytest.approx(180)),
        (day(11), 1, 300, pytest.approx(360)),
        (day(12), 0, 10, pytest.approx(18)),
    ]


def test_documents_are_relinked_by_number_before_amount(run):
    doc_ts = "10.03.2025 12:00:00"
    documents = make_records(
        "doc_no doc_ts order_id erp_amount",
        *[("linked", doc_ts, 1, 50), ("named", doc_ts, 99, 50)],
        *[("priced", doc_ts, None, "50.50"), ("undated", "", None, 50)],
    )
    order_lines = make_order_lines(
        "order_id partner_order_id price order_date",
        *[
            (1, None, 50, day(3, 2)),
            (2, None, "49.50", day(3, 3)),
            (4, None, 50, day(3, 10)),
        ],
        *[
            (3, None, 50, day(3, 10)),
            (5, None, 50, day(3, 11)),
            (7, "named", 1, None),
            (6, "named", 1, None),
        ],
    )
    assert run("relink_documents", erp_docs=documents, order_lines=order_lines) == [
        ("named", "number", 6, 2),
        ("priced", "amount", 3, 3),
        ("undated", "none", None, 0),
    ]


def test_audit_sample_selects_documents_containing_sampling_points(run):
    amounts = [
        ("A", 249_999),
        ("B", 1),
        ("B", 900_000),
        ("C", None),
        ("D", -1_000_000),
        ("E", 499_999),
    ]
    assert run(
        "audit_sample", erp_docs=make_records("doc_no erp_amount", *amounts)
    ) == [
        ("B", None, 1, 250_000, 1),
        ("D", None, 1_000_000, 1_250_000, 2),
    ]


def test_receivables_aging_at_bucket_boundaries(run):
    order_lines = make_order_lines(
        "order_id price order_date",
        (1, 10, day(12)),
        (2, 20, day(11, 30)),
        (3, 5, day(1)),
        (4, 8, day(11)),
    )
    settlements = make_records(
        "bank_order_id kind order_id amount",
        (12, "accrual", 3, 5),
        (12, "return", 1, -10),
    )
    assert run(
        "receivables_aging", order_lines=order_lines, settlements=settlements
    ) == [
        (None, "0-30", 1, 10, 30),
        (None, "31-60", 2, 28, 60),
    ]


def test_order_running_balance_accumulates_in_payout_order(run):
    settlements = make_records(
        "bank_order_id order_id amount", (3, 1, 5), (1, 1, 60), (2, 1, 40), (2, 1, -10)
    )
    order_lines = make_order_lines("order_id price points", (1, 100, 10))
    assert run(
        "order_running_balance", order_lines=order_lines, settlements=settlements
    ) == [
        (1, 1, day(1, 15), 1, 60, 70, 30, "underpaid"),
        (1, 2, day(2, 15), 2, 30, 100, 0, "ok"),
        (1, 3, day(3, 15), 3, 5, 105, -5, "overpaid"),
    ]


def test_document_number_gaps_are_found_within_each_series(run):
    doc_numbers = ["A-1", "A-005", "A-6", "A-8", "a-3", "A-7 ", None]
    assert run(
        "document_number_gaps", erp_docs=[{"doc_no": doc_no} for doc_no in doc_numbers]
    ) == [
        ("A", 2, 4, 3),
        ("A", 7, 7, 1),
    ]
