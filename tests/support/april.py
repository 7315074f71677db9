"""Synthetic data for one month, small enough to reconcile by hand."""

from datetime import date

from tests.support.awkward import AUTHORS, CAMPAIGNS
from tests.support.tables import make_records

MONTH = date(2025, 4, 1)
RUN_DATE = date(2025, 6, 30)

# doc_no, market_amount, status, total, verdict
EXPECTED_LEDGER = [
    ("D1", 1000, "delivered", 1000, "ok"),
    ("D2", 500, "returned", 0, "underpaid"),
    ("D3", 300, "cancelled", 310, "overpaid"),
    ("D4", None, None, 0, "unknown"),
    ("D5", 200, "delivered", 180, "underpaid"),
    ("D6", None, None, 0, "unknown"),
    ("M3", 300, "delivered", 310, "overpaid"),
    ("M6", None, None, 0, "unknown"),
]
LEDGER_COLUMNS = "doc_no market_amount status total verdict"


def tables():
    order_lines = make_records(
        "order_id status qty price points bank_order_id bank_order_date",
        (101, None, 1, 600, 50, None, None),
        (101, "delivered", 2, 200, None, None, None),
        (102, "returned", 1, 500, None, 9001, "31.05.2025"),
        (103, "delivered", 1, 300, None, 9002, "10.06.2025"),
        (105, "delivered", 1, 200, 20, None, None),
        (999, "returned", 1, 80, None, 9003, "20.05.2025"),
    )
    return {
        "erp_docs": make_records(
            "doc_no doc_ts order_id erp_amount author",
            ("D1", "01.04.2025 09:00:00", 101, "1000.50", "bot"),
            ("D2", "02.04.2025 9:05:00", 102, "501.50", "bot"),
            ("D3", "03.04.2025 10:00:00", 103, 300, "bot"),
            ("M3", "04.04.2025 10:00:00", 103, 300, "manager"),
            ("D4", "05.04.2025 10:00:00", 104, 70, "bot"),
            ("D5", "31.03.2025 23:59:59", 105, 200, "bot"),
            ("D6", "06.04.2025 10:00:00", None, 10, "bot"),
            ("M6", "06.04.2025 11:00:00", None, 10, "manager"),
            ("D1", "07.04.2025 10:00:00", 101, 999, "bot"),
            (None, None, None, 3391, None),
        ),
        "order_lines": [
            {**line, "order_date": date(2025, 4, 1), "campaign_id": 1}
            for line in order_lines
        ],
        "settlements": make_records(
            "bank_order_id kind order_id amount",
            (9001, "accrual", 101, 900),
            (9001, "accrual", 101, 50),
            (9001, "accrual", 102, 500),
            (9001, "accrual", 105, 180),
            (9001, "return", 102, -500),
            (9002, "accrual", 103, 320),
            (9002, "return", 103, -10),
            (9003, "accrual", 101, 5),
        ),
        "authors": AUTHORS,
        "campaigns": CAMPAIGNS,
    }
