"""Small random tables with frequent edge cases: nulls, duplicates, ties and skewed keys.

All names, comments and malformed values are synthetic.
"""

import random
from datetime import date, datetime, timedelta, timezone

from tests.support.tables import make_records

AUTHORS = make_records(
    "author author_role",
    ("bot", "integration"),
    ("manager", "manager"),
    ("clerk", "clerk"),
)
CAMPAIGNS = make_records("campaign_id in_scope", (1, True), (2, True), (3, False))

_EDGE_CASE_DOC_NUMBERS = [
    "",
    " ",
    "a-1",
    "A-1 ",
    "A-007",
    "A--3",
    "-5",
    'A"-1',
    "A,\n-2",
    "#\r\n\\",
    "A-4\n",
]
_EDGE_CASE_DOC_NUMBERS += [
    "A-" + "9" * 18,
    "A-" + "9" * 19,
    "0",
    "\0,",
    "й-1",
    "и\u0306-1",
]
_INVALID_DATES = [
    "",
    "31.02.2025",
    "2025-03-01",
    "1.3.25",
    " 1.3.2025",
    "1.3.2025\n",
    "1.13.2025",
]
_INVALID_TIMES = [
    "",
    " 24:00:00",
    " 9:60:00",
    " 9:00:60",
    "  9:00:00",
    " 9:00",
    " 9:00:00 ",
]
_AMOUNTS = [
    "0",
    "0.50",
    "1.50",
    "2.50",
    "-2.50",
    "10",
    "20",
    "100",
    "100",
    "-100",
    "250000",
]
_CELLS = [
    "0",
    "0",
    "0",
    "100",
    " 20.005 ",
    "-1.5",
    "+3",
    "",
    "NaN",
    "1 250,50",
    "1e2",
    "5.",
    ".5",
]


def generate_edge_case_tables(seed, size=300):
    """Generate rows for all tables except the file inputs. About a third share one order ID and one payout ID."""
    rng = random.Random(seed)

    def nullable(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def skewed_key(max_key):
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_key)

    def random_order_id():
        return nullable(skewed_key(size // 4))

    def random_date():
        boundary_dates = [
            date(2024, 11, 27),
            date(2024, 11, 28),
            date(2025, 2, 28),
            date(2025, 3, 30),
        ]
        boundary_dates += [
            date(2025, 5, 31),
            date(2025, 9, 1),
            date(2025, 12, 31),
            date(2026, 1, 1),
        ]
        if rng.random() < 0.25:
            return rng.choice(boundary_dates)
        return date(2024, 11, 1) + timedelta(rng.randrange(250))

    def random_date_str():
        value = random_date()
        valid_strings = [f"{value:%d.%m.%Y}", f"{value.day}.{value.month}.{value.year}"]
        return rng.choice(_INVALID_DATES if rng.random() < 0.15 else valid_strings)

    def random_timestamp_str():
        return random_date_str() + rng.choice(
            _INVALID_TIMES if rng.random() < 0.1 else [" 2:30:0", " 23:59:59"]
        )

    def random_doc_no():
        return nullable(
            rng.choice(_EDGE_CASE_DOC_NUMBERS)
            if rng.random() < 0.2
            else f"A-{skewed_key(size // 2)}"
        )

    def make_rows_with_seq(count, row_factory):
        """Generate rows with sparse ``seq`` values that are independent of storage order."""
        return [
            {"seq": seq, **row_factory()}
            for seq in rng.sample(range(-(2**40), 2**62), count)
        ]

    def make_erp_doc():
        return {
            "export_month": date(2025, rng.choice([1, 2, 4]), 1),
            "doc_no": random_doc_no(),
            "doc_ts": nullable(random_timestamp_str()),
            "order_id": random_order_id(),
            "erp_amount": nullable(rng.choice(_AMOUNTS)),
            "author": nullable(
                rng.choice(["bot", "bot", "manager", "Manager", "clerk", "bot "])
            ),
            "comment_text": nullable("from the ERP"),
        }

    def make_order_line():
        is_refunded = rng.random() < 0.4
        return {
            "order_id": nullable(skewed_key(size // 5)),
            "partner_order_id": nullable(random_doc_no(), 0.7),
            "offer_id": nullable(rng.choice(["MUG-1", "RUG-2", ""])),
            "offer_name": nullable('a "mug",\nblue'),
            "status": nullable(
                rng.choice(["delivered", "returned", "", "Delivered"]), 0.3
            ),
            "qty": nullable(rng.choice([0, 1, 1, 1, 2, -1])),
            "price": nullable(rng.choice(_AMOUNTS[:-1])),
            "points": nullable(rng.choice(["10", "-10", "0.50"]), 0.6),
            "bank_order_id": nullable(skewed_key(size // 10)) if is_refunded else None,
            "bank_order_date": nullable(random_date_str()) if is_refunded else None,
            "order_date": nullable(random_date()),
            "campaign_id": nullable(rng.choice([1, 1, 1, 2, 2, 3, 4])),
        }

    def make_order_pull_row():
        month, pulled_on = rng.choice(
            [(1, date(2025, 2, 3)), (1, date(2025, 2, 9)), (2, date(2025, 3, 5))]
        )
        return {
            "closing_month": date(2025, month, 1),
            "pulled_on": pulled_on,
            **make_order_line(),
        }

    def make_ledger_row():
        monthly_cells = {
            f"{kind}_2024_{month}": nullable(rng.choice(_CELLS))
            for month in ("11", "12", "09", "10")
            for kind in ("accrual", "return", "points")
        }
        return {
            "doc_no": random_doc_no(),
            "doc_ts": nullable(
                datetime(rng.choice([2024, 2025]), rng.choice([1, 12]), 31, 23, 59, 59)
            ),
            "report_month": nullable(12),
            "order_id": random_order_id(),
            "erp_amount": nullable(rng.choice(_AMOUNTS)),
            "market_amount": nullable(rng.choice(_AMOUNTS)),
            "status": nullable(rng.choice(["delivered", "0"])),
            **monthly_cells,
            "comment_text": nullable('checked, "twice"\nby hand', 0.7),
            "checked_by": nullable("someone"),
        }

    transactions = [
        {
            "bank_order_id": skewed_key(size // 12),
            "kind": rng.choice(["accrual", "accrual", "return"]),
            "order_id": random_order_id(),
            "amount": nullable(rng.choice(_AMOUNTS[:-1])),
            "landed_at": datetime(2025, 7, rng.randint(1, 2), tzinfo=timezone.utc),
        }
        for _ in range(size)
    ]
    payout_ids = range(-1, size // 10 + 3)
    tables = {
        "erp_docs": make_rows_with_seq(size, make_erp_doc),
        "order_lines": make_rows_with_seq(size, make_order_line),
        "order_pulls": make_rows_with_seq(size, make_order_pull_row),
        "saved_ledger": make_rows_with_seq(size // 3, make_ledger_row),
        "settlements": transactions + transactions[: size // 5],
        "bank_orders": [
            {"bank_order_id": payout_id, "paid_on": random_date()}
            for payout_id in payout_ids
            if payout_id % 7
        ],
        "report_registry": [
            {"bank_order_id": payout_id, "report_id": nullable(f"r{payout_id}", 0.4)}
            for payout_id in payout_ids[::2]
        ],
        "report_archives": [
            {
                "report_id": f"landed-{index}",
                "report_kind": rng.choice(["settlement", "settlement", "orders"]),
                "bank_order_ref": nullable(
                    f"{rng.choice(payout_ids)}{rng.choice(['', '.0 ', '.5', 'x'])}"
                ),
                "file_bytes": b"",
            }
            for index in range(size // 5)
        ],
        "authors": AUTHORS,
        "campaigns": CAMPAIGNS,
    }

    def apply_random_edits(row):
        updates = {
            name: value
            for name, value in make_ledger_row().items()
            if rng.random() < 0.06
        }
        return row | updates

    retained_rows = [
        apply_random_edits(row) for row in tables["saved_ledger"] if rng.random() < 0.9
    ]
    return tables | {
        "edited_ledger": retained_rows + make_rows_with_seq(size // 15, make_ledger_row)
    }
