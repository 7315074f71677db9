"""Tests that a replay, which reuses work across closes, matches running each monthly close in turn."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from settlebook.plans import ledger, queries, replay
from tests.support.tables import make_records, collect_tuples, write_tables

JANUARY, FEBRUARY, APRIL = MONTHS = [date(2025, month, 1) for month in (1, 2, 4)]


def order_lines(*rows):
    lines = make_records(
        "order_id order_date price points bank_order_id bank_order_date", *rows
    )
    return [{**line, "campaign_id": 1, "qty": 1} for line in lines]


@pytest.fixture
def tables():
    return {
        "erp_docs": make_records(
            "export_month doc_no order_id doc_ts",
            # Deduplication keeps the earliest export month, even though this row has the lowest seq.
            (APRIL, "A", 3, None),
            *[(JANUARY, "A", 1, "5.1.2025 9:00:00")] * 2,
            *[
                (JANUARY, "", None, None),
                (FEBRUARY, "", 2, None),
                (JANUARY, None, 2, None),
            ],
            *[
                (FEBRUARY, "B", 2, "soon"),
                (APRIL, "C", 1, None),
                (APRIL, None, None, None),
            ],
        ),
        "order_lines": order_lines(
            (1, date(2024, 11, 27), 500, None, None, None),
            (1, date(2024, 11, 28), 10, 2, 7, "3.2.2025"),
            (1, None, 900, None, None, None),
            *[(2, date(2025, 5, 31), 20, None, None, None)] * 2,
            (2, date(2025, 6, 1), 700, None, None, None),
            (3, date(2025, 4, 2), 30, None, 8, "3.5.2025"),
            (None, date(2025, 1, 5), 40, 1, 9, "3.2.2025"),
        ),
        "settlements": make_records(
            "bank_order_id order_id amount",
            (7, 1, 8),
            (7, None, 3),
            (8, 2, 15),
            (9, 1, 99),
        ),
        "campaigns": make_records("campaign_id in_scope", (1, True)),
    }


def test_resumed_replay_keeps_stored_doc_numbers_and_posts_relinked_documents(
    spark, tmp_path, tables, store
):
    january_docs = [row for row in tables["erp_docs"] if row["export_month"] == JANUARY]
    january_folder = write_tables(
        tmp_path / "early", **{**tables, "erp_docs": january_docs}
    )
    draft = replay.replay_monthly_closes(spark, january_folder, store).draft()
    draft.replace(
        ledger.DOCUMENTS,
        ledger.read_documents(draft).withColumn("order_id", lit(1).cast("bigint")),
    )
    draft.publish()

    resumed_df = queries.replay_monthly_closes(
        spark, write_tables(tmp_path, **tables), store
    )
    assert collect_tuples(resumed_df, "doc_no order_id total") == [
        ("", 1, 8),
        ("A", 1, 10),
        ("B", 2, 15),
        ("C", 1, 8),
    ]


def test_period_left_without_payouts_is_reposted_from_new_payouts(
    spark, tmp_path, tables, store
):
    tables["erp_docs"] = make_records(
        "export_month doc_no order_id",
        (JANUARY, "A", 1),
        (FEBRUARY, "B", 2),
        (APRIL, "C", 3),
    )
    tables["order_lines"] = order_lines(
        (1, date(2024, 12, 1), 10, None, 7, "3.2.2025"),
        (1, date(2025, 3, 1), 10, None, 7, "3.3.2025"),
        (3, date(2025, 4, 2), 30, None, 8, "9.2.2025"),
    )
    snapshot = replay.replay_monthly_closes(
        spark, write_tables(tmp_path, **tables), store
    )
    assert collect_tuples(ledger.read_postings(snapshot), "doc_no period amount") == [
        ("A", FEBRUARY, 8),
        ("B", JANUARY, 15),
    ]
