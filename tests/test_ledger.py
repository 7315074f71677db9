"""Tests for ledger maintenance outside the monthly close and for the wide-format report."""

from datetime import date

import pytest
from settlebook.plans import ledger, queries
from settlebook.sources.snapshots import open_snapshot
from settlebook.sources.tables import read_table
from tests.support.tables import make_records, collect_tuples, write_tables

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)

SHEET = make_records(
    "doc_no order_id market_amount return_2024_12 accrual_2024_11 accrual_2024_12 points_2024_12",
    ("A", 1, 12, "-1", "10", "1 250,50", "3"),
    ("B", 2, None, None, "", "20", "0"),
    ("A", 3, 5, "5", "5", "5", "5"),
)


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path,
        saved_ledger=SHEET,
        erp_docs=make_records("doc_no order_id", ("C", 4), ("A", 9), ("C", 5)),
        settlements=make_records(
            "bank_order_id order_id amount", (7, 1, 4), (7, 1, 4), (8, 2, 99)
        ),
        bank_orders=make_records(
            "bank_order_id paid_on", (7, date(2025, 1, 31)), (8, date(2024, 12, 9))
        ),
    )


def test_migration_reports_non_numeric_cells(spark, folder, store):
    assert collect_tuples(queries.unpivot_ledger(spark, folder, store)) == [
        ("A", NOVEMBER, "accrual", 10),
        ("A", DECEMBER, "points", 3),
        ("A", DECEMBER, "return", -1),
        ("B", DECEMBER, "accrual", 20),
    ]
    non_numeric_df = open_snapshot(spark, store).read("non_numeric_cells")
    assert collect_tuples(non_numeric_df) == [(1, "A", DECEMBER, "accrual", "1 250,50")]


def test_append_documents_is_idempotent_and_does_not_rewrite_files(
    spark, folder, store
):
    expected = [("A", 1, "ledger", 1), ("B", 2, "ledger", 2), ("C", 3, "export", 4)]
    for _ in range(2):
        documents_df = queries.append_documents(spark, folder, store)
        assert collect_tuples(documents_df, "doc_no row_no origin order_id") == expected
    (migrated_path,) = open_snapshot(spark, store, version=1).folders(ledger.DOCUMENTS)
    assert migrated_path in open_snapshot(spark, store).folders(ledger.DOCUMENTS)


def test_replace_periods_clears_stale_postings_and_preserves_other_partitions(
    spark, folder, store
):
    for _ in range(2):
        assert collect_tuples(queries.replace_periods(spark, folder, store)) == [
            ("A", NOVEMBER, "accrual", 10, "kept"),
            ("A", DECEMBER, "accrual", 8, "reposted"),
            ("A", DECEMBER, "points", 3, "kept"),
        ]
    initial_paths, final_paths = (
        set(open_snapshot(spark, store, version).folders(ledger.POSTINGS))
        for version in (1, 3)
    )
    assert {path.rpartition("=")[2] for path in initial_paths & final_paths} == {
        "accrual_2024_11",
        "points_2024_12",
    }
