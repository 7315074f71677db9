"""Tests for the stored output and idempotency of the ingestion jobs."""

from datetime import date

import pytest

from settlebook.plans import queries
from settlebook.sources.snapshots import open_snapshot
from tests.support.awkward import AUTHORS
from tests.support.files import make_payout_archive
from tests.support.tables import make_records, collect_tuples, write_tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
FIRST = date(2025, 2, 3)
SECOND = date(2025, 2, 9)
THIRD = date(2025, 3, 5)

EXPORTS = make_records(
    "export_month doc_no doc_ts order_id author",
    (JANUARY, "A", "1.1.2025 9:00:00", 1, "bot"),
    (FEBRUARY, "", "30.2.2025 9:00:00", 2, "bot"),
    (FEBRUARY, "A", "1.1.2025 9:00:00", 1, "Bot"),
    (FEBRUARY, None, None, None, "bot"),
)
PULLS = make_records(
    "seq closing_month pulled_on order_id qty price",
    (1, JANUARY, FIRST, 1, 1, 10),
    (2, JANUARY, FIRST, 2, 1, 20),
    (3, JANUARY, SECOND, 1, 2, 10),
    (4, FEBRUARY, THIRD, 2, 2, 10),
)


def test_documents_are_partitioned_by_month_and_rejects_are_quarantined(
    spark, tmp_path, store
):
    queries.load_erp_documents(spark, write_tables(tmp_path, erp_docs=EXPORTS), store)

    snapshot = open_snapshot(spark, store)
    assert [folder[-10:] for folder in snapshot.folders("documents")] == [
        "2025-01-01",
        "2025-02-01",
    ]
    assert collect_tuples(snapshot.read("documents"), "seq outcome") == [
        (1, "loaded"),
        (2, "undated"),
    ]
    assert collect_tuples(snapshot.read("quarantine"), "seq outcome") == [
        (3, "repeated"),
        (4, "unnumbered"),
    ]
    assert collect_tuples(snapshot.read("invalid_dates"), "seq text") == [
        (2, "30.2.2025 9:00:00")
    ]


def test_invalid_rows_are_stored_with_violated_rules(spark, tmp_path, store):
    folder = write_tables(
        tmp_path,
        erp_docs=EXPORTS,
        authors=AUTHORS,
        settlements=make_records(
            "bank_order_id order_id amount", *[(1, None, 5)] * 3, (1, 1, 5)
        ),
        bank_orders=[{"bank_order_id": 1, "paid_on": FIRST}],
    )
    rule_counts = collect_tuples(queries.validate_inputs(spark, folder, store))

    assert len(rule_counts) == 14
    assert {
        ("settlements", "repeated_row", 4, 2),
        ("order_lines", "no_order", 0, 0),
    } < set(rule_counts)
    snapshot = open_snapshot(spark, store)
    assert collect_tuples(snapshot.read("erp_docs"), "seq rules") == [
        (2, ["bad_time"]),
        (3, ["repeated_number", "unknown_author"]),
        (4, ["no_number", "bad_time", "no_order"]),
    ]
    assert collect_tuples(snapshot.read("settlements"), "copies rules") == [
        (1, ["no_order"]),
        (2, ["no_order", "repeated_row"]),
    ]


def test_report_registry_update_is_idempotent(spark, tmp_path, store):
    folder = write_tables(
        tmp_path,
        report_registry=make_records(
            "bank_order_id report_id", (1, "old"), (2, None), (3, None)
        ),
        report_archives=[make_payout_archive(ref, []) for ref in (1, "2.0", 2, 4, "x")],
    )
    assert collect_tuples(queries.update_report_registry(spark, folder, store)) == [
        (1, "old", "kept"),
        (2, "payout-2.0", "repaired"),
        (3, None, "still_missing"),
        (4, "payout-4", "inserted"),
    ]
    assert collect_tuples(queries.update_report_registry(spark, folder, store)) == [
        (1, "old", "kept"),
        (2, "payout-2.0", "kept"),
        (3, None, "still_missing"),
        (4, "payout-4", "kept"),
    ]
