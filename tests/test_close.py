"""Tests for the monthly close and its business rules, using hand-calculated results for one month."""

import pyarrow.parquet as pq
import pytest

from settlebook.plans import queries
from settlebook.sources.snapshots import open_snapshot
from tests.support import april
from tests.support.tables import collect_tuples, write_tables


@pytest.fixture
def tables():
    return april.tables()


def collect_nonzero_totals(result_df):
    return {
        doc_no: total
        for doc_no, total in collect_tuples(result_df, "doc_no total")
        if total
    }


def raise_interrupted(*_):
    raise InterruptedError("stopped by the test")


def test_full_history_reconciliation_credits_points_in_document_month(
    spark, tmp_path, tables, store
):
    tables["erp_docs"][0]["doc_ts"] = "31.04.2025 09:00:00"
    tables["order_lines"][5]["bank_order_date"] = "soon"
    result_df = queries.reconcile(spark, write_tables(tmp_path, **tables), store)

    assert collect_nonzero_totals(result_df) == {
        "D1": 950,
        "D3": 310,
        "M3": 310,
        "D5": 200,
    }
    assert collect_tuples(open_snapshot(spark, store).read("invalid_dates")) == [
        ("erp_docs", 1, "doc_ts", "31.04.2025 09:00:00"),
        ("order_lines", 6, "bank_order_date", "soon"),
    ]
