"""Test that payment allocation joins and sorts only documents that share an order."""

import pytest

from settlebook.reports import queries, receivables
from tests.support.awkward import AUTHORS
from tests.support.tables import make_records, collect_tuples, write_tables


@pytest.mark.usefixtures("like_a_cluster")
def test_only_documents_that_share_an_order_are_joined_and_sorted(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        erp_docs=make_records(
            "doc_no order_id erp_amount author",
            *[("A", 1, 100, "bot"), ("C", 1, 60, "manager"), ("B", 1, 50, None)],
            *[("D", 2, 10, "bot"), ("D", 2, 99, "manager"), (None, 2, 5, "manager")],
            *[
                ("", 3, None, None),
                ("E", 4, -5, "manager"),
                ("F", 5, 7, "manager"),
                ("G", 6, 9, "bot"),
            ],
            *[("H", None, 10, "bot"), ("H", 5, 10, "bot")],
        ),
        order_lines=make_records(
            "order_id points", (1, 10), (3, 2), (3, None), (None, 8)
        ),
        settlements=make_records(
            "order_id amount",
            (1, 70),
            (2, 8),
            (2, 8),
            (4, None),
            (6, -4),
            (7, 1),
            (None, 3),
        ),
        authors=AUTHORS,
    )
    shuffled_doc_nos = []

    def make_spy(operator):
        def spy(df, *args):
            shuffled_doc_nos.append(collect_tuples(df, "doc_no"))
            return operator(df, *args)

        return spy

    for name in ("lookup", "running_totals"):
        monkeypatch.setattr(receivables, name, make_spy(getattr(receivables, name)))

    assert collect_tuples(queries.allocate_order_payments(spark, input_dir)) == [
        ("", 3, 0, 0, 0, 2),
        *[("A", 1, 0, 0, 0, 0), ("B", 1, 50, 20, 30, 0), ("C", 1, 60, 60, 0, 0)],
        *[
            ("D", 2, 10, 10, 0, 6),
            ("E", 4, 0, 0, 0, 0),
            ("F", 5, 7, 0, 7, 0),
            ("G", 6, 9, 0, 9, -4),
        ],
    ]
    assert shuffled_doc_nos == [[("A",), ("B",), ("C",)]] * 2


def test_allocation_is_empty_without_documents(spark, tmp_path):
    assert (
        collect_tuples(queries.allocate_order_payments(spark, write_tables(tmp_path)))
        == []
    )
