"""Tests for matching logic not expressible in SQL, using hand-built cases and brute-force results."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from settlebook.matching import links, queries
from tests.support.tables import (
    connect_duckdb,
    make_records,
    collect_tuples,
    write_tables,
)


def march_date(day):
    return date(2025, 3, 1) + timedelta(day - 1)


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    expected_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(expected_by_node.get(node, {node}) for node in edge)
        )
        expected_by_node.update(dict.fromkeys(merged, merged))

    actual_components = defaultdict(set)
    edges_df = spark.createDataFrame(
        [*edges, *edges, (7, None), (-1, -1)], "a bigint, b bigint"
    )
    for node, component in links.connected_components(edges_df).collect():
        actual_components[component].add(node)
    assert set(map(frozenset, actual_components.values())) == {
        nodes for nodes in expected_by_node.values() if len(nodes) > 1
    }


def test_payout_discovery_traverses_full_chain_with_cycles(spark, tmp_path):
    chain = range(6)
    folder = write_tables(
        tmp_path,
        erp_docs=make_records("doc_no order_id", ("A", 0), (None, 4)),
        order_lines=make_records(
            "order_id bank_order_id", *((n, 100 + n) for n in chain), (None, 900)
        ),
        settlements=make_records(
            "bank_order_id order_id",
            *((99 + n, order_id) for n in chain[1:] for order_id in (n, 0, None))
        ),
    )
    payouts_df = queries.discover_payouts(spark, folder, month=date(2025, 4, 1))
    assert collect_tuples(payouts_df) == [
        (100 + n, n, 3 if n < 5 else 0) for n in chain
    ]


def test_document_numbers_match_across_unicode_normalization_forms(spark, tmp_path):
    doc_numbers = [
        "É-12",
        "e\N{COMBINING ACUTE ACCENT}-１２",
        "E-12",
        "Й-1",
        "и\N{COMBINING BREVE} -1",
    ]
    folder = write_tables(
        tmp_path, erp_docs=[{"doc_no": doc_no} for doc_no in doc_numbers]
    )
    matches_df = queries.lookalike_document_numbers(spark, folder)
    assert collect_tuples(matches_df, "doc_no original_doc_no") == [
        (doc_numbers[1], "É-12"),
        (doc_numbers[4], "Й-1"),
    ]
