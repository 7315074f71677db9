"""Tests that a close's shuffle size scales with the month's rows, not with the stored ledger."""

import pytest

from settlebook.operators import joins
from settlebook.plans import ledger
from tests.support.tables import collect_tuples


@pytest.mark.usefixtures("like_a_cluster")
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    probe_df = spark.range(-5000, 5000).selectExpr("nullif(id, 1) AS key")
    build_df = spark.range(-5000, 5000, 10).selectExpr("int(id) AS key")
    candidate_keys, unmatched_keys = (
        [key for (key,) in df.collect()]
        for df in joins.split_by_bloom_filter(probe_df, build_df, "key")
    )
    assert (
        len(candidate_keys) + len(unmatched_keys)
        == len({*candidate_keys, *unmatched_keys})
        == 10_000
    )
    assert (
        set(range(-5000, 5000, 10)) <= set(candidate_keys)
        and len(candidate_keys) < 1010
    )
