"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from settlebook.catalog import discover_queries
from settlebook.matching.links import discover_payouts
from settlebook.operators.joins import lookup


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 = 0, id, 1) AS key"
    )
    lookup_df = spark.range(20_000).groupBy(col("id").alias("key")).count()
    skew_safe_df, plain_df = (
        joined_df.groupBy("key").agg(F.sum("id"), F.max(joined_df.columns[-1]))
        for joined_df in (
            lookup(skewed_df, lookup_df, "key", how),
            skewed_df.join(lookup_df, "key", how),
        )
    )

    assert sorted(skew_safe_df.collect()) == sorted(plain_df.collect())
    assert "skew=true" in plan_of(skew_safe_df)
    assert "skew=true" not in plan_of(plain_df)


def test_skew_safe_join_matches_equal_keys_of_different_types(spark):
    left_df = spark.sql("SELECT 1 AS id, CAST(2.5 AS DECIMAL(18,2)) AS amount")
    lookup_df = spark.sql("SELECT 1L AS id, CAST(2.5 AS DECIMAL(38,2)) AS amount")
    assert lookup(left_df, lookup_df, ["id", "amount"], "inner").count() == 1


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "reconcile",
        "reconcile_all_payouts",
        "cancel_superseded",
        "payout_tie_out",
        "unreferenced_payouts",
    ],
)
def test_core_queries_avoid_python_udfs_windows_and_broadcasts(
    spark, small_sample, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, small_sample))
    assert not re.findall(
        "Python|Arrow|Window|Cartesian|Broadcast|SinglePartition", plan
    )


def test_payout_discovery_avoids_broadcast_in_every_iteration(
    spark, plan_of, monkeypatch
):
    documents_df = spark.range(1).selectExpr("'A' AS doc_no", "id AS order_id")
    lines_df = spark.range(2).selectExpr("id AS order_id", "id + 100 AS bank_order_id")
    settlements_df = spark.range(1).selectExpr(
        "id + 1 AS order_id", "id + 100 AS bank_order_id"
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    payouts_df = discover_payouts(documents_df, lines_df, settlements_df)

    assert sorted(payouts_df.collect()) == [(100, 0, 1), (101, 1, 0)]
    assert plans and not any(
        "Broadcast" in plan for plan in (*plans, plan_of(payouts_df))
    )


def test_order_window_filter_is_pushed_down_to_scan(spark, small_sample, plan_of):
    plan = plan_of(discover_queries()["filter_order_window"](spark, small_sample))
    assert "GreaterThanOrEqual(order_date,2025-02-28)" in plan
    assert "offer_name" not in plan


def test_reconciliation_prunes_long_text_columns(spark, small_sample, plan_of):
    plan = plan_of(discover_queries()["reconcile"](spark, small_sample))
    assert not re.findall("comment_text|offer_name", plan)


def test_top_underpaid_orders_applies_group_limit_before_shuffle(
    spark, small_sample, plan_of
):
    plan = plan_of(discover_queries()["top_underpaid_orders"](spark, small_sample))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
