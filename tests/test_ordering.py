"""Tests that block-wise ordering matches window functions, even when a group spans many blocks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from settlebook.operators import ordering
from settlebook.reports.documents import document_number_gaps
from tests.support.tables import collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=[400, 3])
def rows(spark, request):
    rng = random.Random(7)
    values = [
        (rng.choice([None, 5, 5, 5, rng.randrange(40)]), seq, rng.randint(-9, 9))
        for seq in rng.sample(range(-(10**12), 10**12), request.param)
    ]
    return spark.createDataFrame(values, "key bigint, seq bigint, amount bigint")


def test_with_row_number_matches_window_row_number(rows):
    expected_df = rows.withColumn(
        "place", row_number().over(Window.orderBy(desc("amount"), "seq"))
    )
    assert collect_tuples(
        ordering.with_row_number(rows, [desc("amount"), "seq"], "place")
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_sum_across_blocks(rows, group):
    window = Window.partitionBy(*group).orderBy("seq")
    expected_df = rows.select(
        "*", F.sum("amount").over(window), row_number().over(window)
    )
    totals = {"balance": col("amount"), "place": lit(1)}
    assert collect_tuples(
        ordering.running_totals(rows, group, ["seq"], totals)
    ) == collect_tuples(expected_df)


def test_with_previous_matches_window_lag_across_blocks(rows):
    expected_df = rows.select(
        "*", lag("seq").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert collect_tuples(
        ordering.with_previous(rows, ["key"], "seq", "previous")
    ) == collect_tuples(expected_df)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("few", 1), ("many", 70_001)], "name string, copies bigint"
    )
    repeated_df = ordering.repeat_rows(counts_df, "copies", "copy_no").withColumn(
        "task", spark_partition_id()
    )
    summary_df = repeated_df.groupBy("name").agg(
        count("*"),
        count_distinct("copy_no"),
        F.max("copy_no"),
        count_distinct("task") > 1,
    )
    assert collect_tuples(summary_df) == [
        ("few", 1, 1, 1, False),
        ("many", 70_001, 70_001, 70_001, True),
    ]


def test_finds_number_gaps_across_bitmap_words_and_blocks(spark):
    existing_numbers = [*range(60, 130), 131, *range(192, 256), 257, *range(1000, 3000)]
    documents_df = spark.createDataFrame(
        [(f"A-{number:05d}",) for number in existing_numbers], "doc_no string"
    )
    assert collect_tuples(
        document_number_gaps(documents_df), "gap_from gap_to missing_count"
    ) == [
        (130, 130, 1),
        (132, 191, 60),
        (256, 256, 1),
        (258, 999, 742),
    ]
