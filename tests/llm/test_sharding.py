"""Tests that rendezvous sharding respects weights, minimizes reassignment and assigns contiguous slots."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from settlebook.llm import sharding
from tests.llm.corpus import table, with_conflicting_columns

EIGHT_EQUAL_WEIGHTS = sharding.equal_weights(8)


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    return slots


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = sharding.rendezvous_shard(col("id"), {0: 1, 5: 2, 7: 5, 9: 0})
    counts = dict(spark.range(80_000).groupBy(shard_col).count().collect())
    assert counts == pytest.approx({0: 10_000, 5: 20_000, 7: 50_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (sharding.equal_weights(9), "to_shard", 8, 1 / 9),
        (EIGHT_EQUAL_WEIGHTS | {3: 0}, "from_shard", 3, 1 / 8),
        (EIGHT_EQUAL_WEIGHTS | {3: 2}, "to_shard", 3, 2 / 9 - 1 / 8),
    ],
)
def test_rebalancing_only_moves_rows_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    reassigned_df = sharding.find_reassigned_rows(
        spark.range(40_000), "id", EIGHT_EQUAL_WEIGHTS, after
    )
    assert dict(reassigned_df.groupBy(side).count().collect()) == {
        shard: pytest.approx(40_000 * share, rel=0.06)
    }


def test_slots_are_contiguous_and_independent_of_partitioning(spark, like_a_cluster):
    first, second = (
        sorted(
            sharding.assign_shards(
                spark.range(0, 20_000, 1, num_partitions), "id", EIGHT_EQUAL_WEIGHTS
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert first == second
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in slots_by_shard(first).values()
    )


def test_handles_null_keys_duplicate_keys_and_conflicting_columns(spark):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 1_000_000)]
    input_df = with_conflicting_columns(
        table(spark, "key long, text string", rows),
        "Shard",
        "row",
        "draw",
        "_bucket",
        "a.b",
    )
    result_df = sharding.assign_shards(
        input_df.withColumn("tags", expr("map('k', 1)")), "key", EIGHT_EQUAL_WEIGHTS
    )
    assigned_rows = result_df.collect()

    assert result_df.columns == [
        "key",
        "text",
        "shard",
        "row",
        "draw",
        "_bucket",
        "a.b",
        "tags",
        "slot",
    ]
    assert Counter((row.key, row.text) for row in assigned_rows) == Counter(rows)
    assert len({(row.key, row.shard) for row in assigned_rows}) == 3
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in slots_by_shard(assigned_rows).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(spark.range(0), "id", EIGHT_EQUAL_WEIGHTS).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(lit(1), weights)


def test_shards_round_trip_through_parquet(spark, store):
    assigned_df = sharding.assign_shards(
        spark.range(500), "id", sharding.equal_weights(3)
    )
    sharding.write_shards(assigned_df, store, rows_per_task=50)
    assert sorted(
        spark.read.parquet(store).select(*assigned_df.columns).collect()
    ) == sorted(assigned_df.collect())
