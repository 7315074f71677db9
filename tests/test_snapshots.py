"""Tests that snapshots publish tables atomically, retain earlier versions and hide uncommitted writes."""

import pytest
from pyspark.sql.functions import col

from settlebook.sources import snapshots
from settlebook.sources.snapshots import open_snapshot, publish_tables
from tests.support.tables import collect_tuples


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_new_store_is_empty(spark, store):
    snapshot = open_snapshot(spark, store)
    assert snapshot.version == 0
    assert snapshot.read("things", {"key": "string"}).count() == 0
    with pytest.raises(LookupError, match="things"):
        snapshot.read("things")


def test_draft_is_isolated_until_published_and_earlier_versions_are_retained(
    spark, store, table
):
    draft = publish_tables(store, things=table(("a", 1))).draft()
    draft.append("things", table(("b", 2)))
    assert collect_tuples(draft.read("things")) == [("a", 1), ("b", 2)]
    assert collect_tuples(open_snapshot(spark, store).read("things")) == [("a", 1)]

    draft.publish(remark="second")
    latest = open_snapshot(spark, store)
    assert (latest.version, latest.notes) == (2, {"remark": "second"})
    assert collect_tuples(latest.read("things")) == [("a", 1), ("b", 2)]
    assert collect_tuples(open_snapshot(spark, store, version=1).read("things")) == [
        ("a", 1)
    ]


def test_publishing_stale_draft_fails_on_write_conflict(spark, store, table):
    stale_draft = open_snapshot(spark, store).draft()
    stale_draft.replace("things", table(("late", 0)))
    publish_tables(store, things=table(("first", 1)))
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert collect_tuples(open_snapshot(spark, store).read("things")) == [("first", 1)]


def test_partitions_are_overwritten_or_cleared_independently(spark, store, table):
    draft = open_snapshot(spark, store).draft()
    draft.replace_parts(
        "things", table(("a", 1), ("a", 2), ("b", 3), ("c", 4)), col("key")
    )
    unchanged_path = draft.folders("things")[2]
    draft.replace_parts("things", table(("a", 5)), col("key"), cleared=["b"])

    assert collect_tuples(draft.read("things")) == [("a", 5), ("c", 4)]
    assert unchanged_path in draft.folders("things")


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, store, table, monkeypatch
):
    monkeypatch.setattr(snapshots, "UPSERTS_BETWEEN_REWRITES", 2)
    expected = {}
    for changes in (
        {"a": 1, None: 1},
        {"b": 2, None: None},
        {"a": 3},
        {"b": 4, "c": 4},
    ):
        draft = open_snapshot(spark, store).draft()
        draft.upsert("things", table(*changes.items()), ["key"])
        snapshot = draft.publish()
        expected.update(changes)
        assert set(collect_tuples(snapshot.read("things"))) == set(expected.items())
        assert len(snapshot.folders("things")) <= 2


def test_aggregating_upserts_count_each_row_once_across_compactions(
    spark, store, table, monkeypatch
):
    monkeypatch.setattr(snapshots, "UPSERTS_BETWEEN_REWRITES", 2)
    for value in (1, 10, 100, 1000):
        draft = open_snapshot(spark, store).draft()
        draft.upsert(
            "things", table(("a", value), (None, 1)), ["key"], merge={"value": "sum"}
        )
        draft.publish()
    assert collect_tuples(open_snapshot(spark, store).read("things")) == [
        ("a", 1111),
        (None, 4),
    ]
