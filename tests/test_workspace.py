"""Test that intermediate results are written to shared storage, never to a cluster node's local disk."""

import re
from unittest.mock import Mock

import pytest

from settlebook.workspace import (
    run_concurrently,
    materialize,
    materialize_with_stats,
    prefetch_steps,
    get_shared_folder,
    new_work_folder,
)


def make_fake_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_shared_folder():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(session) == "hdfs:///shared"
    assert new_work_folder(session, "ledger").startswith("hdfs:///shared/ledger-")
    assert new_work_folder(session, "ledger") != new_work_folder(session, "ledger")


def test_cluster_without_shared_folder_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", None))


def test_local_mode_falls_back_to_temporary_folder():
    session = make_fake_session("local[2]", None)
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    source_path = tmp_path / "rows.txt"
    source_path.write_text("before\n")
    df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("after!\n")
    assert df.first().value == "before"


def test_iterative_joins_keep_realistic_size_estimate(spark, capsys):
    df = spark.range(10)
    for _ in range(3):
        df = materialize_with_stats(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert df.count() == 10


def test_concurrent_actions_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_prefetch_yields_earlier_results_before_raising(spark):
    steps = prefetch_steps(spark, (6 // divisor for divisor in (3, 2, 0)))
    assert [next(steps), next(steps)] == [2, 3]
    with pytest.raises(ZeroDivisionError):
        next(steps)
