"""Test streaming jobs with incremental input: late data, redeliveries, restarts and crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from settlebook.plain_sql import load_sql_queries
from settlebook.sources import filesystem, snapshots
from settlebook.sources.snapshots import Draft, Snapshot, open_snapshot
from settlebook.streaming import jobs, queries
from settlebook.streaming.runner import read_inbox, run_until_caught_up
from tests.support.awkward import AUTHORS
from tests.support.files import make_payout_archive
from tests.support.tables import (
    make_arrow_table,
    connect_duckdb,
    make_records,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Return a helper that writes one file per table, runs a job until caught up, and returns its snapshot."""
    file_counter = count()

    def write_and_run(job, *static_dfs, **tables):
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{next(file_counter)}.parquet",
            )
        streams = [
            read_inbox(spark, str(tmp_path), name, files_per_batch=1) for name in tables
        ]
        run_until_caught_up(
            spark, job(*streams, *static_dfs, store), state_partitions=2
        )
        return open_snapshot(spark, store)

    return write_and_run


def test_crash_after_publish_does_not_double_count(deliver, monkeypatch):
    line = {"order_id": 1, "qty": 1, "price": 10}
    payment = {"bank_order_id": 1, "order_id": 1, "amount": 5}
    initial_snapshot = deliver(
        jobs.payment_verdicts, order_lines=[], settlements=[payment]
    )
    assert collect_tuples(initial_snapshot.read(jobs.VERDICTS)) == [
        (1, None, 5, "unknown")
    ]

    original_publish = Draft.publish

    def publish_and_crash(draft, **metadata):
        original_publish(draft, **metadata)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", publish_and_crash)
        deliver(jobs.payment_verdicts, order_lines=[line], settlements=[payment])

    resumed_snapshot = deliver(
        jobs.payment_verdicts, order_lines=[line], settlements=[payment, payment]
    )
    assert collect_tuples(resumed_snapshot.read(jobs.VERDICTS)) == [(1, 20, 20, "ok")]
    assert resumed_snapshot.version == 3


def test_late_arriving_first_version_reverts_cancellation(spark, deliver, store):
    authors_df = spark.createDataFrame(make_arrow_table("authors", AUTHORS))

    def ingest_documents(*rows):
        snapshot = deliver(
            jobs.document_intake,
            erp_docs=make_records("seq doc_no order_id author", *rows),
        )
        return collect_tuples(
            jobs.read_current_documents(snapshot, authors_df),
            "doc_no seq times_seen cancelled",
        )

    initial_documents = ingest_documents(
        (5, "D", 1, "bot"), (6, "M", 1, "manager"), (7, None, 1, "bot")
    )
    assert initial_documents == [("D", 5, 1, True), ("M", 6, 1, False)]
    assert ingest_documents((2, "M", 9, "manager")) == [
        ("D", 5, 1, False),
        ("M", 2, 2, False),
    ]
    assert collect_tuples(spark.read.parquet(f"{store}/quarantine"), "seq reason") == [
        (7, "unnumbered")
    ]


def test_documents_merge_across_batches_and_compactions_without_state_store(
    spark, deliver, store, monkeypatch
):
    monkeypatch.setattr(snapshots, "UPSERTS_BETWEEN_REWRITES", 2)
    batches = [
        [
            *[(5, "A", "1.4.2025 9:00:00", 1, 10, "manager")] * 2,
            (6, "", "31.4.2025 9:00:00", None, 2.5, "bot"),
        ],
        [(7, None, None, 1, 1, "manager")],
        [(2, "A", None, None, None, None), (8, "B", "2.4.2025 9:05:00", 1, 3.5, "bot")],
        [
            (9, "A", "3.4.2025 9:00:00", 1, 30, "manager"),
            (10, "M", None, None, 1, "manager"),
        ],
    ]
    for rows in batches:
        documents = make_records("seq doc_no doc_ts order_id erp_amount author", *rows)
        snapshot = deliver(jobs.document_intake, erp_docs=documents)

    assert collect_tuples(
        jobs.read_current_documents(
            snapshot, spark.createDataFrame(make_arrow_table("authors", AUTHORS))
        )
    ) == [
        ("", 6, None, None, 2, 1, False),
        ("A", 2, None, None, None, 4, False),
        ("B", 8, datetime(2025, 4, 2, 9, 5), 1, 4, 1, False),
        ("M", 10, None, None, 1, 1, False),
    ]
    assert not Path(store, "progress/state").exists()


def test_alerts_fire_at_deadline_and_are_retracted_by_late_arriving_payments(
    spark, deliver, monkeypatch
):
    payouts = make_records(
        "bank_order_id paid_on", (1, date(2025, 2, 28)), (2, date(2025, 3, 1))
    )
    bank_orders_df = spark.createDataFrame(make_arrow_table("bank_orders", payouts))

    def run_alert_job(lines=(), payments=()):
        snapshot = deliver(
            jobs.overdue_orders,
            bank_orders_df,
            order_lines=make_records("order_id order_date qty price", *lines),
            settlements=make_records("bank_order_id order_id amount", *payments),
        )
        return collect_tuples(snapshot.read(jobs.ALERTS), "order_id first_paid_on")

    november_lines = [(order_id, date(2024, 11, 30), 1, 10) for order_id in (1, 2)]
    assert run_alert_job([*november_lines, (3, date(2025, 2, 28), 1, 10)]) == []
    assert run_alert_job([(None, date(2025, 3, 1), 1, 10)]) == [(1, None), (2, None)]
    assert run_alert_job(payments=[(1, 1, 10), (2, 2, 10), (1, 2, 0)]) == [
        (2, date(2025, 3, 1))
    ]

    # A late-arriving line moves order 3's deadline earlier, but the order is paid on time. No stored orders are read.
    original_read, tables_read = Snapshot.read, set()

    def spy_read(snapshot, name, *args, **kwargs):
        tables_read.add(name)
        return original_read(snapshot, name, *args, **kwargs)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    assert run_alert_job([(3, date(2024, 11, 30), 1, 10)], [(1, 3, 20)]) == [
        (2, date(2025, 3, 1))
    ]
    assert tables_read == {jobs.ALERTS}
    assert run_alert_job([(None, date(2025, 9, 1), 1, 10)]) == [(2, date(2025, 3, 1))]


def test_order_refresh_uses_latest_pull_amounts_and_keeps_non_null_values(deliver):
    earlier_date = date(2025, 1, 5)
    later_date = date(2025, 2, 5)

    def refresh_order(*rows):
        pulls = make_records("seq pulled_on price status bank_order_id", *rows)
        snapshot = deliver(
            jobs.order_refresh,
            order_pulls=[{**row, "order_id": 1, "qty": 1} for row in pulls],
        )
        return collect_tuples(
            snapshot.read(jobs.ORDERS),
            "last_pulled_on pull_count market_amount status bank_order_id",
        )

    assert refresh_order((9, later_date, 10, "done", None)) == [
        (later_date, 1, 10, "done", None)
    ]
    assert refresh_order(
        (1, earlier_date, 99, "new", 7), (8, later_date, -4, "sent", None)
    ) == [(later_date, 2, 6, "sent", 7)]


def test_redelivery_replaces_payout_regardless_of_arrival_order(deliver):
    def ingest_archives(*archives):
        return deliver(jobs.report_archives, report_archives=archives)

    ingest_archives(make_payout_archive(1, [[7, 5], [8, 5]], file_no=10))
    # Synthetic corruption: an HTML error page saved in place of the report.
    corrupt_archive = make_payout_archive(1, [], file_no=40, file_bytes=b"<html>")
    ingest_archives(
        make_payout_archive(1, [["7.0", 2], [7, 2], ["", 9]], [[7, "н/д"]], file_no=30),
        corrupt_archive,
    )
    snapshot = ingest_archives(make_payout_archive(1, [[9, 5]], file_no=20))

    assert collect_tuples(jobs.read_posted_reports(snapshot)) == [(1, 7, 30, 4, 0)]
    assert collect_tuples(snapshot.read("quarantine"), "file_no reason") == [
        (40, "not_zip")
    ]


def test_backfill_spans_multiple_batches_and_keeps_latest_delivery_per_payout(
    spark, tmp_path, store
):
    archives = [
        make_payout_archive(
            file_no % 4, [[file_no, file_no]], [[file_no, -1]], file_no=file_no
        )
        for file_no in range(1, 21)
    ]
    posted_df = queries.stream_report_archives(
        spark, write_tables(tmp_path, report_archives=archives), store
    )

    assert collect_tuples(posted_df) == sorted(
        (file_no % 4, file_no, file_no, file_no, -1) for file_no in range(17, 21)
    )
    assert open_snapshot(spark, store).version >= 3


STREAM_QUERY_NAMES = [name for name in vars(queries) if name.startswith("stream_")]


@pytest.fixture(scope="module")
def interrupted_runs(spark, small_sample, tmp_path_factory):
    """Interrupt each streaming query before its second batch commits, then rerun it twice."""
    original_move = filesystem.move_into_place
    roots_to_interrupt = set()

    def move_or_interrupt(session, staged_path, target_path):
        root, _, relative_path = target_path.partition("/store/")
        if root in roots_to_interrupt and relative_path in (
            "relay/batch-1",
            "snapshots/000002.json",
        ):
            roots_to_interrupt.remove(root)
            raise InterruptedError("stopped by the test")
        original_move(session, staged_path, target_path)

    def interrupt_and_rerun(name, root):
        query = getattr(queries, name)
        store = f"{root}/store"
        roots_to_interrupt.add(str(root))
        with pytest.raises(StreamingQueryException):
            query(spark, small_sample, store)
        return [
            (
                collect_tuples(query(spark, small_sample, store)),
                open_snapshot(spark, store).version,
            )
            for _ in range(2)
        ]

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(filesystem, "move_into_place", move_or_interrupt)
        return {
            name: pool.submit(interrupt_and_rerun, name, tmp_path_factory.mktemp(name))
            for name in STREAM_QUERY_NAMES
        }


@pytest.mark.parametrize("name", STREAM_QUERY_NAMES)
def test_interrupted_stream_resumes_and_rerun_is_idempotent(
    spark, small_sample, interrupted_runs, name
):
    if name in load_sql_queries():
        expected_df = spark.createDataFrame(
            connect_duckdb(small_sample).sql(load_sql_queries()[name]).to_arrow_table()
        )
    else:
        expected_df = getattr(queries, name)(spark, small_sample)
    resumed_result, rerun_result = interrupted_runs[name].result()
    assert resumed_result == rerun_result
    assert resumed_result[0] == collect_tuples(expected_df)


def test_folder_is_streamed_in_place_using_session_shuffle_partitions(
    spark, tmp_path, store, configure
):
    configure({"spark.sql.shuffle.partitions": "5"})
    order_date = date(2025, 3, 1)
    (tmp_path / "order_lines.parquet").mkdir()

    for file_no, expected in enumerate([(1, 10), (2, 20)]):
        lines = make_arrow_table(
            "order_lines", [{"order_date": order_date, "qty": 1, "price": 10}]
        )
        pq.write_table(lines, tmp_path / "order_lines.parquet" / f"{file_no}.parquet")
        sales_df = queries.stream_weekly_sales(spark, str(tmp_path), store)
        assert collect_tuples(sales_df, "line_count sold") == [expected] * 7
    assert not Path(store, "inbox").exists()
    assert len(list(Path(store, "progress/state/0").glob("[0-9]*"))) == 5
