"""Rebuild a ledger by replaying its monthly closes in order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from settlebook.functions.dates import month_start, shift_months
from settlebook.operators.documents import drop_unnumbered
from settlebook.operators.orders import (
    ORDER_WINDOW_MONTHS,
    filter_order_window,
    summarize_orders,
)
from settlebook.plans import ledger, posting
from settlebook.plans.close import (
    CLOSE_TABLES,
    CloseRules,
    MonthlyClose,
    begin_close,
    is_closed,
    usual_run_date,
)
from settlebook.sources.snapshots import Draft, Snapshot, open_snapshot
from settlebook.sources.tables import read_tables
from settlebook.workspace import (
    materialize_with_stats,
    materialize_partitioned,
    prefetch_steps,
)

# A replay reproduces each month from that month's own documents and order report.
REPLAY_RULES = CloseRules(payouts_stay_counted=False)

# Columns needed to filter and aggregate the order lines of a close.
_LINE_COLUMNS = (
    *("seq", "order_id", "order_date", "campaign_id"),
    *("qty", "price", "points", "status", "bank_order_id", "bank_order_date"),
)

CloseSteps = Iterator[tuple[MonthlyClose, Draft]]


def replay_monthly_closes(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Snapshot:
    """Close each exported month in order, as of the last day of the following month.

    Settlements are aggregated, and exports and order lines partitioned by month, once up front so
    that individual closes do not rescan those inputs. Months already closed are skipped, so an
    interrupted replay resumes where it stopped.
    """
    erp_docs, lines, settlements, campaigns = read_tables(
        spark, input_folder, *CLOSE_TABLES
    )
    snapshot = open_snapshot(spark, output_folder)
    export_months = sorted(
        month for (month,) in erp_docs.select("export_month").distinct().collect()
    )
    pending_months = [
        month for month in export_months if not is_closed(snapshot, month)
    ]
    if not pending_months:
        return snapshot
    transaction_sums = materialize_with_stats(
        posting.sum_transactions(settlements).sortWithinPartitions("bank_order_id")
    )
    report_digests = materialize_with_stats(posting.report_digests(transaction_sums))
    exports_by_month = _partition_exports_by_month(erp_docs, pending_months)
    lines_by_month = _partition_lines_by_month(lines, pending_months)
    recurring_numbers = _find_recurring_doc_numbers(
        exports_by_month, ledger.read_documents(snapshot), pending_months[0]
    )

    def prepare_close(month: date) -> MonthlyClose:
        run_date = usual_run_date(month)
        exports = exports_by_month.filter(col("export_month") == month)
        duplicate_candidates = recurring_numbers.filter(
            (col("first_month") < month) & (col("last_month") >= month)
        )
        recent_lines = lines_by_month.filter(_in_order_months(month, month))
        orders = materialize_with_stats(
            summarize_orders(filter_order_window(recent_lines, campaigns, run_date))
        )
        return MonthlyClose(
            month,
            run_date,
            exports,
            orders,
            transaction_sums,
            report_digests,
            rules=REPLAY_RULES,
            namesakes=duplicate_candidates,
        )

    return _run_closes_in_order(
        snapshot, prefetch_steps(spark, map(prepare_close, pending_months))
    )


def _partition_exports_by_month(erp_docs: DataFrame, months: list[date]) -> DataFrame:
    """Materialize the exported rows for ``months``, partitioned by ``export_month``."""
    exports = erp_docs.filter(col("export_month").isin(months)).drop("comment_text")
    return materialize_partitioned(exports, "export_month")


def _find_recurring_doc_numbers(
    exports: DataFrame, stored_documents: DataFrame, start_month: date
) -> DataFrame:
    """Return the document numbers that occur in multiple months, with their first and last month.

    ``stored_documents`` are treated as occurring in the month before ``start_month``.
    """
    stored_numbers = stored_documents.select(
        "doc_no", lit(shift_months(start_month, -1)).alias("export_month")
    )
    occurrences = (
        drop_unnumbered(exports)
        .select(*stored_numbers.columns)
        .unionByName(stored_numbers)
    )
    month_ranges = occurrences.groupBy("doc_no").agg(
        F.min("export_month").alias("first_month"),
        F.max("export_month").alias("last_month"),
    )
    return materialize_with_stats(month_ranges.filter("first_month < last_month"))


def _partition_lines_by_month(lines: DataFrame, months: list[date]) -> DataFrame:
    """Materialize the order lines needed to close ``months``, partitioned by ``order_month``."""
    with_month = lines.select(
        *_LINE_COLUMNS, month_start("order_date").alias("order_month")
    )
    lines_in_range = with_month.filter(_in_order_months(months[0], months[-1]))
    # An order window covers only the last days of its first month. Sort by date so scans can skip the rest.
    return materialize_partitioned(
        lines_in_range.sortWithinPartitions("order_month", "order_date"), "order_month"
    )


def _in_order_months(first_month: date, last_month: date) -> Column:
    """Return a predicate for ``order_month`` being within the order windows of the given range of closes."""
    window_start = shift_months(usual_run_date(first_month), -ORDER_WINDOW_MONTHS)
    return col("order_month").between(
        window_start.replace(day=1), usual_run_date(last_month)
    )


def _run_closes_in_order(
    snapshot: Snapshot, closes: Iterator[MonthlyClose]
) -> Snapshot:
    """Publish one snapshot per close, each building on the previous one.

    Documents and payouts do not depend on postings, so the stages are pipelined: later months'
    documents are written to unpublished staging drafts while an earlier month is still being posted.
    """
    spark = snapshot.spark

    def stage_documents(state: Snapshot) -> CloseSteps:
        for close in closes:
            state = state.draft()
            close.write_documents(state)
            yield close, state

    def stage_payouts(steps: CloseSteps) -> CloseSteps:
        for close, state in steps:
            close.write_payouts(state)
            yield close, state

    staged_closes = prefetch_steps(
        spark, stage_payouts(prefetch_steps(spark, stage_documents(snapshot)))
    )
    with closing(staged_closes):
        for close, state in staged_closes:
            draft = snapshot.draft()
            batch_no = begin_close(draft, close.month)
            draft.adopt(state, ledger.DOCUMENTS, posting.PAYOUTS)
            close.write_postings(
                draft, batch_no if posting.documents_are_posted(snapshot) else None
            )
            snapshot = draft.publish()
    return snapshot
