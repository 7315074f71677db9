"""Streaming jobs. Each takes its input streams and a store path, and returns writers to start.

Accounting must include late rows however late they arrive, so there are no watermarks and state
is never evicted. State holds a few aggregates per key rather than raw rows, and every aggregate
is independent of arrival order. Each micro-batch writes only the keys that it changed.

Spark cannot split a skewed join inside a stateful stream, so jobs that look up payout dates
run that join per micro-batch, before any stateful operator.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from settlebook.functions.aggregates import first_non_null, last_non_null, sum_money
from settlebook.functions.amounts import line_amount, coalesce_zero
from settlebook.functions.labels import ACCRUAL, is_kind
from settlebook.functions.verdicts import classify_payment
from settlebook.operators import documents
from settlebook.operators.joins import lookup
from settlebook.operators.ordering import first_per_key
from settlebook.operators.orders import (
    ORDER_WINDOW_MONTHS,
    group_by_order,
    order_amount_aggs,
)
from settlebook.operators.payouts import (
    accrual_and_return_aggs,
    get_listed_payouts,
    join_settlements_to_bank_orders,
)
from settlebook.plans import intake
from settlebook.sources.snapshots import Draft, Snapshot
from settlebook.streaming.runner import (
    relay_through_log,
    upsert_to_store,
    write_to_store,
)

POSTINGS = "postings"
DOCUMENTS = "documents"
ORDERS = "orders"
VERDICTS = "verdicts"
ALERTS = "alerts"
WEEKLY_SALES = "weekly_sales"

_CHANGED_ORDERS = "changed_orders"
_OPEN_ORDERS = "open_orders"

Writers = list[DataStreamWriter]


def settlement_postings(
    settlements: DataFrame, bank_orders: DataFrame, root: str
) -> Writers:
    """Maintain ``postings``: totals per order, period and kind. Unlisted payouts have a null period."""

    def upsert_postings(draft: Draft, batch: DataFrame) -> None:
        with_period = lookup(batch, get_listed_payouts(bank_orders), "bank_order_id")
        totals = group_by_order(with_period, "period", "kind").agg(
            sum_money("amount").alias("amount"),
            count("*").alias("transactions"),
            F.max("landed_at").alias("last_landed_at"),
        )
        merge_rules = {"amount": "sum", "transactions": "sum", "last_landed_at": "max"}
        draft.upsert(POSTINGS, totals, ["order_id", "period", "kind"], merge_rules)

    return [write_to_store(settlements, root, upsert_postings)]


def document_intake(erp_docs: DataFrame, root: str) -> Writers:
    """Maintain ``documents``: the first version of each. Unnumbered rows go to ``<root>/quarantine``.

    The upsert deduplicates versions across micro-batches, so the stream itself is stateless.
    """
    version_cols = ("seq", "doc_ts", "order_id", "erp_amount", "author")

    def get_first_versions(batch: DataFrame) -> DataFrame:
        first_versions = batch.groupBy("doc_no").agg(
            min_by(struct(*version_cols), "seq").alias("kept"),
            count("*").alias("times_seen"),
        )
        return documents.parse_documents(
            first_versions.select("doc_no", "kept.*", "times_seen")
        )

    numbered = documents.drop_unnumbered(erp_docs).select("doc_no", *version_cols)
    unnumbered = erp_docs.filter(isnull("doc_no")).withColumn(
        "reason", lit("unnumbered")
    )
    quarantine_path = f"{root}/{intake.QUARANTINE_TABLE}"
    return [
        upsert_to_store(
            numbered,
            root,
            DOCUMENTS,
            ["doc_no"],
            get_first_versions,
            merge={"times_seen": "sum"},
            first_by="seq",
        ),
        unnumbered.writeStream.format("parquet").options(
            path=quarantine_path, checkpointLocation=f"{quarantine_path}-progress"
        ),
    ]


def read_current_documents(snapshot: Snapshot, authors: DataFrame) -> DataFrame:
    """Return the documents ingested so far, with a ``cancelled`` flag.

    The flag is computed at read time, because an earlier version of a manager's document may
    still arrive and reverse the cancellation.
    """
    enriched_docs = documents.with_manager_docs(snapshot.read(DOCUMENTS), authors)
    cancelled = documents.is_superseded().alias("cancelled")
    return enriched_docs.select(
        "doc_no", "seq", "doc_ts", "order_id", "erp_amount", "times_seen", cancelled
    )


def order_refresh(pulls: DataFrame, root: str) -> Writers:
    """Maintain ``orders``: amounts from each order's latest pull, and its last non-null status and payout.

    A pull may span micro-batches, so the first stream aggregates per order and pull. The second keeps
    one state row per order, preferring the latest pull and then the highest line count within it.
    """
    per_pull = group_by_order(pulls, "pulled_on").agg(
        count("*").alias("lines"),
        *order_amount_aggs(),
        first_non_null("status"),
        first_non_null("bank_order_id"),
    )
    relay_writer, pull_totals = relay_through_log(per_pull, root)
    orders = group_by_order(
        pull_totals.withColumn("recency", struct("pulled_on", "lines"))
    ).agg(
        F.max("pulled_on").alias("last_pulled_on"),
        size(collect_set("pulled_on")).cast("bigint").alias("pull_count"),
        max_by("market_amount", "recency").alias("market_amount"),
        max_by("points", "recency").alias("points"),
        last_non_null("status", "recency"),
        last_non_null("bank_order_id", "recency"),
    )
    return [relay_writer, upsert_to_store(orders, root, ORDERS, ["order_id"])]


def payment_verdicts(lines: DataFrame, settlements: DataFrame, root: str) -> Writers:
    """Maintain ``verdicts``: each order's amount due, amount received and payment classification.

    The streams are unioned and aggregated rather than joined, so no input rows are buffered in state.
    """
    line_amounts = lines.select(
        "order_id",
        coalesce_zero(line_amount()).alias("due"),
        col("points").alias("amount"),
    )
    combined = line_amounts.unionByName(
        settlements.select("order_id", "amount"), allowMissingColumns=True
    )
    orders = group_by_order(combined).agg(
        F.sum("due").alias("market_amount"), sum_money("amount").alias("total")
    )
    return [
        upsert_to_store(
            orders.select("*", classify_payment()), root, VERDICTS, ["order_id"]
        )
    ]


def overdue_orders(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame, root: str
) -> Writers:
    """Maintain ``alerts`` for orders that left the order window before any accrual was paid.

    Event time (``clock``) is the latest order date seen. Each order has one state row. Orders that are
    not yet due are also stored partitioned by deadline month, so a micro-batch evaluates only the
    orders that it changed and, if event time has advanced, the partitions that are falling due.
    """
    line_amounts = lines.select("order_id", "order_date", line_amount().alias("due"))
    accruals = settlements.filter(is_kind(ACCRUAL) & (col("amount") > 0))
    combined = line_amounts.unionByName(
        accruals.select("order_id", "bank_order_id"), allowMissingColumns=True
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        payments = join_settlements_to_bank_orders(batch, bank_orders).select(
            "order_id", "paid_on"
        )
        # Keep the null order_id group, since those lines also advance event time.
        return (
            batch.filter(isnull("bank_order_id"))
            .unionByName(payments, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                add_months(F.min("order_date"), ORDER_WINDOW_MONTHS).alias("deadline"),
                sum_money("due").alias("due"),
                F.min("paid_on").alias("paid_on"),
                F.max("order_date").alias("clock"),
            )
        )

    relay_writer, batch_totals = relay_through_log(combined, root, aggregate_batch)
    orders = batch_totals.groupBy("order_id").agg(
        F.min("deadline").alias("deadline"),
        sum_money("due").alias("market_amount"),
        F.min("paid_on").alias("first_paid_on"),
        F.max("clock").alias("clock"),
        # A late line can move a deadline earlier; the order's previous partitions need that update too.
        collect_set(date_format("deadline", "yyyy-MM")).alias("filed_under"),
        count("*").alias("revision"),
    )
    return [relay_writer, write_to_store(orders, root, _update_alerts)]


def _update_alerts(draft: Draft, batch: DataFrame) -> None:
    """Recompute alerts for changed and newly due orders, and store the changed orders that are still open."""
    changed = draft.replace(_CHANGED_ORDERS, batch)
    previous_event_date = date.fromisoformat(draft.notes.get("clock", str(date.min)))
    event_date = max(
        previous_event_date,
        changed.agg(F.max("clock")).first()[0] or previous_event_date,
    )
    draft.notes["clock"] = str(event_date)
    current_month = str(event_date)[: len("yyyy-MM")]

    candidates = changed
    due_months = [
        month for month in draft.parts(_OPEN_ORDERS) if month <= current_month
    ]
    if due_months and event_date > previous_event_date:
        due_orders = draft.read(_OPEN_ORDERS, parts=due_months).drop("month")
        candidates = first_per_key(
            changed.unionByName(due_orders), ["order_id"], -col("revision")
        )
    overdue = (
        candidates.filter("order_id IS NOT NULL AND market_amount > 0")
        .filter("first_paid_on IS NULL OR first_paid_on > deadline")
        .filter(col("deadline") < str(event_date))
        .select("order_id", "deadline", "market_amount", "first_paid_on")
    )
    unchanged_alerts = draft.read(ALERTS, dict(overdue.dtypes)).join(
        candidates, "order_id", "left_anti"
    )
    draft.replace(ALERTS, unchanged_alerts.unionByName(overdue))

    open_orders = changed.withColumn("month", explode("filed_under")).filter(
        col("month") >= current_month
    )
    draft.append_parts(
        _OPEN_ORDERS,
        open_orders,
        col("month"),
        cleared=set(due_months) - {current_month},
    )


def weekly_sales(lines: DataFrame, root: str) -> Writers:
    """Maintain ``weekly_sales``: each shop's line count, sales and refunds per sliding seven-day window."""
    sliding_window = window(col("order_date").cast("timestamp_ntz"), "7 days", "1 day")
    totals = (
        lines.groupBy(sliding_window, "campaign_id")
        .agg(
            count("*").alias("line_count"),
            sum_money(line_amount()).alias("sold"),
            sum_money(line_amount(), isnotnull("bank_order_id")).alias("refunded"),
        )
        .select(col("window.start").cast("date").alias("window_start"), "*")
        .drop("window")
    )
    return [
        upsert_to_store(totals, root, WEEKLY_SALES, ["window_start", "campaign_id"])
    ]


def report_archives(archives: DataFrame, root: str) -> Writers:
    """Ingest downloaded archives into the stored settlements, quarantining corrupt archives."""
    return [write_to_store(archives, root, intake.add_payout_reports)]


def read_posted_reports(snapshot: Snapshot) -> DataFrame:
    """Return accruals and returns per payout and order, from each payout's latest readable report."""
    totals = group_by_order(
        intake.read_settlements(snapshot), "bank_order_id", "file_no"
    ).agg(*accrual_and_return_aggs())
    return totals.select("bank_order_id", "order_id", "file_no", "accrued", "returned")
