"""Data quality reports on ERP documents: what the ledger rules ignore, drop or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from settlebook.functions.amounts import coerce_amount, coalesce_zero, round_amount
from settlebook.functions.dates import month_start, parse_doc_timestamp
from settlebook.functions.labels import (
    POINTS,
    SETTLEMENT_KINDS,
    PeriodColumn,
    period_label,
)
from settlebook.operators import documents, postings
from settlebook.operators.columns import ensure_columns
from settlebook.operators.documents import deduplicate_documents, drop_unnumbered
from settlebook.operators.joins import lookup
from settlebook.operators.ordering import with_previous
from settlebook.operators.orders import group_by_order, order_amount_aggs
from settlebook.operators.payouts import (
    get_listed_payouts,
    join_settlements_to_payouts,
    filter_payouts_with_transactions,
    sum_settlements_per_order,
)
from settlebook.schemas import MONEY_SUM

_CORRECTABLE_FIELDS = ("doc_ts", "order_id", "erp_amount", "author")
_DOC_NUMBER_PATTERN = r"(?s)\A(.+)-([0-9]{1,18})\z"


def get_points_outcomes(erp_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the documents whose order has loyalty points, and whether the points are credited.

    A month-end close credits points only to documents dated in the month being closed.
    """
    orders_with_points = (
        group_by_order(lines.filter(isnotnull("points")))
        .agg(*order_amount_aggs())
        .filter("points <> 0")
    )
    deduped_docs = deduplicate_documents(erp_docs, "export_month", "doc_ts", "order_id")
    is_credited = col("doc_month") == col("export_month")
    outcome = (
        when(is_credited, "credited")
        .when(~is_credited, "other_month")
        .otherwise("undated")
    )
    return (
        lookup(deduped_docs, orders_with_points, "order_id", "inner")
        .withColumn("doc_month", month_start(parse_doc_timestamp("doc_ts")))
        .select(
            "doc_no",
            "order_id",
            col("export_month").alias("period"),
            period_label("export_month", POINTS).alias("label"),
            col("points").alias("order_points"),
            coalesce_zero(when(is_credited, col("points"))).alias("credited_points"),
            outcome.alias("outcome"),
        )
    )


def find_erp_amount_mismatches(erp_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents whose ERP amount is null or differs from the order total in whole units."""
    deduped_docs = deduplicate_documents(erp_docs, "order_id", "erp_amount")
    difference = col("difference")
    finding = (
        when(difference > 0, "erp_higher")
        .when(difference < 0, "erp_lower")
        .otherwise("erp_missing")
    )
    return (
        lookup(
            deduped_docs,
            group_by_order(lines).agg(*order_amount_aggs()),
            "order_id",
            "inner",
        )
        .withColumn("erp_amount", round_amount("erp_amount"))
        .withColumn(
            "difference", col("erp_amount") - round_amount("market_amount", MONEY_SUM)
        )
        .filter(~difference.eqNullSafe(0))
        .withColumn("finding", finding)
        .select(
            "doc_no", "order_id", "erp_amount", "market_amount", "difference", "finding"
        )
    )


def find_ignored_corrections(erp_docs: DataFrame) -> DataFrame:
    """Return one row per field where a re-exported document differs from its first version.

    Deduplication keeps the first version, so these changes never reach the ledger.
    """
    versions = drop_unnumbered(erp_docs).select("doc_no", "seq", *_CORRECTABLE_FIELDS)
    first_versions = (
        versions.groupBy("doc_no")
        .agg(
            F.min(struct("seq", *_CORRECTABLE_FIELDS)).alias("kept"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    comparisons = (
        struct(
            lit(field).alias("field"),
            col("kept")[field].cast("string").alias("kept_value"),
            col(field).cast("string").alias("ignored_value"),
        )
        for field in _CORRECTABLE_FIELDS
    )
    return (
        lookup(versions, first_versions, "doc_no", "inner")
        .filter("seq > kept.seq")
        .select(
            "seq",
            "doc_no",
            col("kept.seq").alias("kept_seq"),
            inline(array(*comparisons)),
        )
        .filter("kept_value IS DISTINCT FROM ignored_value")
        .select("seq", "field", "doc_no", "kept_seq", "kept_value", "ignored_value")
    )


def find_double_counted_orders(
    erp_docs: DataFrame, settlements: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return orders with multiple documents and the amount by which ledger totals overstate them."""
    docs_with_roles = documents.with_author_role(
        deduplicate_documents(erp_docs, "order_id", "author"), authors
    )
    multi_doc_orders = documents.count_manager_docs(
        docs_with_roles,
        min_by("doc_no", "seq").alias("first_doc_no"),
        count("*").alias("document_count"),
        count_if(documents.has_author_role(documents.INTEGRATION)).alias(
            "imported_docs"
        ),
    ).filter("document_count > 1")
    cancelled_count = when(col("manager_docs") > 0, col("imported_docs")).otherwise(0)
    settled_amount = coalesce_zero("settled")
    return multi_doc_orders.join(
        sum_settlements_per_order(settlements), "order_id", "left"
    ).select(
        "order_id",
        "first_doc_no",
        "document_count",
        cancelled_count.alias("cancelled_count"),
        settled_amount.alias("settled"),
        (settled_amount * (col("document_count") - 1))
        .cast(MONEY_SUM)
        .alias("overstated"),
        (col("document_count") - cancelled_count > 1).alias("still_doubled"),
    )


def document_number_gaps(erp_docs: DataFrame) -> DataFrame:
    """Return the ranges of missing document numbers per series, a sign of an incomplete export.

    Numbers are packed into 64-bit bitmaps before the shuffle. Only the ranges of consecutive
    numbers are then sorted, and each gap lies between two adjacent ranges.
    """
    bitmaps = (
        erp_docs.filter(col("doc_no").rlike(_DOC_NUMBER_PATTERN))
        .select(
            regexp_extract("doc_no", _DOC_NUMBER_PATTERN, 1).alias("series"),
            substring_index("doc_no", "-", -1).try_cast("bigint").alias("number"),
        )
        .groupBy("series", expr("number & -64").alias("lowest"))
        .agg(expr("bit_or(1L << int(number & 63))").alias("bits"))
    )

    def decode_bitmap(bitmap_sql: str) -> Column:
        return expr(
            f"filter(sequence(lowest, lowest + 63), n -> getbit({bitmap_sql}, int(n & 63)) = 1)"
        )

    number_ranges = arrays_zip(
        decode_bitmap("bits & ~(bits << 1)").alias("run_from"),
        decode_bitmap("bits & ~(bits >>> 1)").alias("run_to"),
    )
    return (
        with_previous(
            bitmaps.select("series", inline(number_ranges)),
            ["series"],
            "run_to",
            "previous",
        )
        .filter("run_from - previous > 1")
        .selectExpr(
            "series",
            "previous + 1 AS gap_from",
            "run_from - 1 AS gap_to",
            "run_from - previous - 1 AS missing_count",
        )
    )


def find_ledger_restatements(
    saved_ledger: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Return the manual ledger's accrual and return cells that differ from the payout reports."""
    periods = {
        column.period for column in postings.select_period_columns(saved_ledger.columns)
    }
    period_cols = [
        PeriodColumn.of(period.year, period.month, kind).name
        for period in sorted(periods)
        for kind in SETTLEMENT_KINDS
    ]
    payouts = get_listed_payouts(bank_orders).filter(col("period").isin(*periods))
    transactions = join_settlements_to_payouts(settlements, payouts)
    reported_periods = (
        filter_payouts_with_transactions(payouts, settlements)
        .select("period")
        .distinct()
    )

    deduped_docs = deduplicate_documents(
        ensure_columns(saved_ledger, dict.fromkeys(period_cols, "string")),
        "order_id",
        *period_cols,
    )
    # Safe to broadcast: the number of periods is bounded by the saved ledger's column count.
    cells = postings.unpivot_period_cells(deduped_docs, "doc_no", "order_id").join(
        broadcast(reported_periods), "period", "left_semi"
    )
    saved_amount = col("saved_amount")
    reported_amount = col("reported_amount")
    finding = (
        when(saved_amount == 0, "added")
        .when(reported_amount == 0, "cleared")
        .otherwise("amended")
    )
    return (
        lookup(
            cells,
            postings.aggregate_order_postings(transactions),
            ["order_id", "period", "kind"],
        )
        .select(
            "doc_no",
            "period",
            "kind",
            coerce_amount(col("cell")).alias("saved_amount"),
            coalesce_zero("amount").alias("reported_amount"),
        )
        .filter(saved_amount != reported_amount)
        .withColumns({"difference": reported_amount - saved_amount, "finding": finding})
    )
