"""The stored ledger: a ``documents`` table and a ``postings`` table, published together.

Postings are partitioned by period and kind, so reposting a month rewrites only that month.
The report's period columns are stored under ``columns`` in the snapshot metadata (``notes``).
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from settlebook.functions.aggregates import group_checksum
from settlebook.functions.amounts import coalesce_zero
from settlebook.functions.dates import month_index
from settlebook.functions.labels import SETTLEMENT_KINDS, PeriodColumn
from settlebook.functions.verdicts import classify_payment
from settlebook.operators import postings
from settlebook.operators.columns import ensure_columns
from settlebook.operators.documents import (
    cancel_superseded,
    deduplicate_documents,
    drop_unnumbered,
    parse_documents,
)
from settlebook.operators.joins import lookup
from settlebook.operators.layout import BASE_COLUMNS, SUMMARY_COLUMNS, gather_cells
from settlebook.operators.payouts import get_listed_payouts, join_settlements_to_payouts
from settlebook.plans.intake import quarantine_files
from settlebook.schemas import LEDGER_DOCUMENTS, LEDGER_POSTINGS, Schema
from settlebook.sources import workbooks
from settlebook.sources.landing import find_unreadable_files
from settlebook.sources.snapshots import Draft, Snapshot, open_snapshot
from settlebook.sources.wide_report import write_wide_report
from settlebook.workspace import run_concurrently, materialize

DOCUMENTS = "documents"
POSTINGS = "postings"
VERDICTS = "verdicts"
UNMERGED_COMMENTS_TABLE = "unmerged_comments"

# The manual ledger sheet sorts before every batch of exported documents.
SHEET_BATCH_NO = 0

_SHEETS = "sheets"
_POSTED_PERIODS = "posted_periods"


def scan_ledger(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Read the ledger's documents and postings. Both are empty before the first run."""
    return read_documents(snapshot), read_postings(snapshot)


def read_documents(snapshot: Snapshot) -> DataFrame:
    """Read the ledger's ``documents`` table."""
    return snapshot.read(DOCUMENTS, LEDGER_DOCUMENTS)


def read_postings(
    snapshot: Snapshot, columns: Collection[PeriodColumn] | None = None
) -> DataFrame:
    """Read the ledger's ``postings`` table, optionally limited to the given periods and kinds."""
    partitions = None if columns is None else [column.name for column in columns]
    return snapshot.read(POSTINGS, LEDGER_POSTINGS, partitions)


def get_posted_periods(snapshot: Snapshot) -> dict[date, int]:
    """Return the payout digest of each period that is unmodified since a close posted it."""
    digests = snapshot.notes.get(_POSTED_PERIODS, {})
    return {date.fromisoformat(period): digest for period, digest in digests.items()}


def set_posted_periods(draft: Draft, digests: Mapping[date, int]) -> None:
    """Store the posted periods and their payout digests in the draft's metadata."""
    draft.notes[_POSTED_PERIODS] = {
        str(period): digest for period, digest in sorted(digests.items())
    }


def get_report_columns(snapshot: Snapshot) -> list[PeriodColumn]:
    """Return every period and kind ever posted, including those that produced no rows."""
    return [PeriodColumn(code) for code in snapshot.notes.get("columns", [])]


def read_ledger_with_verdicts(snapshot: Snapshot) -> DataFrame:
    """Read the ledger's documents, each with its postings ``total`` and ``verdict``."""
    documents, ledger_postings = scan_ledger(snapshot)
    return _with_verdict(documents, postings.sum_postings_per_document(ledger_postings))


def write_verdicts(draft: Draft, authors: DataFrame) -> None:
    """Write the result of a close to the ``verdicts`` table and export it as the wide report.

    The table stores period amounts in ``cells``; ``layout.pivot_periods`` pivots them into columns.
    """
    documents, ledger_postings = scan_ledger(draft)
    classified = _with_verdict(
        cancel_superseded(documents, authors), gather_cells(ledger_postings, "doc_no")
    )
    verdicts = draft.replace(
        VERDICTS,
        classified.select("position", *BASE_COLUMNS, "cells", *SUMMARY_COLUMNS),
    )
    draft.notes["report"] = draft.new_folder("report")
    write_wide_report(
        verdicts, get_report_columns(draft), "position", get_report_folder(draft)
    )


def get_report_folder(snapshot: Snapshot) -> str:
    """Return the path of the latest wide report as of this snapshot."""
    return f"{snapshot.root}/{snapshot.notes['report']}"


def sheet_to_ledger_rows(sheet: DataFrame, batch_no: int = SHEET_BATCH_NO) -> DataFrame:
    """Convert the manual sheet's numbered rows to the ledger schema, keeping duplicates."""
    return _to_ledger_rows(sheet, batch_no, lit(0))


def exports_to_ledger_rows(exports: DataFrame, batch_no: int) -> DataFrame:
    """Convert numbered export rows to the ledger schema.

    ``position`` is based on ``file_no`` if that column exists, otherwise on the export month.
    """
    export_no = (
        col("file_no") if "file_no" in exports.columns else month_index("export_month")
    )
    return _to_ledger_rows(parse_documents(exports), batch_no, export_no)


def reserve_batch_number(draft: Draft) -> int:
    """Reserve a batch number that sorts new documents after all stored ones."""
    draft.notes["last_batch"] = draft.notes.get("last_batch", SHEET_BATCH_NO) + 1
    return draft.notes["last_batch"]


def get_new_documents(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first incoming row for each ``doc_no`` that is not in ``existing``."""
    return deduplicate_documents(incoming, order="position").join(
        existing, "doc_no", "left_anti"
    )


def replace_periods(
    draft: Draft, new_postings: DataFrame, columns: Collection[PeriodColumn]
) -> None:
    """Overwrite the period and kind partitions in ``columns`` with ``new_postings``, for all documents.

    ``columns`` is explicit so that a period that recomputes to zero rows is still cleared. Rows
    for other periods are appended.
    """
    _write_postings(draft, new_postings, columns, cleared=columns)


def add_sheet_postings(draft: Draft, sheet: DataFrame) -> None:
    """Unpivot a sheet's period columns and append them as postings, using the first row per ``doc_no``."""
    columns = postings.select_period_columns(sheet.columns)
    deduplicated = deduplicate_documents(sheet, *(column.name for column in columns))
    _write_postings(draft, postings.unpivot_ledger(deduplicated), columns)


def compute_sheet_digest(sheet: DataFrame) -> int:
    """Compute a content hash used to detect sheets that have already been ingested."""
    quoted_columns = (
        "`" + name.replace("`", "``") + "`" for name in sorted(sheet.columns)
    )
    return sheet.agg(group_checksum(*quoted_columns)).first()[0]


def ingest_sheet(draft: Draft, sheet: DataFrame) -> bool:
    """Insert the manual sheet's documents that are not yet in the ledger, with their postings.

    Returns whether the sheet is new. Ingesting the same sheet again is a no-op and does not
    restore documents that have since been deleted.
    """
    ingested_digests = draft.notes.get(_SHEETS, [])
    digest = compute_sheet_digest(sheet)
    if digest in ingested_digests:
        return False
    new_rows = lookup(
        sheet, read_documents(draft).select("doc_no"), "doc_no", "left_anti"
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            DOCUMENTS,
            deduplicate_documents(sheet_to_ledger_rows(new_rows), order="position"),
        ),
        lambda: add_sheet_postings(draft, new_rows),
    )
    draft.notes[_SHEETS] = [*ingested_digests, digest]
    return True


def migrate_sheet(sheet: DataFrame, root: str) -> Snapshot:
    """Initialize the ledger at ``root`` from the manual sheet, or merge the sheet into it.

    Non-numeric cells are treated as 0 and listed in ``non_numeric_cells``.
    """
    snapshot = open_snapshot(sheet.sparkSession, root)
    draft = snapshot.draft()
    if not ingest_sheet(draft, sheet):
        return snapshot
    draft.replace("non_numeric_cells", postings.non_numeric_cells(sheet))
    return draft.publish()


def migrate_workbooks(workbook_files: DataFrame, root: str) -> Snapshot:
    """Like ``migrate_sheet``, but for a ledger maintained in XLSX workbooks with Russian headers.

    Columns with the same period and kind are summed. Amounts under a header with no month cannot
    be posted and are listed in ``unposted_cells``.
    """
    draft = open_snapshot(workbook_files.sparkSession, root).draft()
    decoded = materialize(workbooks.decode_ledgers(workbook_files))
    first_rows = materialize(workbooks.first_ledger_rows(decoded))
    new_rows = first_rows.join(read_documents(draft), "doc_no", "left_anti")
    documents = workbooks.ledger_documents(new_rows).withColumnRenamed("row_no", "seq")
    new_postings = (
        workbooks.ledger_postings(new_rows)
        .filter(isnotnull("period"))
        .groupBy("doc_no", "period", "kind")
        .agg(F.sum("amount").alias("amount"))
        .filter("amount <> 0")
    )
    unposted_cells = workbooks.ledger_postings(first_rows).filter(isnull("period"))
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            DOCUMENTS, _to_ledger_rows(documents, SHEET_BATCH_NO, col("file_no"))
        ),
        lambda: _write_postings(draft, new_postings, workbooks.period_columns(decoded)),
        lambda: draft.replace("unposted_cells", unposted_cells),
        lambda: quarantine_files(draft, find_unreadable_files(decoded, "workbooks")),
    )
    return draft.publish()


def append_documents(ledger: Snapshot, erp_docs: DataFrame) -> Snapshot:
    """Append exported documents with a new ``doc_no``, without rewriting existing rows."""
    draft = ledger.draft()
    incoming = exports_to_ledger_rows(erp_docs, reserve_batch_number(draft))
    draft.append(DOCUMENTS, get_new_documents(incoming, read_documents(ledger)))
    return draft.publish()


def repost_payouts(
    ledger: Snapshot,
    settlements: DataFrame,
    bank_orders: DataFrame,
    paid_from: date,
    paid_to: date,
) -> tuple[Snapshot, list[PeriodColumn]]:
    """Recompute the periods of the payouts in a date range, which must cover whole months.

    Returns the new snapshot and the period columns that were overwritten.
    """
    payouts = get_listed_payouts(
        bank_orders.filter(col("paid_on").between(paid_from, paid_to))
    )
    affected_columns = postings.collect_period_columns(
        payouts, "period", SETTLEMENT_KINDS
    )
    transactions = join_settlements_to_payouts(settlements, payouts)
    draft = ledger.draft()
    new_postings = postings.build_settlement_postings(
        read_documents(ledger), transactions
    )
    replace_periods(draft, new_postings, affected_columns)
    return draft.publish(), affected_columns


def merge_comments(ledger: Snapshot, sheet: DataFrame) -> Snapshot:
    """Merge user comments from a sheet into the ledger's documents.

    The first comment by ``seq`` is used for each ``doc_no``. Documents with no comment in the sheet
    are unchanged. Comments that are not merged are listed in ``unmerged_comments`` with a reason.
    """
    comments = ensure_columns(sheet, {"comment_text": "string"}).filter(
        "comment_text <> ''"
    )
    first_comments = deduplicate_documents(comments, "comment_text").selectExpr(
        "doc_no", "comment_text AS merged"
    )
    documents = read_documents(ledger)
    updated_documents = documents.join(first_comments, "doc_no", "left").withColumn(
        "comment_text", coalesce("merged", "comment_text")
    )
    reason = when(isnull("merged"), "no_document").otherwise("earlier_comment_counts")
    unmerged = (
        lookup(
            comments, first_comments.join(documents, "doc_no", "left_semi"), "doc_no"
        )
        .filter("comment_text IS DISTINCT FROM merged")
        .select("seq", "doc_no", "comment_text", reason.alias("reason"))
    )
    draft = ledger.draft()
    run_concurrently(
        draft.spark,
        lambda: draft.replace(DOCUMENTS, updated_documents.select(*LEDGER_DOCUMENTS)),
        lambda: draft.replace(UNMERGED_COMMENTS_TABLE, unmerged),
    )
    return draft.publish()


def diff_ledgers(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return old and new values for documents whose ``market_amount`` or ``total`` changed."""
    diff_columns = ("market_amount", "total", "verdict")
    old, new = (
        read_ledger_with_verdicts(snapshot).selectExpr(
            "doc_no", *(f"{name} AS {prefix}_{name}" for name in diff_columns)
        )
        for prefix, snapshot in (("old", before), ("new", after))
    )
    return old.join(new, "doc_no").filter(
        "old_market_amount IS DISTINCT FROM new_market_amount OR old_total <> new_total"
    )


def _write_postings(
    draft: Draft,
    new_postings: DataFrame,
    columns: Collection[PeriodColumn],
    cleared: Collection[PeriodColumn] = (),
) -> None:
    partition_key = concat_ws("_", "kind", date_format("period", "yyyy_MM"))
    # Rebalance to write a few evenly sized files per partition while still splitting a skewed month.
    rebalanced = _cast_to_schema(new_postings, LEDGER_POSTINGS).hint(
        "rebalance", "period", "kind"
    )
    draft.append_parts(
        POSTINGS, rebalanced, partition_key, [column.name for column in cleared]
    )
    draft.notes["columns"] = sorted(
        {column.code for column in (*get_report_columns(draft), *columns)}
    )
    modified_periods = {
        column.period for column in columns if column.kind in SETTLEMENT_KINDS
    }
    valid_digests = {
        period: digest
        for period, digest in get_posted_periods(draft).items()
        if period not in modified_periods
    }
    set_posted_periods(draft, valid_digests)


def _with_verdict(documents: DataFrame, totals: DataFrame) -> DataFrame:
    with_totals = documents.join(totals, "doc_no", "left").withColumn(
        "total", coalesce_zero("total")
    )
    return with_totals.withColumn("verdict", classify_payment())


def _to_ledger_rows(df: DataFrame, batch_no: int, export_no: Column) -> DataFrame:
    position = struct(lit(batch_no), export_no, "seq")
    with_position = drop_unnumbered(df).withColumn("position", position)
    return _cast_to_schema(
        ensure_columns(with_position, LEDGER_DOCUMENTS), LEDGER_DOCUMENTS
    )


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
