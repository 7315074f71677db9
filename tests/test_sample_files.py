"""Tests comparing the Spark readers with naive reference readers on the sample workbooks and archives."""

import io
import re
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from html import unescape

import pandas as pd
import pytest

from settlebook.plans import queries
from settlebook.streaming.queries import stream_report_archives
from tests.support import files
from tests.support.tables import (
    sort_nulls_last,
    read_rows,
    make_records,
    collect_tuples,
)

JANUARY = date(2026, 1, 1)


def parse_amount(text):
    if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text or ""):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def parse_integer(text):
    return (
        int(parse_amount(text))
        if parse_amount(text) is not None and Decimal(text) % 1 == 0
        else None
    )


def unpack_files(folder, table, **filters):
    """Yield ``(row, {member name: text})`` for each valid ZIP matching the filters, in ``file_no`` order."""
    for row in sorted(read_rows(folder, table), key=lambda row: row["file_no"]):
        content = io.BytesIO(row["file_bytes"])
        if filters.items() <= row.items() and zipfile.is_zipfile(content):
            archive = zipfile.ZipFile(content)
            yield row, {
                name: archive.read(name).decode("utf-8-sig")
                for name in archive.namelist()
            }


def read_first_sheet(members):
    """Return the first worksheet as ``{row number: {column letters: text}}``."""
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', members["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', members["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", members.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    rows = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
        members[f"xl/{sheet_path}"],
        re.DOTALL,
    )
    for column, row_no, attributes, cell_xml in cells:
        if 't="s"' in attributes:
            cell_xml = shared_strings[int(re.sub("<.*?>", "", cell_xml))]
        if text := unescape(re.sub("<.*?>", "", cell_xml)):
            rows.setdefault(int(row_no), {})[column] = text
    return rows


def read_csv_rows(members, member_name, columns):
    """Return the given columns of a CSV member as rows, or None if the member or a column is missing."""
    if member_name not in members:
        return None
    pdf = pd.read_csv(
        io.StringIO(members[member_name]), dtype=str, keep_default_na=False
    )
    if not set(columns) <= set(pdf):
        return None
    return [[field or None for field in record] for record in pdf[columns].values]


def read_exports(folder, table="workbooks"):
    records = []
    for workbook, members in unpack_files(folder, table, book_kind="erp"):
        sheet = read_first_sheet(members)
        column_by_header = {header: column for column, header in sheet.pop(1).items()}
        for row_no, cells in (
            sheet.items() if set(files.ERP_HEADER) <= set(column_by_header) else []
        ):
            doc_no, doc_ts, order_id, amount, author, _ = (
                cells.get(column_by_header[h]) for h in files.ERP_HEADER
            )
            records.append(
                (
                    workbook["file_no"],
                    row_no,
                    doc_no,
                    doc_ts,
                    parse_integer(order_id),
                    parse_amount(amount),
                    author,
                )
            )
    return records


def read_orders(folder, table="report_archives"):
    records = []
    for archive, members in unpack_files(folder, table, report_kind="orders"):
        lines = read_csv_rows(members, files.ORDERS_CSV, files.ORDER_HEADER) or []
        for row_no, (
            order_id,
            status,
            qty,
            price,
            points,
            bank_order_id,
            bank_order_date,
        ) in enumerate(lines, 1):
            fields = (
                parse_integer(order_id),
                status,
                parse_integer(qty),
                parse_amount(price),
                parse_amount(points),
                parse_integer(bank_order_id),
            )
            records.append((archive["file_no"], row_no, *fields, bank_order_date))
    return records


def read_payouts(folder, table="report_archives"):
    """Return the transactions from each payout's latest valid report, keyed by ``bank_order_id``."""
    latest_by_payout = {}
    for archive, members in unpack_files(folder, table, report_kind="settlement"):
        rows_by_kind = {
            "accrual": read_csv_rows(members, files.ACCRUALS_CSV, files.PAYOUT_HEADER),
            "return": read_csv_rows(members, files.RETURNS_CSV, files.PAYOUT_HEADER),
        }
        bank_order_id = parse_integer(archive["bank_order_ref"])
        if None not in (bank_order_id, *rows_by_kind.values()):
            latest_by_payout[bank_order_id] = [
                (
                    bank_order_id,
                    kind,
                    row_no,
                    archive["file_no"],
                    parse_integer(order_id),
                    parse_amount(amount),
                )
                for kind, rows in rows_by_kind.items()
                for row_no, (order_id, amount) in enumerate(rows, 1)
            ]
    return latest_by_payout


def parse_datetime(text, pattern):
    try:
        return (
            datetime.strptime(text, pattern) if text == " ".join(text.split()) else None
        )
    except (AttributeError, ValueError):
        return None


@pytest.fixture(scope="module")
def exported(medium_sample):
    return read_exports(medium_sample)


@pytest.fixture(scope="module")
def ordered(medium_sample):
    return read_orders(medium_sample)


@pytest.fixture(scope="module")
def paid(medium_sample):
    return [row for rows in read_payouts(medium_sample).values() for row in rows]


def test_erp_exports_match_reference(spark, medium_sample, exported):
    assert collect_tuples(
        queries.scan_workbooks(spark, medium_sample)
    ) == sort_nulls_last(exported)


def test_order_lines_match_reference(spark, medium_sample, ordered):
    lines_df = queries.scan_order_lines(spark, medium_sample).drop(
        "bank_order_date", "line_amount"
    )
    assert collect_tuples(lines_df) == sort_nulls_last(line[:-1] for line in ordered)


def test_batch_and_streaming_settlements_match_reference(spark, medium_sample, paid):
    assert collect_tuples(
        queries.scan_settlements(spark, medium_sample)
    ) == sort_nulls_last(paid)

    totals = {}
    for bank_order_id, kind, _, file_no, order_id, amount in paid:
        if order_id is not None:
            totals.setdefault((bank_order_id, order_id, file_no), Counter())[kind] += (
                amount or 0
            )
    expected = sort_nulls_last(
        (*key, by_kind["accrual"], by_kind["return"]) for key, by_kind in totals.items()
    )
    assert collect_tuples(stream_report_archives(spark, medium_sample)) == expected


def test_legacy_ledger_import_matches_reference(spark, medium_sample):
    expected = []
    for workbook, members in unpack_files(
        medium_sample, "workbooks", book_kind="ledger"
    ):
        sheet = read_first_sheet(members)
        headers = sheet.pop(1)
        for row_no, cells in sheet.items():
            labeled_cells = [
                (headers.get(column, ""), text) for column, text in cells.items()
            ]
            doc_no = dict(labeled_cells).get("Номер")
            expected += [
                (workbook["file_no"], row_no, doc_no, label, parse_amount(text))
                for label, text in labeled_cells
                if doc_no
                and re.search("Начисления|Возвраты|Баллы", label)
                and parse_amount(text)
            ]
    postings_df = queries.import_ledger_workbooks(spark, medium_sample)
    assert collect_tuples(
        postings_df, "file_no row_no doc_no label amount"
    ) == sort_nulls_last(expected)
