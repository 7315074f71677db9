"""Tests for reading zipped and unzipped marketplace reports. All corrupt files are synthetic."""

import os
import zipfile
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from settlebook.plans import queries
from settlebook.sources.csv_reports import scan_order_csv, scan_settlement_csv
from settlebook.sources.landing import read_landed_archives
from settlebook.sources.queries import audit_report_headers, scan_zipped_reports
from settlebook.sources.snapshots import open_snapshot
from tests.support.files import (
    ACCRUALS_CSV,
    ERP_HEADER,
    ORDER_HEADER,
    ORDERS_CSV,
    PAYOUT_HEADER,
    RETURNS_CSV,
    to_csv_text,
    make_order_archive,
    make_payout_archive,
    make_workbook,
    make_zip,
)
from tests.support.tables import (
    sort_nulls_last,
    read_rows,
    collect_tuples,
    write_tables,
)

LINE_FIELDS = "order_id status qty price points bank_order_id"


def write_landing_files(folder, contents):
    """Write landing files with modification times one second apart, in the order given."""
    for mtime, (name, content) in enumerate(contents.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (mtime, mtime))
    return str(folder)


def test_order_lines_round_trip_through_archives(spark, tmp_path, awkward_sample):
    lines = read_rows(awkward_sample, "order_lines") * 40
    rows = [[*(line[name] for name in LINE_FIELDS.split()), None] for line in lines]
    folder = write_tables(
        tmp_path, report_archives=[make_order_archive(rows), make_order_archive([])]
    )

    expected = [
        (row_no, *(None if value == "" else value for value in row[:6]))
        for row_no, row in enumerate(rows, 1)
    ]
    assert collect_tuples(
        queries.scan_order_lines(spark, folder), f"row_no {LINE_FIELDS}"
    ) == sort_nulls_last(expected)


def test_order_scan_maps_columns_by_header_and_reports_invalid_fields(
    spark, tmp_path, store
):
    header = ",".join(f'"{name}"' for name in ["NOTE", *reversed(ORDER_HEADER)])
    csv_text = (
        f"\ufeff{header}\r\n"
        '"two\r\nlines, ""quoted""",5.3.2025,9001.0,,10.50,2.0," a\nb ",7.0\n'
        "\r\n"
        "x,2025-03-05,9001.5,н/д,3,,,8\n"
        "cut short"
    )
    archives = [
        make_order_archive([], file_bytes=make_zip({ORDERS_CSV: csv_text})),
        make_order_archive(
            [],
            file_bytes=make_zip({ORDERS_CSV: to_csv_text([ORDER_HEADER[1:], [1] * 6])}),
        ),
        make_order_archive([], file_bytes=make_zip({ORDERS_CSV.upper(): csv_text})),
    ]
    lines_df = queries.scan_order_lines(
        spark, write_tables(tmp_path, report_archives=archives), store
    )

    assert collect_tuples(lines_df) == [
        (1, 1, 7, " a\nb ", 2, Decimal("10.50"), None, 9001, date(2025, 3, 5), 21),
        (1, 2, 8, None, None, 3, None, None, None, None),
        (1, 3, *[None] * 8),
    ]
    snapshot = open_snapshot(spark, store)
    assert collect_tuples(snapshot.read("unreadable_fields")) == [
        (1, 2, "bank_order_date", "2025-03-05"),
        (1, 2, "bank_order_id", "9001.5"),
        (1, 2, "points", "н/д"),
    ]
    assert collect_tuples(snapshot.read("quarantine"), "file_no reason") == [
        (2, "missing_headers: ORDER_ID"),
        (3, f"missing_member: {ORDERS_CSV}"),
    ]


def test_payout_is_replaced_only_by_later_valid_archive(spark, tmp_path, store):
    def load_settlements(subdir, *archives):
        folder = write_tables(tmp_path / subdir, report_archives=archives)
        return collect_tuples(queries.scan_settlements(spark, folder, store))

    first_batch = [
        make_payout_archive(1, [["7.0", "5"], ["7.0", "5"]], [["", "н/д"]], file_no=10),
        make_payout_archive(2, [[8, 1]], file_no=11),
        make_payout_archive("two", [[9, 1]], file_no=12),
    ]
    retained_rows = [
        (1, "accrual", 1, 10, 7, 5),
        (1, "accrual", 2, 10, 7, 5),
        (1, "return", 1, 10, None, None),
    ]
    assert load_settlements("first", *first_batch) == [
        *retained_rows,
        (2, "accrual", 1, 11, 8, 1),
    ]

    incomplete_zip = make_zip({ACCRUALS_CSV: to_csv_text([PAYOUT_HEADER, [7, 99]])})
    second_batch = [
        make_payout_archive(1, [[7, 99]], file_no=5),
        make_payout_archive(1, [], file_no=20, file_bytes=incomplete_zip),
        make_payout_archive("2.0", [], file_no=21),
    ]
    assert load_settlements("both", *first_batch, *second_batch) == retained_rows
    assert collect_tuples(
        open_snapshot(spark, store).read("quarantine"), "file_no reason"
    ) == [
        (12, "invalid_bank_order"),
        (20, f"missing_member: {RETURNS_CSV}"),
    ]


def test_zip_scan_extracts_full_members_and_flags_corrupt_archives(spark, tmp_path):
    uncompressed_zip = make_zip(
        {ORDERS_CSV: "\ufeffя\r\n\n", "other.csv": "intact"}, zipfile.ZIP_STORED
    )
    archives = [
        make_order_archive([], file_bytes=uncompressed_zip),
        make_order_archive(
            [], file_bytes=uncompressed_zip.replace(b"intact", b"broken")
        ),
        make_payout_archive(
            1, [], file_bytes=make_zip({ACCRUALS_CSV: "", ORDERS_CSV: "a"})
        ),
    ]
    assert collect_tuples(
        scan_zipped_reports(spark, write_tables(tmp_path, report_archives=archives))
    ) == [
        (1, ORDERS_CSV, "ok", 8, "я\r\n\n"),
        (2, ORDERS_CSV, "not_zip", None, None),
        (3, ACCRUALS_CSV, "ok", 0, ""),
        (3, RETURNS_CSV, "missing", None, None),
    ]


def test_header_audit_ignores_column_order_but_matches_names_exactly(spark, tmp_path):
    csv_texts = [
        'ORDER_ID,TRANSACTION_SUM\n1,"2\n3"\n\n',
        '\ufeff"TRANSACTION_SUM",ORDER_ID,ORDER_ID\r\n1,2,2\r\n3,4,4\r\n',
        "ORDER_ID,TRANSACTION_SUM",
        "order_id,TRANSACTION_SUM \n",
    ]
    archives = [
        make_payout_archive(1, [], file_bytes=make_zip({RETURNS_CSV: text}))
        for text in csv_texts
    ]
    archives.append(make_order_archive([], file_bytes=b"<html>"))
    assert collect_tuples(
        audit_report_headers(spark, write_tables(tmp_path, report_archives=archives))
    ) == [
        (RETURNS_CSV, "ORDER_ID|TRANSACTION_SUM", 3, 3, 2, "", 1),
        (
            RETURNS_CSV,
            "TRANSACTION_SUM |order_id",
            1,
            0,
            1,
            "ORDER_ID|TRANSACTION_SUM",
            4,
        ),
    ]


def test_landing_files_are_numbered_by_modification_time(spark, tmp_path):
    contents = {
        "report_archives/settlement/7/z.zip": make_payout_archive(7, [[1, 1]])[
            "file_bytes"
        ],
        "report_archives/orders/piece 1.zip": make_order_archive([])["file_bytes"],
        "report_archives/settlement/7/a.zip": make_payout_archive(7, [[1, 2]])[
            "file_bytes"
        ],
        "workbooks/erp/апрель/книга.xlsx": make_workbook([ERP_HEADER, ["A-1"]]),
    }
    folder = write_landing_files(tmp_path, contents)

    archives = read_landed_archives(spark, folder).orderBy("file_no").collect()
    assert [
        (row.report_id, row.report_kind, row.bank_order_ref) for row in archives
    ] == [
        ("z", "settlement", "7"),
        ("piece 1", "orders", None),
        ("a", "settlement", "7"),
    ]
    assert collect_tuples(
        queries.scan_settlements(spark, folder), "bank_order_id amount"
    ) == [(7, 2)]
    assert collect_tuples(queries.scan_workbooks(spark, folder), "doc_no") == [("A-1",)]


def test_csv_scans_preserve_row_order_and_payout_id(spark, tmp_path):
    multiline_rows = [
        [order_id, "a\nb", 1, 2, None, None, None] for order_id in range(2, 500)
    ]
    contents = {
        f"orders/b/{ORDERS_CSV}": to_csv_text([ORDER_HEADER, *multiline_rows]),
        f"orders/a/{ORDERS_CSV}": "\ufeff"
        + to_csv_text([ORDER_HEADER, ["1.0", 'x"y', 1, "н/д", 3, 9, "soon"]]),
        f"payouts/bank_order_id=5001000024/{ACCRUALS_CSV}": to_csv_text(
            [PAYOUT_HEADER, ["1.0", 5]]
        ),
        f"payouts/bank_order_id=5001000024/{RETURNS_CSV}": to_csv_text(
            [PAYOUT_HEADER[::-1], [-2, 1]]
        ),
    }
    folder = write_landing_files(tmp_path, contents)

    assert collect_tuples(scan_order_csv(spark, f"{folder}/orders")) == [
        (1, 1, 'x"y', 1, None, 3, 9, "soon"),
        *((row[0], *row) for row in multiline_rows),
    ]
    assert collect_tuples(scan_settlement_csv(spark, f"{folder}/payouts")) == [
        (5001000024, "accrual", 1, 5),
        (5001000024, "return", 1, -2),
    ]


def test_csv_scan_rejects_inconsistent_column_order(spark, tmp_path):
    contents = {
        f"bank_order_id=1/{ACCRUALS_CSV}": to_csv_text([PAYOUT_HEADER, [1, 5]]),
        f"bank_order_id=2/{ACCRUALS_CSV}": to_csv_text([PAYOUT_HEADER[::-1], [5, 1]]),
        f"bank_order_id=2/{RETURNS_CSV}": to_csv_text([PAYOUT_HEADER]),
    }
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        scan_settlement_csv(spark, write_landing_files(tmp_path, contents)).collect()
