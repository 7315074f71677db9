"""Builders for workbooks and zipped reports in the ERP and marketplace export formats."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

ERP_HEADER = [
    "Номер",
    "Дата",
    "Номер по данным клиента",
    "Сумма",
    "Автор",
    "Комментарий",
]
ORDER_HEADER = [
    "ORDER_ID",
    "OFFER_STATUS",
    "DELIVERED_OR_RETURNED",
    "BILLING_PRICE",
    "NETTING_AMOUNT",
    "REFUND_BUYER_PAYMENT_BANK_ORDER_ID",
    "REFUND_BUYER_PAYMENT_BANK_ORDER_DATE",
]
PAYOUT_HEADER = ["ORDER_ID", "TRANSACTION_SUM"]
ORDERS_CSV = "orders_and_offers_transactions.csv"
ACCRUALS_CSV = "netting_report_accruals.csv"
RETURNS_CSV = "netting_report_returns_and_compensations.csv"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# XML normalizes carriage returns and does not allow NUL, so spreadsheets escape both.
_ESCAPES = {"\r": "&#13;", "\0": "_x0000_"}


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_order_archive(rows, **fields):
    """Build a ``report_archives`` row containing one part of the order report."""
    content = make_zip({ORDERS_CSV: to_csv_text([ORDER_HEADER, *rows])})
    return {
        "report_id": "orders",
        "report_kind": "orders",
        "file_bytes": content,
        **fields,
    }


def make_payout_archive(bank_order_ref, accruals, returns=(), **fields):
    """Build a ``report_archives`` row containing the settlement report for one payout."""
    members = {
        ACCRUALS_CSV: to_csv_text([PAYOUT_HEADER, *accruals]),
        RETURNS_CSV: to_csv_text([PAYOUT_HEADER, *returns]),
    }
    return {
        "report_id": f"payout-{bank_order_ref}",
        "report_kind": "settlement",
        "bank_order_ref": str(bank_order_ref),
        "file_bytes": make_zip(members),
        **fields,
    }


def workbook_from_xml(rows_xml, strings_xml=""):
    """Build a workbook with these rows in its first sheet, stored as ``sheet2.xml`` after a dummy sheet."""

    def build_relationships_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    def build_sheet_xml(sheet_data):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Old" sheetId="1" r:id="rId1"/>'
    return make_zip(
        {
            "_rels/.rels": build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": build_sheet_xml(
                '<row r="1"><c r="A1"><v>0</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        }
    )


def make_workbook(rows, inline=False):
    """Build a workbook of up to 26 columns. ``None`` omits the cell; other non-strings are written as numbers."""
    shared_strings, row_elements = [], []
    for row_no, row in enumerate(rows, 1):
        cells = []
        for column_letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            cell_ref = f"{column_letter}{row_no}"
            text_xml = f'<t xml:space="preserve">{escape(str(value), _ESCAPES)}</t>'
            if isinstance(value, str) and inline:
                cells.append(f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>')
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{text_xml}</si>")
            elif value is not None:
                cells.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
        row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return workbook_from_xml("".join(row_elements), "".join(shared_strings))
