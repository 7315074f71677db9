"""Decode XLSX and zipped CSV files into rows of strings on the executors.

Spark has no native reader for either format and neither is splittable, so each file is decoded by
a single task that emits rows in batches. Casting, filtering and all other processing happen
downstream in Spark. A corrupt file yields a ``problem`` instead of rows and never fails the task.
"""

from __future__ import annotations

import csv
import io
import lzma
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_ZIP, NOT_WORKBOOK = "not_zip", "not_workbook"
MISSING_MEMBER = "missing_member"
MISSING_HEADERS = "missing_headers"

# Exceptions the standard library raises for truncated, corrupt or encrypted content.
_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    ElementTree.ParseError,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_EXPONENT_NOTATION = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?[Ee][+-]?[0-9]{1,3}")


def decode_files(
    files_df: DataFrame,
    keep: Sequence[str],
    decoder: Callable[[bytes], Iterator[tuple]],
    decoded_schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Apply ``decoder`` to each file's ``file_bytes``, prepending the ``keep`` columns to each row."""
    spark = files_df.sparkSession
    source_df = files_df.select(*keep, "file_bytes")
    schema = StructType([*source_df.schema[:-1], *StructType.fromDDL(decoded_schema)])
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (*passthrough_values, *row)
            for batch in batches
            for *passthrough_values, content in zip(
                *(column.to_pylist() for column in batch.columns)
            )
            for row in decoder(content)
        )
        while chunk := list(islice(rows, batch_rows)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # Decoding costs far more than shuffling the compressed bytes, so repartition to balance the load.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, source_df.rdd.getNumPartitions()
    )
    return source_df.repartition(num_partitions, "file_no").mapInArrow(
        decode_batches, schema
    )


def member_texts(members: Sequence[str], content: bytes) -> Iterator[tuple]:
    """Yield ``(member, problem, uncompressed size, text)`` for each requested member."""
    archive = _open_valid_zip(content)
    for member in members:
        if archive is None or member not in archive.namelist():
            yield member, NOT_ZIP if archive is None else MISSING_MEMBER, None, None
        else:
            member_bytes = archive.read(member)
            yield member, None, len(member_bytes), member_bytes.decode(
                "utf-8-sig", "replace"
            )


def member_layouts(members: Sequence[str], content: bytes) -> Iterator[tuple]:
    """Yield ``(member, headers, record count)`` for each requested member found in the archive."""
    archive = _open_valid_zip(content)
    for member in members:
        if archive is not None and member in archive.namelist():
            records = _iter_csv_records(archive, member)
            yield member, next(records, []), sum(1 for _ in records)


def member_records(
    required: Mapping[str, Sequence[str]], content: bytes
) -> Iterator[tuple]:
    """Yield ``(member, row_no, fields, problem)``: a status row for the archive, then each record.

    ``required`` maps each member to the headers of the columns to extract, in output order.
    """
    archive = _open_valid_zip(content)
    problem = (
        NOT_ZIP
        if archive is None
        else _describe_missing(MISSING_MEMBER, required, archive.namelist())
    )
    member_readers = []
    for member, required_headers in required.items():
        if not problem:
            records = _iter_csv_records(archive, member)
            headers = next(records, [])
            problem = _describe_missing(MISSING_HEADERS, required_headers, headers)
            member_readers.append((member, headers, records))
    yield None, None, None, problem
    for member, headers, records in [] if problem else member_readers:
        column_indices = [headers.index(header) for header in required[member]]
        for row_no, record in enumerate(records, 1):
            record += [""] * (len(headers) - len(record))
            yield member, row_no, [
                record[index] or None for index in column_indices
            ], None


def decode_sheet_rows(
    required: Sequence[str],
    selected: Sequence[str],
    include_extra: bool,
    content: bytes,
    header_only: bool = False,
) -> Iterator[tuple]:
    """Yield ``(row_no, fields, extra cells, problem)`` for each non-empty row of the first sheet.

    ``fields`` holds the cells under the ``selected`` headers. With ``include_extra``, cells under
    the remaining headers are returned as ``(column_no, header, text)``. The header row (row 1) is
    included. An invalid workbook yields a single row containing the problem.
    """
    workbook = _open_valid_zip(content)
    try:
        rows = dict(_iter_first_sheet_rows(workbook)) if workbook else None
    except _CORRUPT_FILE_ERRORS:
        rows = None
    headers = (rows or {}).get(1, {})
    problem = (
        NOT_WORKBOOK
        if rows is None
        else _describe_missing(MISSING_HEADERS, required, headers.values())
    )
    if problem:
        yield None, None, None, problem
        return
    first_column_by_header = {
        header: column_no for column_no, header in sorted(headers.items(), reverse=True)
    }
    selected_columns = [first_column_by_header.get(header) for header in selected]
    extra_columns = [
        column_no
        for column_no in headers
        if include_extra and column_no not in selected_columns
    ]
    for row_no, cells in [(1, headers)] if header_only else rows.items():
        extra_cells = [
            (col_no, headers[col_no], cells[col_no])
            for col_no in extra_columns
            if col_no in cells
        ]
        yield row_no, [
            cells.get(col_no) for col_no in selected_columns
        ], extra_cells, None


def _describe_missing(problem: str, required, available) -> str | None:
    missing = [name for name in required if name not in available]
    return f"{problem}: {', '.join(missing)}" if missing else None


def _open_valid_zip(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive if archive.testzip() is None else None
    except _CORRUPT_FILE_ERRORS:
        return None


def _iter_csv_records(archive: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(
        archive.open(member), "utf-8-sig", "replace", newline=""
    )
    return filter(None, csv.reader(text_stream))


def _links(workbook: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both id and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        workbook.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_xml_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    for _, element in ElementTree.iterparse(workbook.open(part)):
        if element.tag == tag:
            yield element
            element.clear()


def _iter_first_sheet_rows(
    workbook: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row_no, {column_no: text})``, skipping empty cells. XLSX caps a sheet at 2**20 rows."""
    workbook_part = _links(workbook, "")["officeDocument"]
    rels = _links(workbook, workbook_part)
    workbook_xml = ElementTree.fromstring(workbook.read(workbook_part))
    ns = workbook_xml.tag.removesuffix("workbook")
    sheet = workbook_xml.findall(f"{ns}sheets/{ns}sheet")[0]
    rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    shared_strings = []
    if "sharedStrings" in rels:
        shared_strings = [
            _read_rich_text(item, ns)
            for item in _iter_xml_elements(workbook, rels["sharedStrings"], f"{ns}si")
        ]

    row_no = 0
    for row in _iter_xml_elements(workbook, rels[rel_id], f"{ns}row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = {}, 0
        for cell in row.findall(f"{ns}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if text := _read_cell_text(cell, shared_strings, ns):
                cells[column_no] = text
        if cells:
            yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str], ns: str
) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext(f"{ns}v")
    if cell_type == "inlineStr":
        return "".join(_read_rich_text(item, ns) for item in cell.findall(f"{ns}is"))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if value and cell_type == "n" and _EXPONENT_NOTATION.fullmatch(value):
        return format(Decimal(value), "f")
    return value


def _read_rich_text(item: ElementTree.Element, ns: str) -> str:
    """Return the text of a string item, concatenating any rich text runs."""
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
