"""Helpers for building input tables from dictionaries and reading results as Python values."""

import csv
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from settlebook.schemas import INPUT_TABLES, MONEY

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
}
_NON_NULL_DEFAULTS = {
    "export_month": date(2025, 4, 1),
    "landed_at": datetime(2025, 7, 1, tzinfo=timezone.utc),
    "kind": "accrual",
    "file_path": "book.xlsx",
}


def make_arrow_table(table_name, rows):
    """Build an input table. Omitted fields use their default or null; ``seq`` and ``file_no`` use the row number."""
    extra_columns = {
        column: "string"
        for row in rows
        for column in row
        if column not in INPUT_TABLES[table_name]
    }
    columns = {}
    for column, data_type in {**INPUT_TABLES[table_name], **extra_columns}.items():
        values = [
            row.get(
                column,
                (
                    row_number
                    if column in ("seq", "file_no")
                    else _NON_NULL_DEFAULTS.get(column)
                ),
            )
            for row_number, row in enumerate(rows, 1)
        ]
        if data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def make_records(columns, *rows):
    """Convert row tuples to dictionaries keyed by the space-separated ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def read_rows(folder, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_report(folder):
    """Read a wide report's header and rows from its CSV part files, in filename order."""
    header, rows = None, []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as part_file:
            header, *part_rows = csv.reader(part_file)
            rows += part_rows
    return [header, *rows]


def sort_nulls_last(rows):
    """Return the tuples sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_tuples(df, columns=None):
    """Collect a DataFrame as sorted tuples, optionally selecting the space-separated ``columns``."""
    selected_df = df.select(*columns.split()) if columns else df
    return sort_nulls_last(tuple(row) for row in selected_df.collect())


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
    return connection
