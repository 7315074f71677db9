"""Schemas of the input tables and the stored ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

_LINE_FIELDS = {
    "order_id": "bigint",
    "partner_order_id": "string",
    "offer_id": "string",
    "offer_name": "string",
    "status": "string",
    "qty": "int",
    "price": MONEY,
    "points": MONEY,
    "bank_order_id": "bigint",
    "bank_order_date": "string",
    "order_date": "date",
    "campaign_id": "bigint",
}

# ``seq`` and ``file_no`` record the source order; do not rely on physical row order.
_BASE_SCHEMAS: Mapping[str, Schema] = {
    "erp_docs": {
        "seq": "bigint",
        "export_month": "date",
        "doc_no": "string",
        "doc_ts": "string",
        "order_id": "bigint",
        "erp_amount": MONEY,
        "author": "string",
        "comment_text": "string",
    },
    "order_lines": {"seq": "bigint", **_LINE_FIELDS},
    "order_pulls": {
        "seq": "bigint",
        "pulled_on": "date",
        "closing_month": "date",
        **_LINE_FIELDS,
    },
    "settlements": {
        "bank_order_id": "bigint",
        "kind": "string",
        "order_id": "bigint",
        "amount": MONEY,
        "landed_at": "timestamp",
    },
    "bank_orders": {"bank_order_id": "bigint", "paid_on": "date"},
    "report_registry": {"bank_order_id": "bigint", "report_id": "string"},
    # The sheet's period columns are dynamic and detected by name; its comment column is optional.
    "saved_ledger": {
        "seq": "bigint",
        "doc_no": "string",
        "doc_ts": "timestamp_ntz",
        "report_month": "int",
        "order_id": "bigint",
        "erp_amount": MONEY,
        "market_amount": MONEY,
        "status": "string",
    },
    "workbooks": {
        "file_no": "bigint",
        "file_path": "string",
        "book_kind": "string",
        "landed_at": "timestamp",
        "file_bytes": "binary",
    },
    "report_archives": {
        "file_no": "bigint",
        "report_id": "string",
        "report_kind": "string",
        "bank_order_ref": "string",
        "landed_at": "timestamp",
        "file_bytes": "binary",
    },
    "authors": {"author": "string", "author_role": "string"},
    "campaigns": {"campaign_id": "bigint", "in_scope": "boolean"},
}
INPUT_TABLES: Mapping[str, Schema] = {
    **_BASE_SCHEMAS,
    "edited_ledger": _BASE_SCHEMAS["saved_ledger"],
    "extra_settlements": _BASE_SCHEMAS["settlements"],
    "next_workbooks": _BASE_SCHEMAS["workbooks"],
    "next_report_archives": _BASE_SCHEMAS["report_archives"],
}

# ``position`` is a document's sort key in the ledger: the batch that loaded it, the export within
# that batch and the row within that export. ``status`` is the raw marketplace status: cancellation
# is derived at read time so that a later refresh cannot overwrite it.
LEDGER_DOCUMENTS: Schema = {
    "doc_no": "string",
    "position": "struct<batch_no:int,export_no:bigint,seq:bigint>",
    "doc_ts": "timestamp_ntz",
    "report_month": "int",
    "order_id": "bigint",
    "erp_amount": MONEY,
    "author": "string",
    "comment_text": "string",
    "market_amount": MONEY_SUM,
    "points": MONEY_SUM,
    "status": "string",
    "bank_order_id": "bigint",
    "bank_order_date": "string",
}

LEDGER_POSTINGS: Schema = {
    "doc_no": "string",
    "period": "date",
    "kind": "string",
    "amount": MONEY_SUM,
}

# ``report_digest`` is null until a report for the payout has landed.
LEDGER_PAYOUTS: Schema = {
    "bank_order_id": "bigint",
    "bank_order_date": "string",
    "paid_on": "date",
    "period": "date",
    "report_digest": "bigint",
    "skip_reason": "string",
}

# Maps each declared type to the stored types that can be cast to it without changing any value.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"bigint", "smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
    MONEY: {f"decimal({precision},2)" for precision in range(2, 39)},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], to_ddl(schema)).filter(lit(False))


def require_columns(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Cast ``df`` to the declared types, or raise a ``SchemaError`` listing every invalid column."""
    actual_types = dict(df.dtypes)
    mismatched_cols = {
        name: dtype for name, dtype in schema.items() if actual_types.get(name) != dtype
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in mismatched_cols.items()
        if actual_types.get(name) not in {"void", *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"Cannot use table {table_name}: {'; '.join(errors)}")
    if not mismatched_cols:
        return df
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in mismatched_cols.items()}
    )
