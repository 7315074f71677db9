"""Parsers for the marketplace's zipped CSV reports: order reports and per-payout reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from settlebook.functions.amounts import line_amount, normalize_id, parse_amount
from settlebook.functions.dates import parse_bank_date
from settlebook.functions.labels import ACCRUAL, RETURN
from settlebook.schemas import MONEY_SUM
from settlebook.sources import decoding

ORDERS, SETTLEMENT = "orders", "settlement"

# Archive member names and CSV headers, as defined by the marketplace.
ORDER_MEMBER = "orders_and_offers_transactions.csv"
SETTLEMENT_MEMBERS = {
    ACCRUAL: "netting_report_accruals.csv",
    RETURN: "netting_report_returns_and_compensations.csv",
}
ORDER_HEADERS = {
    "ORDER_ID": "order_id",
    "OFFER_STATUS": "status",
    "DELIVERED_OR_RETURNED": "qty",
    "BILLING_PRICE": "price",
    "NETTING_AMOUNT": "points",
    "REFUND_BUYER_PAYMENT_BANK_ORDER_ID": "bank_order_id",
    "REFUND_BUYER_PAYMENT_BANK_ORDER_DATE": "bank_order_date",
}
SETTLEMENT_HEADERS = {"ORDER_ID": "order_id", "TRANSACTION_SUM": "amount"}

_REQUIRED_HEADERS = {
    ORDERS: {ORDER_MEMBER: list(ORDER_HEADERS)},
    SETTLEMENT: {
        member: list(SETTLEMENT_HEADERS) for member in SETTLEMENT_MEMBERS.values()
    },
}


def filter_order_archives(archives_df: DataFrame) -> DataFrame:
    """Return the archives that make up the order report."""
    return archives_df.filter(col("report_kind") == ORDERS)


def filter_payout_archives(archives_df: DataFrame) -> DataFrame:
    """Return the payout archives with a ``bank_order_id``, null if the reference is invalid."""
    payouts_df = archives_df.filter(col("report_kind") == SETTLEMENT)
    return payouts_df.withColumn("bank_order_id", normalize_id(col("bank_order_ref")))


def decode_order_reports(archives_df: DataFrame) -> DataFrame:
    """Decode order reports to strings: one row per archive (null ``row_no``) and one per record."""
    return _decode_records(
        filter_order_archives(archives_df), ["file_no"], ORDERS, ORDER_HEADERS
    )


def decode_payout_reports(archives_df: DataFrame) -> DataFrame:
    """Decode payout reports to strings: one row per archive (null ``row_no``) and one per record."""
    keep_cols = ["file_no", "bank_order_id"]
    decoded_df = _decode_records(
        filter_payout_archives(archives_df), keep_cols, SETTLEMENT, SETTLEMENT_HEADERS
    )
    invalid_id_error = when(isnull("bank_order_id"), "invalid_bank_order")
    filtered_df = decoded_df.filter("row_no IS NULL OR bank_order_id IS NOT NULL")
    return filtered_df.withColumn("problem", coalesce("problem", invalid_id_error))


def order_line_casts() -> dict[str, Column]:
    """Return expressions that parse an order line's numeric fields; invalid values become null."""
    return {
        "order_id": normalize_id(col("order_id")),
        "qty": normalize_id(col("qty"), "int"),
        "price": parse_amount(col("price")),
        "points": parse_amount(col("points")),
        "bank_order_id": normalize_id(col("bank_order_id")),
    }


def transaction_casts() -> dict[str, Column]:
    """Return expressions that parse a payout transaction's fields; invalid values become null."""
    return {
        "order_id": normalize_id(col("order_id")),
        "amount": parse_amount(col("amount")),
    }


def order_lines(decoded_df: DataFrame) -> DataFrame:
    """Parse a decoded order report into typed lines. The bank date stays an unvalidated string."""
    records_df = decoded_df.filter(isnotnull("row_no")).withColumns(order_line_casts())
    return records_df.select("file_no", "row_no", *ORDER_HEADERS.values())


def parse_priced_order_lines(decoded_df: DataFrame) -> DataFrame:
    """Extend ``order_lines`` by parsing the bank date and adding ``line_amount``."""
    return order_lines(decoded_df).withColumns(
        {
            "bank_order_date": parse_bank_date("bank_order_date"),
            "line_amount": line_amount().cast(MONEY_SUM),
        }
    )


def find_unreadable_order_fields(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-null field of a decoded order report that failed to parse."""
    parsed_cols = {
        **order_line_casts(),
        "bank_order_date": parse_bank_date("bank_order_date"),
    }
    failed_cols = [
        when(value.isNull(), col(name)).alias(name)
        for name, value in parsed_cols.items()
    ]
    return decoded_df.unpivot(
        ["file_no", "row_no"], failed_cols, "field", "text"
    ).dropna(subset="text")


def parse_payout_transactions(decoded_df: DataFrame) -> DataFrame:
    """Parse decoded payout reports into typed transactions, including every readable delivery."""
    kind = when(col("member") == SETTLEMENT_MEMBERS[ACCRUAL], ACCRUAL).otherwise(RETURN)
    records_df = decoded_df.filter(isnotnull("row_no")).withColumns(
        {**transaction_casts(), "kind": kind}
    )
    return records_df.select(
        "bank_order_id", "kind", "row_no", "file_no", "order_id", "amount"
    )


def get_latest_payout_deliveries(decoded_df: DataFrame) -> DataFrame:
    """Return the latest readable archive for each bank order, even if it has no transactions."""
    readable_df = decoded_df.filter("row_no IS NULL AND problem IS NULL")
    return readable_df.groupBy("bank_order_id").agg(F.max("file_no").alias("file_no"))


def scan_zipped_reports(archives_df: DataFrame) -> DataFrame:
    """Extract each archive's required members as text, reporting failures in ``outcome``."""
    schema = "member string, problem string, byte_count bigint, csv_text string"
    members_df = _decode_members(
        archives_df, decoding.member_texts, schema, batch_rows=16
    )
    problem = col("problem")
    outcome = when(problem == decoding.MISSING_MEMBER, "missing").otherwise(problem)
    return members_df.select(
        "file_no",
        "member",
        coalesce(outcome, lit("ok")).alias("outcome"),
        "byte_count",
        "csv_text",
    )


def audit_report_headers(archives_df: DataFrame) -> DataFrame:
    """Summarize the distinct header sets of each required member and any missing required headers."""
    schema = "member string, headers array<string>, records bigint"
    required_headers = when(
        col("member") == ORDER_MEMBER, lit(list(ORDER_HEADERS))
    ).otherwise(lit(list(SETTLEMENT_HEADERS)))

    def format_headers(headers: Column) -> Column:
        return array_join(sort_array(array_distinct(headers)), "|")

    return (
        _decode_members(archives_df, decoding.member_layouts, schema)
        .groupBy("member", format_headers(col("headers")).alias("layout"))
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            count_distinct("headers").alias("orderings"),
            F.min(format_headers(array_except(required_headers, "headers"))).alias(
                "missing_headers"
            ),
            F.min("file_no").alias("first_file_no"),
        )
    )


def _decode_records(
    files_df: DataFrame,
    keep_cols: list[str],
    report_kind: str,
    column_mapping: dict[str, str],
) -> DataFrame:
    decoder = partial(decoding.member_records, _REQUIRED_HEADERS[report_kind])
    schema = "member string, row_no bigint, fields array<string>, problem string"
    field_exprs = (
        f"fields[{index}] AS {name}"
        for index, name in enumerate(column_mapping.values())
    )
    decoded_df = decoding.decode_files(files_df, keep_cols, decoder, schema)
    return decoded_df.selectExpr(
        *keep_cols, "member", "row_no", *field_exprs, "problem"
    )


def _decode_members(
    archives_df: DataFrame,
    decoder: Callable[..., Iterator[tuple]],
    schema: str,
    **options: int,
) -> DataFrame:
    """Apply ``decoder`` to each archive, passing the members required for its report kind."""
    decoded_dfs = (
        decoding.decode_files(
            archives_df.filter(col("report_kind") == report_kind),
            ["file_no"],
            partial(decoder, list(members)),
            schema,
            **options,
        )
        for report_kind, members in _REQUIRED_HEADERS.items()
    )
    return reduce(DataFrame.unionByName, decoded_dfs)
