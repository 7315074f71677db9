"""Suggest orders for documents whose order id is missing or unknown to the marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    date_sub,
    explode,
    isnotnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from settlebook.functions.amounts import round_amount
from settlebook.functions.dates import parse_doc_timestamp
from settlebook.operators.documents import deduplicate_documents
from settlebook.operators.joins import lookup
from settlebook.operators.orders import get_distinct_order_ids, build_order_profiles
from settlebook.schemas import MONEY_SUM
from settlebook.workspace import materialize


def relink_documents(
    erp_docs_df: DataFrame, lines_df: DataFrame, max_days: int
) -> DataFrame:
    """Return one suggestion per unlinked document, with the number of candidate orders.

    Prefers an order that references the document's number. Falls back to the latest order with
    the same rounded amount placed up to ``max_days`` before the document.
    """
    documents_df = deduplicate_documents(
        erp_docs_df, "doc_ts", "order_id", "erp_amount"
    )
    unlinked_df = materialize(
        lookup(documents_df, get_distinct_order_ids(lines_df), "order_id", "left_anti")
    )
    method = (
        when(isnotnull("by_number"), "number")
        .when(isnotnull("by_amount"), "amount")
        .otherwise("none")
    )
    suggestion = coalesce("by_number", "by_amount")
    return (
        unlinked_df.join(_match_by_number(unlinked_df, lines_df), "doc_no", "left")
        .join(_match_by_amount(unlinked_df, lines_df, max_days), "doc_no", "left")
        .select(
            "doc_no",
            method.alias("method"),
            suggestion["order_id"].alias("suggested_order_id"),
            zeroifnull(suggestion["candidates"]).alias("candidates"),
        )
    )


def _match_by_number(unlinked_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    references_df = lines_df.filter(isnotnull("order_id")).selectExpr(
        "partner_order_id AS doc_no", "order_id"
    )
    best_match = struct(
        F.min("order_id").alias("order_id"),
        count_distinct("order_id").alias("candidates"),
    )
    matches_df = lookup(
        references_df, unlinked_df.select("doc_no"), "doc_no", "left_semi"
    )
    return matches_df.groupBy("doc_no").agg(best_match.alias("by_number"))


def _match_by_amount(
    unlinked_df: DataFrame, lines_df: DataFrame, max_days: int
) -> DataFrame:
    """Match on amount and date. Orders are pre-aggregated so that common prices do not cause join fan-out."""
    daily_orders_df = (
        build_order_profiles(lines_df)
        .groupBy(round_amount("market_amount", MONEY_SUM).alias("amount"), "order_date")
        .agg(F.min("order_id").alias("order_id"), count("*").alias("orders"))
    )
    doc_date = parse_doc_timestamp("doc_ts").cast("date")
    candidate_dates = array(
        *(date_sub(doc_date, days_back) for days_back in range(max_days + 1))
    )
    lookup_keys_df = unlinked_df.select(
        "doc_no",
        round_amount("erp_amount", MONEY_SUM).alias("amount"),
        explode(candidate_dates).alias("order_date"),
    )
    best_match = struct(
        max_by("order_id", "order_date").alias("order_id"),
        F.sum("orders").alias("candidates"),
    )
    matches_df = lookup(
        lookup_keys_df.filter("amount <> 0"),
        daily_orders_df,
        ["amount", "order_date"],
        "inner",
    )
    return matches_df.groupBy("doc_no").agg(best_match.alias("by_amount"))
