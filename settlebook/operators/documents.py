"""Clean and deduplicate ERP sales documents, and cancel superseded ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    month,
    when,
)

from settlebook.functions.amounts import round_amount
from settlebook.functions.dates import parse_doc_timestamp
from settlebook.operators.joins import lookup
from settlebook.operators.ordering import first_per_key

INTEGRATION, MANAGER = "integration", "manager"
CANCELLED = "cancelled"


def drop_unnumbered(df: DataFrame) -> DataFrame:
    """Drop footers and other rows with a null document number. Empty strings are kept."""
    return df.filter(isnotnull("doc_no"))


def deduplicate_documents(
    df: DataFrame, *columns: str, order: Column | str = "seq"
) -> DataFrame:
    """Keep the first row for each document number, dropping later versions.

    Pass ``columns`` when only a subset is needed, so that the rest are pruned from the scan.
    """
    numbered = drop_unnumbered(df)
    if columns:
        numbered = numbered.select("doc_no", order, *columns)
    return first_per_key(numbered, ["doc_no"], order)


def parse_documents(df: DataFrame) -> DataFrame:
    """Convert exported rows to the ledger format.

    Parses the timestamp (null if invalid), derives ``report_month`` from it and rounds the amount
    to whole units. The ERP comment is dropped because the column is reserved for accountants.
    """
    parsed_cols = {
        "doc_ts": parse_doc_timestamp("doc_ts"),
        "erp_amount": round_amount("erp_amount"),
    }
    return (
        df.drop("comment_text")
        .withColumns(parsed_cols)
        .withColumn("report_month", month("doc_ts"))
    )


def prepare_documents(erp_docs: DataFrame) -> DataFrame:
    """Deduplicate and parse exported documents, keeping the first version of each."""
    return parse_documents(
        deduplicate_documents(erp_docs, "doc_ts", "order_id", "erp_amount", "author")
    )


def find_duplicate_numbers(df: DataFrame) -> DataFrame:
    """Return the document numbers that occur more than once, each with its ``first_seq``."""
    return (
        drop_unnumbered(df)
        .groupBy("doc_no")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def flag_duplicates(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Flag all but each document's first row as ``repeated``, using ``find_duplicate_numbers`` output."""
    is_duplicate = coalesce(col("seq") > col("first_seq"), lit(False))
    return (
        lookup(df, duplicates, "doc_no")
        .withColumn("repeated", is_duplicate)
        .drop("first_seq")
    )


def with_author_role(documents: DataFrame, authors: DataFrame) -> DataFrame:
    """Add ``author_role``, null unless the author matches a known account exactly."""
    return lookup(documents, authors.select("author", "author_role"), "author")


def has_author_role(role: str) -> Column:
    """Return a null-safe predicate for documents whose author has the given role."""
    return col("author_role").eqNullSafe(role)


def count_manager_docs(documents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``manager_docs`` and any extra aggregates per order, excluding null order IDs."""
    return (
        documents.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(count_if(has_author_role(MANAGER)).alias("manager_docs"), *extra_aggs)
    )


def is_superseded() -> Column:
    """Return a predicate for integration documents whose order a manager re-entered manually."""
    return has_author_role(INTEGRATION) & (coalesce("manager_docs", lit(0)) > 0)


def with_manager_docs(
    documents: DataFrame, authors: DataFrame, *order_tables: DataFrame
) -> DataFrame:
    """Add ``author_role``, ``manager_docs`` and the columns of ``order_tables`` (one row per order).

    These tables are joined to the counts, which are already partitioned by order, so the
    documents themselves are shuffled only once.
    """
    documents = with_author_role(documents, authors)
    orders = count_manager_docs(documents)
    for table in order_tables:
        orders = orders.join(table, "order_id", "left")
    return lookup(documents, orders, "order_id")


def cancel_superseded(
    documents: DataFrame, authors: DataFrame, *order_tables: DataFrame
) -> DataFrame:
    """Apply ``with_manager_docs`` and mark superseded documents cancelled. Amounts are unchanged."""
    status = when(is_superseded(), CANCELLED).otherwise(col("status"))
    return with_manager_docs(documents, authors, *order_tables).withColumn(
        "status", status
    )
