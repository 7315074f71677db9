"""Detect near-duplicate document numbers and author names that the ledger's exact matching misses."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    lower,
    min_by,
    regexp_replace,
    struct,
    when,
)

from settlebook.operators import documents
from settlebook.operators.documents import INTEGRATION, MANAGER, deduplicate_documents
from settlebook.operators.joins import lookup

# Characters that may have a Unicode decomposition: all except ASCII and unaccented Russian letters.
_MAY_DECOMPOSE = r"[^\x00-\x7FА-ИК-ик-я]"


def normalize_name(col_name: str) -> Column:
    """Apply NFKD normalization, remove whitespace and invisible characters, and lowercase the text.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. Only the few values that
    need it are sent to the UDF; the rest are passed as null.
    """

    @arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    text = coalesce(
        decompose(when(col(col_name).rlike(_MAY_DECOMPOSE), col(col_name))), col_name
    )
    return lower(regexp_replace(text, r"[\p{Z}\p{Cc}\p{Cf}]", ""))


def lookalike_document_numbers(erp_docs_df: DataFrame) -> DataFrame:
    """Return documents whose normalized number matches an earlier one, paired with the earliest match."""
    documents_df = deduplicate_documents(erp_docs_df, "order_id").withColumn(
        "plain", normalize_name("doc_no")
    )
    originals_df = (
        documents_df.groupBy("plain")
        .agg(
            F.min(struct("seq", "doc_no", "order_id")).alias("original"),
            count("*").alias("forms"),
        )
        .filter("forms > 1")
    )
    return (
        lookup(documents_df, originals_df, "plain", "inner")
        .filter("seq > original.seq")
        .selectExpr(
            "doc_no",
            "order_id",
            "original.doc_no AS original_doc_no",
            "original.order_id AS original_order_id",
        )
    )


def missed_cancellations(erp_docs_df: DataFrame, authors_df: DataFrame) -> DataFrame:
    """Return active documents that would be cancelled if authors were matched by normalized name.

    ``mistyped`` identifies which author name was mistyped: ``integration``, ``manager`` or ``both``.
    """
    author_roles_df = (
        authors_df.withColumn("plain", normalize_name("author"))
        .groupBy("plain")
        .agg(
            bool_or(documents.has_author_role(INTEGRATION)).alias("like_integration"),
            bool_or(documents.has_author_role(MANAGER)).alias("like_manager"),
        )
    )
    documents_df = documents.with_author_role(
        deduplicate_documents(erp_docs_df, "order_id", "author"), authors_df
    )
    matched_df = lookup(
        documents_df.withColumn("plain", normalize_name("author")),
        author_roles_df,
        "plain",
        "inner",
    )
    manager_counts_df = documents.count_manager_docs(
        matched_df.filter("like_manager"),
        min_by("doc_no", "seq").alias("manager_doc_no"),
    )
    mistyped = (
        when(documents.has_author_role(INTEGRATION), MANAGER)
        .when(col("manager_docs") > 0, INTEGRATION)
        .otherwise("both")
    )
    return (
        lookup(
            matched_df.filter("like_integration"),
            manager_counts_df,
            "order_id",
            "inner",
        )
        .filter(~documents.is_superseded())
        .select("doc_no", "order_id", "manager_doc_no", mistyped.alias("mistyped"))
    )
