"""Checking, before a close, how many input rows break the rules that it depends on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from settlebook.functions.dates import parse_bank_date, parse_doc_timestamp
from settlebook.operators.documents import flag_duplicates, find_duplicate_numbers
from settlebook.operators.joins import lookup
from settlebook.sources.snapshots import publish_tables
from settlebook.sources.tables import read_tables


@dataclass(frozen=True)
class TableCheck:
    """A table's rules, as conditions that are true of a bad row of ``prepared``.

    ``prepared`` has the table's columns, what the rules need, and how many ``copies`` a row stands for.
    """

    name: str
    table: DataFrame
    prepared: DataFrame
    rules: Mapping[str, Column]

    def failing_rows(self) -> DataFrame:
        """The rows that break any rule, with the list of those ``rules``."""
        broken = array_compact(
            array(*(when(bad, rule) for rule, bad in self.rules.items()))
        )
        any_broken = reduce(Column.__or__, self.rules.values())
        failing = self.prepared.filter(any_broken)
        return failing.select(*self.table.columns, "copies", broken.alias("rules"))

    def summary(self, failing: DataFrame) -> DataFrame:
        """One row per rule, even if nothing breaks it."""
        failed = [
            when(array_contains("rules", rule), col("copies")).alias(rule)
            for rule in self.rules
        ]
        checked = self.table.agg(count("*").alias("rows_checked"))
        counts = failing.select(*failed).unionByName(checked, allowMissingColumns=True)
        return (
            counts.agg(
                *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
            )
            .unpivot("rows_checked", list(self.rules), "rule", "rows_failed")
            .select(
                lit(self.name).alias("source_table"),
                "rule",
                "rows_checked",
                "rows_failed",
            )
        )


def check_documents(erp_docs: DataFrame, authors: DataFrame) -> TableCheck:
    """The rules for the ERP exports."""
    prepared = _with_known_flag(
        flag_duplicates(erp_docs, find_duplicate_numbers(erp_docs)), authors, "author"
    )
    rules = {
        "no_number": isnull("doc_no"),
        "repeated_number": col("repeated"),
        "bad_time": parse_doc_timestamp("doc_ts").isNull(),
        "no_order": isnull("order_id"),
        "unknown_author": isnull("known"),
    }
    return TableCheck("erp_docs", erp_docs, _with_default_copy_count(prepared), rules)


def check_order_lines(lines: DataFrame, campaigns: DataFrame) -> TableCheck:
    """The rules for the order report."""
    unreadable_date = parse_bank_date("bank_order_date").isNull()
    rules = {
        "no_order": isnull("order_id"),
        "no_amount": isnull("qty") | isnull("price"),
        "bad_bank_date": isnotnull("bank_order_date") & unreadable_date,
        "half_reference": isnull("bank_order_id") != isnull("bank_order_date"),
        "unknown_campaign": isnull("known"),
    }
    prepared = _with_known_flag(lines, campaigns, "campaign_id")
    return TableCheck("order_lines", lines, _with_default_copy_count(prepared), rules)


def check_settlements(settlements: DataFrame, bank_orders: DataFrame) -> TableCheck:
    """The rules for payout transactions. All repeats of a row are reported as one."""
    first_and_rest = expr("stack(2, false, 1L, true, seen - 1) AS (repeated, copies)")
    distinct = (
        settlements.groupBy(*settlements.columns)
        .agg(count("*").alias("seen"))
        .select("*", first_and_rest)
        .filter("copies > 0")
    )
    rules = {
        "no_order": isnull("order_id"),
        "no_amount": isnull("amount"),
        "repeated_row": col("repeated"),
        "unknown_bank_order": isnull("known"),
    }
    prepared = _with_known_flag(distinct, bank_orders, "bank_order_id")
    return TableCheck("settlements", settlements, prepared, rules)


def validate_inputs(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Publish each table's failing rows under its name, and return the counts per rule."""
    names = (
        "erp_docs",
        "authors",
        "order_lines",
        "campaigns",
        "settlements",
        "bank_orders",
    )
    erp_docs, authors, lines, campaigns, settlements, bank_orders = read_tables(
        spark, input_folder, *names
    )
    checks = [
        check_documents(erp_docs, authors),
        check_order_lines(lines, campaigns),
        check_settlements(settlements, bank_orders),
    ]
    failing = publish_tables(
        output_folder, **{check.name: check.failing_rows() for check in checks}
    )
    summaries = (check.summary(failing.read(check.name)) for check in checks)
    return reduce(DataFrame.unionByName, summaries)


def _with_known_flag(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    return lookup(rows, listed.select(key, lit(True).alias("known")), key)


def _with_default_copy_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copies", lit(1).cast("bigint"))
