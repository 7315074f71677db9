"""What the marketplace owes, and how that balance moves over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from settlebook.functions.aggregates import sum_money
from settlebook.functions.amounts import coalesce_zero, safe_divide
from settlebook.functions.dates import month_index, month_start
from settlebook.functions.labels import ACCRUAL, is_kind
from settlebook.functions.verdicts import classify_payment
from settlebook.operators import documents
from settlebook.operators.joins import lookup, split_by_bloom_filter
from settlebook.operators.ordering import running_totals
from settlebook.operators.orders import (
    group_by_order,
    build_order_profiles,
    order_amount_aggs,
)
from settlebook.operators.payouts import (
    accrual_and_return_aggs,
    join_settlements_to_bank_orders,
    sum_settlements_per_order,
    with_shortfall,
)
from settlebook.schemas import MONEY, MONEY_SUM
from settlebook.workspace import materialize, materialize_with_stats


def receivables_aging(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame, as_of: date
) -> DataFrame:
    """What was still owed on a past day, by shop and by the age of the order."""
    ordered = build_order_profiles(lines.filter(col("order_date") <= as_of))
    paid = join_settlements_to_bank_orders(
        settlements, bank_orders.filter(col("paid_on") <= as_of)
    )
    age = datediff(lit(as_of), "order_date")
    band = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        with_shortfall(ordered, paid)
        .filter("shortfall > 0")
        .groupBy("campaign_id", band.alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            sum_money("shortfall").alias("open_amount"),
            F.max(age).alias("oldest_days"),
        )
    )


def order_running_balance(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """A statement for each order: after every payout, what it has received and what is left."""
    payments = group_by_order(
        join_settlements_to_bank_orders(settlements, bank_orders),
        "bank_order_id",
        "paid_on",
    ).agg(sum_money("amount").alias("amount"))
    statement = running_totals(
        lookup(
            payments,
            group_by_order(lines).agg(*order_amount_aggs()),
            "order_id",
            "inner",
        ),
        group=["order_id"],
        order=["paid_on", "bank_order_id"],
        totals={"payout_no": lit(1), "paid_so_far": col("amount")},
    )
    return statement.withColumn("received", expr("points + paid_so_far")).select(
        "order_id",
        "bank_order_id",
        "paid_on",
        "payout_no",
        "amount",
        "received",
        expr("market_amount - received").alias("balance"),
        classify_payment("received"),
    )


def receivables_rollforward(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """Each shop's balance month by month: opening, sales, points, payouts and closing."""
    flows = ("sold", "points", "accrued", "returned")
    sales = group_by_order(
        lines.filter(isnotnull("order_date")), month_start("order_date").alias("period")
    )
    payments = group_by_order(
        join_settlements_to_bank_orders(settlements, bank_orders), "period"
    )
    movements = (
        sales.agg(*order_amount_aggs())
        .withColumnRenamed("market_amount", "sold")
        .unionByName(payments.agg(*accrual_and_return_aggs()), allowMissingColumns=True)
    )
    shops = build_order_profiles(lines.filter(isnotnull("campaign_id"))).select(
        "order_id", "campaign_id"
    )
    active = (
        lookup(movements, shops, "order_id", "inner")
        .groupBy("campaign_id", "period")
        .agg(*(sum_money(name).alias(name) for name in flows))
    )

    # From here a shop has one row per month. Each active month brings the quiet ones after it.
    by_month = Window.partitionBy("campaign_id").orderBy("period")
    quiet_months = (
        month_index(lead("period").over(by_month)) - month_index("period") - 1
    )
    every_month = (
        active.withColumn("quiet_months", zeroifnull(quiet_months))
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .select(
            "campaign_id",
            add_months("period", col("later")).alias("period"),
            *(
                coalesce_zero(when(col("later") == 0, col(name))).alias(name)
                for name in flows
            ),
        )
    )
    change = expr("sold - points - accrued - returned")
    return every_month.withColumn(
        "closing_balance", F.sum(change).over(by_month)
    ).select(
        "campaign_id",
        "period",
        (col("closing_balance") - change).alias("opening_balance"),
        *flows,
        "closing_balance",
    )


def build_order_cohorts(lines: DataFrame) -> DataFrame:
    """The dated orders with their ``cohort_month`` and the cash they should bring."""
    dated = build_order_profiles(lines).filter(isnotnull("order_date"))
    return dated.selectExpr("order_id", "order_month AS cohort_month", "cash_due")


def aggregate_cohort_payments(cohorts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Dated transactions summed by their order's cohort and by the months it had waited."""
    monthly = group_by_order(
        transactions, month_index("paid_on").alias("paid_month")
    ).agg(sum_money("amount").alias("amount"))
    age = greatest(col("paid_month") - month_index("cohort_month"), lit(0))
    return (
        monthly.join(cohorts, "order_id")
        .groupBy("cohort_month", age.alias("age_months"))
        .agg(sum_money("amount").alias("amount"))
    )


def compute_collection_cohorts(
    lines: DataFrame, settlements: DataFrame, bank_orders: DataFrame
) -> DataFrame:
    """How much of each month's orders had been accrued after each further month."""
    cohorts = build_order_cohorts(lines)
    dues = cohorts.groupBy("cohort_month").agg(
        sum_money("cash_due").alias("cohort_due")
    )
    accruals = join_settlements_to_bank_orders(
        settlements.filter(is_kind(ACCRUAL)), bank_orders
    )
    by_age = Window.partitionBy("cohort_month").orderBy("age_months")
    return (
        aggregate_cohort_payments(cohorts, accruals)
        .withColumn("cumulative", F.sum("amount").over(by_age))
        .join(dues, "cohort_month")
        .select(
            "cohort_month",
            "age_months",
            "cohort_due",
            col("amount").alias("accrued"),
            "cumulative",
            safe_divide(col("cumulative"), col("cohort_due")).alias("collected_share"),
        )
    )


def allocate_order_payments(
    erp_docs: DataFrame, lines: DataFrame, settlements: DataFrame, authors: DataFrame
) -> DataFrame:
    """Share each order's money among its documents, oldest first, so that it is counted once.

    A superseded document claims nothing. What no document claims shows on the order's last one.
    """
    kept = documents.deduplicate_documents(erp_docs, "order_id", "erp_amount", "author")
    linked = documents.with_author_role(kept.filter(isnotnull("order_id")), authors)
    points = lines.selectExpr("order_id", "points AS amount").filter(
        isnotnull("amount")
    )
    money = sum_settlements_per_order(
        settlements.select("order_id", "amount").unionByName(points)
    )
    claims = _compute_cumulative_claims(
        materialize_with_stats(linked.drop("author")), money
    )

    covered = expr("greatest(least(money, claimed), 0)")
    covered_before = expr("greatest(least(money, claimed - claim), 0)")
    allocated = (covered - covered_before).cast(MONEY_SUM)
    return claims.select(
        "doc_no",
        "order_id",
        "claim",
        allocated.alias("allocated"),
        (col("claim") - allocated).alias("unpaid"),
        coalesce_zero(when(col("is_last"), col("money") - covered)).alias("remainder"),
    )


def _compute_cumulative_claims(linked: DataFrame, money: DataFrame) -> DataFrame:
    """Each document's ``claim``, its order's ``money``, and what is ``claimed`` up to and with it.

    Most orders have one document, which the aggregate per order then holds in full. Only the
    documents of the other orders are joined to it and put in order.
    """
    counted = documents.count_manager_docs(
        linked,
        count("*").alias("docs"),
        F.max("seq").alias("last_seq"),
        *(F.max(name).alias(name) for name in ("doc_no", "erp_amount")),
    )
    paid = counted.join(money, "order_id", "left").withColumn(
        "money", coalesce_zero("settled")
    )
    orders = materialize(paid.drop("settled"))

    whole_claim = _claim_amount(superseded=lit(False))
    alone = orders.filter("docs = 1").withColumns(
        {"is_last": lit(True), "claim": whole_claim, "claimed": whole_claim}
    )

    shared = orders.filter("docs > 1").select(
        "order_id", "manager_docs", "last_seq", "money"
    )
    sharing, _ = split_by_bloom_filter(linked, shared, "order_id")
    claims = lookup(sharing, shared, "order_id", "inner").select(
        "doc_no",
        "order_id",
        "seq",
        (col("seq") == col("last_seq")).alias("is_last"),
        "money",
        _claim_amount(documents.is_superseded()).alias("claim"),
    )
    in_turn = running_totals(
        claims, ["order_id"], ["seq"], {"claimed": col("claim")}
    ).drop("seq")
    return in_turn.unionByName(alone.select(*in_turn.columns))


def _claim_amount(superseded: Column) -> Column:
    return coalesce_zero(
        when((col("erp_amount") > 0) & ~superseded, col("erp_amount")), MONEY
    )
