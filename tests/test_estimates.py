"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from settlebook.reports import estimates, queries
from settlebook.sources.tables import read_table, read_tables
from tests.support.tables import connect_duckdb, read_rows, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded_sample(tmp_path_factory):
    """Write more distinct orders than any sketch counts exactly, some near the heavy-hitter threshold."""
    rng = random.Random(2)
    order_ids = [*range(10_000, 160_000), *[None] * 500, *[1] * 80_000]
    order_ids += [order_id for order_id in range(150, 300, 3) for _ in range(order_id)]
    rng.shuffle(order_ids)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        settlements=[
            {"bank_order_id": rng.randint(1, 5), "order_id": order_id}
            for order_id in order_ids
        ],
        bank_orders=[
            {"bank_order_id": month, "paid_on": date(2025, month, 9)}
            for month in (1, 2, 4)
        ],
    )


@pytest.fixture(params=["medium_sample", "awkward_sample", "crowded_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_order_counts_are_within_five_percent(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        """SELECT CAST(date_trunc('month', paid_on) - INTERVAL 1 MONTH AS DATE) AS period, kind,
                  count(*), list(DISTINCT order_id)
           FROM settlements JOIN bank_orders USING (bank_order_id)
           WHERE order_id IS NOT NULL GROUP BY ALL ORDER BY period, kind"""
    )
    cumulative_ids = {"accrual": set(), "return": set()}
    expected = []
    for period, kind, transaction_count, order_ids in exact_result.fetchall():
        cumulative_ids[kind].update(order_ids)
        counts = (
            pytest.approx(len(ids), rel=0.05, abs=2)
            for ids in (order_ids, cumulative_ids[kind])
        )
        expected.append((period, kind, transaction_count, *counts))
    assert collect_tuples(queries.approx_orders_per_period(spark, folder)) == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_dominant_keys_have_no_false_negatives_and_bounded_count_error(spark, folder):
    rows = read_rows(folder, "settlements")
    key_cols = ("order_id", "bank_order_id")
    exact_counts = Counter(
        (key, row[key]) for row in rows for key in key_cols if row[key] is not None
    )
    settlements_df = read_table(spark, folder, "settlements").repartition(5)
    dominant_keys = estimates.approx_dominant_keys(
        settlements_df, share=0.001
    ).collect()

    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * len(rows)
    } <= {(row.key_name, row.key_value) for row in dominant_keys}
    for row in dominant_keys:
        count = exact_counts[row.key_name, row.key_value]
        assert count >= 0.0008 * len(rows)
        assert abs(row.transactions - count) <= 0.0002 * len(rows)
        assert row.total_transactions == len(rows)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        """SELECT campaign_id, list(paid_on - order_date)
           FROM (SELECT order_id, min(order_date) AS order_date, arg_min(campaign_id, seq) AS campaign_id
                 FROM order_lines GROUP BY order_id)
           JOIN (SELECT order_id, min(paid_on) AS paid_on
                 FROM settlements JOIN bank_orders USING (bank_order_id)
                 WHERE kind = 'accrual' GROUP BY order_id) USING (order_id)
           WHERE order_date IS NOT NULL GROUP BY campaign_id"""
    )
    delays_by_campaign = dict(exact_result.fetchall())
    quantile_rows = queries.approx_payout_delay_quantiles(spark, folder).collect()

    assert {row.campaign_id: row.order_count for row in quantile_rows} == {
        campaign_id: len(delays) for campaign_id, delays in delays_by_campaign.items()
    }
    for row in quantile_rows:
        delays = delays_by_campaign[row.campaign_id]
        for quantile, estimate in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            assert estimate in delays
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_sampled_verdict_shares_are_within_tolerance_and_deterministic(
    spark, medium_sample
):
    totals = (
        queries.verdict_summary(spark, medium_sample).filter("grain = 'all'").first()
    )
    order_count = totals.ok_orders + totals.overpaid_orders + totals.underpaid_orders
    shares = collect_tuples(queries.estimate_verdict_shares(spark, medium_sample))
    sample_size = sum(count for _, count, _ in shares)

    assert abs(sample_size - order_count / 10) <= 1.5 * math.sqrt(order_count) + 1
    for verdict, _, share in shares:
        assert abs(
            share - totals[f"{verdict}_orders"] / order_count
        ) <= 2.5 / math.sqrt(sample_size)
    input_dfs = read_tables(spark, medium_sample, "order_lines", "settlements")
    repartitioned_dfs = (df.repartition(5) for df in input_dfs)
    assert (
        collect_tuples(
            estimates.estimate_verdict_shares(*repartitioned_dfs, fraction=0.1)
        )
        == shares
    )


def test_empty_sample_returns_three_verdicts_with_null_shares(spark, tmp_path):
    shares_df = queries.estimate_verdict_shares(spark, write_tables(tmp_path))
    assert collect_tuples(shares_df) == [
        ("ok", 0, None),
        ("overpaid", 0, None),
        ("underpaid", 0, None),
    ]
