"""Test that sketches and samples stay within their stated error bounds relative to exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import values
from tests.comparing import connect
from tillhouse.operators import checks
from tillhouse.operators.cleaning import prepare
from tillhouse.queries import profiles, quality
from tillhouse.queries.expected import load_expected_sql
from tillhouse.sources.datasets import read_dataset

CHECK_FAILURES_SQL = f"({load_expected_sql('check_failures')})"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    with connect(data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_approx_distinct_customers_within_error_bound(spark, data_dir, exact):
    actual = {
        row[:3]: row[3:]
        for row in values(profiles.approx_distinct_customers(spark, data_dir))
    }
    expected = exact(
        """SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month) + 1], region, month,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(date_std, '%Y-%m') AS month FROM star_transactions)
           WHERE customer_id NOT IN ('', 'GUEST', 'Unknown') AND date_std IS NOT NULL GROUP BY CUBE (region, month)"""
    )
    assert len(actual) == len(expected)
    for *group_key, transaction_count, customer_count in expected:
        assert actual[tuple(group_key)] == (
            transaction_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_approx_sale_quantiles_within_rank_error_bound(spark, data_dir, exact):
    positive_sales_sql = f"({load_expected_sql('stored_sales')}) WHERE total_value > 0"
    sorted_totals = dict(
        exact(
            f"SELECT category, list_sort(list(total_value)) FROM {positive_sales_sql} GROUP BY 1"
        )
    )
    actual = values(profiles.approx_sale_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        category: len(totals) for category, totals in sorted_totals.items()
    }
    for category, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(sorted_totals[category], value) + 1,
                bisect_right(sorted_totals[category], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_audit_sample_is_unbiased_and_deterministic(spark, data_dir, exact):
    failed_ids_by_issue = dict(
        exact(
            f"SELECT issue, list_sort(list(record_id)) FROM {CHECK_FAILURES_SQL} GROUP BY 1"
        )
    )
    sample = sorted(values(quality.stratified_audit_sample(spark, data_dir)))
    for issue, population in failed_ids_by_issue.items():
        _, slots, sampled_ids, population_sizes = zip(
            *(row for row in sample if row[0] == issue)
        )
        assert list(slots) == list(range(1, min(20, len(population)) + 1))
        assert list(sampled_ids) == sorted(set(sampled_ids) & set(population))
        assert set(population_sizes) == {len(population)}
    lower_half_count = sum(
        failed_ids_by_issue[issue].index(record_id)
        < len(failed_ids_by_issue[issue]) / 2
        for issue, _, record_id, _ in sample
    )
    assert abs(lower_half_count - len(sample) / 2) <= 5 * math.sqrt(len(sample) / 4)

    repartitioned_df = checks.run_checks(
        prepare(read_dataset(spark, data_dir, "sale_feed").repartition(5, "date"))
    )
    assert sorted(values(checks.sample_check_failures(repartitioned_df))) == sample
    assert (
        sorted(values(checks.sample_check_failures(repartitioned_df, seed=1))) != sample
    )
