"""Tests that sketch estimates stay within their error bounds when compared with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloom.reports import estimates
from starloom.reports.plain_sql import CATEGORIES
from tests.comparing import to_tuples, run_reference_sql
from tests.made_up import write_extracts


@pytest.fixture(params=["large_dir", "awkward_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_error_bounds(spark, source_dir):
    sql = """
        select ['month_state', 'month', 'state', 'total'][grouping(month, customer_state) + 1],
               month, customer_state, count(distinct customer_unique_id)
        from (select *, date_trunc('month', order_purchase_timestamp)::date as month from shop_orders)
          join shop_customers using (customer_id)
        where month is not null and customer_unique_id is not null group by cube (month, customer_state)
    """
    exact_counts = {
        row[:3]: row[3] for row in to_tuples(run_reference_sql(sql, source_dir))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_buyers(spark, source_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_price_quantiles_within_error_bounds(spark, source_dir):
    sql = f"""select category, list(price order by price) from order_items left join {CATEGORIES} using (product_id)
              where price is not null group by 1"""
    prices_by_category = dict(to_tuples(run_reference_sql(sql, source_dir)))
    actual = estimates.approx_price_quantiles(spark, source_dir).collect()
    assert {row[:2] for row in actual} == {
        (category, p) for category in prices_by_category for p in (25, 50, 75, 90, 99)
    }
    for category, percentile, count, estimate in actual:
        prices = prices_by_category[category]
        rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(prices) and estimate in prices
        assert (
            bisect_left(prices, estimate) <= rank + tolerance
            and bisect_right(prices, estimate) >= rank - tolerance
        )


def assert_hot_keys(spark, source_dir: str) -> None:
    actual = estimates.approx_hot_keys(spark, source_dir).collect()
    for column in ("seller_id", "product_id"):
        reference_result = run_reference_sql(
            f"select {column}, count(*) from order_items where {column} is not null group by 1",
            source_dir,
        )
        exact_counts = Counter(dict(to_tuples(reference_result)))
        total = exact_counts.total()
        reported = {row.key_value: row for row in actual if row.column_name == column}
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert row.total_count == total and exact_counts[key] >= 0.0025 * total
            assert abs(row.count_estimate - exact_counts[key]) <= 0.001 * total


def test_approx_hot_keys_within_error_bounds(spark, source_dir):
    assert_hot_keys(spark, source_dir)


def test_approx_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    items = [
        {
            "order_item_id": n,
            "product_id": (
                "just hot" if n % 200 == 0 else "cool" if n % 401 == 1 else str(n)
            ),
        }
        for n in range(80_000)
    ]
    assert_hot_keys(spark, write_extracts(tmp_path, order_items=items))
