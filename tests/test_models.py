"""Tests for model accuracy on held-out data and for target leakage."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from starloom.models.categories import product_category_model
from starloom.models.delivery_times import delivery_time_model
from starloom.models.demand import (
    HALF_LIFE_WEEKS,
    category_demand_forecast,
    compute_growth_factors,
)
from starloom.models.lead_wins import lead_win_model
from starloom.models.segments import assign_segments, customer_segments
from starloom.reports.plain_sql import BUYER_ACTIVITY, CATEGORIES, ITEMS, ORDERS
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_reference_sql,
)
from tests.made_up import make_edge_case_tables, write_extracts

CUTOFF = datetime(2018, 7, 1)

DURATIONS = f"""(
select *, if(days >= 0, days, null) as actual_days
from (select *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 864e8 as days
      from {ORDERS})
)"""


def test_segments_are_compact_and_ordered_by_spend(spark, medium_dir):
    result = customer_segments(spark, medium_dir)
    assert_matches_sql(result.drop("segment"), BUYER_ACTIVITY, medium_dir)
    _, recency, order_counts, spent, segment = map(np.array, zip(*result.collect()))
    features = np.column_stack(
        [recency, np.log(order_counts), np.log1p(spent.clip(min=0) / 100)]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(segment) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[segment == segment_id].mean(0) for segment_id in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), segment - 1].sum()
        <= 0.45 * (features**2).sum()
    )
    assert centroids[0, 2] < 0 < centroids[4, 2]


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_buyers_get_same_segment(spark, kinds):
    buyers_df = spark.range(30).selectExpr(
        "3 as recency_days",
        "3L as order_count",
        f"777 + id % {kinds} * 5000 as spent_cents",
    )
    actual = (
        assign_segments(buyers_df).select("spent_cents", "segment").distinct().collect()
    )
    assert_same_rows(actual, [(777, 1), (5777, 2)][:kinds])


def test_lead_win_model_meets_minimum_auc(spark, large_dir):
    result = lead_win_model(spark, large_dir)
    labels_sql = """select mql_id, mql_id in (select mql_id from closed_deals) as won
                from marketing_leads where first_contact_date >= '2018-07-01'"""
    assert_matches_sql(result.drop("win_probability"), labels_sql, large_dir)
    _, won, probs = map(np.array, zip(*result.collect()))
    assert (np.sign(probs[won, None] - probs[~won]).mean() + 1) / 2 >= 0.63


def test_deals_after_cutoff_do_not_leak_into_win_probability(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables(seed=1)
    train_ids = {
        lead["mql_id"]
        for lead in tables["marketing_leads"]
        if (lead["first_contact_date"] or CUTOFF) < CUTOFF
    }
    train_deals = [
        deal
        for deal in tables["closed_deals"]
        if deal["mql_id"] in train_ids and (deal["won_date"] or CUTOFF) < CUTOFF
    ]
    masked_preds = (
        lead_win_model(
            spark, write_extracts(tmp_path, **tables | {"closed_deals": train_deals})
        )
        .drop("won")
        .collect()
    )
    assert masked_preds and all(0 < prob < 1 for _, prob in masked_preds)
    assert_same_rows(
        lead_win_model(spark, awkward_dir).drop("won").collect(), masked_preds
    )


def test_delivery_time_model_beats_median_baseline(spark, large_dir):
    result = delivery_time_model(spark, large_dir)
    actuals_sql = f"select order_id, actual_days from {DURATIONS} where order_purchase_timestamp >= '2018-07-01'"
    assert_matches_sql(result.drop("predicted_days"), actuals_sql, large_dir)
    baseline_sql = f"select median(actual_days) from {DURATIONS} where order_delivered_customer_date < '2018-07-01'"
    [(median,)] = to_tuples(run_reference_sql(baseline_sql, large_dir))
    _, actual, predicted = map(np.array, zip(*result.dropna().collect()))
    assert np.abs(actual - predicted).mean() <= 0.87 * np.abs(actual - median).mean()


def test_order_outcome_does_not_leak_into_prediction(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables(seed=1)
    null_outcome = dict.fromkeys(
        [
            "order_status",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ]
    )
    for order in tables["shop_orders"]:
        if (order["order_purchase_timestamp"] or CUTOFF) >= CUTOFF:
            order.update(null_outcome)
    masked_preds = dict(
        delivery_time_model(spark, write_extracts(tmp_path, **tables))
        .drop("actual_days")
        .collect()
    )
    assert masked_preds and all(
        0 <= days < float("inf") for days in masked_preds.values()
    )
    assert dict(
        delivery_time_model(spark, awkward_dir).drop("actual_days").collect()
    ) == pytest.approx(masked_preds)


@pytest.mark.parametrize(
    ("past_orders", "arrival_day", "expected"),
    [(0, 1, 9), (1, 5, 4), (30, 5, 4), (30, 1, 0)],
)
def test_delivery_time_model_handles_sparse_or_constant_history(
    spark, tmp_path, past_orders, arrival_day, expected
):
    delivered_at = datetime(2017, 1, arrival_day, 12)
    orders = [
        {"order_id": str(i), "order_delivered_customer_date": delivered_at}
        for i in range(past_orders)
    ]
    orders.append(
        {
            "order_purchase_timestamp": CUTOFF,
            "order_estimated_delivery_date": datetime(2018, 7, 10),
        }
    )
    [order] = delivery_time_model(
        spark, write_extracts(tmp_path, shop_orders=orders)
    ).collect()
    assert order.predicted_days == pytest.approx(expected)


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    products = product_category_model(spark, medium_dir).collect()
    label_counts = Counter(
        product.known_category
        for product in products
        if product.known_category is not None
    )
    assert all(
        product.predicted_category in label_counts and 0 < product.confidence <= 1
        for product in products
    )
    correct_count = sum(
        product.known_category == product.predicted_category for product in products
    )
    assert correct_count >= max(label_counts.values()) + 0.2 * label_counts.total()


def test_product_label_does_not_leak_into_own_prediction(spark, tmp_path):
    tables = make_edge_case_tables(seed=1)
    product, predictions = tables["products"][0], []
    for label in ("p2", "p3"):
        product["product_category_name"] = label
        result = product_category_model(
            spark, write_extracts(tmp_path / label, **tables)
        )
        predictions.append(
            result.filter(result.product_id == product["product_id"])
            .drop("known_category")
            .collect()
        )
    assert predictions[0] == predictions[1] and None not in predictions[0][0]


@pytest.mark.parametrize(
    "origin", [date(2018, 10, 1), date(2018, 7, 2), date(2018, 4, 2)]
)
def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, large_dir, origin
):
    sql = f"""select category, date_trunc('week', order_purchase_timestamp)::date as week, count(*)
              from {ITEMS} join {ORDERS} using (order_id) join {CATEGORIES} using (product_id)
              where week is not null group by all"""
    units = Counter(
        {
            (category, week): count
            for category, week, count in to_tuples(run_reference_sql(sql, large_dir))
        }
    )
    recent_mean = Counter()
    for (category, week), count in units.items():
        if week < origin:
            recent_mean[category] += count / 8 * ((origin - week).days <= 56)
    forecast = category_demand_forecast(spark, large_dir, origin).collect()
    assert Counter(row.category for row in forecast) == dict.fromkeys(recent_mean, 6)
    assert all(
        row.actual_units == units[row.category, row.week_start]
        and row.forecast_units >= 0
        for row in forecast
    )
    error = sum(abs(row.actual_units - row.forecast_units) for row in forecast)
    assert error <= 1.1 * sum(
        abs(row.actual_units - recent_mean[row.category]) for row in forecast
    )


def test_future_purchases_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables(seed=1)
    origin = datetime(2018, 10, 1)
    tables["shop_orders"] = [
        order
        for order in tables["shop_orders"]
        if (order["order_purchase_timestamp"] or origin) < origin
    ]
    masked_preds = (
        category_demand_forecast(spark, write_extracts(tmp_path, **tables))
        .drop("actual_units")
        .collect()
    )
    assert masked_preds
    assert_same_rows(
        category_demand_forecast(spark, awkward_dir).drop("actual_units").collect(),
        masked_preds,
    )


@pytest.mark.parametrize(
    ("history", "expected"), [(300, [20, 10, 0, 0]), (2, [35] * 4), (1, [30] * 4)]
)
def test_trend_is_extrapolated_with_enough_history_and_floored_at_zero(
    history, expected
):
    totals = {week: 20 - 10 * week for week in range(-history, 0)}
    weighted_sum = sum(
        units * 2 ** (week / HALF_LIFE_WEEKS) for week, units in totals.items()
    )
    assert [
        weighted_sum * factor for factor in compute_growth_factors(totals, 4)
    ] == pytest.approx(expected, abs=1.5)
