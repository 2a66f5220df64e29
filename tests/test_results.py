"""Tests that every job expressible in SQL matches its reference query on typical, edge-case and empty extracts."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.functions import xxhash64

from starloom.adhoc import plain_sql as adhoc
from starloom.cli import jobs
from starloom.operators import joins
from starloom.plans import plain_sql as loads
from starloom.plans.model import DIMENSIONS
from starloom.quality import plain_sql as quality
from starloom.reports import plain_sql as reports
from starloom.sources import extracts
from tests.comparing import assert_matches_sql, get_plan_string, watching_writes

JOBS = jobs()

SQL = {
    name: getattr(module, name.upper())
    for module in (adhoc, reports)
    for name in JOBS
    if name.upper() in dir(module)
}
SQL |= {
    "order_staging": loads.ORDER_STAGING_ROWS,
    "product_staging": loads.PRODUCT_STAGING_ROWS,
    "mql_staging": loads.LEAD_STAGING_ROWS,
    "temp_order": loads.ORDERS_WITH_PRODUCTS,
    "temp_mql": loads.SELLING_LEADS,
    "csv_load_typed": loads.ACCEPTED_RECORDS,
    "csv_load_quarantine": loads.QUARANTINED_RECORDS,
    "csv_read_inferred": loads.INFERRED_COLUMNS,
    "csv_load_inferred": loads.INFERRED_CELLS,
    "order_delivery_diff": loads.DELIVERY_CHANGES,
    "scd2_integrity": loads.VERSION_FINDINGS,
    "scd2_repair": loads.REPAIRED_VERSIONS,
    "sort_rows": loads.SORTED_ITEMS,
    "dim_order": loads.ORDER_MEMBERS,
    "dim_time": loads.TIME_MEMBERS,
    "dim_payments": loads.PAYMENT_MEMBERS,
    "dim_customer": loads.CUSTOMER_MEMBERS,
    "dim_customer_location": loads.CUSTOMER_LOCATION_MEMBERS,
    "dim_seller": loads.SELLER_MEMBERS,
    "dim_seller_location": loads.SELLER_LOCATION_MEMBERS,
    "dim_products": loads.PRODUCT_MEMBERS,
    "dim_cate_translation": loads.CATEGORY_MEMBERS,
    "dim_deals": loads.DEAL_MEMBERS,
    "dim_marketing_qualified_leads": loads.LEAD_MEMBERS,
    "check_counts": loads.DIMENSION_ROW_COUNT_CHECKS,
    "fact_order": loads.ORDER_FACT,
    "fact_marketing": loads.MARKETING_FACT,
    "fact_cum_order": loads.SUMMARY_FACT,
    "surrogate_keys": loads.PAYMENT_KEYS_AFTER_TWO_LOADS,
    "warehouse_build": loads.WAREHOUSE_SUMMARY,
    "warehouse_incremental_load": loads.ORDER_LINES_AFTER_TWO_DELIVERIES,
    "product_staging_append": loads.PRODUCT_STAGING_WITH_CHANGES,
    "product_latest_upsert": loads.CURRENT_CATALOG,
    "scd2_apply": loads.PRODUCT_HISTORY,
    "scd2_history": reports.VERSION_LISTING,
    "scd2_compact": reports.COMPACT_HISTORY,
    "order_staging_update": loads.ORDER_STAGING_AFTER_MOVES,
    "scd3_apply": loads.CUSTOMERS_AFTER_MOVES,
    "scd3_prior_city": loads.PRIOR_CITIES,
    "profile_sources": quality.SOURCE_PROFILE,
    "profile_shape": quality.SOURCE_SHAPES,
    "profile_schema": quality.SOURCE_COLUMNS,
    "profile_nulls": quality.MISSING_VALUES,
    "value_counts": quality.VALUE_COUNTS,
    "check_primary_key": quality.BAD_KEY_VALUES,
    "check_foreign_key": quality.ORPHAN_FOREIGN_KEYS,
    "check_columns": quality.TEXT_LIMITS,
    "join_indicator": quality.JOIN_MATCHES,
    "staging_loss_audit": quality.STAGING_LOSSES,
    "payment_reconciliation": quality.UNBALANCED_ORDERS,
    "order_timeline_audit": quality.TIMELINE_FINDINGS,
    "store_order_totals": adhoc.DUE_BY_ORDER,
}

SESSIONS = {"small_dir": "spark", "awkward_dir": "spread_spark", "empty_dir": "spark"}
SALTED_JOBS = (
    *(
        "category_sales_by_quarter",
        "top_products_per_category",
        "category_affinity",
        "payment_mix",
        "revenue_rollup",
    ),
    *(
        "seller_scorecard",
        "delivery_by_route",
        "lead_origin_revenue",
        "customer_cohorts",
        "customer_order_value",
    ),
    *(
        "join_indicator",
        "staging_loss_audit",
        "items_with_orders",
        "accounts_near_sellers",
        "described_items",
    ),
    *("customer_rfm", "lead_funnel", "fact_cum_order"),
)
SURROGATE_KEY_BY_DIMENSION = {
    dimension.name: dimension.key for dimension in DIMENSIONS if dimension.has_surrogate
}


def assert_plan_scales(rows, _path: str = "") -> None:
    plan = get_plan_string(rows)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    ), plan


def compare(job: str, spark, source_dir: str) -> None:
    result = JOBS[job](spark, source_dir)
    assert_plan_scales(result)
    assert_matches_sql(result, SQL[job], source_dir)
    if job in SURROGATE_KEY_BY_DIMENSION:
        keys = sorted(
            key for (key,) in result.select(SURROGATE_KEY_BY_DIMENSION[job]).collect()
        )
        assert keys == list(range(1, len(keys) + 1))


@pytest.fixture(scope="module", params=SESSIONS)
def comparisons(request) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one dataset concurrently, since tiny jobs leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    job_args = [
        request.getfixturevalue(name)
        for name in (SESSIONS[request.param], request.param)
    ]
    pool = ThreadPoolExecutor(4)
    selected = [case["job"] for case in cases if case["comparisons"] == request.param]
    with watching_writes(assert_plan_scales):
        yield {job: pool.submit(compare, job, *job_args) for job in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_jobs_match_reference_sql_with_half_of_keys_salted(
    spread_spark, awkward_dir, monkeypatch
):
    def mark_alternate_keys_hot(rows, on) -> joins.HotKeys:
        key_hashes = (
            rows.select(xxhash64(*([on] if isinstance(on, str) else on)))
            .distinct()
            .collect()
        )
        return {3: sorted(key_hash for (key_hash,) in key_hashes)[::2]}

    for module in (extracts, joins):
        monkeypatch.setattr(module, "hot_keys", mark_alternate_keys_hot)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: compare(job, spread_spark, awkward_dir), SALTED_JOBS))
