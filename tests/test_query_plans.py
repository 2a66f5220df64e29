"""Tests for predicate pushdown, column pruning, skew handling and avoiding shuffles of the widest rows."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.plans import model
from starloom.plans.build import warehouse_build
from starloom.plans.facts import (
    fact_cum_order,
    with_dimension_attributes,
    with_item_keys,
    with_surrogate_key,
)
from starloom.plans.staging import ORDER_TABLES, build_order_staging
from starloom.reports.customers import customer_rfm
from starloom.reports.marketing import lead_funnel
from starloom.reports.revenue import monthly_revenue
from starloom.reports.sales import items_of, with_account, with_category, with_seller
from starloom.reports.star import top_cities_by_revenue
from starloom.sources.extracts import Sources
from starloom.sources.schemas import EXTRACTS, SELLER_LOCATION_FIELDS
from starloom.sources.warehouse import Warehouse
from tests.comparing import largest_task_share, get_plan_string, watching_writes
from tests.made_up import MARKETPLACE, write_extracts


@pytest.fixture(scope="module")
def plain_spark(spark):
    """Return a session with automatic broadcast joins and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def get_scanned_columns(plan: str) -> set[str]:
    return {
        re.sub(r"#\d+L?", "", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    }


def test_report_pushes_down_filters_and_prunes_columns(spread_spark, small_dir):
    plan = get_plan_string(monthly_revenue(spread_spark, small_dir))
    assert "EqualTo(order_status,delivered)" in plan
    assert get_scanned_columns(plan) == {
        "order_id,order_status,order_purchase_timestamp",
        "order_id,payment_sequential,payment_value",
    }


def test_star_query_pushes_down_through_fact_to_extracts(spread_spark, small_dir):
    plan = get_plan_string(top_cities_by_revenue(spread_spark, small_dir))
    assert "EqualTo(order_status,delivered)" in plan and "TakeOrderedAndProject" in plan
    assert "order_id,product_id,seller_id" in get_scanned_columns(plan)
    order_join_types = re.findall(r"Join \[order_id#\d+\], \[.*?\], (\w+)", plan)
    assert order_join_types == ["Inner", "LeftSemi"]


def test_staging_does_not_force_broadcast_and_runs_fan_out_join_last(
    spread_spark, small_dir
):
    plan = get_plan_string(
        build_order_staging(Sources.parquet(spread_spark, small_dir))
    )
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin [order_id") < plan.index("Exchange")


def test_build_computes_join_inputs_once_and_does_not_shuffle_join_output(
    spread_spark, small_dir
):
    plans = []
    with watching_writes(
        lambda df, path: plans.append((Path(path).parent.name, get_plan_string(df)))
    ):
        warehouse_build(spread_spark, small_dir)
    for table in ("order_staging", "temp_order", "fact_order"):
        plan = next(plan for name, plan in plans if name == table)
        assert plan.index("SortMergeJoin [order_id") < plan.index("Exchange")
    scans = [columns for _, plan in plans for columns in get_scanned_columns(plan)]
    assert scans.count(",".join(EXTRACTS["order_items"].schema.names)) == 1
    assert scans.count(",".join(EXTRACTS["shop_orders"].schema.names)) == 1


@pytest.mark.parametrize(
    ("hot_items", "hot_payments"), [(10_000, 1), (1, 10_000), (150, 100)]
)
def test_staging_splits_skewed_order_without_aqe(plain_spark, hot_items, hot_payments):
    def make_extract(table: str):
        hot_count = {"order_items": hot_items, "order_payments": hot_payments}.get(
            table, 1
        )
        exprs = {
            "order_id": f"if(id < {hot_count}, 0, id)",
            "order_item_id": "id",
            "seller_id": "id",
            "customer_id": "id",
        }
        exprs["payment_sequential"] = "id"
        columns = (
            F.expr(exprs.get(f.name, "null")).cast(f.dataType).alias(f.name)
            for f in EXTRACTS[table].schema
        )
        return plain_spark.range(30_000).select(*columns)

    assert (
        largest_task_share(
            build_order_staging(
                Sources.of(**{table: make_extract(table) for table in ORDER_TABLES})
            )
        )
        < 2 / 24
    )


def test_report_joins_split_skewed_keys_without_aqe(plain_spark):
    def make_extract(table: str, *skewed_columns: str):
        exprs = dict.fromkeys(skewed_columns, "if(id % 3 = 0, 0, id)")
        columns = (
            F.expr(exprs.get(name, "id")).cast("string").alias(name)
            for name in EXTRACTS[table].schema.names
        )
        return plain_spark.range(30_000).select(*columns)

    sources = Sources.of(
        **{table: make_extract(table) for table in EXTRACTS}
    ).replacing(
        order_items=make_extract("order_items", "order_id", "product_id", "seller_id"),
        shop_orders=make_extract("shop_orders", "customer_id"),
    )
    orders_df = sources["shop_orders"]
    items_df = sources["order_items"]
    for join, df in [
        (items_of, orders_df),
        (with_account, orders_df),
        (with_category, items_df),
        (with_seller, items_df),
    ]:
        joined_df = join(df, sources)
        assert joined_df.count() == 30_000 and largest_task_share(joined_df) < 2 / 24


def test_dimension_lookups_split_skewed_keys_without_aqe(plain_spark):
    location_dim = model.DIM_SELLER_LOCATION
    product_dim = model.DIM_PRODUCTS
    ids_df = plain_spark.range(30_000)

    def alias_as(expr: str, *columns: str) -> list[str]:
        return [f"{expr} as {column}" for column in columns]

    location_exprs = *alias_as("id", location_dim.key), *alias_as(
        "string(id)", *SELLER_LOCATION_FIELDS
    )
    product_exprs = *alias_as(
        "id", product_dim.key, *model.PRODUCT_FACT_MEASURES
    ), *alias_as("string(id)", "product_id")
    with Warehouse(plain_spark).change() as draft:
        draft.replace(location_dim.name, ids_df.selectExpr(*location_exprs))
        draft.replace(
            product_dim.name, ids_df.selectExpr(*product_exprs, "'Y' as current_flag")
        )
    items_df = ids_df.selectExpr(
        "id",
        *alias_as(
            "string(if(id % 3 = 0, 0, id))", "product_id", *SELLER_LOCATION_FIELDS
        ),
    )
    keyed_df = with_item_keys(items_df, draft)
    enriched_df = with_dimension_attributes(
        keyed_df.drop("product_id"), draft, {product_dim: ["product_id"]}
    )
    for df in (
        with_surrogate_key(items_df, draft, location_dim),
        keyed_df,
        enriched_df,
    ):
        assert df.count() == 30_000 and largest_task_share(df) < 2 / 24


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (top_cities_by_revenue, "customer_id"),
        (fact_cum_order, "order_id"),
        (lead_funnel, "seller_id"),
        (customer_rfm, "value"),
    ],
)
def test_job_salts_skewed_join_key(plain_spark, tmp_path, job, key):
    skewed_ids = {str(i): str(i if i % 3 else 0) for i in range(600)}
    skewed_tables = {
        "shop_customers": [
            {"customer_id": row_id, "customer_unique_id": row_id}
            for row_id in skewed_ids
        ],
        "shop_orders": [
            {
                "order_id": row_id,
                "customer_id": skewed_ids[row_id],
                "order_status": "delivered",
            }
            for row_id in skewed_ids
        ],
        "order_items": [
            {"order_id": row_id, "product_id": "lamp"} for row_id in skewed_ids
        ],
        "order_payments": [
            {"order_id": skewed_ids[row_id], "payment_sequential": int(row_id)}
            for row_id in skewed_ids
        ],
        "closed_deals": [
            {"mql_id": row_id, "seller_id": skewed_ids[row_id]} for row_id in skewed_ids
        ],
    }
    plans = []
    with watching_writes(lambda df, _: plans.append(get_plan_string(df))):
        plans.append(
            get_plan_string(
                job(
                    plain_spark, write_extracts(tmp_path, **MARKETPLACE | skewed_tables)
                )
            )
        )
    assert any(re.search(rf"Join \[{key}#\d+L?, _salt#", plan) for plan in plans)
