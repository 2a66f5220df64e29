"""Tests for the star schema and its reports, using a dataset small enough to verify by hand."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from starloom.operators.constraints import ConstraintError
from starloom.plans import integrity, model, plain_sql
from starloom.plans.build import warehouse_build
from starloom.plans.deliveries import load_batch, read_order_lines
from starloom.plans.facts import with_dimension_attributes
from starloom.plans.staging import mql_staging, read_staged_sources, build_won_leads
from starloom.quality.checks import check_columns
from starloom.reports.dashboard import dashboard_extracts
from starloom.reports.star import published_order_value, published_top_cities
from starloom.sources.extracts import Sources
from starloom.sources.schemas import SchemaError
from starloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import MARKETPLACE, NOON, write_extracts


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("marketplace"), **MARKETPLACE)


@pytest.fixture(scope="module")
def built(spark, source_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    warehouse_build(spark, source_dir, warehouse.root)
    return warehouse


def test_fact_joins_items_to_payments_and_includes_unsold_products(built):
    line_counts_df = (
        read_order_lines(built.snapshot()).groupBy("order_id", "product_id").count()
    )
    expected = [
        ("split", "lamp", 4),
        ("twins", "lamp", 2),
        ("undated", "lamp", 1),
        (None, "unsold", 1),
    ]
    assert_same_rows(line_counts_df.collect(), expected)


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, awkward_dir, warehouse):
    warehouse_build(spark, awkward_dir, warehouse.root)
    natural_keys = {
        dimension: dimension.natural_key
        for dimension in model.FACT_ORDER.dimensions
        if dimension.has_surrogate
    }
    for dimension in (*natural_keys, model.DIM_DEALS):
        members = (
            warehouse.read(dimension.name)
            .select(dimension.key, *dimension.natural_key)
            .collect()
        )
        assert (
            len(members)
            == len({member[0] for member in members})
            == len({member[1:] for member in members})
        )
    columns = [
        "order_id",
        *(column for attributes in natural_keys.values() for column in attributes),
    ]
    keys_df = (
        warehouse.read("fact_order")
        .filter("order_id is not null")
        .select(*model.FACT_ORDER.keys)
    )
    enriched_df = with_dimension_attributes(
        keys_df, warehouse.snapshot(), natural_keys
    ).select(*columns)
    assert_matches_sql(
        enriched_df,
        f"select {', '.join(columns)} from ({plain_sql.SOLD_ROWS})",
        awkward_dir,
    )


def test_dim_order_keeps_order_without_translated_product(built):
    assert built.read("dim_order").filter("order_id = 'foreign'").collect() == [
        ("foreign", None, "delivered")
    ]


def test_calendar_attributes(built):
    calendar_df = (
        built.read("dim_time").select(built.read("dim_time").columns[2:9]).distinct()
    )
    assert calendar_df.collect() == [(2017, 1, 1, "Jan", 1, 0, "Sun")]


def test_equal_payments_are_deduplicated_except_at_payment_grain(spark, built):
    assert published_top_cities(spark, built.root).collect() == [
        ("north", "x", 1, 40.0),
        ("south", "x", 1, 25.0),
    ]
    assert published_top_cities(spark, built.root, 1, "payment").collect() == [
        ("south", "x", 1, 50.0)
    ]


def test_buyers_are_sorted_with_nulls_last(spark, built):
    actual = published_order_value(spark, built.root).collect()
    assert actual == [("buyer", 1, 25.0, "south", "x"), (None, 2, 20.0, "north", "x")]


def test_won_lead_counts_once_if_seller_has_sales(built):
    assert [row.mql_id for row in built.read("fact_marketing").collect()] == ["won"]
    assert_same_rows(
        built.read("dim_deals").drop("deal_id").collect(), [("x", "x"), (None, None)]
    )
    staging_df = built.read("order_staging")
    assert (
        build_won_leads(built.read("mql_staging"), staging_df, per_sale=True).count()
        == staging_df.count()
    )


def test_integrity_check_counts_are_published(built):
    assert dict(built.read("null_staging_ids").collect()) == dict.fromkeys(
        model.STAGING_IDS, 0
    )
    assert built.read("size_checks").filter("not ok").collect() == [
        ("dim_time", 4, 3, False)
    ]


def test_dashboard_counts_each_payment_and_item_once(spark, source_dir, built):
    version = built.snapshot().version
    summary = dashboard_extracts(spark, source_dir, built.root).collect()
    assert {row.warehouse_version for row in summary} == {
        version
    } and built.snapshot().version == version + 1
    assert built.read("dashboard_months").collect() == [
        (date(2017, 1, 1), 3, 97.0, pytest.approx(97 / 3), 1, 3.75, 1)
    ]
    expected_cities = [
        ("x", "north", 1, 40.0, 40.0, 0, 0.0, 0),
        ("x", "south", 2, 57.0, 28.5, 1, 7.5, 1),
    ]
    assert_same_rows(built.read("dashboard_cities").collect(), expected_cities)
    expected_buyers = [
        (None, "x", "north", 1, 40.0, 40.0, NOON),
        ("buyer", "x", "south", 2, 57.0, 28.5, NOON),
    ]
    assert_same_rows(built.read("dashboard_buyers").collect(), expected_buyers)
    assert built.read("dashboard_payments").collect() == [
        (date(2017, 1, 1), "x", 5, 10 + 30 + 25 + 25 + 7)
    ]
    assert built.read("dashboard_categories").collect() == [
        (date(2017, 1, 1), "x", 4, 4.0, 4.0)
    ]
    assert built.read("dashboard_leads").collect() == [
        (date(2017, 1, 1), "x", 3, 1, 1.0)
    ]


def test_interrupted_build_publishes_nothing_and_retry_matches_clean_build(
    spread_spark, source_dir, built, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr("starloom.plans.facts.add_unsold_products", interrupt)
        warehouse_build(spread_spark, source_dir, warehouse.root, run_id="first")
    assert list(warehouse.snapshot()) == []
    warehouse_build(spread_spark, source_dir, warehouse.root, run_id="first")
    for table in model.TABLES:
        assert_same_rows(warehouse.read(table).collect(), built.read(table).collect())


def test_customer_with_conflicting_cities_fails_build(spark, tmp_path, warehouse):
    customers = [
        *MARKETPLACE["shop_customers"],
        {"customer_id": "n", "customer_city": "elsewhere"},
    ]
    with pytest.raises(ConstraintError, match="2 in dim_customer"):
        warehouse_build(
            spark,
            write_extracts(tmp_path, **MARKETPLACE | {"shop_customers": customers}),
            warehouse.root,
        )
    assert list(warehouse.snapshot()) == []


def test_key_violations_are_counted_per_row_and_null_foreign_keys_are_allowed(
    spark, warehouse
):
    fact = model.FACT_CUM_ORDER
    with warehouse.change() as draft:
        draft.replace(
            "dim_time",
            spark.createDataFrame([(1,), (1,), (None,), (2,)], "time_id long"),
        )
        draft.replace("dim_payments", spark.createDataFrame([(1,)], "payment_id long"))
        draft.replace("dim_order", spark.createDataFrame([("1",)], "order_id string"))
    keys = [(1, 1, "1"), (None, None, None), (9, 9, "1"), (2, 1, "")]
    fact_df = spark.createDataFrame(
        keys, "time_id long, payment_id long, order_id string"
    )
    violations = integrity.count_key_violations(draft, fact.dimensions, {fact: fact_df})
    assert violations == {
        "dim_time": 3,
        "dim_payments": 0,
        "dim_order": 0,
        "fact_cum_order": 2,
    }
    with pytest.raises(ConstraintError):
        integrity.require_filled(draft, "dim_time", ["time_id"])


def test_missing_dimension_member_fails_completeness_check(built):
    staged_sources = read_staged_sources(built.snapshot())
    sellers_df = (
        staged_sources["sellers"]
        .select("seller_id")
        .union(built.spark.sql("select 'lost'"))
    )
    with pytest.raises(ConstraintError, match="dim_seller"):
        integrity.require_complete_dimensions(
            integrity.size_checks(
                built.snapshot(), staged_sources.replacing(sellers=sellers_df)
            )
        )


@pytest.mark.parametrize("job", [warehouse_build, mql_staging, check_columns])
def test_missing_column_raises_schema_error(spark, tmp_path, job):
    deals_path = f"{write_extracts(tmp_path, **MARKETPLACE)}/closed_deals.parquet"
    pq.write_table(pq.read_table(deals_path).drop_columns("has_gtin"), deals_path)
    with pytest.raises(SchemaError, match="has_gtin"):
        job(spark, str(tmp_path))


def test_resent_order_replaces_existing_rows_and_preserves_surrogate_keys(
    spark, source_dir, tmp_path, warehouse
):
    def load_and_collect(delivery_dir: str, delivery_number: int) -> dict[str, list]:
        with warehouse.change() as draft:
            load_batch(draft, Sources.parquet(spark, delivery_dir), delivery_number)
        return {table: draft.read(table).collect() for table in draft}

    corrected = {
        "shop_orders": [
            {"order_id": "split", "customer_id": "n", "order_status": "canceled"}
        ],
        "order_items": [{"order_id": "split", "product_id": "unsold"}],
        "order_payments": [{"order_id": "split", "payment_value": 99.0}],
    }
    second_dir = write_extracts(tmp_path, **MARKETPLACE | corrected)
    first = load_and_collect(source_dir, 1)
    second = load_and_collect(second_dir, 2)
    lines_df = read_order_lines(warehouse.snapshot(), "last_delivery").select(
        "order_id", "product_id", "last_delivery"
    )
    assert_same_rows(
        lines_df.collect(),
        [("split", "unsold", 2), *[("twins", "lamp", 1)] * 2, ("undated", "lamp", 1)],
    )
    assert ("split", None, "canceled") in second["dim_order"]
    assert set(second["dim_payments"]) == {
        *first["dim_payments"],
        (len(first["dim_payments"]) + 1, 1, "x", 1, 99.0),
    }
    for table, rows in load_and_collect(second_dir, 2).items():
        assert_same_rows(rows, second[table])
