"""Tests for how many times loads scan each table when none is small enough to broadcast."""

from collections.abc import Callable
from unittest.mock import patch

import pytest

from starloom.operators import joins
from starloom.plans import integrity, model, plain_sql
from starloom.plans.build import warehouse_build
from starloom.plans.deliveries import warehouse_incremental_load
from starloom.plans.staging import ORDER_TABLES, OrderSides, read_staged_sources
from starloom.sources.csv_files import read_csv
from starloom.sources.extracts import Sources
from starloom.sources.schemas import DOUBLE, INT, TEXT, schema_of
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Snapshot, Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    largest_task_share,
    get_plan_string,
    measure_rows_read,
)
from tests.made_up import MARKETPLACE, write_extracts


def get_separately_sampled_keys(action: Callable[[], object]) -> set:
    """Run ``action`` and return the join keys whose lookups ran their own count and sample to detect hot keys."""
    with patch.object(joins, "hot_keys", wraps=joins.hot_keys) as hot_keys_spy:
        action()
    return {call.args[1] for call in hot_keys_spy.call_args_list}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("marketplace"), **MARKETPLACE)


@pytest.fixture(scope="module")
def build_run(spread_spark, source_dir) -> tuple[Snapshot, set]:
    warehouse = Warehouse(spread_spark)
    sampled_keys = get_separately_sampled_keys(
        lambda: warehouse_build(spread_spark, source_dir, warehouse.root)
    )
    return warehouse.snapshot(), sampled_keys


@pytest.fixture(scope="module")
def built(build_run) -> Snapshot:
    return build_run[0]


def test_build_lookups_share_key_samples(build_run):
    assert build_run[1] == {"order_id", model.DIM_DEALS.natural_key}


def test_incremental_load_shares_key_samples_and_keeps_null_and_duplicate_rows(
    spread_spark, awkward_dir
):
    warehouse, results = Warehouse(spread_spark), []

    def load() -> None:
        results.append(
            warehouse_incremental_load(spread_spark, awkward_dir, warehouse.root)
        )

    assert get_separately_sampled_keys(load) == {"order_id"}
    columns = [
        "order_id",
        "seller_id",
        "order_purchase_timestamp",
        "payment_value",
        "product_id",
    ]
    sales_df = results[0].filter("order_id is not null").select(*columns)
    assert_matches_sql(
        sales_df,
        f"select {', '.join(columns)} from ({plain_sql.SOLD_ROWS})",
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.read(model.DIM_SELLER.name), plain_sql.SELLER_MEMBERS, awkward_dir
    )


def test_single_sample_detects_hot_keys_for_multiple_lookups(spread_spark):
    columns = [
        "if(id % 2 = 0, 0, id) as half",
        "if(id % 3 = 0, null, string(id)) as third",
        "id",
    ]
    df = materialize(spread_spark.range(6000).selectExpr(*columns))
    join_keys = ["half", "third", ("half", "id")]
    sample = joins.KeySample(df, join_keys)
    actual = []
    assert (
        measure_rows_read(
            spread_spark, lambda: actual.extend(map(sample.hot_keys, join_keys))
        )
        == 2 * 6000
    )
    assert actual == [joins.hot_keys(df, join_key) for join_key in join_keys]
    assert [bool(hot_keys) for hot_keys in actual] == [True, True, False]
    joined_df = joins.lookup_join(
        df, spread_spark.range(6000).toDF("half"), "half", like=sample
    )
    assert largest_task_share(joined_df) < 0.4
    assert_same_rows(joined_df.collect(), df.collect())


def test_lookup_join_skips_sampling_for_small_table(spark):
    df = materialize(spark.range(100))
    assert (
        measure_rows_read(
            spark,
            lambda: joins.lookup_join(df, df, "id", like=joins.KeySample(df, ["id"])),
        )
        == 0
    )


def test_staging_counts_items_once_for_both_hot_key_checks(spread_spark, empty_dir):
    items_df = materialize(
        spread_spark.range(1000).selectExpr(
            "string(id) as order_id", "string(id) as seller_id"
        )
    )
    sources = Sources.parquet(spread_spark, empty_dir).replacing(order_items=items_df)
    assert measure_rows_read(spread_spark, lambda: OrderSides.of(sources)) == 3 * 1000


def test_summary_scans_each_table_once(spread_spark, built):
    row_counts = {table: built.read(table).count() for table in model.TABLES}
    summary = []
    rows_read = measure_rows_read(
        spread_spark,
        lambda: summary.extend(integrity.validate_and_summarize(built).collect()),
    )
    assert {row.table_name: row.row_count for row in summary} == row_counts
    assert rows_read == sum(row_counts.values())


def test_size_checks_scan_each_staging_table_once(spread_spark, built):
    tables = [
        *model.STAGING_IDS,
        *(dimension.name for dimension in integrity.SIZE_CHECKED_DIMENSIONS),
    ]
    rows_read = measure_rows_read(
        spread_spark, integrity.size_checks(built, read_staged_sources(built)).collect
    )
    assert rows_read == sum(built.read(table).count() for table in tables)


def test_size_checks_count_distinct_non_null_keys_per_column(spread_spark, built):
    df = spread_spark.sql(
        "values ('a', 'a', null), ('a', '', null), (null, 'b', string(null))"
    )
    order_tables = dict.fromkeys(
        ORDER_TABLES, df.toDF("order_id", "customer_id", "seller_id")
    )
    checks_df = integrity.size_checks(
        built, read_staged_sources(built).replacing(**order_tables)
    )
    expected = dict(checks_df.select("table_name", "expected").collect())
    assert [
        expected[table] for table in ("dim_order", "dim_customer", "dim_seller")
    ] == [1, 3, 0]


def test_multiline_field_does_not_rescan_single_line_records(spread_spark, tmp_path):
    (file := tmp_path / "rows.csv").write_text(
        "n,city\n" + "1,north\n" * 5000 + '2,"two\nlines"\n,\n\n3,""\n'
    )
    schema, actual = schema_of(n=INT, city=TEXT), []
    rows_read = measure_rows_read(
        spread_spark,
        lambda: actual.extend(read_csv(spread_spark, str(file), schema).collect()),
    )
    assert_same_rows(
        actual, [(1, "north")] * 5000 + [(2, "two\nlines"), (None, None), (3, "")]
    )
    assert rows_read < 4.1 * 5000


def test_unquoted_field_is_cast_once(spark, tmp_path):
    (file := tmp_path / "rows.csv").write_text("price,city\n1.5,north\n")
    df = read_csv(spark, str(file), schema_of(price=DOUBLE, city=TEXT))
    assert get_plan_string(df).partition("FileScan text")[0].count("try_cast(") == 1
    assert df.collect() == [(1.5, "north")]


def test_malformed_record_in_later_split_reports_record_number(spread_spark, tmp_path):
    # The last record is deliberately malformed.
    (file := tmp_path / "rows.csv").write_text(
        'n,city\n2,"two\nlines"\n' + "1,north\n" * 5000 + "one,north\n"
    )
    with pytest.raises(Exception, match="Bad record 5003 in rows.csv"):
        read_csv(spread_spark, str(file), schema_of(n=INT, city=TEXT)).count()
