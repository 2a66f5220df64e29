"""Tests for the shuffle and write volume of loads when no table is small enough to broadcast."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import bloom_prefilter
from starloom.plans.build import warehouse_build
from starloom.plans.facts import find_rows_with_unmatched_product
from starloom.plans.staging import (
    ORDER_TABLES,
    OrderSides,
    filter_sources_by_orders,
    build_order_staging,
)
from starloom.reports.dashboard import build_dashboard_tables
from starloom.sources.csv_files import read_csv, write_csv
from starloom.sources.extracts import Sources
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.streaming.journal import deduplicate_across_batches, read_feed
from starloom.streaming.loads import stream_order_items
from tests.comparing import (
    assert_same_rows,
    get_plan_string,
    get_total_shuffle_bytes,
    watching_writes,
)
from tests.made_up import MARKETPLACE, write_extracts


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    bytes_before = get_total_shuffle_bytes(spark)
    action()
    return get_total_shuffle_bytes(spark) - bytes_before


def measure_query_shuffle_bytes(df: DataFrame) -> int:
    return measure_shuffle_bytes(
        df.sparkSession, df.write.format("noop").mode("append").save
    )


def make_wide_rows(spark: SparkSession, num_rows: int = 5000) -> DataFrame:
    text_expr = "sha2(string(id), 512) || sha2(string(~id), 512) as text"
    return spark.range(num_rows).selectExpr("nullif(id, 0) as id", text_expr)


def test_rewriting_few_rows_does_not_shuffle_full_table(spread_spark):
    df = make_wide_rows(spread_spark)
    keys_df = spread_spark.sql("values (1), (2), (null) as keys(id)")
    with Warehouse(spread_spark).change() as txn:
        txn.replace("wide", df)
        txn.upsert("wide", df.limit(0), df.filter("id = 2").select("id"))
        shuffle_bytes = measure_shuffle_bytes(
            spread_spark,
            lambda: txn.rewrite(
                "wide", lambda matched_df: matched_df.select("id"), keys_df
            ),
        )
    assert shuffle_bytes < measure_query_shuffle_bytes(df.repartition("id")) / 10
    assert_same_rows(
        txn.read("wide").filter("text is null").collect(), [(1, None), (None, None)]
    )
    assert txn.read("wide").count() == 4999


def test_undersized_bloom_filter_has_no_false_negatives(spread_spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.joins._SIEVE_BITS", 8)
    filtered_df = bloom_prefilter(
        spread_spark.range(1000), spread_spark.range(0, 1000, 7), "id"
    )
    assert set(range(0, 1000, 7)) < {row.id for row in filtered_df.collect()}
    assert filtered_df.count() == filtered_df.distinct().count() < 1000


def test_stored_ids_are_compressed(spark, warehouse):
    warehouse.store("wide", make_wide_rows(spark))
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 0.7 * 5000 * 256
    )


def test_deduplicates_within_and_across_batches_in_one_shuffle(spread_spark):
    df = make_wide_rows(spread_spark).selectExpr("*", "date'2017-01-01' as day")
    batch_df = materialize(df.union(df.filter("id between 5 and 20")))
    new_dfs = []
    with Warehouse(spread_spark).change() as txn:
        deduplicate_across_batches(
            txn, "seen", df.filter("id < 10 or id is null"), ["id"], "day"
        )
        # Exclude the append from the measurement: partitioning new rows by month adds its own shuffle.
        with patch.object(
            txn, "append", lambda _, new_df: new_dfs.append(materialize(new_df))
        ):
            shuffle_bytes = measure_shuffle_bytes(
                spread_spark,
                lambda: deduplicate_across_batches(
                    txn, "seen", batch_df, ["id"], "day"
                ),
            )
        txn.append("seen", *new_dfs)
    assert shuffle_bytes < 1.5 * measure_query_shuffle_bytes(df.repartition("id"))
    assert_same_rows(txn.read("seen").select(*df.columns).collect(), df.collect())


def test_item_stream_detects_hot_payment_keys_on_unjoined_extracts(
    spread_spark, tmp_path, monkeypatch
):
    scanned_dfs = []
    monkeypatch.setattr(
        "starloom.operators.joins.hot_keys", lambda df, _: scanned_dfs.append(df) or {}
    )
    sources = Sources.parquet(spread_spark, write_extracts(tmp_path, **MARKETPLACE))
    (tmp_path / "inbox").mkdir()
    items_df = read_feed(spread_spark, "order_items", str(tmp_path / "inbox"))
    stream_order_items(Warehouse(spread_spark), sources, items_df)
    plans = [get_plan_string(df) for df in scanned_dfs if "payment_type" in df.columns]
    assert plans and not any("Join" in plan for plan in plans)


def test_dashboard_resolves_item_and_payment_dates_without_order_id_join(
    spark, spread_spark, warehouse, tmp_path
):
    warehouse_build(spark, write_extracts(tmp_path, **MARKETPLACE), warehouse.root)
    tables = build_dashboard_tables(Warehouse(spread_spark, warehouse.root).snapshot())
    for name in ("dashboard_payments", "dashboard_categories"):
        plan = get_plan_string(tables[name])
        assert "Join [time_id" in plan and "Join [order_id" not in plan


def test_filtering_sources_excludes_other_orders_without_shuffle(spread_spark):
    df = spread_spark.range(500).selectExpr(
        "string(id) as order_id", "string(-id) as customer_id"
    )
    filtered_sources = filter_sources_by_orders(
        Sources.of(**dict.fromkeys(ORDER_TABLES, df)), df.filter("order_id = '3'")
    )
    for table in ("order_items", "order_payments", "shop_customers"):
        assert [row.order_id for row in filtered_sources[table].collect()] == ["3"]
        assert measure_query_shuffle_bytes(filtered_sources[table]) == 0


def test_finding_unmatched_products_avoids_full_shuffle_of_items_and_payments(
    spread_spark,
):
    df = make_wide_rows(spread_spark)
    items_df = df.selectExpr(
        "id as order_id",
        "if(id < 3, -id, id % 10) as product_id",
        "text as seller_city",
    )
    payments_df = df.selectExpr("id as order_id", "text as customer_city")
    sides = OrderSides(items_df, payments_df, {}, {})
    products_df = spread_spark.range(20).toDF("product_id")
    unmatched_rows = []
    shuffle_bytes = measure_shuffle_bytes(
        spread_spark,
        lambda: unmatched_rows.extend(
            find_rows_with_unmatched_product(sides, products_df).collect()
        ),
    )
    assert sorted((row.order_id, row.product_id) for row in unmatched_rows) == [
        (1, -1),
        (2, -2),
    ]
    assert shuffle_bytes < measure_query_shuffle_bytes(df.repartition("id")) / 10


def test_dropping_unpaid_items_does_not_reshuffle_all_items(spread_spark):
    ids_df = spread_spark.range(5000).selectExpr(
        "id as order_id", "id as customer_id", "id as seller_id"
    )
    items_df = make_wide_rows(spread_spark).selectExpr(
        "id as order_id", "coalesce(id, 0) as seller_id", "text as product_id"
    )
    sources = Sources.of(
        shop_orders=ids_df.drop("seller_id"),
        order_items=items_df,
        order_payments=ids_df.select("order_id").filter("order_id != 7"),
        shop_customers=ids_df.select("customer_id"),
        sellers=ids_df.select("seller_id"),
    )
    staged_dfs = []
    shuffle_bytes = measure_shuffle_bytes(
        spread_spark, lambda: staged_dfs.extend(OrderSides.staged(sources)[:2])
    )
    assert shuffle_bytes < 1.7 * measure_query_shuffle_bytes(
        items_df.repartition("seller_id")
    )
    for staged_df in staged_dfs:
        assert_same_rows(
            staged_df.select("order_id").collect(),
            [(order_id,) for order_id in range(1, 5000) if order_id != 7],
        )


def test_multiline_csv_field_does_not_copy_or_shuffle_whole_file(spark, tmp_path):
    df = make_wide_rows(spark).union(spark.sql(r"select -1, 'two\nlines'"))
    written_paths = []
    actual_rows = []
    write_csv(df.coalesce(1), csv_dir := str(tmp_path / "rows"))
    with watching_writes(lambda _, path: written_paths.append(Path(path))):
        total_bytes = measure_shuffle_bytes(
            spark,
            lambda: actual_rows.extend(read_csv(spark, csv_dir, df.schema).collect()),
        )
    total_bytes += sum(
        file.stat().st_size for path in written_paths for file in path.glob("*.parquet")
    )
    assert total_bytes < measure_query_shuffle_bytes(df.repartition("id")) / 10
    assert_same_rows(actual_rows, df.collect())


def test_staging_shuffles_payments_by_order_only_once(spread_spark, tmp_path):
    plan = get_plan_string(
        build_order_staging(
            Sources.parquet(spread_spark, write_extracts(tmp_path, **MARKETPLACE))
        )
    )
    # One shuffle for each of the five extracts, plus one each for the item-seller and order-customer join results.
    assert plan.count("Exchange") == 7
