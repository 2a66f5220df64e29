"""Tests for incremental refresh on a small hand-written dataset: one interrupted run, then two deliveries."""

from datetime import date
from types import SimpleNamespace

import pytest

from starloom.plans.build import warehouse_build
from starloom.plans.deliveries import read_order_lines
from starloom.plans.refresh import warehouse_refresh
from starloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import (
    MARKETPLACE,
    make_csv_lines,
    make_csv_record,
    write_csv_file,
    write_extracts,
)

NEW_ORDER = make_csv_record(
    order_id="web",
    customer_id="w",
    seller_id="idle",
    product_id="novel",
    payment_value="5",
)
BASE_CHANGE = {"change_seq": 1, "change_date": date(2018, 1, 1)}
FIRST_FILE = make_csv_lines("a.csv", NEW_ORDER, NEW_ORDER, make_csv_record(order_id=""))

FIRST_DELIVERY = {
    "order_csv_lines": [
        *FIRST_FILE,
        *make_csv_lines(
            "b.csv",
            make_csv_record(order_id="refused"),
            "a record corrupted for the test",
        ),
    ],
    "product_changes": [
        BASE_CHANGE | {"product_id": "novel", "product_category_name": "fresh"},
        BASE_CHANGE | {"product_id": "lamp", "change_seq": 2},
    ],
    "customer_moves": [
        BASE_CHANGE | {"customer_id": "n", "customer_city": "east"},
        BASE_CHANGE
        | {"customer_id": "later", "customer_city": "west", "change_seq": 2},
    ],
    "marketing_leads": [{"mql_id": "early"}, {"mql_id": "won", "origin": "fair"}],
    "closed_deals": [{"mql_id": "open", "sdr_id": "new"}, {"mql_id": "earlier still"}],
}
SECOND_DELIVERY = {
    "order_csv_lines": [
        *FIRST_FILE,
        *make_csv_lines(
            "c.csv",
            make_csv_record(order_id="twins", customer_id="later", product_id="unsold"),
        ),
    ]
}


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory) -> SimpleNamespace:
    def interrupt(*_):
        raise InterruptedError

    warehouse = Warehouse(spark)
    base_dir, first_dir, second_dir = (
        write_extracts(tmp_path_factory.mktemp("delivery"), **tables)
        for tables in (MARKETPLACE, FIRST_DELIVERY, SECOND_DELIVERY)
    )
    warehouse_build(spark, base_dir, warehouse.root)
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr("starloom.plans.facts.add_unsold_products", interrupt)
        warehouse_refresh(spark, first_dir, warehouse.root, "monday")
    snapshots = {"stopped": warehouse.snapshot()}
    for state in ("first", "repeated"):
        warehouse_refresh(spark, first_dir, warehouse.root, "monday")
        snapshots[state] = warehouse.snapshot()
    warehouse_refresh(spark, second_dir, warehouse.root, "tuesday")
    snapshots["second"] = warehouse.snapshot()
    return SimpleNamespace(**snapshots)


def count_lines_per_order(snapshot) -> list:
    return (
        read_order_lines(snapshot).groupBy("order_id", "product_id").count().collect()
    )


def test_refresh_is_atomic_and_idempotent(states):
    assert [state.version for state in vars(states).values()] == [1, 2, 2, 3]


def test_new_orders_load_into_facts_without_fan_out_from_product_versions(states):
    expected = [
        ("split", "lamp", 4),
        ("twins", "lamp", 2),
        ("undated", "lamp", 1),
        ("web", "novel", 1),
        (None, "unsold", 1),
    ]
    assert_same_rows(count_lines_per_order(states.first), expected)
    for table in ("order_staging", "temp_order", "fact_cum_order", "dim_order"):
        assert states.first.read(table).filter("order_id = 'web'").count() == 1


def test_resent_order_replaces_existing_rows(states):
    expected = [
        ("split", "lamp", 4),
        ("twins", "unsold", 1),
        ("undated", "lamp", 1),
        ("web", "novel", 1),
    ]
    assert_same_rows(count_lines_per_order(states.second), expected)
    assert (
        states.second.read("fact_cum_order").filter("order_id = 'twins'").count() == 1
    )


def test_each_file_is_recorded_once_in_ledger(states):
    ledger_df = states.second.read("order_file_ledger").select(
        "file_name", "loaded_count"
    )
    assert_same_rows(ledger_df.collect(), [("a.csv", 3), ("b.csv", 0), ("c.csv", 1)])


def test_product_changes_update_history_staging_and_categories(states):
    versions_df = states.second.read("dim_products").select(
        "product_id", "current_flag"
    )
    assert_same_rows(
        versions_df.collect(),
        [("lamp", "N"), ("lamp", "Y"), ("unsold", "Y"), ("novel", "Y")],
    )
    assert states.second.read("product_staging").count() == 4
    assert_same_rows(
        states.second.read("dim_cate_translation").collect(),
        [("x", "x"), ("fresh", "x")],
    )


def test_address_change_is_deferred_for_late_arriving_customer(states):
    cities_df = states.second.read("dim_customer").select("customer_id", "present_city")
    assert dict(cities_df.collect()) == {
        "n": "east",
        "s": "Unknown",
        "w": "Unknown",
        "later": "west",
    }
    updated_df = (
        states.second.read("order_staging")
        .filter("change_date = '2018-01-01'")
        .select("order_id", "customer_city")
    )
    assert set(updated_df.collect()) == {("split", "east"), ("twins", "west")}


def test_leads_and_deals_join_regardless_of_arrival_order(states):
    assert_same_rows(
        states.second.read("fact_marketing").select("mql_id").collect(),
        [("won",), ("won idle",), ("open",), ("early",)],
    )
    assert states.second.read("temp_mql").filter("origin = 'fair'").count() == 1
    assert [deal.mql_id for deal in states.second.read("waiting_deals").collect()] == [
        "earlier still"
    ]


def test_refresh_does_not_rewrite_existing_data_files(states):
    for table in (
        "order_staging",
        "temp_order",
        "fact_order",
        "fact_cum_order",
        "dim_customer",
        "dim_products",
    ):
        assert set(states.stopped.read(table).inputFiles()) <= set(
            states.second.read(table).inputFiles()
        )


def item(order_id: str, item_id: int, product_id: str, price: int = 1) -> str:
    return make_csv_record(
        order_id=order_id,
        order_item_id=str(item_id),
        product_id=product_id,
        price=str(price),
    )


RESENT_FILES = {
    "a.csv": [
        item("cut", 1, "lamp"),
        item("cut", 2, "unsold"),
        item("early", 1, "lamp"),
        item("early", 2, "late", 3),
    ],
    "b.csv": [
        item("cut", 1, "lamp", 5),
        item("cut", 1, "lamp", 6),
        item("cut", 1, "lamp", 6),
        item("", 1, "lamp"),
    ],
}
FIRST_VERSIONS = [
    BASE_CHANGE | {"product_id": "late"},
    BASE_CHANGE | {"product_id": "untranslated", "change_seq": 2},
]


@pytest.mark.parametrize(
    "deliveries",
    [[["a.csv", "b.csv"]], [["a.csv"], ["b.csv"]]],
    ids=["together", "apart"],
)
def test_sales_are_independent_of_file_batching_and_late_arriving_products(
    spark, tmp_path, warehouse, deliveries
):
    warehouse_build(
        spark, write_extracts(tmp_path / "base", **MARKETPLACE), warehouse.root
    )
    for run_id, file_names in enumerate(deliveries):
        delivery_dir = tmp_path / str(run_id)
        write_extracts(
            delivery_dir,
            product_changes=FIRST_VERSIONS if "b.csv" in file_names else [],
        )
        for file_name in file_names:
            write_csv_file(delivery_dir / file_name, *RESENT_FILES[file_name])
        warehouse_refresh(
            spark, str(delivery_dir), warehouse.root, str(run_id), order_format="csv"
        )

    affected_filter = "order_id is null or order_id in ('cut', 'early', 'foreign')"
    expected_sales = [
        ("cut", "lamp", 6.0),
        ("early", "lamp", 1.0),
        ("early", "late", 3.0),
        ("foreign", "untranslated", 1.0),
    ]
    for df, unsold_count in [
        (read_order_lines(warehouse.snapshot()), 1),
        (warehouse.read("temp_order"), 0),
    ]:
        actual_df = df.filter(affected_filter).select("order_id", "product_id", "price")
        assert_same_rows(
            actual_df.collect(),
            expected_sales + [(None, "unsold", None)] * unsold_count,
        )
    avg_prices_df = (
        warehouse.read("fact_cum_order")
        .filter(affected_filter)
        .select("order_id", "avg_price")
    )
    assert_same_rows(
        avg_prices_df.collect(), [("cut", 6.0), ("early", 2.0), ("foreign", 1.0)]
    )
    assert warehouse.read("waiting_order_rows").isEmpty()

    exceptions = [
        ("b.csv", 2, "overruled"),
        ("b.csv", 3, "repeated"),
        ("b.csv", 5, "missing_id"),
    ]
    exceptions += [
        ("a.csv", line, "superseded") for line in (2, 3) if len(deliveries) == 1
    ]
    assert_same_rows(warehouse.read("order_file_exceptions").collect(), exceptions)
