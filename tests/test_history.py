"""Tests for product and customer SCDs: idempotency, late-arriving changes, corrections and stable surrogate keys."""

from datetime import date

import pytest

from starloom.plans import history_repair, plain_sql
from starloom.plans.customer_history import scd3_apply
from starloom.plans.product_history import (
    correct_product,
    load_initial_versions,
    merge_product_changes,
    product_latest_upsert,
    read_product_dimension,
    scd2_apply,
)
from starloom.sources.extracts import Sources
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import MARKETPLACE, write_extracts


@pytest.mark.parametrize("job", [scd2_apply, scd3_apply, product_latest_upsert])
def test_applying_change_feed_is_idempotent(spark, awkward_dir, warehouse, job):
    first_run_rows = job(spark, awkward_dir, warehouse.root).collect()
    assert_same_rows(job(spark, awkward_dir, warehouse.root).collect(), first_run_rows)


def test_overlapping_out_of_order_batches_preserve_history_and_surrogate_keys(
    spark, awkward_dir, warehouse
):
    sources = Sources.parquet(spark, awkward_dir)

    def read_version_keys() -> set:
        return set(
            warehouse.read("dim_products")
            .select("product_unique_id", "product_id", "change_seq")
            .collect()
        )

    load_initial_versions(warehouse, sources)
    for batch_filter in (
        "change_date > '2017-06-01'",
        "change_seq % 2 = 0",
        "change_date <= '2018-01-01'",
    ):
        keys_before = read_version_keys()
        with warehouse.change() as txn:
            merge_product_changes(txn, sources["product_changes"].filter(batch_filter))
        assert keys_before < read_version_keys()
    surrogate_keys = sorted(key for key, _, _ in read_version_keys())
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))
    assert_matches_sql(
        read_product_dimension(warehouse.snapshot()),
        plain_sql.PRODUCT_HISTORY,
        awkward_dir,
    )


def test_late_arriving_change_does_not_overwrite_newer_values(
    spark, tmp_path, warehouse
):
    for seq, change_date, label in [
        (1, date(2018, 5, 1), "newer"),
        (2, date(2017, 5, 1), "older"),
    ]:
        change = {"change_seq": seq, "change_date": change_date}
        feeds = {
            "product_changes": [
                change | {"product_id": "novel", "product_category_name": label}
            ],
            "customer_moves": [change | {"customer_id": "n", "customer_city": label}],
        }
        source_dir = write_extracts(tmp_path / label, **MARKETPLACE, **feeds)
        products_df = product_latest_upsert(spark, source_dir, warehouse.root)
        customers_df = scd3_apply(spark, source_dir, warehouse.root)
    upserted_df = products_df.filter("outcome != 'kept'").select(
        "product_category_name", "outcome"
    )
    assert upserted_df.collect() == [("newer", "inserted")]
    cities_df = customers_df.select("customer_city", "previous_city", "present_city")
    assert_same_rows(
        cities_df.collect(),
        [("north", "north", "newer"), ("south", "Unknown", "Unknown")],
    )


def test_correction_creates_version_preserved_by_later_changes(
    spark, tmp_path, warehouse
):
    change = {
        "change_seq": 5,
        "product_id": "lamp",
        "product_weight_g": 3.0,
        "change_date": date(2018, 1, 1),
    }
    source_dir = write_extracts(tmp_path, **MARKETPLACE, product_changes=[change])
    load_initial_versions(warehouse, Sources.parquet(spark, source_dir))
    correct_product(warehouse, "lamp", {"product_weight_g": 2}, date(2017, 1, 1))
    versions_df = (
        scd2_apply(spark, source_dir, warehouse.root)
        .filter("product_id = 'lamp'")
        .orderBy("product_unique_id")
    )
    assert versions_df.select(
        "product_weight_g", "current_flag", "rowstartdate", "rowenddate"
    ).collect() == [
        (1.0, "N", "2016-01-01", "2017-01-01"),
        (2.0, "N", "2017-01-01", "2018-01-01"),
        (3.0, "Y", "2018-01-01", "9999-12-31"),
    ]
    assert versions_df.select("change_seq").distinct().count() == 3
    for product_id, effective_date in [
        ("lamp", date(2017, 12, 31)),
        ("nothing", date(2019, 1, 1)),
    ]:
        with pytest.raises(LookupError):
            correct_product(
                warehouse, product_id, {"product_weight_g": 4}, effective_date
            )


def test_scd2_repair_persists_complete_valid_history_and_is_idempotent(
    spark, awkward_dir, tmp_path, warehouse
):
    corrupt_df = Sources.parquet(spark, awkward_dir)["product_versions"]
    report_df = history_repair.scd2_repair(spark, awkward_dir, warehouse.root)
    repaired_df = warehouse.read("product_versions")
    assert {row.action for row in report_df.collect()} == {
        "kept",
        "corrected",
        "merged",
        "quarantined",
    }
    surviving_df = corrupt_df.join(
        report_df.filter("surviving_id = product_unique_id"),
        "product_unique_id",
        "left_semi",
    )
    assert_same_rows(
        *(
            df.select(corrupt_df.columns[:11]).collect()
            for df in (repaired_df, surviving_df)
        )
    )
    merges_df = report_df.filter("action = 'merged'").select(
        "product_unique_id", "surviving_id"
    )
    assert_same_rows(
        warehouse.read("product_version_merges").collect(), merges_df.collect()
    )
    null_key_df = corrupt_df.filter("product_id is null")
    assert_same_rows(
        warehouse.read("product_version_quarantine").collect(), null_key_df.collect()
    )

    repaired_df.write.parquet(str(tmp_path / "product_versions.parquet"))
    assert history_repair.scd2_integrity(spark, str(tmp_path)).isEmpty()
    assert (
        history_repair.scd2_repair(spark, str(tmp_path))
        .filter("action != 'kept'")
        .isEmpty()
    )
