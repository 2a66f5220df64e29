"""Tests for atomic multi-table commits and the scratch directory."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from starloom.adhoc.work_tables import insert_rows
from starloom.plans import upkeep
from starloom.plans.listings import sort_rows
from starloom.session import run_in_parallel
from starloom.sources import scratch
from starloom.sources.schemas import LONG, TEXT, SchemaError, schema_of
from tests.comparing import assert_same_rows


def test_interrupted_transaction_commits_nothing(spark, warehouse):
    warehouse.store("first", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.replace("first", spark.range(5))
        txn.replace("second", spark.range(5))
        assert warehouse.read("first").count() == 1
        raise InterruptedError
    assert list(warehouse.snapshot()) == ["first"]
    assert warehouse.read("first").count() == 1


def test_earlier_snapshots_remain_readable(spark, warehouse):
    warehouse.store("numbers", spark.range(1))
    warehouse.store("numbers", spark.range(2))
    assert [
        warehouse.snapshot(version).read("numbers").count() for version in (1, 2, None)
    ] == [1, 2, 2]


def test_snapshot_defaults_to_latest_version(warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.notes["seen"] = version
        assert (warehouse.snapshot().version, warehouse.snapshot().notes) == (
            version,
            {"seen": version},
        )


def test_second_of_two_concurrent_commits_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as txn:
        txn.replace("numbers", spark.range(1))
        warehouse.store("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_restarted_run_reuses_completed_tables_and_rewrites_partial_ones(
    spark, warehouse
):
    failing_df = spark.range(4).select(
        expr("if(id < 3, id, raise_error('lost'))").alias("id")
    )
    with pytest.raises(Exception, match="lost"), warehouse.change("night") as txn:
        txn.replace("finished", spark.range(3))
        txn.replace("torn", failing_df)
    with warehouse.change("night") as txn:
        txn.replace("finished", failing_df)
        txn.replace("torn", spark.range(4))
    assert [warehouse.read(table).count() for table in ("finished", "torn")] == [3, 4]


def test_upsert_of_random_ids_writes_only_changed_rows(spark, warehouse):
    initial_df = spark.range(0, 32_000, numPartitions=32).selectExpr(
        "md5(string(nullif(id, 0))) as id", "id as state"
    )
    initial_files = set(warehouse.store("rows", initial_df).inputFiles())
    updates_df = initial_df.filter("state % 1000 = 0").withColumn(
        "state", lit(-1).cast("long")
    )
    with warehouse.change() as txn:
        txn.upsert("rows", updates_df, updates_df.select("id"))
    result_df = warehouse.read("rows")
    assert initial_files < set(result_df.inputFiles())
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).glob("rows/v2.*/*.parquet")
        )
        == 2 * 32
    )
    assert_same_rows(
        result_df.collect(),
        initial_df.filter("state % 1000 != 0").union(updates_df).collect(),
    )
    with pytest.raises(LookupError, match="compact"):
        warehouse.snapshot().paths("rows")


def test_upserts_on_different_keys_interleave_with_appends_and_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starloom.sources.warehouse.UPSERTS_PER_COMPACTION", 3)
    expected = []
    for step, key in enumerate("aababaa"):
        df = spark.range(3).selectExpr(
            f"(id + {step}) % 5 as a", f"(id * {step}) % 7 as b", f"{step} as step"
        )
        with warehouse.change() as txn:
            upserted = txn.upsert("rows", df, df.select(key)).collect()
            appended = txn.append("rows", df.filter("a = 1")).collect()
        expected = (
            [
                row
                for row in expected
                if row[key] not in {new_row[key] for new_row in upserted}
            ]
            + upserted
            + appended
        )
        assert_same_rows(warehouse.read("rows").collect(), expected)
    assert all("/v1." not in file for file in warehouse.read("rows").inputFiles())
    assert all(
        "/v7." not in folder for folder in warehouse.unused_folders(keep_versions=1)
    )


def test_default_fills_existing_rows_and_omitted_columns_but_not_explicit_nulls(
    spark, warehouse
):
    warehouse.store("rows", spark.range(1))
    with warehouse.change() as txn:
        txn.add_column("rows", "city", TEXT, "'Unknown'")
    insert_rows(warehouse, "rows", [{"id": 1}])
    result_df = insert_rows(warehouse, "rows", [{"city": None, "id": 2}])
    assert_same_rows(result_df.collect(), [(0, "Unknown"), (1, "Unknown"), (2, None)])
    assert result_df.filter("city = 'Unknown'").count() == 2


@pytest.mark.parametrize("column", ["1L as other", "'text' as id"])
def test_append_rejects_schema_mismatch(spark, warehouse, column):
    with warehouse.change() as txn:
        txn.create("rows", schema_of(id=LONG))
    with pytest.raises(SchemaError), warehouse.change() as txn:
        txn.append("rows", spark.sql(f"select {column}"))
    assert warehouse.read("rows").collect() == []


@pytest.mark.parametrize("cluster_by", [None, "id"])
def test_compaction_preserves_rows_and_defaults_and_leaves_old_folders_unused(
    spark, warehouse, cluster_by
):
    with warehouse.change() as txn:
        for start in range(3):
            txn.append("rows", spark.range(start, start + 2))
        txn.add_column("rows", "city", TEXT, "'Unknown'")
    compacted_df = upkeep.compact_table(spark, warehouse.root, "rows", cluster_by)
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(
        compacted_df.collect(),
        upkeep.read_table(spark, warehouse.root, "rows", version=1).collect(),
    )
    assert (
        insert_rows(warehouse, "rows", [{"id": 9}]).filter("city = 'Unknown'").count()
        == 7
    )
    assert upkeep.list_tables(spark, warehouse.root).collect() == [("rows", 7)]
    with warehouse.change() as open_txn:
        open_txn.replace("unpublished", spark.range(1))
        assert upkeep.unused_folders(spark, warehouse.root, keep_versions=3).isEmpty()
        assert warehouse.unused_folders(keep_versions=2) == txn.paths("rows")


def test_listing_is_sorted_within_and_across_files(spread_spark, small_dir, warehouse):
    sort_rows(spread_spark, small_dir, warehouse.root)
    files = sorted(
        Path(*warehouse.snapshot().paths("sorted_order_items")).glob("*.parquet")
    )
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
    assert [
        row.sort_position
        for row in warehouse.read("sorted_order_items_preview").collect()
    ] == [1, 2, 3, 4, 5]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch.new_scratch_path(spark, "test")).is_relative_to(checkpoint_dir)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_parallel_steps_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> str:
        sc.setLocalProperty("test.step", sc.getLocalProperty("test.step") + name)
        barrier.wait()
        return sc.getLocalProperty("test.step")

    sc.setLocalProperty("test.step", "load ")
    assert run_in_parallel(spark, [lambda: run_step("a"), lambda: run_step("b")]) == [
        "load a",
        "load b",
    ]
