"""Streaming results match batch results when input is split, redelivered or interrupted."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom.plans import plain_sql as load_sql
from starloom.sources.files import FileSystemClient
from starloom.sources.warehouse import Warehouse
from starloom.streaming import plain_sql
from starloom.streaming.inboxes import follow_inbox
from starloom.streaming.journal import (
    deduplicate_across_batches,
    run_merge_stream,
    read_feed,
)
from starloom.streaming.lookups import BucketedLookup
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_plan_string,
    watching_writes,
)
from tests.made_up import make_csv_lines, make_csv_record, write_csv_file

FINAL_STATES = {
    "order_csv_lines": load_sql.FILE_LEDGER,
    "order_items": plain_sql.DISTINCT_ORDER_LINES,
    "order_payments": plain_sql.CITY_REVENUE,
    "shop_orders": plain_sql.DAILY_ORDERS,
    "product_changes": load_sql.PRODUCT_HISTORY,
    "customer_moves": load_sql.CUSTOMERS_AFTER_MOVES,
    "marketing_leads": plain_sql.LEAD_STATUS,
}


def write_to_inbox(source_dir: str, table: str, inbox: Path, part: int) -> None:
    """Write the last two thirds of a table to the inbox as part 0, or the first two thirds as part 1."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    third = len(rows) // 3
    part_rows = rows.slice(0, 2 * third) if part else rows.slice(third)
    if table == "order_csv_lines":
        part_rows = rows.filter(
            pc.is_in(rows["file_name"], part_rows["file_name"].combine_chunks())
        )
    (inbox / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(part_rows, inbox / table / ".landing")
    os.rename(inbox / table / ".landing", inbox / table / f"{part}.parquet")


@pytest.mark.parametrize("feed", FINAL_STATES)
def test_stream_matches_batch_after_overlapping_input_and_failed_commit(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, feed
):
    def fail_commit(*_):
        raise InterruptedError

    def write_part(part: int) -> None:
        write_to_inbox(awkward_dir, feed, tmp_path / "inbox", part)
        write_to_inbox(awkward_dir, "closed_deals", tmp_path / "inbox", part)

    def run_stream():
        return follow_inbox(
            spark, awkward_dir, warehouse.root, str(tmp_path / "inbox"), feed
        )

    write_part(0)
    run_stream()
    version = warehouse.snapshot().version
    write_part(1)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileSystemClient, "create_text", fail_commit)
        run_stream()
    assert warehouse.snapshot().version == version and not spark.streams.active
    assert_matches_sql(run_stream(), FINAL_STATES[feed], awkward_dir)
    assert warehouse.snapshot().version == version + 1


def test_each_micro_batch_is_committed_separately(
    spark, awkward_dir, tmp_path, warehouse
):
    for part in (0, 1):
        write_to_inbox(awkward_dir, "sellers", tmp_path, part)
    stream_df = read_feed(
        spark, "sellers", str(tmp_path / "sellers"), files_per_batch=1
    )
    for _ in range(2):
        run_merge_stream(
            warehouse,
            "sellers",
            stream_df,
            lambda txn, batch_df: txn.append("sellers", batch_df),
        )
    row_counts = [
        warehouse.snapshot(version).read("sellers").count() for version in (1, 2, None)
    ]
    assert row_counts in ([10, 18, 18], [8, 18, 18])


def test_running_stream_merges_files_as_they_arrive(
    spark, awkward_dir, tmp_path, warehouse
):
    batch_sizes = []

    def merge_batch(_, batch_df) -> None:
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError
        write_to_inbox(awkward_dir, "sellers", tmp_path, 1)

    write_to_inbox(awkward_dir, "sellers", tmp_path, 0)
    with pytest.raises(InterruptedError):
        run_merge_stream(
            warehouse,
            "sellers",
            read_feed(spark, "sellers", str(tmp_path / "sellers")),
            merge_batch,
            every="1 second",
        )
    assert batch_sizes == [10, 8]


def test_batches_are_merged_exactly_once_across_sink_log_compactions(
    spark, tmp_path, warehouse
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "2")
    (tmp_path / "inbox").mkdir()
    for seller_ids in (range(3), range(3, 5)):
        for seller_id in seller_ids:
            pq.write_table(
                pa.table({"seller_id": [str(seller_id)]}),
                tmp_path / "inbox" / f"{seller_id}.parquet",
            )
        stream_df = read_feed(
            session, "sellers", str(tmp_path / "inbox"), files_per_batch=1
        )
        run_merge_stream(
            warehouse,
            "sellers",
            stream_df,
            lambda txn, batch_df: txn.append("sellers", batch_df),
        )
    assert sorted(row.seller_id for row in warehouse.read("sellers").collect()) == list(
        "01234"
    )
    assert warehouse.snapshot().notes == {"stream_sellers": {"batch": 4, "files": 5}}


def test_corrupt_file_spanning_multiple_parts_loads_no_rows(spark, tmp_path, warehouse):
    lines = make_csv_lines(
        "long.csv", *[make_csv_record()] * 9, "a record corrupted for the test"
    )
    (tmp_path / "order_csv_lines").mkdir()
    for part, rows in enumerate([lines[:5], lines[5:]]):
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "order_csv_lines" / f"{part}.parquet"
        )
    ledger_df = follow_inbox(
        spark,
        "unused",
        warehouse.root,
        str(tmp_path),
        "order_csv_lines",
        files_per_batch=1,
    )
    assert ledger_df.collect() == [("long.csv", 10, 1, 11, 0)]


def test_raw_csv_files_are_ingested_atomically(spark, tmp_path, warehouse):
    files = {
        "good [1].csv": [make_csv_record(customer_city='"two\nlines"')] * 2,
        "bad.csv": [make_csv_record(), "corrupted"],
    }
    for name, records in files.items():
        write_csv_file(tmp_path / "order_files" / name, *records)
        ledger_df = follow_inbox(
            spark,
            "unused",
            warehouse.root,
            str(tmp_path),
            "order_files",
            files_per_batch=1,
        )
    assert_same_rows(
        ledger_df.collect(), [("good [1].csv", 2, 0, None, 2), ("bad.csv", 2, 1, 3, 0)]
    )
    assert warehouse.read("order_file_records").count() == 2


def test_deduplication_with_late_row_scans_only_batch_dates(spark, warehouse):
    df = spark.range(1000).selectExpr("id", "date'2016-01-01' + int(id) as day")
    written_dfs = []
    with warehouse.change() as txn:
        deduplicate_across_batches(txn, "seen", df.filter("id < 999"), ["id"], "day")
        with watching_writes(lambda written_df, _: written_dfs.append(written_df)):
            new_df = deduplicate_across_batches(
                txn, "seen", df.filter("id in (3, 999)"), ["id"], "day"
            )
    assert new_df.collect() == [(date(2018, 9, 26), 999)]
    scanned_partitions = {
        Path(file).parent.name
        for file in written_dfs[-1].inputFiles()
        if "/seen/" in file
    }
    assert scanned_partitions == {
        "partition=201601",
        "partition=201809",
    } and "In(day, [" in get_plan_string(written_dfs[-1])


def test_bucketed_lookup_shuffles_only_batch_even_without_catalog_entry(
    spread_spark, warehouse
):
    lookup = BucketedLookup("squares", "id")
    with Warehouse(spread_spark, warehouse.root).change() as txn:
        lookup.store(
            txn, spread_spark.range(1000).selectExpr("id", "id * id as square")
        )
    spread_spark.sql(f"drop table {txn.notes['squares']['table']}")
    joined_df = lookup.join(txn, spread_spark.range(998, 1002))
    assert get_plan_string(joined_df).count("Exchange") == 1
    assert_same_rows(joined_df.collect(), [(998, 998**2), (999, 999**2)])
