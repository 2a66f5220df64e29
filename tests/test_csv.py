"""Tests for CSV round trips and strict loads. All edge-case text and malformed records are synthetic."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from starloom.operators.constraints import ConstraintError
from starloom.plans import order_files, plain_sql
from starloom.plans.build import warehouse_build
from starloom.plans.order_files import (
    ORDER_FILES,
    csv_load_quarantine,
    csv_load_typed,
    split_csv_files,
)
from starloom.sources.csv_files import export_csv, read_csv, write_csv
from starloom.sources.extracts import Sources
from starloom.sources.schemas import BASE_TABLES, INT, TEXT, schema_of
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    NOON,
    make_csv_lines,
    make_csv_record,
    write_csv_file,
    write_extracts,
)


@pytest.fixture(scope="module")
def delivered_dir(spark, awkward_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("delivered")
    sources = Sources.parquet(spark, awkward_dir)
    for table in BASE_TABLES:
        write_csv(sources[table], f"{folder}/{table}.csv")
    return str(folder)


@pytest.fixture
def read(spread_spark):
    return lambda path, schema: read_csv(spread_spark, str(path), schema)


def test_round_trip_preserves_arbitrary_text(spark, tmp_path, read):
    rng = random.Random(1)
    chars = "\"\\,\n\r \t#a'\0\x01\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}\N{GRINNING FACE}"
    texts = [
        None,
        "long " * 100_000,
        *("".join(rng.choices(chars, k=rng.randint(0, 4))) for _ in range(5000)),
    ]
    df = spark.createDataFrame(
        list(zip(texts, rng.sample(texts, len(texts)))), "first string, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read(tmp_path / "out", df.schema).collect(), df.collect())


@pytest.mark.parametrize("table", ["order_items", "closed_deals"])
def test_round_trip_preserves_all_data_types(
    spark, awkward_dir, delivered_dir, read, table
):
    df = Sources.parquet(spark, awkward_dir)[table]
    assert_same_rows(
        read(Path(delivered_dir, f"{table}.csv"), df.schema).collect(), df.collect()
    )


def test_export_writes_standard_csv_and_overwrites_only_previous_exports(
    spark, tmp_path
):
    df = spark.sql(
        """select '01037' a, '' b, string(null) c, ' "x", y' d, timestamp_ntz'2017-01-02 03:04:05' e"""
    )
    export_csv(df.union(df), str(tmp_path), "export")
    assert export_csv(df, str(tmp_path), "export").collect() == df.collect()
    [file] = (tmp_path / "export").rglob("*.csv")
    assert file.read_text() == 'a,b,c,d,e\n01037,"",," ""x"", y",2017-01-02 03:04:05\n'
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 1
    assert len(list(tmp_path.glob("_replaced/export-*/*.csv"))) == 2
    (tmp_path / "foreign").mkdir()
    with pytest.raises(FileExistsError):
        export_csv(df, str(tmp_path), "foreign")


def test_read_preserves_values_from_external_files(tmp_path, read):
    multiline = "line\n" * 10_001
    (tmp_path / "rows.csv").write_bytes(
        f'\ufeffN,City\r\n1,"a\r\nb"\r\n\r\n2.0,5" disk\r\n3,"{multiline}"\r\n4,c'.encode()
    )
    df = read(tmp_path / "rows.csv", schema_of(n=INT, city=TEXT))
    assert_same_rows(
        df.collect(), [(1, "a\r\nb"), (2, '5" disk'), (3, multiline), (4, "c")]
    )


@pytest.mark.parametrize("inner", ["no record", "like,a record"])
def test_read_handles_lines_resembling_records_or_headers(tmp_path, read, inner):
    (tmp_path / "rows.csv").write_text(
        f'zip,city\n1,"a\n{inner}\nb"\nlike,a record\nzip,city\n,\n'
    )
    df = read(tmp_path / "rows.csv", schema_of(zip=TEXT, city=TEXT))
    assert_same_rows(
        df.collect(),
        [("1", f"a\n{inner}\nb"), ("like", "a record"), ("zip", "city"), (None, None)],
    )


def test_read_fails_on_missing_header(tmp_path, read):
    (tmp_path / "rows.csv").write_text("1,a\n2,b")
    with pytest.raises(Exception, match="Wrong header in rows.csv"):
        read(tmp_path / "rows.csv", schema_of(n=INT, city=TEXT)).count()


@pytest.mark.parametrize(
    "text",
    ["city,n\n1,2", "n,city\n1.5,a", "n,city\n1,a,b", "n,city\n1", 'n,city\n1,"a\n'],
)
def test_read_fails_on_header_mismatch_or_malformed_record(tmp_path, read, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match="(Wrong header|Bad record 2) in rows.csv"):
        read(tmp_path / "rows.csv", schema_of(n=INT, city=TEXT)).count()


def test_builds_warehouse_from_csv_extracts(spark, awkward_dir, delivered_dir):
    summary_df = warehouse_build(spark, delivered_dir, source_format="csv")
    assert_matches_sql(summary_df, plain_sql.WAREHOUSE_SUMMARY, awkward_dir)


def test_parses_records_across_split_and_slice_boundaries(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.sources.csv_lines._SLICE_LINES", 7)
    rng, expected = random.Random(1), []
    for name, line_end in {"unix 100%+.csv": "\n", "windows.csv": "\r\n"}.items():
        tokens = ['"', ",", "\n", "\r\n", "a"]
        rows = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3)]
            for _ in range(3000)
        ]
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(rows)
        expected += [(name, line_no, row) for line_no, row in enumerate(rows, 1)]
    actual = split_csv_files(spread_spark, str(tmp_path)).collect()
    assert (
        sorted(
            (name, line_no, next(csv.reader([text]))) for name, line_no, text in actual
        )
        == expected
    )


def test_stray_or_unclosed_quote_does_not_corrupt_other_records(spark, tmp_path):
    records = [
        'a"b',
        "good",
        '"open',
        "good",
        '"two\nlines",x',
        '"never closed',
        *["more"] * 20_000,
        '""',
    ]
    (tmp_path / "torn.csv").write_text("\n".join(records))
    assert [
        row.line_text
        for row in split_csv_files(spark, str(tmp_path)).orderBy("line_no").collect()
    ] == records


def test_folder_load_processes_all_files_and_is_idempotent(spark, tmp_path, warehouse):
    folder = tmp_path / "delivery"
    write_csv_file(
        folder / "good.csv",
        make_csv_record(order_id="", customer_city='"a\r\nb"'),
        make_csv_record(price="2.5"),
    )
    write_csv_file(
        folder / "bad.csv",
        make_csv_record(),
        make_csv_record(customer_city='"open'),
        make_csv_record(),
    )
    write_csv_file(folder / "product_staging_2.csv", 'p,"",1,2,3,4,5,6,,x')
    write_csv_file(folder / "mql_staging.csv")
    expected = [
        ("order_staging", "good.csv", None, 2, 1, 1, 28, 13.5, NOON),
        ("order_staging", "bad.csv", 3, 0, 0, 0, 0, 0.0, None),
        ("product_staging", "product_staging_2.csv", None, 1, 0, 1, 2, 21.0, None),
        ("mql_staging", "mql_staging.csv", None, 0, 0, 0, 0, 0.0, None),
    ]
    for _ in range(2):
        assert_same_rows(
            order_files.csv_folder_load(spark, str(folder), warehouse.root).collect(),
            expected,
        )


def test_load_fails_when_loaded_file_has_new_lines(spark, tmp_path, warehouse):
    write_csv_file(tmp_path / "a.csv", make_csv_record())
    assert csv_load_typed(spark, str(tmp_path), warehouse.root, "csv").count() == 1
    write_csv_file(tmp_path / "a.csv", make_csv_record(), "late and bad")
    with pytest.raises(ConstraintError, match="a.csv"):
        csv_load_typed(spark, str(tmp_path), warehouse.root, "csv")


def test_csv_file_table_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text('count,share,,zip\n007,1,"a,b",01\n-2,,x,02b\n')
    df = order_files.csv_file_table(spark, str(tmp_path), "any.csv")
    assert df.dtypes == [
        ("count", "bigint"),
        ("share", "double"),
        ("column_3", "string"),
        ("zip", "string"),
    ]
    assert_same_rows(df.collect(), [(7, 1.0, "a,b", "01"), (-2, None, "x", "02b")])


def test_load_rejects_files_with_invalid_records_and_is_idempotent(
    spark, tmp_path, warehouse
):
    valid = make_csv_record(
        order_item_id="2.0",
        customer_city='""',
        customer_state="",
        order_approved_at="2016-02-29",
    )
    lines = make_csv_lines("good.csv", valid, valid) + make_csv_lines(
        "bad.csv", valid, make_csv_record(price="ten"), ""
    )
    source_dir = write_extracts(tmp_path, order_csv_lines=lines)
    csv_load_typed(spark, source_dir, warehouse.root)
    loaded_df = csv_load_typed(spark, source_dir, warehouse.root)
    actual_df = loaded_df.select(
        "file_name",
        "order_item_id",
        "customer_city",
        "customer_state",
        "order_approved_at",
    )
    assert_same_rows(
        actual_df.collect(), [("good.csv", 2, "", None, datetime(2016, 2, 29))] * 2
    )
    ledger_df = ORDER_FILES.read_ledger(warehouse.snapshot())
    assert_same_rows(
        ledger_df.collect(), [("good.csv", 2, 0, None, 2), ("bad.csv", 3, 2, 3, 0)]
    )


def test_loads_valid_records_and_quarantines_invalid_with_first_error(
    spark, tmp_path, warehouse
):
    expected_errors = {
        make_csv_record(customer_city='a"b', price="1,5"): ("quoting", None),
        make_csv_record(price="1,5"): ("field_count", None),
        make_csv_record(order_approved_at="2017-02-29", price="ten"): (
            "timestamp",
            "order_approved_at",
        ),
        make_csv_record(order_item_id="2.5"): ("number", "order_item_id"),
        make_csv_record(payment_sequential="2147483648"): (
            "number",
            "payment_sequential",
        ),
        make_csv_record(order_id="i" * 300, seller_city='"' + 'c""' * 50_000 + '"'): (
            "length",
            "seller_city",
        ),
    }
    source_dir = write_extracts(
        tmp_path,
        order_csv_lines=make_csv_lines(
            "mixed.csv", make_csv_record(), *expected_errors
        ),
    )
    quarantined = csv_load_quarantine(spark, source_dir, warehouse.root).collect()
    assert {
        row.line_text: (row.reason, row.column_name) for row in quarantined
    } == expected_errors
    assert [
        row.line_no for row in warehouse.read("order_file_good_records").collect()
    ] == [2]
