"""Helpers for comparing Spark results with DuckDB reference queries over the same extracts."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from starloom.plans.model import DIMENSIONS
from starloom.sources.schemas import INPUTS

SURROGATE_KEYS = tuple(
    dimension.key for dimension in DIMENSIONS if dimension.has_surrogate
)


def run_reference_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUTS:
            connection.execute(
                f"create view {table} as from read_parquet('{source_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that columns, types and rows match the reference query, ignoring surrogate keys it omits."""
    expected = run_reference_sql(sql, source_dir)
    found = df.drop(
        *(key for key in SURROGATE_KEYS if key not in expected.column_names)
    ).toArrow()
    columns = [(field.name, str(field.type)) for field in found.schema]
    assert columns == [
        (field.name, str(field.type)) for field in expected.schema
    ], f"{columns} for {expected.schema}"
    assert_same_rows(to_tuples(found), to_tuples(expected))


def get_plan_string(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def execute_and_get_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_plan_string(df)


@contextmanager
def watching_writes(watch: Callable[[DataFrame, str], None]) -> Iterator[None]:
    """Call ``watch`` with the DataFrame and output path before every Parquet write."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer: DataFrameWriter, path: str, **options) -> None:
        watch(writer._df, path)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", patched_write):
        yield


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its stages read from files."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
