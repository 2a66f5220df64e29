"""Casting, validation and schema inference for CSV files loaded as one row per record.

The input has ``file_name``, ``line_no`` (1 is the header) and ``line_text``. Records are validated
independently and only aggregates are computed per file, so files may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.functions.csv_fields import (
    INTEGER,
    NUMBER,
    unquote_field_sql,
    is_invalid_value_sql,
    split_record,
    cast_field_sql,
)
from starloom.operators.joins import balanced_join
from starloom.sources.schemas import DOUBLE, INT, TEXT, TIME, max_length
from starloom.sources.scratch import materialize

_ERROR_REASONS = {TIME: "timestamp", DOUBLE: "number", INT: "number", TEXT: "length"}


def with_fields(lines: DataFrame, *, stray_quotes: bool = False) -> DataFrame:
    """Add a ``fields`` column by applying ``split_record`` to each record."""
    fields = split_record(col("line_text"), stray_quotes=stray_quotes)
    # The generator blocks predicate pushdown, so each record is split once rather than once per field check.
    return lines.select("*", explode(array(fields)).alias("fields"))


def _with_field_texts(lines: DataFrame, schema: StructType) -> DataFrame:
    unquoted_exprs = [
        f"{unquote_field_sql(f'get(fields, {position})')} as {name}"
        for position, name in enumerate(schema.names)
    ]
    return with_fields(lines).selectExpr("*", *unquoted_exprs)


def _with_validation_error(
    lines: DataFrame, schema: StructType, whole_seconds: bool
) -> DataFrame:
    """Add ``fault``: the reason and column of the first validation error, or null for headers and valid records."""
    checks = [
        ("fields is null", "quoting", "null"),
        (f"size(fields) != {len(schema)}", "field_count", "null"),
    ]
    for field in schema:
        condition = is_invalid_value_sql(
            field.name, field.dataType, max_length(field.name), whole_seconds
        )
        checks.append((condition, _ERROR_REASONS[field.dataType], f"'{field.name}'"))
    when_clauses = " ".join(
        f"when {condition} then struct('{reason}' as reason, {column} as column_name)"
        for condition, reason, column in checks
    )
    error_sql = f"case when line_no = 1 then null {when_clauses} end as fault"
    return _with_field_texts(lines, schema).selectExpr(*lines.columns, error_sql)


def find_invalid_records(
    lines: DataFrame, schema: StructType, *, whole_seconds: bool = False
) -> DataFrame:
    """Return the records that fail schema validation, each with its error reason and first invalid column."""
    invalid_records = _with_validation_error(lines, schema, whole_seconds).filter(
        "fault is not null"
    )
    return invalid_records.select(
        "file_name", "line_no", "fault.reason", "fault.column_name", "line_text"
    )


def checksum() -> Column:
    """Return an aggregate checksum for detecting whether two deliveries of a file have the same content."""
    return bit_xor(xxhash64("line_no", "line_text")).alias("checksum")


def summarize_file_validation(
    lines: DataFrame, schema: StructType, *, whole_seconds: bool = False
) -> DataFrame:
    """Return ``record_count``, ``bad_count``, ``first_bad_line`` and ``checksum`` for each file."""
    return (
        _with_validation_error(lines, schema, whole_seconds)
        .groupBy("file_name")
        .agg(
            expr("count_if(line_no != 1) as record_count"),
            expr("count(fault) as bad_count"),
            expr("min(if(fault is null, null, line_no)) as first_bad_line"),
            checksum(),
        )
    )


def cast_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Cast already validated records to ``schema``, matching fields by position."""
    cast_exprs = [
        f"{cast_field_sql(field.name, field.dataType)} as {field.name}"
        for field in schema
    ]
    return _with_field_texts(lines.filter("line_no != 1"), schema).selectExpr(
        "file_name", "line_no", *cast_exprs
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the row count, missing count and inferred type (integer, float or text) per file and column.

    Records with malformed quoting or a different field count from their header are skipped. A column with a
    missing value cannot be integer, and a single nonconforming value widens the type. ``loaded_type`` is the
    SQL type used to load the column, which is STRING for integers beyond 64 bits.
    """
    parsed_records = with_fields(lines).filter("fields is not null")
    cells = parsed_records.selectExpr(
        "file_name",
        "line_no",
        "size(fields) as width",
        "posexplode(fields) as (position, field)",
    ).withColumn("text", expr(unquote_field_sql("field")))
    key_cols = ["file_name", "width", "position"]
    column_stats = (
        cells.filter("line_no != 1")
        .groupBy(*key_cols)
        .agg(
            expr("count(*) as records"),
            expr("count_if(text != '') as present"),
            expr(f"count_if(text rlike r'{INTEGER}') as integers"),
            expr(f"count_if(text rlike r'{NUMBER}') as numbers"),
            expr(
                f"any(length(text) > 18 and text rlike r'{INTEGER}' and try_cast(text as bigint) is null) as too_large"
            ),
        )
    )
    return balanced_join(
        cells.filter("line_no = 1"), column_stats, key_cols, "left"
    ).selectExpr(
        "file_name",
        "position + 1 as column_position",
        "nullif(text, '') as column_name",
        "coalesce(records, 0) as row_count",
        "coalesce(records - present, 0) as missing_count",
        "case when integers = records then 'integer' when numbers <=> present then 'float' else 'text' end"
        " as inferred_type",
        "case when inferred_type = 'integer' and not too_large then 'BIGINT'"
        " when inferred_type = 'float' then 'DOUBLE' else 'STRING' end as loaded_type",
    )


def parse_inferred_rows(lines: DataFrame) -> DataFrame:
    """Parse the records that ``infer_columns`` accepts into ``file_name``, ``line_no`` and typed ``cells``.

    Schemas vary by file, so each cell has its column's ``name`` and inferred ``type``, and its ``value`` as a variant.
    """
    column_info = expr(
        "struct(column_position, column_name as name, loaded_type as type)"
    )
    headers = (
        infer_columns(lines)
        .groupBy("file_name")
        .agg(sort_array(collect_list(column_info)).alias("header"))
    )
    records = with_fields(
        balanced_join(lines.filter("line_no != 1"), materialize(headers), "file_name")
    )
    unquoted_sql = (
        f"transform(fields, field -> nullif({unquote_field_sql('field')}, ''))"
    )
    value_sql = """case head.type when 'BIGINT' then bigint(text)::variant when 'DOUBLE' then double(text)::variant
        else text::variant end"""
    cells_sql = f"zip_with(header, {unquoted_sql}, (head, text) -> struct(head.name, head.type, {value_sql} as value))"
    return records.filter("size(fields) = size(header)").selectExpr(
        "file_name", "line_no", f"{cells_sql} as cells"
    )


def build_inferred_table(lines: DataFrame, file_name: str) -> DataFrame:
    """Flatten one file's ``parse_inferred_rows`` output into typed columns, naming unnamed columns by position."""
    file_lines = lines.filter(col("file_name") == file_name)
    if not (header := infer_columns(file_lines).orderBy("column_position").collect()):
        raise LookupError(f"{file_name} has no readable header")
    columns = (
        col("cells")[i]["value"]
        .cast(column.loaded_type)
        .alias(column.column_name or f"column_{i + 1}")
        for i, column in enumerate(header)
    )
    return parse_inferred_rows(file_lines).select(*columns)
