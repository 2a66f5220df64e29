"""Read and write CSV files with headers in a format that round-trips losslessly.

Null is written as an unquoted empty field and an empty string as a quoted one. Embedded quotes
are escaped by doubling, and whitespace is preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, size, transform, when
from pyspark.sql.types import StructType

from starloom.functions.csv_fields import unquote_field_sql, cast_field_sql
from starloom.sources.csv_lines import (
    LINE_TEXT,
    get_remaining_records,
    read_lines,
    read_records,
)
from starloom.sources.csv_records import with_fields
from starloom.sources.files import FileSystemClient

# Most other tools cannot split multiline CSV files, so keep output files small.
RECORDS_PER_FILE = 1_000_000

_EXPORT_MARKER = "_starloom_export"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Timestamps include fractional seconds only when nonzero."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def export_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the CSV export at ``<output_dir>/<name>`` with ``df`` and return the data read back from it.

    The output is staged and renamed into place once complete. A previous export is archived under
    ``<output_dir>/_replaced``. Raises ``FileExistsError`` if the target exists but is not an export.
    """
    fs = FileSystemClient(df.sparkSession, output_dir)
    target_dir = f"{output_dir}/{name}"
    run_id = uuid.uuid4().hex[:12]
    if fs.exists(target_dir) and not fs.exists(f"{target_dir}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{target_dir} is not an earlier export")
    staging_dir = f"{output_dir}/_pending/{name}-{run_id}"
    write_csv(df, staging_dir)
    fs.create_text(f"{staging_dir}/{_EXPORT_MARKER}", run_id)
    if fs.exists(target_dir):
        fs.rename(target_dir, f"{output_dir}/_replaced/{name}-{run_id}")
    fs.rename(staging_dir, target_dir)
    return read_csv(df.sparkSession, target_dir, df.schema)


def _cast_fields(
    records: DataFrame, schema: StructType, field_template: str
) -> DataFrame:
    """Cast fields to ``schema``. ``field_template`` is SQL for a field's text, with ``{}`` for its position."""
    cast_exprs = [
        cast_field_sql(field_template.format(position), field.dataType)
        for position, field in enumerate(schema)
    ]
    return records.selectExpr(*cast_exprs).toDF(*schema.names)


def _matches_schema(schema: StructType, field_template: str) -> Column:
    field_types = {
        field_template.format(position): field.dataType
        for position, field in enumerate(schema)
    }
    return F.expr(
        " and ".join(
            f"({expr} is null or {cast_field_sql(expr, dtype)} is not null)"
            for expr, dtype in field_types.items()
        )
    )


def _validate_and_cast(records: DataFrame, schema: StructType) -> DataFrame:
    records = with_fields(records, stray_quotes=True)
    if len(schema) > 1:
        records = records.filter("line_no = 1 or line_text != ''")
    unquoted_sql = f"explode(array(transform(fields, field -> {unquote_field_sql('field')}))) as texts"
    header_matches = transform("texts", lambda text: lower(text)) == lit(
        [name.lower() for name in schema.names]
    )
    is_header = col("line_no") == 1
    is_valid = when(
        size("texts") == len(schema),
        when(is_header, header_matches).otherwise(_matches_schema(schema, "texts[{}]")),
    )
    error_expr = F.expr(
        "raise_error(if(line_no = 1, 'Wrong header', 'Bad record ' || line_no) || ' in ' || file_name)"
    )
    data_rows = records.selectExpr("file_name", "line_no", unquoted_sql).filter(
        when(is_valid, ~is_header).otherwise(error_expr)
    )
    return _cast_fields(data_rows, schema, "texts[{}]")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, failing on a header mismatch or invalid record.

    Headers are case-insensitive, empty lines are skipped, and a quote inside an unquoted field is literal.

    Valid records without quotes take a fast path directly from the files. Only the remaining lines are materialized
    and parsed, unless a line inside a quoted field looks like a fast-path record, in which case all lines are.
    """
    lines = read_lines(spark, path).selectExpr(
        "*", f"explode(array(split({LINE_TEXT}, ','))) as fields"
    )
    differs_from_header = lower(col("fields")[0]) != schema.names[0].lower()
    is_simple_record = ~col("value").contains('"') & (size("fields") == len(schema))
    typed_cols = {
        f"_{i}": F.expr(cast_field_sql(f"nullif(fields[{i}], '')", field.dataType))
        for i, field in enumerate(schema)
    }
    lines = lines.withColumn(
        "fields", when(is_simple_record & differs_from_header, col("fields"))
    ).withColumns(typed_cols)
    casts_valid_sql = " and ".join(
        f"({name} is not null or fields[{i}] = '')" for i, name in enumerate(typed_cols)
    )
    # The generator blocks predicate pushdown, so each field is cast once for both validation and output.
    lines = lines.selectExpr(
        "*", f"explode(array(fields is not null and {casts_valid_sql})) as plain"
    )
    if (remaining_records := get_remaining_records(lines, col("plain"))) is None:
        return _validate_and_cast(read_records(spark, path), schema)
    return (
        lines.filter("plain")
        .select(*typed_cols)
        .toDF(*schema.names)
        .union(_validate_and_cast(remaining_records, schema))
    )
