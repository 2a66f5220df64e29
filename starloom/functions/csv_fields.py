"""Strict parsing, validation and casting of a single CSV record.

Spark's built-in CSV parser repairs stray quotes and accepts many timestamp and number formats. A bulk
load must reject those, and must distinguish an unquoted empty field (null) from a quoted one (empty
string). All regex quantifiers here are possessive, so matching runs in linear time at any input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LENIENT_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

INTEGER = r"\A-?[0-9]++\z"
NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?+\z"
_WHOLE_NUMBER = r"\A-?[0-9]++(?:\.0++)?+\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?+)?+\z"

_TYPE_PATTERNS = {
    IntegerType(): _WHOLE_NUMBER,
    DoubleType(): NUMBER,
    TimestampNTZType(): _TIMESTAMP,
}


def split_record(record: Column, *, stray_quotes: bool = False) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if the quoting is malformed.

    With ``stray_quotes``, a quote inside an unquoted field is treated as a literal character.
    """
    field_pattern = _LENIENT_FIELD if stray_quotes else _FIELD
    is_well_formed = record.rlike(rf"\A(?:{field_pattern})(?:,(?:{field_pattern}))*+\z")
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({field_pattern}),")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote_field_sql(field: str) -> str:
    """Build SQL that unquotes a field from ``split_record``. An unquoted empty field becomes null."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""case when startswith({field}, '"') then {unquoted} when {field} != '' then {field} end"""


def cast_field_sql(text: str, data_type: DataType) -> str:
    """Build SQL that casts a field's text to ``data_type``. Integers may be formatted as ``2.0``."""
    if data_type == IntegerType():
        text = rf"if(contains({text}, '.'), regexp_replace({text}, r'\.0++\z', ''), {text})"
    return f"try_cast({text} as {data_type.simpleString()})"


def is_invalid_value_sql(
    text: str, data_type: DataType, max_length: int, require_whole_seconds: bool
) -> str:
    """Build a SQL predicate that is true if a field's text is invalid for ``data_type``. Nulls are never flagged."""
    if data_type == StringType():
        return f"length({text}) > {max_length}"
    is_valid = f"{text} rlike r'{_TYPE_PATTERNS[data_type]}' and {cast_field_sql(text, data_type)} is not null"
    if require_whole_seconds and data_type == TimestampNTZType():
        is_valid += f" and not contains({text}, '.')"
    return f"{text} is not null and not ({is_valid})"
