"""Detect record boundaries in CSV files of any size, reading each file as splittable plain text.

A line break is data only inside a quoted field, and a quote opens a field only at the field's start. Whether a line
ends inside a quoted field depends on its content and the previous line's end state, so each line is reduced to its two
possible state transitions, which are then chained through the file. The text itself is shuffled at most once.

A quote that never closes, or closes in the middle of a field, does not merge any lines. Its own line remains a
malformed record, and subsequent lines are parsed as if the quote were absent.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starloom.operators.ordering import (
    SlicedWindowFunction,
    next_value,
    last_before,
    window_over_slices,
    sum_before,
)
from starloom.sources.scratch import materialize

_SLICE_LINES = 500_000

LINE_TEXT = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_MID_FIELD_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_TEXT}"(?!,|\r?\z)'


def read_lines(
    spark: SparkSession, paths: str | list[str], file_glob: str = "*"
) -> DataFrame:
    """Read each line's ``value``, ``file_name``, ``split`` and ``place``. The last two are not stable across scans."""
    return spark.read.text(paths, lineSep="\n", pathGlobFilter=file_glob).select(
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        "value",
    )


def _number_lines(lines: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, DataFrame]:
    """Number the lines of each file and return them along with materialized per-split statistics.

    Lines have ``file_name``, ``line`` (1-based), ``value`` and ``opens`` (whether a quoted field is left unclosed).
    Statistics have the count of ``lines``, the ``shift`` from ``place`` to line number, and ``extra_aggs``.
    """
    has_unclosed_quote = col("value").contains('"') & col("value").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    lines = materialize(
        lines.select(
            "file_name", "split", "place", "value", has_unclosed_quote.alias("opens")
        )
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place"), *extra_aggs
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    split_stats = materialize(
        split_stats.withColumn("shift", last_line - col("last_place")).drop(
            "last_place"
        )
    )
    lines_with_offsets = lines.join(split_stats, ["file_name", "split"])
    return (
        lines_with_offsets.selectExpr(
            "file_name", "place + shift as line", "value", "opens"
        ),
        split_stats,
    )


def _apply_file_windows(
    df: DataFrame, place: str = "line", **window_functions: SlicedWindowFunction
) -> DataFrame:
    return window_over_slices(
        df,
        ["file_name"],
        expr(f"line div {_SLICE_LINES}"),
        expr(place),
        **window_functions,
    )


def _find_multiline_fields(lines: DataFrame) -> DataFrame:
    """Return the starting ``line`` and ``last_line`` of each quoted field that spans multiple lines."""
    quote_flags = lines.filter(col("value").contains('"')).select(
        *("file_name", "line", "opens"),
        col("value").rlike(_MID_FIELD_CLOSING_QUOTE_PATTERN).alias("starts_afresh"),
        concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("stays_open"),
    )
    # Keep lines that set the quote state unconditionally or toggle it. Drop those that only propagate it.
    transitions = quote_flags.selectExpr(
        "*", "starts_afresh or opens = stays_open as settles"
    ).filter("settles or opens")
    transitions = _apply_file_windows(materialize(transitions), turn=sum_before(lit(1)))
    transitions = _apply_file_windows(
        transitions,
        settled=last_before(expr("if(settles, turn + int(opens), null)")),
        closing=next_value(struct("line", "starts_afresh")),
    )
    ends_in_quotes_sql = "if(settles, opens, (turn + coalesce(settled, 1)) % 2 = 1)"
    multiline_fields = transitions.filter(
        f"{ends_in_quotes_sql} and not closing.starts_afresh"
    )
    return materialize(
        multiline_fields.selectExpr("file_name", "line", "closing.line as last_line")
    )


def _merge_multiline_records(
    lines: DataFrame, multiline_fields: DataFrame
) -> DataFrame:
    """Concatenate the lines of each record, returning the record number as ``line``."""
    annotated_lines = _apply_file_windows(
        lines.drop("opens").unionByName(multiline_fields, allowMissingColumns=True),
        place="2 * line + int(last_line is null)",
        field_end=last_before(col("last_line")),
        breaks=sum_before(col("last_line") - col("line")),
    )
    numbered_lines = materialize(
        annotated_lines.filter("last_line is null").selectExpr(
            "file_name",
            "line",
            "value",
            "greatest(line, field_end) - breaks as record",
            "line <= field_end as partial",
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("line", "value")))["value"], "\n"
    )
    merged_records = (
        numbered_lines.filter("partial").groupBy("file_name", "record").agg(record_text)
    )
    return (
        numbered_lines.filter("partial is not true")
        .selectExpr("file_name", "record as line", "value")
        .union(merged_records)
    )


def _as_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("file_name", "line as line_no", f"{LINE_TEXT} as line_text")


def read_records(
    spark: SparkSession, paths: str | list[str], file_glob: str = "*"
) -> DataFrame:
    """Read records as ``file_name``, ``line_no`` (1-based record number) and ``line_text`` (no trailing LF or CRLF).

    ``paths`` are files or directories. Only files matching ``file_glob`` are read, and their names must be unique.
    """
    lines, _ = _number_lines(read_lines(spark, paths, file_glob))
    return _as_records(
        lines
        if lines.filter("opens").isEmpty()
        else _merge_multiline_records(lines, _find_multiline_fields(lines))
    )


def get_remaining_records(lines: DataFrame, is_parsed: Column) -> DataFrame | None:
    """Build records from ``read_lines`` output, excluding quote-free lines that the caller flags with ``is_parsed``.

    Excluded text is not materialized or shuffled. Returns None if an excluded line is a header or in a quoted field.
    """
    numbered_lines, split_stats = _number_lines(
        lines.withColumn("value", when(~is_parsed, col("value"))),
        expr("min(if(value is null, place, null)) as first_taken"),
        expr("any(opens) as any_opens"),
        expr("count(value) as others"),
    )
    header_excluded, has_unclosed_quotes, remaining_count, total_count = (
        split_stats.selectExpr(
            "any(first_taken + shift = 1)",
            "any(any_opens)",
            "sum(others)",
            "sum(lines)",
        ).first()
    )
    if header_excluded:
        return None
    remaining_lines = numbered_lines.filter("value is not null")
    if not has_unclosed_quotes:
        return _as_records(remaining_lines)
    # Materializing lets the next three scans skip the excluded lines, but only pays off if those are the majority.
    if remaining_count < total_count / 2:
        remaining_lines = materialize(remaining_lines)
    multiline_fields = _find_multiline_fields(remaining_lines)
    records = _merge_multiline_records(remaining_lines, multiline_fields)
    (line_break_count,) = multiline_fields.selectExpr(
        "coalesce(sum(last_line - line), 0)"
    ).first()
    return (
        _as_records(records)
        if remaining_count - records.count() == line_break_count
        else None
    )
