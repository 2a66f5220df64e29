"""Row numbering and window functions for groups too large for a single task.

A Spark window processes each group, or the whole table, in one task. This module splits large groups into
slices, evaluates the window within each slice, and combines the results using one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.joins import balanced_join, hot_keys, get_salt_count
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import checkpoint, materialize

SortOrder = Sequence[Column | str]

# 16,384 hash slices: a few million rows per slice at 100 billion rows.
_HASH_SLICE_BITS = 14


def _sort_into_slices(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_slice``) and an increasing position (``_place``).

    Spark picks range boundaries by sampling, so the result is checkpointed to give all readers the same slices.
    """
    slice_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order_by).withColumns(slice_cols))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_offsets(sliced_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per slice, with the row count of all preceding slices as ``_offset``."""
    sizes_df = sliced_df.groupBy("_slice").agg(count("*").alias("_size"), *agg_exprs)
    offset = zeroifnull(F.sum("_size").over(_preceding_frame(Window.orderBy("_slice"))))
    return broadcast(sizes_df.withColumn("_offset", offset))


def number_in_order(
    rows: DataFrame, order_by: SortOrder, output_col: str, after: Column | int = 0
) -> DataFrame:
    """Sort rows and prepend a column of consecutive row numbers starting at ``after`` + 1.

    Rows that tie on ``order_by`` land in the same slice, so it should break ties within any large group.
    """
    sliced_df = _sort_into_slices(rows, order_by)
    offsets_df = _slice_offsets(sliced_df, F.min("_place").alias("_first_place"))
    row_number = expr("_offset + (_place - _first_place) + 1") + after
    return sliced_df.join(offsets_df, "_slice").select(
        row_number.alias(output_col), *rows.columns
    )


def number_by_hash(
    rows: DataFrame, key_cols: Sequence[str], output_col: str, after: Column | int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at ``after`` + 1, ordered by key hash.

    Rows must be unique on ``key_cols``. Hashing distributes them evenly without sampling or checkpointing,
    and the numbering is deterministic regardless of input partitioning.
    """
    key_hash = xxhash64(*key_cols)
    sliced_df = rows.withColumn("_slice", shiftright(key_hash, 64 - _HASH_SLICE_BITS))
    ranked_df = sliced_df.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy("_slice").orderBy(key_hash, *key_cols)),
    )
    row_number = expr("_offset + _place") + after
    return ranked_df.join(_slice_offsets(sliced_df), "_slice").select(
        row_number.alias(output_col), *rows.columns
    )


class SlicedWindowFunction(NamedTuple):
    """A window function that can be computed from per-slice partial results.

    ``over`` is applied to ``value`` within a slice, and to each slice's ``summary`` across slices;
    ``combine`` merges the two results.
    """

    value: Column
    summary: Column
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


WindowFunctions = Mapping[str, SlicedWindowFunction]


def sum_before(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the group's preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda within_slice, carryover: zeroifnull(within_slice)
        + zeroifnull(carryover),
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the group's preceding rows, or null for the first row."""
    return SlicedWindowFunction(
        value,
        F.max(value),
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the whole group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(window.rowsBetween(*full_frame)),
        lambda within_slice, carryover: coalesce(carryover, within_slice),
    )


def last_before(value: Column) -> SlicedWindowFunction:
    """Get the last non-null value in the group's preceding rows. Wrap ``value`` in a struct to keep nulls."""
    return SlicedWindowFunction(
        value,
        max_by(value, when(value.isNotNull(), col("_place"))),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the group's next row, or null for the last row. ``value`` must be non-null."""
    return SlicedWindowFunction(
        value,
        min_by(value, "_place"),
        lambda column, window: lead(column).over(window),
        coalesce,
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, group: Sequence[str], window_funcs: WindowFunctions
) -> DataFrame:
    """Compute the cross-slice results for each ``_piece`` (slice and group) of a group spanning multiple slices.

    Only a slice's first and last groups can cross a slice boundary, so there are at most two rows per slice.
    """
    group_window = Window.partitionBy(*group)
    summaries = struct(
        *(func.summary.alias(name) for name, func in window_funcs.items())
    )
    carryover_cols = [
        func.over(col("_summary")[name], group_window.orderBy("_slice")).alias(name)
        for name, func in window_funcs.items()
    ]
    return (
        sliced_df.groupBy("_slice", *group)
        .agg(summaries.alias("_summary"))
        .withColumns(
            {
                "_across": struct(*carryover_cols),
                "_pieces": count("*").over(group_window),
            }
        )
        .filter("_pieces > 1")
        .select(struct("_slice", *group).alias("_piece"), "_across")
    )


def _apply_window_with_carryover(
    sliced_df: DataFrame,
    partitioned_df: DataFrame,
    group: Sequence[str],
    window_funcs: WindowFunctions,
) -> DataFrame:
    """Apply window functions to rows that have ``_slice`` and ``_place`` columns.

    ``partitioned_df`` holds the same rows as ``sliced_df``, partitioned for window evaluation.
    """
    slice_window = Window.partitionBy("_slice", *group).orderBy("_place")
    within_slice = struct(
        *(
            func.over(func.value, slice_window).alias(name)
            for name, func in window_funcs.items()
        )
    )
    result_cols = [
        func.combine(col("_inside")[name], col("_across")[name]).alias(name)
        for name, func in window_funcs.items()
    ]
    return (
        partitioned_df.withColumns(
            {"_piece": struct("_slice", *group), "_inside": within_slice}
        )
        .join(
            broadcast(_compute_slice_carryover(sliced_df, group, window_funcs)),
            "_piece",
            "left",
        )
        .select(*sliced_df.drop("_slice", "_place").columns, *result_cols)
    )


def window_over_slices(
    rows: DataFrame,
    group: Sequence[str],
    slice_id: Column,
    place: Column,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Like ``window_over_groups``, but skip the global sort by using a known ``slice_id`` and position (``place``)."""
    sliced_df = rows.withColumns({"_slice": slice_id, "_place": place})
    return _apply_window_with_carryover(sliced_df, sliced_df, group, window_funcs)


def _window_over_large_groups(
    rows: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    window_funcs: WindowFunctions,
) -> DataFrame:
    sliced_df = _sort_into_slices(rows, [*group, *order_by])
    # Partition by slice ID, since hash partitioning would send several slices to the same task.
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    return _apply_window_with_carryover(sliced_df, partitioned_df, group, window_funcs)


def _window_over_small_groups(
    rows: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    window_funcs: WindowFunctions,
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order_by)
    return rows.withColumns(
        {
            name: func.combine(func.over(func.value, window), lit(None))
            for name, func in window_funcs.items()
        }
    )


def window_over_groups(
    rows: DataFrame,
    group: Sequence[str],
    order_by: SortOrder,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, computed over groups of any size sorted by ``order_by``.

    ``order_by`` must be unique within a group. Null keys form their own group. Only groups too large for
    one task are sliced; all other rows use a regular window and a single shuffle.
    """
    if not group:
        return _window_over_large_groups(rows, group, order_by, window_funcs)
    rows = materialize(rows)
    if not (skewed_keys := hot_keys(rows, group)):
        return _window_over_small_groups(rows, group, order_by, window_funcs)
    is_large = get_salt_count(group, skewed_keys).isNotNull()
    small_groups_df = _window_over_small_groups(
        rows.filter(~is_large), group, order_by, window_funcs
    )
    return small_groups_df.union(
        _window_over_large_groups(rows.filter(is_large), group, order_by, window_funcs)
    )


def compute_value_positions(
    rows: DataFrame, group: Sequence[str], value_col: str, *, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct value, with ``rows_before``, ``rows_equal`` and ``rows_in_group``.

    Ties are aggregated before sorting, so frequent values do not cause skew. Ranks and exact quantiles
    can be derived from the result.
    """
    value_counts_df = rows.groupBy(*group, value_col).agg(
        count("*").alias("rows_equal")
    )
    sort_expr = desc(value_col) if descending else asc(value_col)
    row_count = col("rows_equal")
    return window_over_groups(
        value_counts_df,
        group,
        [sort_expr],
        rows_before=sum_before(row_count),
        rows_in_group=group_sum(row_count),
    )


def with_rank(
    rows: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties. ``rows`` is read twice."""
    ranks_df = compute_value_positions(rows, group, value_col, descending=True)
    ranks_df = ranks_df.selectExpr(
        *group, value_col, f"rows_before + 1 as {output_col}"
    )
    return balanced_join(rows, ranks_df, [*group, value_col], nulls_match=True)


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    time_col: str,
    start_col: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest version of its key that starts at or before the event time.

    The version columns are null if no version matches. Events and versions are unioned and sorted, so the
    cost scales with the sum of their row counts rather than the product, even for a key with many of both.
    """
    payload_cols = [
        column for column in versions_df.columns if column not in (join_key, start_col)
    ]
    version_starts_df = versions_df.dropna(subset=[join_key, start_col]).select(
        join_key,
        col(start_col).alias(time_col),
        col(tie_break).alias("_tie"),
        struct(*payload_cols).alias("_version"),
    )
    timeline_df = events_df.unionByName(
        version_starts_df, allowMissingColumns=True
    ).withColumn("_spread", xxhash64(*events_df.columns))
    order_by = [asc_nulls_first(time_col), isnull("_version"), "_tie", "_spread"]
    filled_df = window_over_groups(
        timeline_df, [join_key], order_by, _valid=last_before(col("_version"))
    )
    return filled_df.filter("_version is null").select(*events_df.columns, "_valid.*")
