"""Slowly changing dimensions (SCD) built from change feeds with ``change_date`` and ``change_seq`` columns.

Type 2 keeps one row per version, valid from ``rowstartdate`` (inclusive) to ``rowenddate`` (exclusive).
Changes are applied by date and then by sequence number, regardless of arrival order.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit, struct

from starloom.functions.dates import END_OF_TIME
from starloom.operators.joins import semi_join, anti_join
from starloom.operators.ordering import (
    next_value,
    group_sum,
    last_before,
    window_over_groups,
    sum_before,
)
from starloom.operators.tables import update_where, top_n_per_group

# Sequence number of versions from the initial load; changes have positive sequence numbers.
FIRST_LOAD_SEQ = -1
# Manual corrections are numbered from here, above any feed sequence, so they override same-day feed changes.
FIRST_CORRECTION_SEQ = 1 << 62

VERSION_ORDER = ("rowstartdate", "change_seq")


def filter_effective_changes(feed: DataFrame, key: str) -> DataFrame:
    """Drop feed rows that have a null key, have no date or are marked as unchanged."""
    return feed.filter(f"{key} is not null and change_date != date'{END_OF_TIME}'")


def get_latest_changes(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest effective change for each key."""
    return top_n_per_group(
        filter_effective_changes(feed, key),
        [key],
        [desc("change_date"), desc("change_seq")],
    )


def changes_to_versions(feed: DataFrame, key: str) -> DataFrame:
    """Convert effective changes to deduplicated versions with a start date but no end date yet."""
    return (
        filter_effective_changes(feed, key)
        .withColumnRenamed("change_date", "rowstartdate")
        .distinct()
    )


def max_surrogate_key(dimension: DataFrame, surrogate_key: str) -> Column:
    """Return the highest surrogate key assigned so far, or 0 if there is none."""
    return dimension.selectExpr(f"coalesce(max({surrogate_key}), 0)").scalar()


def current_version_columns(start_date: date) -> dict[str, Column]:
    """Return the validity columns for a current version."""
    return {
        "current_flag": lit("Y"),
        "rowstartdate": lit(start_date),
        "rowenddate": lit(END_OF_TIME),
    }


def close_superseded_versions(versions: DataFrame) -> DataFrame:
    """Set each version's end date and current flag from ``_next_start``, which is null for a key's latest version."""
    validity_columns = {
        "current_flag": expr("if(_next_start is null, 'Y', 'N')"),
        "rowenddate": coalesce("_next_start", lit(END_OF_TIME)),
    }
    return versions.withColumns(validity_columns).drop("_next_start")


def merge_versions(
    dimension: DataFrame, feed: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Merge the feed into the dimension and return the full updated history of the affected keys only.

    Existing versions keep their surrogate keys. Changes that were already applied are ignored, and
    late-arriving changes are inserted at the correct point in the history.
    """
    existing_versions = semi_join(dimension, filter_effective_changes(feed, key), key)
    new_versions = anti_join(
        changes_to_versions(feed, key),
        existing_versions,
        [key, "change_seq"],
        unique=True,
    )
    # A single ordered pass both numbers the new versions and finds each version's successor.
    ordered_versions = window_over_groups(
        existing_versions.unionByName(new_versions, allowMissingColumns=True),
        [],
        [key, *VERSION_ORDER, surrogate_key],
        _new_before=sum_before(isnull(surrogate_key).cast("int")),
        _next=next_value(struct(key, "rowstartdate")),
    )
    derived_columns = {
        surrogate_key: coalesce(
            surrogate_key,
            max_surrogate_key(dimension, surrogate_key) + col("_new_before") + 1,
        ),
        "_next_start": expr(f"if(_next.{key} = {key}, _next.rowstartdate, null)"),
    }
    return close_superseded_versions(
        ordered_versions.withColumns(derived_columns).drop("_new_before", "_next")
    )


def apply_correction(
    dimension: DataFrame,
    member_filter: Column,
    updates: Mapping[str, object],
    start_date: date,
    surrogate_key: str,
) -> DataFrame:
    """Return one member's history with its current version closed and a new one added with ``updates`` applied."""
    versions = dimension.filter(member_filter)
    is_current = col("current_flag") == "Y"
    closed_versions = update_where(
        versions, is_current, {"current_flag": "N", "rowenddate": start_date}
    )
    next_key = max_surrogate_key(dimension, surrogate_key) + 1
    new_values = {
        **updates,
        **current_version_columns(start_date),
        surrogate_key: next_key,
        "change_seq": next_key + FIRST_CORRECTION_SEQ,
    }
    return closed_versions.unionByName(
        update_where(versions.filter(is_current), is_current, new_values)
    )


def with_version_metadata(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Add ``version_no``, the key's ``version_total``, ``next_start`` and the ``previous`` attributes."""
    with_metadata = window_over_groups(
        versions,
        [key],
        VERSION_ORDER,
        version_no=sum_before(lit(1)),
        version_total=group_sum(lit(1)),
        next_start=next_value(col("rowstartdate")),
        previous=last_before(struct(*attributes)),
    )
    return with_metadata.withColumn("version_no", col("version_no") + 1)


def compact_versions(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with identical attributes into the earliest one and add ``version_count``."""
    run_starts = (
        with_version_metadata(versions, key, attributes)
        .filter(~col("previous").eqNullSafe(struct(*attributes)))
        .drop("previous", "next_start")
    )
    runs = window_over_groups(
        run_starts,
        [key],
        ["version_no"],
        _next_start=next_value(col("rowstartdate")),
        _next_no=next_value(col("version_no")),
    )
    with_counts = runs.withColumn(
        "version_count", expr("coalesce(_next_no, version_total + 1) - version_no")
    )
    return close_superseded_versions(with_counts).drop(
        "_next_no", "version_no", "version_total"
    )
