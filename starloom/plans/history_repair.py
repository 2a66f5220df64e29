"""Audit and repair an SCD Type 2 dimension corrupted by a faulty load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, struct, when

from starloom.functions.dates import END_OF_TIME, format_dates
from starloom.operators.history import close_superseded_versions
from starloom.operators.joins import semi_join
from starloom.operators.ordering import (
    next_value,
    last_before,
    max_before,
    window_over_groups,
)
from starloom.operators.tables import union_all
from starloom.plans.model import DIM_PRODUCTS, FIRST_LOAD_DATE
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.schemas import TRANSLATED_PRODUCT_FIELDS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

MENDED = "product_versions"
MERGED_KEYS = "product_version_merges"
QUARANTINE = "product_version_quarantine"

_VALIDITY = ("current_flag", "rowstartdate", "rowenddate")
_OPEN_ENDED = f"rowenddate = date'{END_OF_TIME}'"


def audit_history(versions: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Return one row per version and ``finding``, with ``from_date`` and ``to_date`` for gaps and overlaps.

    Row-level findings are ``incomplete``, ``reversed`` and ``flag_mismatch``. Findings within a natural key are
    ``several_current`` (reported on each current version), ``no_current`` (reported on the highest surrogate key),
    and ``gap`` or ``overlap`` relative to all earlier versions. Zero-length versions are valid and cover no dates.
    """
    row_checks = {
        "incomplete": f"{key} is null or rowstartdate is null or rowenddate is null"
        " or (current_flag in ('Y', 'N')) is not true",
        "reversed": "rowenddate < rowstartdate",
        "flag_mismatch": f"case current_flag when 'Y' then not {_OPEN_ENDED} when 'N' then {_OPEN_ENDED} end",
    }
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', null)"
        for finding, condition in row_checks.items()
    )
    keyed_versions = versions.filter(f"{key} is not null")
    current_count = expr("count_if(current_flag = 'Y') as current")
    key_stats = keyed_versions.groupBy(key).agg(
        current_count, F.max(surrogate_key).alias(surrogate_key)
    )
    duplicate_current = semi_join(
        keyed_versions.filter("current_flag = 'Y'"),
        key_stats.filter("current > 1"),
        key,
        unique=True,
    )
    undated_findings = union_all(
        [
            versions.selectExpr(
                surrogate_key,
                key,
                f"explode(array_compact(array({findings_sql}))) as finding",
            ),
            duplicate_current.selectExpr(
                surrogate_key, key, "'several_current' as finding"
            ),
            key_stats.filter("current = 0").selectExpr(
                surrogate_key, key, "'no_current' as finding"
            ),
        ]
    )
    periods = keyed_versions.filter("rowstartdate < rowenddate").select(
        surrogate_key, key, "rowstartdate", "rowenddate"
    )
    with_coverage = window_over_groups(
        periods,
        [key],
        ["rowstartdate", surrogate_key],
        covered=max_before(col("rowenddate")),
    )
    gaps_and_overlaps = with_coverage.filter("rowstartdate != covered").selectExpr(
        surrogate_key,
        key,
        "if(rowstartdate > covered, 'gap', 'overlap') as finding",
        "least(rowstartdate, covered) as from_date",
        "if(rowstartdate > covered, rowstartdate, least(rowenddate, covered)) as to_date",
    )
    return gaps_and_overlaps.unionByName(undated_findings, allowMissingColumns=True)


def repair_versions(
    versions: DataFrame,
    key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Return every version that has a natural key, with its repair ``action`` and the ``surviving_id`` it maps to.

    Start dates are trusted and default to the load date when missing. A duplicate of the previous version is
    ``merged`` into it and retains only its ids. Every other version ends when the next one starts, and is marked
    ``kept`` or ``corrected``.
    """
    start_date = coalesce(nullif("rowstartdate", lit(END_OF_TIME)), lit(load_date))
    with_start_date = versions.withColumns(
        {"_stored": struct(*_VALIDITY), "rowstartdate": start_date}
    )
    order_by = ["rowstartdate", surrogate_key]
    content = struct("rowstartdate", *attributes)
    marked = window_over_groups(
        with_start_date, [key], order_by, _previous=last_before(content)
    )
    surviving_id = when(~col("_previous").eqNullSafe(content), col(surrogate_key))
    marked = materialize(
        marked.withColumn("surviving_id", surviving_id).drop("_previous")
    )

    def build_surviving_versions() -> DataFrame:
        df = marked.filter("surviving_id is not null")
        end_dated = close_superseded_versions(
            window_over_groups(
                df, [key], order_by, _next_start=next_value(col("rowstartdate"))
            )
        )
        is_unchanged = col("_stored").eqNullSafe(struct(*_VALIDITY))
        return end_dated.withColumn(
            "action", when(is_unchanged, "kept").otherwise("corrected")
        ).drop("_stored")

    def build_merged_versions() -> DataFrame:
        ids = marked.select(key, *order_by, "surviving_id")
        df = window_over_groups(
            ids, [key], order_by, _first=last_before(col("surviving_id"))
        ).filter("surviving_id is null")
        return df.selectExpr(
            surrogate_key, key, "_first as surviving_id", "'merged' as action"
        )

    surviving_df, merged_df = run_in_parallel(
        versions.sparkSession, [build_surviving_versions, build_merged_versions]
    )
    return surviving_df.unionByName(merged_df, allowMissingColumns=True)


def scd2_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the stored ``product_versions`` for gaps, overlaps, and multiple or missing current versions."""
    versions = Sources.parquet(spark, source_dir)["product_versions"]
    return audit_history(versions, "product_id", DIM_PRODUCTS.key).withColumns(
        format_dates("from_date", "to_date")
    )


def scd2_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = FIRST_LOAD_DATE,
) -> DataFrame:
    """Repair the stored ``product_versions`` and return the action taken on each. The repair is idempotent.

    Three tables are published together: the repaired ``product_versions``, ``product_version_merges`` for remapping
    facts that reference a merged key, and ``product_version_quarantine`` for rows with a null ``product_id``.
    """
    versions = Sources.parquet(spark, source_dir)["product_versions"]
    surrogate_key = DIM_PRODUCTS.key
    keyed_versions = versions.filter("product_id is not null")
    null_key_versions = versions.filter("product_id is null")
    repaired = materialize(
        repair_versions(
            keyed_versions,
            "product_id",
            surrogate_key,
            [*TRANSLATED_PRODUCT_FIELDS],
            load_date,
        )
    )
    with Warehouse(spark, warehouse_dir).change() as draft:
        steps = [
            lambda: draft.replace(
                MENDED, repaired.filter("action != 'merged'").select(*versions.columns)
            ),
            lambda: draft.replace(
                MERGED_KEYS,
                repaired.filter("action = 'merged'").select(
                    surrogate_key, "surviving_id"
                ),
            ),
            lambda: draft.replace(QUARANTINE, null_key_versions),
        ]
        run_in_parallel(spark, steps)
    return (
        repaired.select(
            surrogate_key, "product_id", "action", "surviving_id", *_VALIDITY
        )
        .unionByName(
            draft.read(QUARANTINE).selectExpr(surrogate_key, "'quarantined' as action"),
            allowMissingColumns=True,
        )
        .withColumns(format_dates("rowstartdate", "rowenddate"))
    )
