"""Integrity checks that run before a load is published, and the summary metrics published with it."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.operators.constraints import (
    ConstraintError,
    count_key_usage,
    find_orphan_rows,
)
from starloom.operators.profiling import row_counts, value_frequencies
from starloom.plans import model
from starloom.plans.model import Dimension, Fact
from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Snapshot

SIZE_CHECKED_DIMENSIONS = (
    *(dimension for dimension in model.DIMENSIONS if not dimension.has_surrogate),
    model.DIM_TIME,
)

# Statistics per key column, collected in a single pass over the dimensions and facts.
KeyStats = Mapping[str, Row]


def _collect_key_stats(
    snapshot: Snapshot, dimensions: Sequence[Dimension], facts: Mapping[Fact, DataFrame]
) -> KeyStats:
    """Collect ``owner_rows``, ``bad_keys``, and per-fact row counts and orphan flags for each key that has rows."""
    dimension_dfs = {
        dimension.key: snapshot.read(dimension.name) for dimension in dimensions
    }
    usage = count_key_usage(
        dimension_dfs,
        {fact.name: (fact_df, fact.keys) for fact, fact_df in facts.items()},
    )
    orphan_condition = "owner_rows = 0 and key_value is not null"
    key_stats = usage.groupBy("column_name").agg(
        *(
            F.sum(count_column).alias(count_column)
            for count_column in ("owner_rows", *(fact.name for fact in facts))
        ),
        expr(
            "sum(if(owner_rows != 1 or key_value is null, owner_rows, 0)) as bad_keys"
        ),
        *(
            expr(f"any({fact.name} > 0 and {orphan_condition}) as {fact.name}_dangles")
            for fact in facts
        ),
    )
    return {row.column_name: row for row in key_stats.collect()}


def _get_key_stat(tallies: KeyStats, key: str, stat_name: str) -> int:
    return tallies[key][stat_name] if key in tallies else 0


def count_key_violations(
    snapshot: Snapshot,
    dimensions: Sequence[Dimension],
    facts: Mapping[Fact, DataFrame],
    tallies: KeyStats | None = None,
) -> dict[str, int]:
    """Count dimension rows with a null or duplicate key and fact rows with an orphaned foreign key, by table name."""
    tallies = (
        _collect_key_stats(snapshot, dimensions, facts) if tallies is None else tallies
    )
    violations = {
        dimension.name: _get_key_stat(tallies, dimension.key, "bad_keys")
        for dimension in dimensions
    }
    for fact, fact_df in facts.items():
        incomplete_dimensions = [
            dimension
            for dimension in dimensions
            if _get_key_stat(tallies, dimension.key, f"{fact.name}_dangles")
        ]
        dimension_dfs = {
            dimension.key: snapshot.read(dimension.name)
            for dimension in incomplete_dimensions
        }
        violations[fact.name] = (
            find_orphan_rows(fact_df, dimension_dfs).count() if dimension_dfs else 0
        )
    return violations


def require_sound_keys(
    snapshot: Snapshot,
    dimensions: Sequence[Dimension],
    facts: Mapping[Fact, DataFrame] | None = None,
    tallies: KeyStats | None = None,
) -> dict[str, int]:
    """Return key violation counts, or raise ``ConstraintError`` if any is nonzero. Null foreign keys are allowed."""
    violations = count_key_violations(snapshot, dimensions, facts or {}, tallies)
    if failures := [
        f"{count} in {table}" for table, count in violations.items() if count
    ]:
        raise ConstraintError(f"Rows with a broken key: {', '.join(failures)}")
    return violations


def require_filled(snapshot: Snapshot, table: str, columns: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if any of the columns contains a null."""
    if (
        null_row_count := snapshot.read(table)
        .filter(" or ".join(f"{column} is null" for column in columns))
        .count()
    ):
        raise ConstraintError(
            f"{null_row_count} rows of {table} lack one of {', '.join(columns)}"
        )


def _count_staged_keys(staged: Sources) -> DataFrame:
    """Count distinct ``staged_keys`` per natural-key dimension. Keys from the same table share a single scan."""
    natural_key_dimensions = [
        dimension
        for dimension in SIZE_CHECKED_DIMENSIONS
        if not dimension.has_surrogate
    ]
    keys_by_table = defaultdict(list)
    for dimension in natural_key_dimensions:
        source_table = next(
            other.source
            for other in natural_key_dimensions
            if staged[other.source].sameSemantics(staged[dimension.source])
        )
        keys_by_table[source_table].append(dimension.key)
    frequencies = value_frequencies(
        {
            table: staged[table].select(*columns)
            for table, columns in keys_by_table.items()
        }
    )
    counts = frequencies.groupBy(col("column_name").alias("table_name")).agg(
        F.count("column_value").alias("staged_keys")
    )
    return counts.replace(
        {dimension.key: dimension.name for dimension in natural_key_dimensions},
        subset="table_name",
    )


def size_checks(snapshot: Snapshot, staged: Sources) -> DataFrame:
    """Compare each natural-key dimension's row count with its distinct key count in staging.

    The time dimension is compared with the order dimension. It can legitimately be smaller when
    several orders share all their timestamps.
    """
    expected_counts = _count_staged_keys(staged)
    actual_counts = row_counts(
        {
            dimension.name: snapshot.read(dimension.name)
            for dimension in SIZE_CHECKED_DIMENSIONS
        }
    )
    order_count_sql = (
        f"max(if(table_name = '{model.DIM_ORDER.name}', row_count, 0)) over ()"
    )
    return actual_counts.join(expected_counts, "table_name", "left").selectExpr(
        "table_name",
        f"if(table_name = '{model.DIM_TIME.name}', {order_count_sql}, coalesce(staged_keys, 0)) as expected",
        "row_count as actual",
        "expected = actual as ok",
    )


def require_complete_dimensions(checks: DataFrame) -> None:
    """Raise ``ConstraintError`` if ``size_checks`` found a dimension with fewer rows than staged keys."""
    if failed_checks := checks.filter(
        f"actual < expected and table_name != '{model.DIM_TIME.name}'"
    ).collect():
        raise ConstraintError(
            f"Members are missing from {', '.join(check.table_name for check in failed_checks)}"
        )


def null_staging_ids(snapshot: Snapshot) -> DataFrame:
    """Count the rows with a null id in each staging table."""
    return row_counts(
        {
            table: snapshot.read(table).filter(f"{key} is null")
            for table, key in model.STAGING_IDS.items()
        }
    )


def validate_and_summarize(
    snapshot: Snapshot, changed_facts: Mapping[Fact, DataFrame] | None = None
) -> DataFrame:
    """Validate all primary and foreign keys, and summarize each table of the star schema.

    For a fact in ``changed_facts``, only the given rows are checked. Its other rows were validated on write,
    and dimension members are never deleted.
    """
    changed_facts = dict(changed_facts or {})
    facts = {fact: snapshot.read(fact.name) for fact in model.FACTS} | changed_facts
    key_stats = _collect_key_stats(snapshot, model.DIMENSIONS, facts)
    violations = require_sound_keys(snapshot, model.DIMENSIONS, facts, key_stats)

    def build_violation_count_sql(tables: Sequence[Dimension | Fact]) -> str:
        return (
            "case table_name "
            + " ".join(f"when '{t.name}' then {violations[t.name]}L" for t in tables)
            + " end"
        )

    # Key validation already counted the rows of fully checked tables, so reuse those counts.
    known_counts = {
        dimension.name: _get_key_stat(key_stats, dimension.key, "owner_rows")
        for dimension in model.DIMENSIONS
    }
    known_counts |= {
        fact.name: _get_key_stat(key_stats, fact.keys[0], fact.name)
        for fact in facts
        if fact not in changed_facts
    }
    known_counts_df = snapshot.spark.sql(
        "values "
        + ", ".join(f"('{table}', {count}L)" for table, count in known_counts.items())
    )
    table_counts = row_counts(
        {
            table: snapshot.read(table)
            for table in model.TABLES
            if table not in known_counts
        }
    ).union(known_counts_df)
    return table_counts.selectExpr(
        "*",
        f"{build_violation_count_sql(model.DIMENSIONS)} as bad_keys",
        f"{build_violation_count_sql(model.FACTS)} as orphan_rows",
    )
