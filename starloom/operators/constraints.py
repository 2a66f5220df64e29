"""Aggregation-based checks for primary and foreign key constraints, which file storage cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, get, lit

from starloom.operators.joins import balanced_join
from starloom.operators.tables import union_all


class ConstraintError(RuntimeError):
    """Raised when stored rows violate a constraint, which prevents them from being published."""


def find_duplicate_or_null_keys(
    rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate or null ``key_value`` with its ``row_count``.

    Composite keys are concatenated with ``|``. All keys with a null component are grouped under one null value.
    """
    not_null = " and ".join(f"{column} is not null" for column in key_columns)
    return (
        rows.selectExpr(
            *(f"if({not_null}, {column}, null) as {column}" for column in key_columns)
        )
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter(f"row_count > 1 or not ({not_null})")
        .selectExpr(
            f"if({not_null}, concat_ws('|', {', '.join(key_columns)}), null) as key_value",
            "row_count",
        )
    )


def count_key_usage(
    parents: Mapping[str, DataFrame],
    children: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count the occurrences of each key value in its parent table and in the child tables that reference it.

    ``parents`` maps a string or integer primary key column to its table. ``children`` maps a table name to its
    DataFrame and foreign key columns, which must have the same names as the keys they reference. The result
    has ``column_name``, ``key_value`` (as a string), ``owner_rows`` and a count column named after each child.

    All keys are counted with one scan per table and a single shuffle, after partial aggregation.
    """
    key_columns = list(parents)

    def unpivot_keys(rows: DataFrame, columns: Sequence[str], side: int) -> DataFrame:
        string_columns = {column for column, dtype in rows.dtypes if dtype == "string"}
        value_exprs = [
            (column, "null") if column in string_columns else ("null", column)
            for column in columns
        ]
        stack_args = ", ".join(
            f"{key_columns.index(column)}, string({text}), bigint({number})"
            for column, (text, number) in zip(columns, value_exprs)
        )
        return rows.selectExpr(
            f"stack({len(columns)}, {stack_args}) as (key, text, number)",
            f"{side} as side",
        )

    primary_keys = [unpivot_keys(rows, [column], 0) for column, rows in parents.items()]
    foreign_keys = [
        unpivot_keys(rows, columns, side)
        for side, (rows, columns) in enumerate(children.values(), 1)
    ]
    count_columns = ["owner_rows", *children]
    return (
        union_all(primary_keys + foreign_keys)
        .groupBy("key", "text", "number")
        .agg(
            *(
                expr(f"count_if(side = {side}) as {name}")
                for side, name in enumerate(count_columns)
            )
        )
        .select(
            get(lit(key_columns), "key").alias("column_name"),
            expr("coalesce(text, string(number)) as key_value"),
            *count_columns,
        )
    )


def find_orphan_rows(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows with any non-null foreign key that is missing from its table in ``parents``."""
    flagged = rows
    for column, parent in parents.items():
        parent_keys = (
            parent.select(column).distinct().withColumn(f"_known_{column}", lit(True))
        )
        flagged = balanced_join(flagged, parent_keys, column, "left")
    is_orphan = " or ".join(
        f"({column} is not null and _known_{column} is null)" for column in parents
    )
    return flagged.filter(is_orphan).select(*rows.columns)
