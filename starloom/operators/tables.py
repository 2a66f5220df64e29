"""DataFrame equivalents of SQL statements that modify a table. Each returns the updated table."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lit, row_number, struct, when

from starloom.operators.joins import balanced_join
from starloom.sources.schemas import SchemaError


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing_cols := [column for column in columns if column not in df.columns]:
        raise SchemaError(f"No such columns: {', '.join(missing_cols)}")


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise ``SchemaError`` if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Update columns in rows matching ``condition``. All assignments are evaluated against the original row."""
    require_columns(df, assignments)
    return df.withColumns(
        {
            column: when(
                condition, lit(value).cast(df.schema[column].dataType)
            ).otherwise(col(column))
            for column, value in assignments.items()
        }
    )


def update_from(df: DataFrame, updates_df: DataFrame, join_key: str) -> DataFrame:
    """Update all rows matching on ``join_key`` with the non-key values of ``updates_df``, including nulls.

    ``updates_df`` must have at most one row per key; use ``top_n_per_group`` to deduplicate it.
    """
    update_cols = [column for column in updates_df.columns if column != join_key]
    joined_df = balanced_join(
        df,
        updates_df.select(join_key, struct(*update_cols).alias("_update")),
        join_key,
        "left",
    )
    assignments = {column: col(f"_update.{column}") for column in update_cols}
    return update_where(joined_df, isnotnull("_update"), assignments).drop("_update")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col`` if given.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group shuffles only
    ``n`` rows per input partition.
    """
    row_number_col = rank_col or "_rank"
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    top_df = ranked_df.filter(f"{row_number_col} <= {n}")
    return top_df if rank_col else top_df.drop(row_number_col)
