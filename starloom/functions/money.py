"""Monetary aggregations. Amounts are summed as integer cents so that totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide, zeroifnull


def to_cents(amount_col: str) -> Column:
    """Convert an amount with at most two decimal places to integer cents, preserving nulls."""
    return expr(f"cast(rint({amount_col} * 100) as bigint)")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(column))


def sum_cents(amount_col: str) -> Column:
    """Return the exact sum of the amounts in cents, treating nulls as 0."""
    return total(to_cents(amount_col))


def sum_money(amount_col: str) -> Column:
    """Return the exact sum of the amounts, treating nulls as 0."""
    return sum_cents(amount_col) / 100


def mean_money(amount_col: str) -> Column:
    """Return the mean of the non-null amounts, or null if there are none."""
    return try_divide(F.sum(to_cents(amount_col)), count(amount_col) * 100)
