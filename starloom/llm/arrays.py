"""Array expressions whose cost is near-linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def drop_first(values: Column, n: int | Column = 1) -> Column:
    """Drop the first ``n`` elements of the array."""
    return F.slice(values, lit(n) + 1, size(values))


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Appending to an array copies it, so this uses a Hillis-Steele scan instead, combining the array with itself at
    offsets 1, 2, 4 and so on.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), acc)
        return zip_with(
            acc,
            F.slice(shifted, 1, size(acc)),
            lambda current, previous: combine(current, previous),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)
