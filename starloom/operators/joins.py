"""Skew-aware joins that spread hot keys across tasks using salting or adaptive query execution (AQE).

None of these joins forces an input table to be broadcast. Spark broadcasts a side that is below the broadcast
threshold and otherwise shuffles both. For low-cardinality keys, materialize the small side first: if its size
is only known at run time, the large side will already have been shuffled into just a few partitions.
"""

import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starloom.session import allow_skew_splitting, get_shuffle_partitions
from starloom.sources.scratch import materialize

Keys = str | Sequence[str]
# Hashes of hot key values, grouped by their number of salt buckets.
HotKeys = dict[int, list[int]]

_SAMPLED_PER_PARTITION = 100
# Log2 of the Bloom filter size (a million 64-bit words): about one false positive in seven at ten million keys.
_SIEVE_BITS = 26


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join that allows AQE skew splitting and preserves the left column order.

    Spark only splits a skewed partition if both sides come directly from a shuffle. A right side
    that was just grouped or joined on the same key would keep its partitioning, sending all rows of a
    hot key to one task. ``greatest(key, key)`` evaluates to the key but hides that partitioning from
    the planner. This costs an extra shuffle of the right side, so pass the smaller table as ``right``.
    """
    allow_skew_splitting(left.sparkSession)
    key_aliases = {key: f"_right_{key}" for key in _normalize_keys(on)}
    right = right.selectExpr(
        *(f"greatest({key}, {key}) as {alias}" for key, alias in key_aliases.items()),
        *(column for column in right.columns if column not in key_aliases),
    )
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " and ".join(
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    return left.join(right, condition, how).drop(*key_aliases.values())


def can_broadcast(*tables: DataFrame) -> bool:
    """Return whether the materialized tables together fit the broadcast threshold, making salting unnecessary."""
    total_bytes = sum(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for table in tables
    )
    return (
        total_bytes
        <= tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _group_by_salt_count(key_loads: Iterable[tuple[int, float]]) -> HotKeys:
    """Group keys by salt count, given their load relative to an average task. Oversplit, as buckets may share a task."""
    hot = defaultdict(list)
    for key_hash, load in key_loads:
        hot[8 << int(load).bit_length()].append(key_hash)
    return dict(hot)


def _sample_rows(rows: DataFrame, row_count: int) -> DataFrame:
    sample_size = _SAMPLED_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return rows.sample(sample_size / max(sample_size, row_count), seed=0)


def hot_keys(rows: DataFrame, on: Keys, row_count: int | None = None) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. There are fewer such keys than partitions.

    Frequencies are estimated from a sample of the key columns; a bad estimate affects performance, not results.
    The rows are counted first unless ``row_count`` is provided.
    """
    sample = _sample_rows(
        rows.select(xxhash64(*_normalize_keys(on)).alias("key")),
        row_count or rows.count(),
    )
    frequent_keys = (
        sample.groupBy("key").count().filter(f"count > {_SAMPLED_PER_PARTITION}")
    )
    return _group_by_salt_count(
        (key, count / _SAMPLED_PER_PARTITION) for key, count in frequent_keys.collect()
    )


class KeySample:
    """A lazily computed sample of a materialized table, shared by all joins on its ``keys``."""

    def __init__(self, rows: DataFrame, keys: Iterable[Keys]):
        self._rows = rows
        self._keys = [_normalize_keys(on) for on in keys]
        self._frequent: list[Row] | None = None
        self._lock = threading.Lock()

    def hot_keys(self, on: Keys) -> HotKeys:
        """Return the table's ``hot_keys`` for one of the sampled join keys."""
        with self._lock:
            if self._frequent is None:
                hashes = posexplode(
                    array(*(xxhash64(*columns) for columns in self._keys))
                ).alias("place", "key")
                counts = (
                    _sample_rows(self._rows, self._rows.count())
                    .select(hashes)
                    .groupBy("place", "key")
                    .count()
                )
                self._frequent = counts.filter(
                    f"count > {_SAMPLED_PER_PARTITION}"
                ).collect()
        key_index = self._keys.index(_normalize_keys(on))
        return _group_by_salt_count(
            (key, n / _SAMPLED_PER_PARTITION)
            for index, key, n in self._frequent
            if index == key_index
        )


# The source that a lookup join uses to detect hot keys.
SkewSource = DataFrame | KeySample


def find_fanout_hot_keys(
    left: DataFrame, right: DataFrame, key: str, left_count: int | None = None
) -> tuple[HotKeys, HotKeys]:
    """Find the hot keys of a many-to-many join by output row count, rather than input row count as in ``hot_keys``.

    Return the (left, right) hot keys, with each key assigned to the side on which it has more rows.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    rows_per_partition = max(
        (left_count or left.count()) // num_partitions, _SAMPLED_PER_PARTITION
    )
    tagged_keys = left.selectExpr(f"xxhash64({key}) as key", "1 as side").union(
        right.selectExpr(f"xxhash64({key})", "2")
    )
    top_keys = (
        tagged_keys.groupBy("key")
        .agg(
            expr("greatest(count_if(side = 1), 1) as lefts"),
            expr("greatest(count_if(side = 2), 1) as rights"),
        )
        .selectExpr(
            "key",
            f"least(lefts / {rows_per_partition} * rights, {num_partitions}) as share",
            "lefts >= rights as on_left",
        )
        .filter("share > 1")
        .orderBy(desc("share"))
        .take(num_partitions)
    )
    return (
        _group_by_salt_count((row.key, row.share) for row in top_keys if row.on_left),
        _group_by_salt_count(
            (row.key, row.share) for row in top_keys if not row.on_left
        ),
    )


def get_salt_count(on: Keys, hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, or null if the key is not hot."""
    key_hash = f"xxhash64({', '.join(_normalize_keys(on))})"
    cases = (
        f"when {key_hash} in ({', '.join(f'{value}L' for value in hashes)}) then {n}"
        for n, hashes in hot.items()
    )
    return expr(f"case {' '.join(cases)} end")


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that contain no map or variant types, since Spark cannot hash either."""
    return [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b(?!:))", dtype)
    ]


def _add_salt(
    rows: DataFrame, on: Keys, split_keys: HotKeys, replicated_keys: HotKeys
) -> DataFrame:
    """Add ``_salt``, assigning each ``split_keys`` row to one bucket and copying ``replicated_keys`` rows to all."""
    num_copies = (
        coalesce(get_salt_count(on, replicated_keys), lit(1))
        if replicated_keys
        else lit(1)
    )
    salted = rows.withColumn("_salt", explode(sequence(lit(0), num_copies - 1)))
    if not split_keys:
        return salted
    # Hashing the partition ID spreads exact duplicates too and, unlike a random salt, is stable across task retries.
    salt_bucket = pmod(
        F.hash(spark_partition_id(), *_hashable_columns(rows)),
        get_salt_count(on, split_keys),
    )
    return salted.withColumn("_salt", coalesce(salt_bucket, "_salt"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``balanced_join`` that salts the left side's hot keys, regardless of the session configuration.

    Only right rows with those keys are replicated. Unless ``hot`` is provided, the left keys are scanned first
    to detect them, so the left side should be materialized.
    """
    hot = hot_keys(left, on) if hot is None else hot
    if not hot:
        return balanced_join(left, right, on, how, nulls_match=nulls_match)
    # Cast to the left key types, because equal numbers of different types hash differently.
    cast_keys = [
        f"try_cast({key} as {dtype})"
        for key, dtype in left.select(*_normalize_keys(on)).dtypes
    ]
    salted_sides = _add_salt(left, on, hot, {}), _add_salt(right, cast_keys, {}, hot)
    return balanced_join(
        *salted_sides, [*_normalize_keys(on), "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    like: SkewSource | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, salting hot keys unless Spark will broadcast the table.

    If provided, ``like`` is the materialized source of ``rows`` and is used to detect hot keys. This avoids
    recomputing earlier joins at each step of a lookup chain. Pass a ``KeySample`` to share one sample across lookups.
    """
    if can_broadcast(table):
        hot = {}
    elif isinstance(like, KeySample):
        hot = like.hot_keys(on)
    else:
        hot = hot_keys(rows if like is None else like, on)
    return salted_join(rows, table, on, how, hot=hot, nulls_match=nulls_match)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Run a salted inner join with hot keys on either side, as returned by ``find_fanout_hot_keys``.

    Without hot keys, fall back to a plain join so that a side already partitioned by the key is not reshuffled.
    """
    if not (hot_left or hot_right):
        return left.join(right, key).select(*left.columns, *right.drop(key).columns)
    salted_sides = _add_salt(left, key, hot_left, hot_right), _add_salt(
        right, key, hot_right, hot_left
    )
    return balanced_join(*salted_sides, [key, "_salt"]).drop("_salt")


def _select_distinct_keys(rows: DataFrame, on: Keys, unique: bool) -> DataFrame:
    keys = rows.select(*_normalize_keys(on))
    return keys if unique else keys.distinct()


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    *,
    nulls_match: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return rows with a matching key in ``other``, whose keys are deduplicated first unless ``unique`` is set."""
    return balanced_join(
        rows,
        _select_distinct_keys(other, on, unique),
        on,
        "left_semi",
        nulls_match=nulls_match,
    )


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    on: Keys,
    *,
    nulls_match: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return rows with no matching key in ``other`` (the complement of ``semi_join``)."""
    return balanced_join(
        rows,
        _select_distinct_keys(other, on, unique),
        on,
        "left_anti",
        nulls_match=nulls_match,
    )


def _with_bloom_match(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Add ``_likely``, which is true if the row's key passes a single-hash Bloom filter built from ``other``."""
    cast_keys = ", ".join(
        f"try_cast({key} as {dtype})"
        for key, dtype in rows.select(*_normalize_keys(on)).dtypes
    )
    bit_index = f"pmod(xxhash64({cast_keys}), {1 << _SIEVE_BITS})"
    word_index = expr(f"{bit_index} div 64")
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = materialize(
        other.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask}) as _bits")
        )
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn(
        "_likely", expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    ).drop("_word", "_bits")


def bloom_prefilter(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return all rows with a null-safe key match in ``other``, plus some false positives, without shuffling ``rows``.

    Use this to reduce a large table before an exact join. Only a bounded-size bitmap, built once, is broadcast.
    """
    return _with_bloom_match(rows, other, on).filter("_likely").drop("_likely")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti-join a materialized table against materialized ``keys`` for repeated reads, with minimal shuffling."""
    if can_broadcast(keys):
        return anti_join(rows, keys, key, unique=True)
    flagged = _with_bloom_match(rows, keys, key)
    false_positives = salted_join(flagged.filter("_likely"), keys, key, "left_anti")
    return materialize(
        flagged.filter("not _likely").union(false_positives).drop("_likely")
    )


def _compare_key_sets(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    tagged_keys = first.selectExpr(key, "1 as side").union(second.selectExpr(key, "2"))
    return tagged_keys.groupBy(key).agg(expr("min(side) < max(side) as in_both"))


def intersect_keys(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values present in both tables, using a single pre-aggregated shuffle."""
    return _compare_key_sets(first, second, key).filter("in_both").select(key)


def symmetric_difference_keys(
    first: DataFrame, second: DataFrame, key: str
) -> DataFrame:
    """Return the distinct ``key`` values present in exactly one of the tables."""
    return _compare_key_sets(first, second, key).filter("not in_both").select(key)


def tagged_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "full"
) -> DataFrame:
    """Join two tables with unique keys, adding each row's ``match_tag``: both, left_only or right_only."""
    joined = left.withColumn("_left", lit(True)).join(
        right.withColumn("_right", lit(True)), _normalize_keys(on), how
    )
    tag = expr(
        "case when _left and _right then 'both' when _left then 'left_only' else 'right_only' end"
    )
    return joined.withColumn("match_tag", tag).drop("_left", "_right")


def count_join_matches(
    left: DataFrame, right: DataFrame, key: str, weight: str = "row_count"
) -> DataFrame:
    """Count the rows that a full outer join would produce for each ``match_tag``, allowing for duplicate keys.

    Matches are computed by multiplying per-key counts, without running the join. Each row is weighted by its
    ``weight`` column, or counts as 1 if its side has no such column. Null keys never match.
    """
    left_weight, right_weight = (
        weight if weight in side.columns else "1L" for side in (left, right)
    )
    key_counts = (
        left.selectExpr(key, f"{left_weight} as lefts", "0L as rights")
        .union(right.selectExpr(key, "0L", right_weight))
        .groupBy(key)
        .agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
    )
    is_matched = f"{key} is not null and lefts > 0 and rights > 0"
    return key_counts.selectExpr(
        f"coalesce(sum(lefts * rights) filter (where {is_matched}), 0) as both",
        f"coalesce(sum(lefts) filter (where not ({is_matched})), 0) as left_only",
        f"coalesce(sum(rights) filter (where not ({is_matched})), 0) as right_only",
    ).unpivot([], None, "match_tag", "row_count")
