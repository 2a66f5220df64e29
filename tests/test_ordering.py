import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lead,
    lit,
    rank,
    spark_partition_id,
    zeroifnull,
)

from starloom.operators import ordering
from tests.comparing import assert_same_rows, get_plan_string


@pytest.fixture(scope="module")
def skewed(spread_spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["", "a", "z"]),
            i,
            rng.choice([None] * 8 + [1, 2, 5]),
        )
        for i in range(600)
    ]
    return spread_spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, value long"
    )


def test_window_over_groups_matches_native_windows(skewed):
    value = col("value")
    actual_df = ordering.window_over_groups(
        skewed,
        ["key"],
        [desc("at")],
        before=ordering.sum_before(value),
        whole=ordering.group_sum(value),
        last=ordering.last_before(value),
        most=ordering.max_before(value),
        next=ordering.next_value(col("at")),
    )
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy(desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)),
        F.sum(value).over(group_window),
        last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        lead("at").over(group_window.orderBy(desc("at"))),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_large_group_is_split_across_partitions(spread_spark):
    df = spread_spark.range(5000).withColumn("key", lit("only"))
    numbered_df = ordering.window_over_groups(
        df, ["key"], ["id"], before=ordering.sum_before(lit(1))
    )
    actual = numbered_df.select("id", "before", spark_partition_id()).collect()
    assert all(position == preceding_count for position, preceding_count, _ in actual)
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 1500


def test_small_groups_are_shuffled_once(spread_spark):
    df = spread_spark.range(5000).selectExpr("id", "id % 100 as key")
    numbered_df = ordering.window_over_groups(
        df, ["key"], ["id"], before=ordering.sum_before(lit(1))
    )
    assert get_plan_string(numbered_df).count("Exchange") == 1


def test_row_numbers_follow_sort_order_and_start_after_offset(skewed):
    numbered_df = ordering.number_in_order(skewed, [desc("at")], "position", after=10)
    assert {(row.position, row.at) for row in numbered_df.collect()} == {
        (610 - i, i) for i in range(600)
    }


def test_number_by_hash_is_gapless_and_independent_of_partitioning(skewed):
    baseline = ordering.number_by_hash(skewed, ["key", "at"], "id").collect()
    assert sorted(row.id for row in baseline) == list(range(1, 601))
    assert_same_rows(
        ordering.number_by_hash(
            skewed.repartition(3, "value"), ["key", "at"], "id"
        ).collect(),
        baseline,
    )


def test_number_by_hash_assigns_distinct_ids_on_hash_collision(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert {
        row.id for row in ordering.number_by_hash(df, ["x", "y"], "id").collect()
    } == {1, 2}


@pytest.mark.parametrize("group", [["key"], []])
def test_ties_get_same_rank(skewed, group):
    expected_df = skewed.withColumn(
        "rank", rank().over(Window.partitionBy(*group).orderBy(desc("value")))
    )
    assert_same_rows(
        ordering.with_rank(skewed, group, "value", "rank").collect(),
        expected_df.collect(),
    )


def test_as_of_join_matches_latest_effective_version(spread_spark):
    events = [
        ("p", 4),
        ("p", 5),
        ("p", 5),
        ("p", 8),
        ("p", 9),
        ("p", None),
        ("q", 9),
        (None, 9),
    ]
    versions = [
        ("p", 5, 1, "old"),
        ("p", 5, 2, "same day"),
        ("p", 9, 0, None),
        (None, 1, 3, "of nothing"),
    ]
    joined_df = ordering.as_of_join(
        spread_spark.createDataFrame(events, "key string, day int"),
        spread_spark.createDataFrame(
            versions, "key string, since int, seq int, label string"
        ),
        "key",
        "day",
        "since",
        tie_break="seq",
    )
    expected_matches = {
        ("p", 5): (2, "same day"),
        ("p", 8): (2, "same day"),
        ("p", 9): (0, None),
    }
    assert_same_rows(
        joined_df.collect(),
        [event + expected_matches.get(event, (None, None)) for event in events],
    )
