import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.joins import (
    balanced_join,
    semi_join,
    anti_join,
    lookup_join,
    count_join_matches,
    salted_join,
)
from starloom.operators.tables import (
    update_from,
    update_where,
    top_n_per_group,
    drop_columns_strict,
)
from starloom.sources.schemas import SchemaError
from tests.comparing import assert_same_rows, execute_and_get_plan, largest_task_share


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a DataFrame where a third of the rows share one key, with AQE skew thresholds scaled down to match."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session.range(0, 30000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) as key", "md5(string(id)) as text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_when_right_side_is_grouped_by_join_key(hot_rows, how):
    key_counts_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in execute_and_get_plan(
        hot_rows.join(key_counts_df, "key", how)
    )
    assert "skew=true" in execute_and_get_plan(
        balanced_join(hot_rows, key_counts_df, "key", how)
    )


def test_skew_join_applies_when_result_is_grouped_by_join_key(hot_rows):
    assert "skew=true" in execute_and_get_plan(
        semi_join(hot_rows, hot_rows, "key").groupBy("key").agg(F.max("text"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, how):
    left_df = spread_spark.range(900).selectExpr(
        "case id % 3 when 0 then null when 1 then 2 else id end as key", "id"
    )
    right_df = spread_spark.range(600).selectExpr(
        "nullif(id div 2, 0) as key", "id as other"
    )
    assert_same_rows(
        salted_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


@pytest.mark.parametrize(
    ("left_type", "right_type"),
    [("int", "bigint"), ("bigint", "int"), ("double", "int")],
)
def test_salted_join_matches_keys_of_different_types(
    spread_spark, left_type, right_type
):
    left_df = spread_spark.range(900).selectExpr(
        f"{left_type}(if(id % 2 = 0, 7, id)) as key", "id"
    )
    right_df = spread_spark.range(900).selectExpr(f"{right_type}(id) as key")
    assert salted_join(left_df, right_df, "key").count() == 900


@pytest.mark.parametrize(
    "value",
    ["map('a', id)", "named_struct('tags', array(map('a', id)))", "parse_json('1')"],
)
def test_salted_join_supports_unhashable_columns(spread_spark, value):
    df = spread_spark.range(900).selectExpr(
        "if(id % 2 = 0, 7, id) as key", "id", f"{value} as extra"
    )
    joined_df = salted_join(df, spread_spark.range(900).toDF("key"), "key")
    assert "_salt" in execute_and_get_plan(joined_df) and joined_df.count() == 900


def test_null_safe_lookup_join_matches_partially_null_hot_key(spread_spark):
    df = spread_spark.range(900).selectExpr(
        "if(id % 2 = 0, null, id) as a", "if(id % 2 = 0, 1, id) as b", "id"
    )
    lookup_df = spread_spark.createDataFrame(
        [(None, 1, "hot"), (1, None, "same hash")], "a long, b long, name string"
    )
    joined_df = lookup_join(df, lookup_df, ["a", "b"], nulls_match=True)
    assert "_salt" in execute_and_get_plan(joined_df) and dict(
        joined_df.groupBy("name").count().collect()
    ) == {"hot": 450}


def test_lookup_join_skips_hot_key_scan_for_small_table(spark):
    df = spark.range(10).toDF("key")
    unreadable_df = spark.range(10).filter("raise_error('read') is null").toDF("key")
    assert (
        lookup_join(df, spark.range(5).toDF("key"), "key", like=unreadable_df).count()
        == 5
    )


def test_salted_join_distributes_duplicate_rows_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    skewed_df = session.range(0, 30000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) as key"
    )
    keys_df = session.range(30000).toDF("key")
    assert largest_task_share(salted_join(skewed_df, keys_df, "key")) < 1 / 8
    assert largest_task_share(skewed_df.join(keys_df, "key")) > 1 / 3


def test_top_n_per_group_applies_limit_before_shuffle(hot_rows):
    assert "2, Partial" in execute_and_get_plan(
        top_n_per_group(hot_rows, ["key"], ["text"], 2)
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    right_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(semi_join(left_df, right_df, "key").collect(), [("a",)])
    assert_same_rows(anti_join(left_df, right_df, "key").collect(), [(None,), ("",)])
    assert_same_rows(
        anti_join(left_df, right_df, "key", nulls_match=True).collect(), [("",)]
    )


def test_counts_join_matches_without_materializing_pairs(spark):
    left_df = spark.range(300_000).selectExpr("if(id < 2, null, 0) as key")
    right_df = spark.range(200_000).selectExpr(
        "case id when 0 then null when 1 then 7 else 0 end as key"
    )
    assert dict(count_join_matches(left_df, right_df, "key").collect()) == {
        "both": 299_998 * 199_998,
        "left_only": 2,
        "right_only": 2,
    }


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = spark.createDataFrame([(1, 2), (3, 4), (None, 5)], "a int, b int")
    swapped_df = update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")})
    assert_same_rows(swapped_df.collect(), [(2, 1), (3, 4), (None, 5)])


def test_update_from_can_set_null(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (1, "older"), (2, "kept")], "key int, city string"
    )
    updates_df = spark.createDataFrame(
        [(1, None), (3, "unused")], "key int, city string"
    )
    assert_same_rows(
        update_from(target_df, updates_df, "key").collect(),
        [(1, None), (1, None), (2, "kept")],
    )


def test_unknown_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="absent"):
        drop_columns_strict(spark.range(1), ["absent"])
    with pytest.raises(SchemaError, match="absent"):
        update_where(spark.range(1), lit(True), {"absent": 1})
