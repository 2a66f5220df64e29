"""Standardize customer locations by clustering the spelling variants of each city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starloom.functions.text import normalize_text
from starloom.operators.graph import with_connected_component
from starloom.operators.joins import balanced_join
from starloom.sources.extracts import Sources
from starloom.sources.schemas import CUSTOMER_LOCATION_FIELDS
from starloom.sources.scratch import materialize


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return edges connecting the ``node`` ids of distinct ``word`` values at edit distance 1 within a ``block``.

    Each word generates a pattern for every position where a wildcard can replace a code point or be inserted.
    Two words share a pattern if and only if they are one edit apart, so linking each word to the minimum
    node id of each of its patterns avoids pairwise comparisons.
    """
    candidates = words.selectExpr("*", "explode(array(0, 1)) as inserted")
    candidates = candidates.withColumn("width", expr("length(word) + inserted"))
    buckets = candidates.groupBy("block", "width").agg(
        expr("count(*) > 1 and min(inserted) = 0 as may_match")
    )
    candidates = balanced_join(
        candidates, buckets.filter("may_match"), ["block", "width"], "left_semi"
    )

    # Hashing keeps shuffle size linear in word length. Text outside a chunk is hashed once per chunk, not per position.
    outside_chunk_sql = "concat(substring(word, 1, start - 1), substring(word, start + step - inserted))"
    remainder_sql = "concat(outside, substring(stretch, 1, place - 1), substring(stretch, place + 1 - inserted))"
    patterns = (
        candidates.filter("width > 0")
        .withColumn("step", expr("64 + int(sqrt(width))"))
        .selectExpr("*", "explode(sequence(1, width, step)) as start")
        .selectExpr(
            "*",
            "substring(word, start, step - inserted) as stretch",
            f"sha2({outside_chunk_sql}, 256) as outside",
        )
        .selectExpr(
            "*", "explode(sequence(1, least(step, width - start + 1))) as place"
        )
        .selectExpr(
            "block",
            "width",
            "start + place as place",
            f"unhex(sha2({remainder_sql}, 256)) as rest",
            "node",
        )
    )
    pattern_key = ["block", "width", "place", "rest"]
    pattern_stats = patterns.groupBy(*pattern_key).agg(
        F.min("node").alias("least"), count("*").alias("words")
    )
    return balanced_join(
        patterns, pattern_stats.filter("words > 1"), pattern_key
    ).select("node", "least")


def cluster_spellings(customers: DataFrame) -> DataFrame:
    """Cluster the city spellings of deduplicated customers, using each cluster's most frequent as canonical."""
    spelling_key = ["customer_state", "customer_city"]
    locations = materialize(
        customers.dropna(subset=spelling_key)
        .groupBy(*spelling_key, "customer_zip_code_prefix")
        .agg(count("*").alias("accounts"))
        .withColumn("word", normalize_text("customer_city"))
        .withColumn(
            "node",
            expr(
                "sha2(concat(length(customer_state), ':', customer_state, word), 256)"
            ),
        )
    )
    words = locations.filter("customer_zip_code_prefix is not null").selectExpr(
        "struct(customer_state, customer_zip_code_prefix) as block", "word", "node"
    )
    spellings = locations.groupBy(*spelling_key, "node").agg(
        F.sum("accounts").alias("account_count")
    )
    clustered = with_connected_component(
        spellings, "node", find_one_edit_pairs(words.distinct()), "component"
    )
    cluster_stats = clustered.groupBy("component").agg(
        count("*").alias("group_size"),
        expr(
            "min_by(customer_city, struct(-account_count, customer_city)) as canonical_city"
        ),
    )
    return balanced_join(clustered, cluster_stats, "component").drop(
        "node", "component"
    )


def city_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every spelling of a customer city to the most frequent spelling of that city.

    Two spellings in the same state match if they are equal after normalizing accents, case and surrounding spaces,
    or if they share a zip prefix and their normalized forms differ by one code point. Matches are transitive.
    """
    return cluster_spellings(
        Sources.parquet(spark, source_dir).distinct(
            "shop_customers", *CUSTOMER_LOCATION_FIELDS
        )
    )
