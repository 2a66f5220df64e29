"""Buyer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, expr, lit

from starloom.reports.customers import compute_buyer_rfm
from starloom.sources.extracts import Sources

# Order count and spend are long-tailed, so they are log-transformed.
FEATURES = (
    "double(recency_days)",
    "ln(order_count)",
    "ln(1 + greatest(spent_cents, 0) / 100)",
)

# Training converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02
MAX_ITERATIONS = 100
SEED = 1


def assign_segments(buyers: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster buyers and add a ``segment`` column, numbered from lowest to highest spend."""
    stats = buyers.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", lit(1))
    standardised = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=segments, seed=SEED, tol=TOLERANCE, maxIter=MAX_ITERATIONS).fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster buyers into segments (five by default) by recency, frequency and monetary value."""
    return assign_segments(
        compute_buyer_rfm(Sources.parquet(spark, source_dir)), segments
    )
