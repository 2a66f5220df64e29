"""Estimate a new lead's win probability from the history of its origin and landing page.

Each origin's win rate is shrunk towards the overall rate. The landing page then scales the odds by its lift:
the ratio of its actual wins to the wins expected from its leads' origins. Both are derived from counts, so
training aggregates the leads only once, and an unseen origin or page has no effect on the score.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from starloom.functions.dates import truncate_to_day
from starloom.operators.joins import balanced_join
from starloom.sources.extracts import Sources
from starloom.sources.scratch import checkpoint, materialize

# Smoothing pseudo-counts: the weight of the overall rate (in leads) and of a neutral page lift (in wins).
ORIGIN_PRIOR_LEADS = 20
PAGE_PRIOR_WINS = 4


class WinModel(NamedTuple):
    """Fitted model: the single-row ``overall`` rate, ``origin_rate`` per origin and ``page_lift`` per page."""

    overall: DataFrame
    origins: DataFrame
    pages: DataFrame

    @classmethod
    def fit(cls, leads: DataFrame) -> "WinModel":
        """Fit the model on leads with ``origin``, ``landing_page_id`` and a boolean ``label``."""
        lead_counts = leads.groupBy("origin", "landing_page_id").agg(
            count("*").alias("leads"), count_if("label").alias("wins")
        )
        lead_counts = checkpoint(lead_counts)
        overall = lead_counts.selectExpr(
            "(coalesce(sum(wins), 0) + 1) / (coalesce(sum(leads), 0) + 2)"
        )
        smoothed_rate = (col("wins") + ORIGIN_PRIOR_LEADS * overall.scalar()) / (
            col("leads") + ORIGIN_PRIOR_LEADS
        )
        origins = materialize(
            lead_counts.groupBy("origin")
            .agg(F.sum("leads").alias("leads"), F.sum("wins").alias("wins"))
            .select("origin", smoothed_rate.alias("origin_rate"))
        )
        lift_expr = f"(sum(wins) + {PAGE_PRIOR_WINS}) / (sum(leads * origin_rate) + {PAGE_PRIOR_WINS})"
        pages = materialize(
            balanced_join(lead_counts, origins, "origin", nulls_match=True)
            .groupBy("landing_page_id")
            .agg(expr(lift_expr).alias("page_lift"))
        )
        return cls(overall, origins, pages)

    def score(self, leads: DataFrame) -> DataFrame:
        """Add a ``win_probability`` column to the leads."""
        enriched = balanced_join(
            leads, self.origins, "origin", "left", nulls_match=True
        )
        enriched = balanced_join(
            enriched, self.pages, "landing_page_id", "left", nulls_match=True
        )
        rate = coalesce("origin_rate", self.overall.scalar())
        adjusted_rate = rate * coalesce("page_lift", lit(1.0))
        return enriched.select(
            *leads.columns,
            (adjusted_rate / (adjusted_rate + 1 - rate)).alias("win_probability"),
        )


def lead_win_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(2018, 7, 1)
) -> DataFrame:
    """Predict the win probability of leads from ``cutoff`` onwards, training only on data known before it."""
    sources = Sources.parquet(spark, source_dir)
    deals = sources.distinct("closed_deals", "won_date").withColumn("closed", lit(True))
    leads = sources["marketing_leads"].join(deals, "mql_id", "left")
    is_training = truncate_to_day("first_contact_date") < cutoff
    model = WinModel.fit(
        leads.filter(is_training).withColumn(
            "label", truncate_to_day("won_date") < cutoff
        )
    )
    return model.score(leads.filter(~is_training)).selectExpr(
        "mql_id", "closed is not null as won", "win_probability"
    )
