"""Top-down forecast of weekly demand per category.

A category's weekly sales are noisy, but its share of total sales changes slowly. A trend is therefore
fitted to the weekly total and allocated by category share, both exponentially weighted towards recent weeks.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, expr, floor, lit, posexplode

from starloom.functions.dates import truncate_to_day
from starloom.reports.sales import PURCHASE_TIME_COL, items_of, with_category
from starloom.sources.extracts import Sources
from starloom.sources.scratch import checkpoint

HALF_LIFE_WEEKS = 26
# Ridge penalty on the slope. Halves the trend with one quarter of history and has little effect with a full year.
TREND_PENALTY = 150


def aggregate_weekly_units(sources: Sources, first_week: date) -> DataFrame:
    """Count ``units`` sold per ``category`` and ``week``. Week 0 starts on ``first_week``; past weeks are negative."""
    orders = sources.distinct("shop_orders", PURCHASE_TIME_COL).filter(
        f"{PURCHASE_TIME_COL} is not null"
    )
    week = floor(
        datediff(truncate_to_day(PURCHASE_TIME_COL), lit(first_week)) / 7
    ).cast("int")
    items = with_category(items_of(orders, sources, "product_id"), sources)
    return items.groupBy("category", week.alias("week")).agg(count("*").alias("units"))


def compute_growth_factors(weekly_totals: dict[int, int], weeks: int) -> list[float]:
    """Return each week's forecast total divided by the weighted historical total. Missing weeks count as zero sales."""
    past_weeks = np.arange(min(weekly_totals, default=-1), 0)
    units = np.array([weekly_totals.get(week, 0) for week in past_weeks], dtype=float)
    weights = 2.0 ** (past_weeks / HALF_LIFE_WEEKS)
    if not weights @ units:
        return [0.0] * weeks
    mean_week = np.average(past_weeks, weights=weights)
    level = np.average(units, weights=weights)
    slope = (
        weights
        @ ((past_weeks - mean_week) * (units - level))
        / (weights @ (past_weeks - mean_week) ** 2 + TREND_PENALTY)
    )
    return (
        (level + slope * (np.arange(weeks) - mean_week)).clip(min=0) / (weights @ units)
    ).tolist()


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    first_week: date = date(2018, 10, 1),
    weeks: int = 6,
) -> DataFrame:
    """Forecast units per category for ``weeks`` weeks from earlier sales, and return them alongside the actuals."""
    sales = checkpoint(
        aggregate_weekly_units(Sources.parquet(spark, source_dir), first_week)
    )
    history = sales.filter("week < 0")
    # Only one total per calendar week is collected to the driver.
    factors = compute_growth_factors(
        dict(history.groupBy("week").sum("units").collect()), weeks
    )
    forecasts = (
        history.groupBy("category")
        .agg(expr(f"sum(units * pow(2, week / {HALF_LIFE_WEEKS})) as weighted_units"))
        .select("*", posexplode(lit(factors)).alias("week", "factor"))
    )
    return forecasts.join(sales, ["category", "week"], "left").selectExpr(
        "category",
        f"date'{first_week}' + 7 * week as week_start",
        "coalesce(units, 0) as actual_units",
        "weighted_units * factor as forecast_units",
    )
