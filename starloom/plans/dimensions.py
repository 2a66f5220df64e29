"""Initial and incremental dimension loads."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.dates import format_dates, calendar_attributes
from starloom.operators.history import max_surrogate_key, current_version_columns
from starloom.operators.joins import anti_join
from starloom.operators.ordering import number_by_hash
from starloom.plans import model
from starloom.plans.integrity import (
    SIZE_CHECKED_DIMENSIONS,
    require_filled,
    require_sound_keys,
    size_checks,
)
from starloom.plans.model import FIRST_LOAD_DATE, Dimension
from starloom.plans.staging import filter_stageable_sources
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.warehouse import Draft, Snapshot, Warehouse


def _with_derived_columns(
    dimension: Dimension, members_df: DataFrame, load_date: date
) -> DataFrame:
    match dimension:
        case model.DIM_ORDER:
            return members_df.selectExpr(
                "order_id", "cast(null as int) as order_item_id", "order_status"
            )
        case model.DIM_TIME:
            purchase_col, *other_timestamp_cols = dimension.attributes
            calendar_cols = [
                date_part.alias(f"order_purchase_{name}")
                for name, date_part in calendar_attributes(purchase_col).items()
            ]
            return members_df.select(
                dimension.key, purchase_col, *calendar_cols, *other_timestamp_cols
            )
        case model.DIM_CUSTOMER:
            return members_df.withColumns(
                dict.fromkeys(
                    ("previous_city", "present_city"), lit(model.UNKNOWN_CITY)
                )
            )
        case model.DIM_PRODUCTS:
            return members_df.withColumns(current_version_columns(load_date))
    return members_df


def find_new_or_changed_members(
    snapshot: Snapshot, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Return the distinct new members in ``rows``, plus changed members if the dimension overwrites attributes."""
    members_df = rows.select(*dimension.attributes).distinct()
    if dimension.name not in snapshot:
        return members_df
    existing_df = snapshot.read(dimension.name)
    compare_cols = (
        dimension.attributes if dimension.overwrites else dimension.natural_key
    )
    return anti_join(
        members_df,
        existing_df,
        compare_cols,
        nulls_match=True,
        unique=not dimension.identified_by,
    )


def get_surrogate_key_offset(snapshot: Snapshot, dimension: Dimension) -> Column | int:
    """Return the dimension's maximum surrogate key, or 0 if the table does not exist yet."""
    return (
        max_surrogate_key(snapshot.read(dimension.name), dimension.key)
        if dimension.name in snapshot
        else 0
    )


def load_dimension(
    draft: Draft,
    dimension: Dimension,
    staged: Sources,
    load_date: date = FIRST_LOAD_DATE,
) -> None:
    """Load new or changed members from staging into a dimension. Existing keys never change."""
    members_df = find_new_or_changed_members(draft, dimension, staged[dimension.source])
    if dimension.has_surrogate:
        members_df = number_by_hash(
            members_df,
            dimension.natural_key,
            dimension.key,
            after=get_surrogate_key_offset(draft, dimension),
        )
    dimension_df = _with_derived_columns(dimension, members_df, load_date)
    if dimension.overwrites:
        draft.upsert(dimension.name, dimension_df, members_df.select(dimension.key))
    else:
        draft.append(dimension.name, dimension_df)


def load_dimensions(
    draft: Draft,
    dimensions: Sequence[Dimension],
    staged: Sources,
    load_date: date = FIRST_LOAD_DATE,
) -> None:
    """Load several dimensions in parallel."""
    run_in_parallel(
        draft.spark,
        [
            partial(load_dimension, draft, dimension, staged, load_date)
            for dimension in dimensions
        ],
    )


def _publish_dimension(
    dimension: Dimension,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
) -> DataFrame:
    with Warehouse(spark, warehouse_dir).change() as draft:
        load_dimension(
            draft,
            dimension,
            filter_stageable_sources(Sources.parquet(spark, source_dir)),
        )
        require_sound_keys(draft, [dimension])
    return draft.read(dimension.name)


def dim_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each staged order with its status. ``order_item_id`` is in the schema but always null."""
    return _publish_dimension(model.DIM_ORDER, spark, source_dir, warehouse_dir)


def dim_time(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each distinct combination of the five order timestamps, with calendar attributes of the purchase time."""
    return _publish_dimension(model.DIM_TIME, spark, source_dir, warehouse_dir)


def dim_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each distinct combination of sequence number, type, installment count and amount in staged payments."""
    return _publish_dimension(model.DIM_PAYMENTS, spark, source_dir, warehouse_dir)


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each customer with a staged order. The previous and present city default to unknown."""
    return _publish_dimension(model.DIM_CUSTOMER, spark, source_dir, warehouse_dir)


def dim_customer_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the distinct locations (zip prefix, city and state) of customers with a staged order."""
    return _publish_dimension(
        model.DIM_CUSTOMER_LOCATION, spark, source_dir, warehouse_dir
    )


def dim_seller(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each seller with at least one sale, including its location."""
    return _publish_dimension(model.DIM_SELLER, spark, source_dir, warehouse_dir)


def dim_seller_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the distinct locations (zip prefix, city and state) of sellers with at least one sale."""
    return _publish_dimension(
        model.DIM_SELLER_LOCATION, spark, source_dir, warehouse_dir
    )


def dim_cate_translation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each translated category used by at least one product."""
    return _publish_dimension(model.DIM_CATEGORY, spark, source_dir, warehouse_dir)


def dim_deals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each distinct pair of qualifying and closing sales representatives. Open leads add one all-null pair."""
    return _publish_dimension(model.DIM_DEALS, spark, source_dir, warehouse_dir)


def dim_marketing_qualified_leads(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every marketing lead, whether or not it was won."""
    return _publish_dimension(model.DIM_LEADS, spark, source_dir, warehouse_dir)


def dim_products(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = FIRST_LOAD_DATE,
) -> DataFrame:
    """Load the initial version of each product with a translated category, effective from ``load_date``."""
    product_dim = model.DIM_PRODUCTS
    with Warehouse(spark, warehouse_dir).change() as draft:
        load_dimension(
            draft,
            product_dim,
            filter_stageable_sources(Sources.parquet(spark, source_dir)),
            load_date,
        )
        checks = [
            partial(require_sound_keys, draft, [product_dim]),
            partial(
                require_filled,
                draft,
                product_dim.name,
                ["current_flag", "rowstartdate", "rowenddate"],
            ),
        ]
        run_in_parallel(spark, checks)
    return draft.read(product_dim.name).withColumns(
        format_dates("rowstartdate", "rowenddate")
    )


def check_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build six dimensions in a scratch directory and compare their row counts with the staged key counts."""
    staged = filter_stageable_sources(Sources.parquet(spark, source_dir), shared=True)
    with Warehouse(spark).change() as draft:
        load_dimensions(draft, SIZE_CHECKED_DIMENSIONS, staged)
    return size_checks(draft, staged)
