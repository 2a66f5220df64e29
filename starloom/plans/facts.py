"""Load the three fact tables: look up dimension keys, write the rows and validate their foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from starloom.functions.money import mean_money
from starloom.operators.joins import (
    KeySample,
    SkewSource,
    can_broadcast,
    semi_join,
    anti_join,
    bloom_prefilter,
    symmetric_difference_keys,
    lookup_join,
)
from starloom.plans import model
from starloom.plans.dimensions import load_dimensions
from starloom.plans.integrity import require_sound_keys
from starloom.plans.model import FACT_CUM_ORDER, FACT_MARKETING, FACT_ORDER, Dimension
from starloom.plans.staging import (
    OrderSides,
    filter_stageable_sources,
    join_items_with_sellers,
    get_translated_product_ids,
    build_won_leads,
)
from starloom.sources.extracts import Sources
from starloom.sources.schemas import ORDER_TIMESTAMP_FIELDS, PAYMENT_FIELDS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

# One row per sold product, with the hash of one order ID as evidence of a sale. Valid until that order is replaced.
SALE_PROOFS = "product_sale_proofs"
# Staged rows with a late-arriving product. They are loaded into the fact tables once its first version arrives.
WAITING_ROWS = "waiting_order_rows"

_ITEM_LOOKUPS = (model.DIM_SELLER_LOCATION, model.DIM_PRODUCTS)
_PAYMENT_LOOKUPS = (model.DIM_TIME, model.DIM_CUSTOMER_LOCATION, model.DIM_PAYMENTS)


def build_key_samples(order_sides: OrderSides) -> tuple[KeySample, KeySample]:
    """Build key samples of the staged items and payments, to be reused by all lookups in a load."""
    return (
        KeySample(
            order_sides.items, [dimension.natural_key for dimension in _ITEM_LOOKUPS]
        ),
        KeySample(
            order_sides.payments,
            [dimension.natural_key for dimension in _PAYMENT_LOOKUPS],
        ),
    )


def with_surrogate_key(
    rows: DataFrame,
    snapshot: Snapshot,
    dimension: Dimension,
    like: SkewSource | None = None,
) -> DataFrame:
    """Add a dimension's surrogate key, dropping rows with a null in the natural key.

    The time dimension uses a null-safe join instead, because undelivered orders have null timestamps.
    ``like`` is used to detect hot keys, as in ``lookup_join``.
    """
    lookup_df = snapshot.read(dimension.name).select(
        dimension.key, *dimension.natural_key
    )
    return lookup_join(
        rows,
        lookup_df,
        dimension.natural_key,
        like=like,
        nulls_match=dimension == model.DIM_TIME,
    )


def with_dimension_attributes(
    rows: DataFrame,
    snapshot: Snapshot,
    attributes_by_dim: Mapping[Dimension, Sequence[str]],
    like: SkewSource | None = None,
) -> DataFrame:
    """Left join dimension attributes by foreign key. A null key yields null attributes.

    Shuffle joins run first, while the rows are still narrow. Of those, the time dimension goes first, since the
    rows of an order compress well as long as they stay colocated.
    """
    like = rows if like is None else like
    output_cols = [
        *rows.columns,
        *(
            attribute
            for attributes in attributes_by_dim.values()
            for attribute in attributes
        ),
    ]
    lookup_dfs = {
        dim: snapshot.read(dim.name).select(dim.key, *attributes)
        for dim, attributes in attributes_by_dim.items()
    }
    for dimension in sorted(
        attributes_by_dim,
        key=lambda dim: (can_broadcast(lookup_dfs[dim]), model.DIMENSIONS.index(dim)),
    ):
        rows = lookup_join(
            rows, lookup_dfs[dimension], dimension.key, "left", like=like
        )
    return rows.select(*output_cols)


def _current_products(snapshot: Snapshot) -> DataFrame:
    current_df = snapshot.read(model.DIM_PRODUCTS.name).filter("current_flag = 'Y'")
    return current_df.select(
        "product_id", model.DIM_PRODUCTS.key, *model.PRODUCT_FACT_MEASURES
    )


def with_item_keys(
    items: DataFrame, snapshot: Snapshot, like: SkewSource | None = None
) -> DataFrame:
    """Add the seller location key and the current product version's key and measures to order items."""
    with_location_df = with_surrogate_key(
        items, snapshot, model.DIM_SELLER_LOCATION, like
    )
    return lookup_join(
        with_location_df,
        _current_products(snapshot),
        "product_id",
        like=items if like is None else like,
    )


def with_payment_keys(
    payments: DataFrame, snapshot: Snapshot, like: Sources | SkewSource | None = None
) -> DataFrame:
    """Add the time, customer location and payment surrogate keys to payments.

    If the payments are not materialized, pass the source extracts as ``like`` for hot key detection.
    """
    keyed_df = payments
    like = payments if like is None else like
    for dimension in _PAYMENT_LOOKUPS:
        keyed_df = with_surrogate_key(
            keyed_df,
            snapshot,
            dimension,
            like[dimension.source] if isinstance(like, Sources) else like,
        )
    return keyed_df


def build_order_fact_rows(
    snapshot: Snapshot,
    order_sides: OrderSides,
    item_skew_source: SkewSource | None = None,
    payment_skew_source: SkewSource | None = None,
) -> DataFrame:
    """Build the order fact rows for sold items. Keys are looked up before the item-payment join fans out."""
    items_df = with_item_keys(order_sides.items, snapshot, item_skew_source)
    payments_df = with_payment_keys(order_sides.payments, snapshot, payment_skew_source)
    return (
        order_sides._replace(items=items_df, payments=payments_df)
        .paired()
        .select(*FACT_ORDER.columns)
    )


def find_rows_with_unmatched_product(
    order_sides: OrderSides,
    products: DataFrame,
    item_skew_source: SkewSource | None = None,
) -> DataFrame:
    """Return staged rows whose non-null product ID is missing from ``products``. Few other rows are shuffled."""
    candidates_df = order_sides.items.filter("product_id is not null")
    product_ids_df = products.select("product_id")
    if not can_broadcast(product_ids_df):
        candidates_df = bloom_prefilter(
            candidates_df,
            symmetric_difference_keys(candidates_df, product_ids_df, "product_id"),
            "product_id",
        )
    unmatched_df = materialize(
        lookup_join(
            candidates_df,
            product_ids_df,
            "product_id",
            "left_anti",
            like=item_skew_source,
        )
    )
    return order_sides._replace(
        items=unmatched_df,
        payments=bloom_prefilter(order_sides.payments, unmatched_df, "order_id"),
    ).paired()


def _get_sale_evidence(snapshot: Snapshot, fact_df: DataFrame) -> DataFrame:
    product_key = model.DIM_PRODUCTS.key
    sold_versions_df = (
        fact_df.filter("order_id is not null")
        .groupBy(product_key)
        .agg(F.min(xxhash64("order_id")).alias("proof"))
    )
    sold_products_df = sold_versions_df.join(
        snapshot.read(model.DIM_PRODUCTS.name).select(product_key, "product_id"),
        product_key,
        "left",
    )
    return sold_products_df.groupBy("product_id").agg(F.min("proof").alias("proof"))


def add_unsold_products(draft: Draft) -> None:
    """Append an order fact row with a null order ID for each product that has no sales under any version."""
    unsold_df = anti_join(
        _current_products(draft), draft.read(SALE_PROOFS), "product_id", unique=True
    )
    draft.append(FACT_ORDER.name, unsold_df.drop("product_id"))


def write_order_fact(draft: Draft, rows: DataFrame) -> DataFrame:
    """Overwrite the order fact table with sold items and unsold products, and return only the sold item rows."""
    written_df = draft.replace(FACT_ORDER.name, rows)
    draft.replace(SALE_PROOFS, _get_sale_evidence(draft, written_df))
    add_unsold_products(draft)
    return written_df


def upsert_order_fact(
    draft: Draft, rows: DataFrame, order_ids_df: DataFrame
) -> DataFrame:
    """Upsert the fact rows of the given orders, refresh the unsold products, and return the upserted rows.

    The stored fact table is scanned only if the order recorded as a product's sale evidence is replaced
    and the product does not appear in ``rows``.
    """
    if FACT_ORDER.name not in draft:
        return write_order_fact(draft, rows)
    null_order_id_df = draft.spark.sql("select cast(null as string) as order_id")
    written_df = draft.upsert(
        FACT_ORDER.name, rows, order_ids_df.union(null_order_id_df)
    )
    evidence_df = materialize(_get_sale_evidence(draft, written_df))
    stale_evidence_df = semi_join(
        draft.read(SALE_PROOFS),
        order_ids_df.selectExpr("xxhash64(order_id) as proof"),
        "proof",
    )
    recheck_df = materialize(
        anti_join(stale_evidence_df, evidence_df, "product_id", unique=True)
    )
    affected_products_df = evidence_df.union(recheck_df).select("product_id")
    if not recheck_df.isEmpty():
        evidence_df = evidence_df.union(
            semi_join(
                _get_sale_evidence(draft, draft.read(FACT_ORDER.name)),
                recheck_df,
                "product_id",
            )
        )
    draft.upsert(SALE_PROOFS, evidence_df, affected_products_df)
    add_unsold_products(draft)
    return written_df


def build_summary_fact_rows(
    snapshot: Snapshot,
    staged: Sources,
    item_skew_source: SkewSource | None = None,
    payment_skew_source: SkewSource | None = None,
) -> DataFrame:
    """Build one row per order and payment, with the average freight and price of items that have a staged product.

    All payments of an order join to the same items, so averages are computed once per order. If the staged items
    are not materialized, ``item_skew_source`` is the table used to detect hot product keys.
    ``payment_skew_source`` does the same for hot time and payment keys.
    """
    product_ids_df = staged["products"].select("product_id")
    items_df = lookup_join(
        staged["order_items"],
        product_ids_df,
        "product_id",
        "left_semi",
        like=item_skew_source,
    )
    averages_df = items_df.groupBy("order_id").agg(
        mean_money("freight_value").alias("avg_freight_value"),
        mean_money("price").alias("avg_price"),
    )

    def read_with_surrogate_key(
        table: str, columns: Sequence[str], dimension: Dimension
    ) -> DataFrame:
        skew_source = (
            staged[table] if payment_skew_source is None else payment_skew_source
        )
        return with_surrogate_key(
            staged.distinct(table, *columns), snapshot, dimension, skew_source
        )

    orders_df = read_with_surrogate_key(
        "shop_orders", ORDER_TIMESTAMP_FIELDS, model.DIM_TIME
    ).join(averages_df, "order_id")
    payments_df = read_with_surrogate_key(
        "order_payments", PAYMENT_FIELDS, model.DIM_PAYMENTS
    )
    joined_df = staged.join(payments_df, orders_df, "order_id", origin="order_payments")
    return joined_df.withColumnRenamed("payment_value", "avg_payment_value").select(
        *FACT_CUM_ORDER.columns
    )


def build_marketing_fact_rows(snapshot: Snapshot, won_leads_df: DataFrame) -> DataFrame:
    """Build the marketing fact rows by adding the deal key to won leads that have both sales representatives."""
    return with_surrogate_key(won_leads_df, snapshot, model.DIM_DEALS).select(
        *FACT_MARKETING.columns
    )


def fact_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order fact table (one row per item and payment, plus one per unsold product) and its dimensions.

    Return the fact rows with the product ID, purchase and delivery timestamps, and customer and seller
    zip prefixes joined from the dimensions.
    """
    sources = Sources.parquet(spark, source_dir)
    order_sides = OrderSides.staged(sources)
    with Warehouse(spark, warehouse_dir).change() as draft:
        load_dimensions(
            draft,
            FACT_ORDER.dimensions,
            order_sides.as_extracts(filter_stageable_sources(sources)),
        )
        write_order_fact(draft, build_order_fact_rows(draft, order_sides))
        fact_df = draft.read(FACT_ORDER.name)
        require_sound_keys(draft, FACT_ORDER.dimensions, {FACT_ORDER: fact_df})
    attributes_by_dim = {
        model.DIM_PRODUCTS: ["product_id"],
        model.DIM_TIME: ["order_purchase_timestamp", "order_delivered_customer_date"],
        model.DIM_CUSTOMER_LOCATION: ["customer_zip_code_prefix"],
        model.DIM_SELLER_LOCATION: ["seller_zip_code_prefix"],
    }
    return with_dimension_attributes(fact_df, draft, attributes_by_dim)


def fact_cum_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the summary fact table (unweighted averages per order and payment) and its dimensions.

    Return the fact rows with the payment sequence number and purchase time joined from the dimensions.
    """
    sources = Sources.parquet(spark, source_dir)
    staged = filter_stageable_sources(sources, shared=True)
    # No prefilter is needed: joining to the staged orders drops the items and payments of all other orders.
    unfiltered_sources = staged.replacing(
        order_items=join_items_with_sellers(sources),
        order_payments=sources["order_payments"],
        products=get_translated_product_ids(sources),
    )
    with Warehouse(spark, warehouse_dir).change() as draft:
        load_dimensions(draft, FACT_CUM_ORDER.dimensions, staged)
        fact_df = draft.replace(
            FACT_CUM_ORDER.name,
            build_summary_fact_rows(draft, unfiltered_sources, sources["order_items"]),
        )
        require_sound_keys(draft, FACT_CUM_ORDER.dimensions, {FACT_CUM_ORDER: fact_df})
    attributes_by_dim = {
        model.DIM_PAYMENTS: ["payment_sequential"],
        model.DIM_TIME: ["order_purchase_timestamp"],
    }
    return with_dimension_attributes(fact_df, draft, attributes_by_dim)


def fact_marketing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the marketing fact table (one row per won lead whose seller has a sale) and its dimensions.

    Return the fact rows with both sales representatives joined from the deals dimension.
    """
    staged = filter_stageable_sources(Sources.parquet(spark, source_dir))
    with Warehouse(spark, warehouse_dir).change() as draft:
        load_dimensions(draft, FACT_MARKETING.dimensions, staged)
        won_leads_df = build_won_leads(
            staged["closed_deals"], draft.read(model.DIM_SELLER.name)
        )
        fact_df = draft.replace(
            FACT_MARKETING.name, build_marketing_fact_rows(draft, won_leads_df)
        )
        require_sound_keys(draft, FACT_MARKETING.dimensions, {FACT_MARKETING: fact_df})
    return with_dimension_attributes(
        fact_df, draft, {model.DIM_DEALS: model.DIM_DEALS.attributes}
    )
