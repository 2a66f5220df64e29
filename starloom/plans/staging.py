"""Build the three staging tables and two intermediate tables by joining the source extracts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import END_OF_TIME
from starloom.operators.joins import (
    HotKeys,
    SkewSource,
    balanced_join,
    intersect_keys,
    can_broadcast,
    semi_join,
    hot_keys,
    anti_join,
    bloom_prefilter,
    symmetric_difference_keys,
    lookup_join,
    many_to_many_join,
    find_fanout_hot_keys,
    salted_join,
    without_keys,
)
from starloom.operators.tables import drop_columns_strict
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    DATE,
    DEAL_FIELDS,
    ORDER_STAGING_SCHEMA,
    SELLER_LOCATION_FIELDS,
    SPARSE_DEAL_COLUMNS,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

ORDER_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "shop_customers",
    "sellers",
)
LEAD_TABLES = ("marketing_leads", "closed_deals")

STAGED_DEAL_COLUMNS = tuple(
    column for column in DEAL_FIELDS if column not in SPARSE_DEAL_COLUMNS
)


class OrderSides(NamedTuple):
    """Inputs to the order staging join: ``items`` with sellers, and ``payments`` with orders and customers.

    Each side is enriched separately. The many-to-many join runs last, so the wide, fanned-out rows are
    never shuffled. Hot keys are salted regardless of the session configuration.
    """

    items: DataFrame
    payments: DataFrame
    rich_in_items: HotKeys
    rich_in_payments: HotKeys

    @classmethod
    def of(cls, sources: Sources, *, without_copies: bool = False) -> "OrderSides":
        """Build both sides. ``without_copies`` first deduplicates orders, items, payments and customers."""
        orders, items, payments, customers, sellers = (
            sources[table] for table in ORDER_TABLES
        )
        broadcast_payments = can_broadcast(payments, orders, customers)
        broadcast_sellers = can_broadcast(sellers)
        item_count = None if broadcast_payments and broadcast_sellers else items.count()
        hot_key_tasks = [
            lambda: (
                ({}, {})
                if broadcast_payments
                else find_fanout_hot_keys(items, payments, "order_id", item_count)
            ),
            lambda: (
                {} if broadcast_sellers else hot_keys(items, "seller_id", item_count)
            ),
            lambda: {} if can_broadcast(customers) else hot_keys(orders, "customer_id"),
        ]
        (item_hot_keys, payment_hot_keys), hot_sellers, hot_customers = run_in_parallel(
            items.sparkSession, hot_key_tasks
        )
        if without_copies:
            orders, items, payments, customers = (
                df.distinct() for df in (orders, items, payments, customers)
            )
        orders = salted_join(orders, customers, "customer_id", hot=hot_customers)
        return cls(
            salted_join(items, sellers, "seller_id", hot=hot_sellers),
            salted_join(payments, orders, "order_id", hot=payment_hot_keys),
            item_hot_keys,
            payment_hot_keys,
        )

    @classmethod
    def staged(cls, sources: Sources) -> "OrderSides":
        """Materialize both sides for reuse, keeping only rows whose ``order_id`` appears on both."""
        sides = cls.of(sources)
        spark = sides.items.sparkSession
        keyed_items = sides.items.filter("order_id is not null")
        materialized = run_in_parallel(
            spark,
            [partial(materialize, side) for side in (keyed_items, sides.payments)],
        )
        unmatched_keys = materialize(
            symmetric_difference_keys(*materialized, "order_id")
        )
        items, payments = run_in_parallel(
            spark,
            [
                partial(without_keys, side, unmatched_keys, "order_id")
                for side in materialized
            ],
        )
        return sides._replace(items=items, payments=payments)

    def as_extracts(self, sources: Sources) -> Sources:
        """Return ``sources`` with each order extract replaced by the side that contains its columns."""
        item_overrides = dict.fromkeys(("order_items", "sellers"), self.items)
        return sources.replacing(
            **dict.fromkeys(ORDER_TABLES, self.payments) | item_overrides
        )

    def with_products(
        self, products: DataFrame, skew_source: SkewSource | None = None
    ) -> "OrderSides":
        """Join product attributes to the items, dropping items with no matching product."""
        return self._replace(
            items=lookup_join(self.items, products, "product_id", like=skew_source)
        )

    def paired(self) -> DataFrame:
        """Join items to payments on ``order_id``, placing the order staging columns first."""
        joined = many_to_many_join(
            self.items,
            self.payments,
            "order_id",
            self.rich_in_items,
            self.rich_in_payments,
        )
        columns = joined.columns
        return joined.select(
            *dict.fromkeys(
                [
                    *(name for name in ORDER_STAGING_SCHEMA.names if name in columns),
                    *columns,
                ]
            )
        )


def filter_sources_by_orders(sources: Sources, orders: DataFrame) -> Sources:
    """Restrict the sources to ``orders``, Bloom-filtering large related tables before any shuffle."""
    join_keys = {
        "order_items": "order_id",
        "order_payments": "order_id",
        "shop_customers": "customer_id",
    }
    prefiltered = {
        table: bloom_prefilter(sources[table], orders, key)
        for table, key in join_keys.items()
        if not can_broadcast(sources[table])
    }
    return sources.replacing(shop_orders=orders, **prefiltered)


def join_items_with_sellers(sources: Sources) -> DataFrame:
    """Join each order item to its seller."""
    return lookup_join(sources["order_items"], sources["sellers"], "seller_id")


def build_order_staging(sources: Sources) -> DataFrame:
    """Build ``order_staging``, with one row per item and payment of each order."""
    return OrderSides.of(sources).paired()


def build_product_staging(sources: Sources) -> DataFrame:
    """Build ``product_staging`` from the products whose category has an English translation."""
    return balanced_join(
        sources["products"], sources["category_translation"], "product_category_name"
    )


def get_translated_product_ids(sources: Sources) -> DataFrame:
    """Return the product ids of ``build_product_staging``, using a semi join so Spark can estimate the size."""
    products = semi_join(
        sources["products"],
        sources["category_translation"],
        "product_category_name",
        unique=True,
    )
    return products.select("product_id")


def build_lead_staging(sources: Sources) -> DataFrame:
    """Build ``mql_staging``: every lead with its closed deal, if any.

    Duplicate deals would skew the right side of a left join, whose partitions Spark cannot split.
    Won and open leads are therefore computed separately and unioned.
    """
    leads = sources["marketing_leads"]
    deals = drop_columns_strict(sources["closed_deals"], SPARSE_DEAL_COLUMNS)
    won_leads = balanced_join(leads, deals, "mql_id")
    return won_leads.unionByName(
        anti_join(leads, deals, "mql_id"), allowMissingColumns=True
    )


def build_won_leads(
    leads: DataFrame, sales: DataFrame, *, per_sale: bool = False
) -> DataFrame:
    """Build ``temp_mql``: the staged leads whose seller appears in ``sales``, with the seller's location.

    With ``per_sale``, each lead is repeated for every matching row of ``sales``, weighting it by sales count.
    """
    sellers = sales.select("seller_id", *SELLER_LOCATION_FIELDS)
    deal_columns = [column for column in STAGED_DEAL_COLUMNS if column != "seller_id"]
    won_leads = balanced_join(
        leads.distinct(), sellers if per_sale else sellers.distinct(), "seller_id"
    )
    return won_leads.select(
        "mql_id",
        "seller_id",
        "first_contact_date",
        "origin",
        *deal_columns,
        *SELLER_LOCATION_FIELDS,
    )


def filter_stageable_sources(sources: Sources, *, shared: bool = False) -> Sources:
    """Filter each extract to the rows that would reach staging, without the item-payment fan-out.

    Products include their English category name, and ``closed_deals`` has null deal columns for each open lead.
    ``shared`` materializes orders, customers and sellers for callers that read them several times.
    """

    def get_items_with_seller() -> DataFrame:
        return lookup_join(
            sources["order_items"],
            sources["sellers"].select("seller_id"),
            "seller_id",
            "left_semi",
        )

    def get_orders_with_customer() -> DataFrame:
        return semi_join(
            sources["shop_orders"], sources["shop_customers"], "customer_id"
        )

    def get_stageable_rows(table: str) -> DataFrame:
        match table:
            case "shop_orders":
                matched_order_ids = intersect_keys(
                    get_items_with_seller(), sources["order_payments"], "order_id"
                )
                return semi_join(
                    get_orders_with_customer(),
                    matched_order_ids,
                    "order_id",
                    unique=True,
                )
            case "order_items" if shared:
                return semi_join(
                    get_items_with_seller(), staged["shop_orders"], "order_id"
                )
            case "order_items":
                paid_order_ids = intersect_keys(
                    get_orders_with_customer(), sources["order_payments"], "order_id"
                )
                return semi_join(
                    get_items_with_seller(), paid_order_ids, "order_id", unique=True
                )
            case "order_payments":
                return semi_join(sources[table], staged["shop_orders"], "order_id")
            case "shop_customers":
                return semi_join(sources[table], staged["shop_orders"], "customer_id")
            case "sellers":
                return semi_join(sources[table], staged["order_items"], "seller_id")
            case "products":
                return build_product_staging(sources)
            case "closed_deals":
                return build_lead_staging(sources)
        return sources[table]

    shared_tables = ("shop_orders", "shop_customers", "sellers") if shared else ()
    staged = Sources(
        lambda table: (
            materialize(get_stageable_rows(table))
            if table in shared_tables
            else get_stageable_rows(table)
        )
    )
    return staged


def get_staging_candidates(sources: Sources) -> Sources:
    """Return a superset of the staged order and product rows, for dimensions that allow unused members."""
    return sources.replacing(products=build_product_staging(sources))


def read_staged_sources(snapshot: Snapshot) -> Sources:
    """Read the same view as ``filter_stageable_sources`` from the stored staging tables."""
    staging_tables = dict.fromkeys(ORDER_TABLES, "order_staging") | dict.fromkeys(
        LEAD_TABLES, "mql_staging"
    )
    staging_tables["products"] = "product_staging"
    return Sources(lambda table: snapshot.read(staging_tables[table]))


def add_change_date(draft: Draft, table: str) -> None:
    """Add ``change_date`` to a staging table if it is missing, marking existing rows as unchanged."""
    if "change_date" not in draft.schema(table).names:
        draft.add_column(table, "change_date", DATE, f"DATE '{END_OF_TIME}'")


def order_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per item and payment of each order that has a known customer and seller.

    Rows are not deduplicated, so do not sum prices or payments directly from this table.
    """
    return Warehouse(spark, warehouse_dir).store(
        "order_staging", build_order_staging(Sources.parquet(spark, source_dir))
    )


def product_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the products that have a category translation, including the English category name."""
    return Warehouse(spark, warehouse_dir).store(
        "product_staging", build_product_staging(Sources.parquet(spark, source_dir))
    )


def mql_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every marketing lead with its closed deal, if any, excluding four sparse deal columns."""
    leads = build_lead_staging(Sources.checked(spark, source_dir, LEAD_TABLES))
    return Warehouse(spark, warehouse_dir).store("mql_staging", leads)


def temp_order(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the staged order rows that match a staged product, with the product's attributes."""
    sources = Sources.parquet(spark, source_dir)
    enriched_orders = (
        OrderSides.of(sources)
        .with_products(build_product_staging(sources), sources["order_items"])
        .paired()
    )
    return Warehouse(spark, warehouse_dir).store("temp_order", enriched_orders)


def temp_mql(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the distinct won leads whose seller has sales, with the seller's location."""
    staged = filter_stageable_sources(Sources.parquet(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store(
        "temp_mql", build_won_leads(staged["closed_deals"], staged["sellers"])
    )
