"""Star schema definitions: dimensions, facts and the keys that link them."""

from dataclasses import dataclass
from datetime import date

from starloom.sources import schemas

# Default effective date of the product versions in the initial load.
FIRST_LOAD_DATE = date(2016, 1, 1)

# Placeholder for the previous and current city of an account that has never moved.
UNKNOWN_CITY = "Unknown"


@dataclass(frozen=True)
class Dimension:
    """A dimension table of the distinct ``attributes`` in the staged ``source``, identified by ``key``.

    A key that is not among the attributes is a surrogate key generated by the load. Incremental loads insert
    members with a new ``natural_key``, and update existing ones only if ``overwrites`` is set (SCD Type 1).
    A versioned (SCD Type 2) dimension declares its natural key in ``identified_by``.
    """

    name: str
    key: str
    source: str
    attributes: tuple[str, ...]
    identified_by: tuple[str, ...] = ()
    overwrites: bool = False

    @property
    def has_surrogate(self) -> bool:
        return self.key not in self.attributes

    @property
    def natural_key(self) -> tuple[str, ...]:
        return self.identified_by or (
            self.attributes if self.has_surrogate else (self.key,)
        )


@dataclass(frozen=True)
class Fact:
    """A fact table with foreign keys named after the keys of its ``dimensions``, followed by ``measures``."""

    name: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(dimension.key for dimension in self.dimensions)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.measures


DIM_ORDER = Dimension(
    "dim_order",
    "order_id",
    "shop_orders",
    ("order_id", "order_status"),
    overwrites=True,
)
DIM_TIME = Dimension(
    "dim_time", "time_id", "shop_orders", (*schemas.ORDER_TIMESTAMP_FIELDS,)
)
DIM_PAYMENTS = Dimension(
    "dim_payments", "payment_id", "order_payments", (*schemas.PAYMENT_FIELDS,)
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    "customer_id",
    "shop_customers",
    ("customer_id", *schemas.CUSTOMER_FIELDS),
)
DIM_CUSTOMER_LOCATION = Dimension(
    "dim_customer_location",
    "customer_location_id",
    "shop_customers",
    (*schemas.CUSTOMER_LOCATION_FIELDS,),
)
DIM_SELLER = Dimension(
    "dim_seller",
    "seller_id",
    "sellers",
    ("seller_id", *schemas.SELLER_LOCATION_FIELDS),
    overwrites=True,
)
DIM_SELLER_LOCATION = Dimension(
    "dim_seller_location",
    "seller_location_id",
    "sellers",
    (*schemas.SELLER_LOCATION_FIELDS,),
)
DIM_PRODUCTS = Dimension(
    "dim_products",
    "product_unique_id",
    "products",
    ("product_id", *schemas.TRANSLATED_PRODUCT_FIELDS),
    identified_by=("product_id",),
)
DIM_CATEGORY = Dimension(
    "dim_cate_translation",
    "product_category_name",
    "products",
    (*schemas.TRANSLATION_FIELDS,),
)
DIM_DEALS = Dimension("dim_deals", "deal_id", "closed_deals", ("sdr_id", "sr_id"))
DIM_LEADS = Dimension(
    "dim_marketing_qualified_leads",
    "mql_id",
    "marketing_leads",
    (*schemas.LEAD_FIELDS,),
    overwrites=True,
)

PRODUCT_FACT_MEASURES = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

FACT_ORDER = Fact(
    "fact_order",
    (
        DIM_ORDER,
        DIM_TIME,
        DIM_CUSTOMER,
        DIM_CUSTOMER_LOCATION,
        DIM_SELLER,
        DIM_SELLER_LOCATION,
        DIM_PAYMENTS,
        DIM_PRODUCTS,
    ),
    (
        "order_item_id",
        "shipping_limit_date",
        "order_status",
        *schemas.PAYMENT_FIELDS,
        "price",
        "freight_value",
        *PRODUCT_FACT_MEASURES,
    ),
)
FACT_MARKETING = Fact(
    "fact_marketing",
    (DIM_LEADS, DIM_SELLER, DIM_DEALS),
    (
        "business_segment",
        "lead_type",
        "first_contact_date",
        "won_date",
        "lead_behaviour_profile",
        "business_type",
        "declared_monthly_revenue",
    ),
)
FACT_CUM_ORDER = Fact(
    "fact_cum_order",
    (DIM_TIME, DIM_PAYMENTS, DIM_ORDER),
    ("avg_freight_value", "avg_payment_value", "avg_price"),
)

DIMENSIONS = (*FACT_ORDER.dimensions, DIM_CATEGORY, DIM_DEALS, DIM_LEADS)
FACTS = (FACT_ORDER, FACT_MARKETING, FACT_CUM_ORDER)

# Maps each staging table to the id column that should never be null.
STAGING_IDS = {
    "order_staging": "order_id",
    "product_staging": "product_id",
    "mql_staging": "mql_id",
}

TABLES = (
    *STAGING_IDS,
    "temp_order",
    "temp_mql",
    *(table.name for table in DIMENSIONS + FACTS),
)
