"""Schemas and keys for the source extracts and staging tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()

# Warehouse string length limits, in code points.
MAX_ID_LENGTH = 300
MAX_TEXT_LENGTH = 100


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


@dataclass(frozen=True)
class Extract:
    """A source table definition. Rows sharing a ``key`` are duplicates, which occur only if ``repeats`` is true."""

    schema: StructType
    key: tuple[str, ...]
    repeats: bool = False


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def max_length(column: str) -> int:
    return MAX_ID_LENGTH if column.endswith("_id") else MAX_TEXT_LENGTH


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns in schema order. Raises ``SchemaError`` if any is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)


# Column groups. Names match the marketplace source data, including the misspelling "lenght".
ORDER_TIMESTAMP_FIELDS = {
    "order_purchase_timestamp": TIME,
    "order_approved_at": TIME,
    "order_delivered_carrier_date": TIME,
    "order_delivered_customer_date": TIME,
    "order_estimated_delivery_date": TIME,
}
ORDER_FIELDS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    **ORDER_TIMESTAMP_FIELDS,
}
ITEM_FIELDS = {
    "order_item_id": INT,
    "product_id": TEXT,
    "seller_id": TEXT,
    "shipping_limit_date": TIME,
    "price": DOUBLE,
    "freight_value": DOUBLE,
}
CUSTOMER_LOCATION_FIELDS = {
    "customer_zip_code_prefix": TEXT,
    "customer_city": TEXT,
    "customer_state": TEXT,
}
CUSTOMER_FIELDS = {"customer_unique_id": TEXT, **CUSTOMER_LOCATION_FIELDS}
SELLER_LOCATION_FIELDS = {
    "seller_zip_code_prefix": TEXT,
    "seller_city": TEXT,
    "seller_state": TEXT,
}
PAYMENT_FIELDS = {
    "payment_sequential": INT,
    "payment_type": TEXT,
    "payment_installments": INT,
    "payment_value": DOUBLE,
}
PRODUCT_MEASURE_FIELDS = {
    "product_name_lenght": DOUBLE,
    "product_description_lenght": DOUBLE,
    "product_photos_qty": DOUBLE,
    "product_weight_g": DOUBLE,
    "product_length_cm": DOUBLE,
    "product_height_cm": DOUBLE,
    "product_width_cm": DOUBLE,
}
PRODUCT_FIELDS = {"product_category_name": TEXT, **PRODUCT_MEASURE_FIELDS}
TRANSLATED_PRODUCT_FIELDS = {**PRODUCT_FIELDS, "product_category_name_english": TEXT}
TRANSLATION_FIELDS = {
    "product_category_name": TEXT,
    "product_category_name_english": TEXT,
}
LEAD_FIELDS = {
    "mql_id": TEXT,
    "first_contact_date": TIME,
    "landing_page_id": TEXT,
    "origin": TEXT,
}
DEAL_FIELDS = {
    "seller_id": TEXT,
    "sdr_id": TEXT,
    "sr_id": TEXT,
    "won_date": TIME,
    "business_segment": TEXT,
    "lead_type": TEXT,
    "lead_behaviour_profile": TEXT,
    "has_company": FLAG,
    "has_gtin": FLAG,
    "average_stock": TEXT,
    "business_type": TEXT,
    "declared_product_catalog_size": DOUBLE,
    "declared_monthly_revenue": DOUBLE,
}
# Deal columns that are nearly always empty and are not staged.
SPARSE_DEAL_COLUMNS = (
    "has_company",
    "has_gtin",
    "average_stock",
    "declared_product_catalog_size",
)

EXTRACTS = {
    "shop_orders": Extract(schema_of(**ORDER_FIELDS), ("order_id",), repeats=True),
    "order_items": Extract(
        schema_of(order_id=TEXT, **ITEM_FIELDS),
        ("order_id", "order_item_id"),
        repeats=True,
    ),
    "order_payments": Extract(
        schema_of(order_id=TEXT, **PAYMENT_FIELDS),
        ("order_id", "payment_sequential"),
        repeats=True,
    ),
    "shop_customers": Extract(
        schema_of(customer_id=TEXT, **CUSTOMER_FIELDS), ("customer_id",), repeats=True
    ),
    "sellers": Extract(
        schema_of(seller_id=TEXT, **SELLER_LOCATION_FIELDS), ("seller_id",)
    ),
    "products": Extract(schema_of(product_id=TEXT, **PRODUCT_FIELDS), ("product_id",)),
    "category_translation": Extract(
        schema_of(**TRANSLATION_FIELDS), ("product_category_name",)
    ),
    "marketing_leads": Extract(schema_of(**LEAD_FIELDS), ("mql_id",)),
    "closed_deals": Extract(
        schema_of(mql_id=TEXT, **DEAL_FIELDS), ("mql_id",), repeats=True
    ),
    "product_changes": Extract(
        schema_of(
            change_seq=LONG,
            product_id=TEXT,
            **TRANSLATED_PRODUCT_FIELDS,
            change_date=DATE,
        ),
        ("change_seq",),
        repeats=True,
    ),
    "customer_moves": Extract(
        schema_of(
            change_seq=LONG, customer_id=TEXT, customer_city=TEXT, change_date=DATE
        ),
        ("change_seq",),
        repeats=True,
    ),
    "order_csv_lines": Extract(
        schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT),
        ("file_name", "line_no"),
    ),
}

# The extracts that a full build reads; the other three are incremental change feeds.
BASE_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "shop_customers",
    "sellers",
    "products",
    "category_translation",
    "marketing_leads",
    "closed_deals",
)

ORDER_STAGING_SCHEMA = schema_of(
    **ORDER_FIELDS,
    **ITEM_FIELDS,
    **CUSTOMER_FIELDS,
    **SELLER_LOCATION_FIELDS,
    **PAYMENT_FIELDS,
)
PRODUCT_STAGING_SCHEMA = schema_of(product_id=TEXT, **TRANSLATED_PRODUCT_FIELDS)
LEAD_STAGING_SCHEMA = schema_of(
    **LEAD_FIELDS,
    **{
        name: data_type
        for name, data_type in DEAL_FIELDS.items()
        if name not in SPARSE_DEAL_COLUMNS
    },
)

# All job inputs: the extracts, a dimension to audit or repair, and order files to compare with staging.
INPUTS = EXTRACTS | {
    "product_versions": Extract(
        schema_of(
            product_unique_id=LONG,
            product_id=TEXT,
            **TRANSLATED_PRODUCT_FIELDS,
            current_flag=TEXT,
            rowstartdate=DATE,
            rowenddate=DATE,
        ),
        ("product_unique_id",),
    ),
    "order_update_lines": EXTRACTS["order_csv_lines"],
}
