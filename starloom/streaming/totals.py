"""Incremental streaming aggregates: revenue by city, orders by day and lead status."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, zeroifnull
from pyspark.sql.types import StructType

from starloom.functions.dates import truncate_to_day
from starloom.functions.money import to_cents
from starloom.operators.joins import semi_join
from starloom.operators.ordering import with_rank
from starloom.reports.sales import PURCHASE_TIME_COL, get_delivered_orders, with_account
from starloom.sources.extracts import Sources
from starloom.sources.schemas import DATE, FLAG, INT, LONG, TEXT, TIME, schema_of
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse
from starloom.streaming.journal import deduplicate_across_batches, run_merge_stream
from starloom.streaming.lookups import BucketedLookup

CITY_COLUMNS = ("customer_city", "customer_state")

ORDER_CITIES_LOOKUP = BucketedLookup("stream_order_cities", "order_id")
SEEN_PAYMENTS_TABLE = "stream_seen_payments"
SEEN_ORDERS_TABLE = "stream_seen_orders"


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """An incrementally updated aggregate table with one row per key.

    ``merged_by`` maps columns to the SQL aggregate functions that merge them. ``derived`` maps columns to
    SQL expressions recomputed after each merge. The remaining columns form the key.
    """

    name: str
    schema: StructType
    merged_by: Mapping[str, str]
    derived: Mapping[str, str] = field(default_factory=dict)

    def declare(self, warehouse: Warehouse) -> None:
        """Create and commit the empty table if it does not exist."""
        if self.name not in warehouse.snapshot():
            with warehouse.change() as draft:
                draft.create(self.name, self.schema)

    def merge(self, draft: Draft, df: DataFrame) -> None:
        """Aggregate ``df`` with the existing rows for its keys and upsert the result. Other keys are unchanged."""
        key_columns = [
            column
            for column in self.schema.names
            if column not in (*self.merged_by, *self.derived)
        ]
        merged_df = (
            semi_join(
                draft.read(self.name).drop(*self.derived),
                df,
                key_columns,
                nulls_match=True,
            )
            .unionByName(df)
            .groupBy(*key_columns)
            .agg(
                *(
                    expr(f"{aggregate}({column}) as {column}")
                    for column, aggregate in self.merged_by.items()
                )
            )
            .withColumns({column: expr(sql) for column, sql in self.derived.items()})
        )
        draft.upsert(self.name, merged_df, df.select(*key_columns))


CITY_TOTALS = IncrementalAggregateTable(
    "city_revenue_totals",
    schema_of(
        customer_city=TEXT,
        customer_state=TEXT,
        payment_count=LONG,
        order_count=LONG,
        cents=LONG,
    ),
    merged_by={"payment_count": "sum", "order_count": "sum", "cents": "sum"},
)
DAILY_ORDERS = IncrementalAggregateTable(
    "daily_orders",
    schema_of(
        purchase_date=DATE,
        order_status=TEXT,
        order_count=LONG,
        first_purchase=TIME,
        last_purchase=TIME,
    ),
    merged_by={"order_count": "sum", "first_purchase": "min", "last_purchase": "max"},
)

_LEAD_STATE_FIELDS = {"has_lead": FLAG, "origin": TEXT, "first_contact_date": TIME}
_DEAL_STATE_FIELDS = {"has_deal": FLAG, "seller_id": TEXT, "won_date": TIME}
LEAD_STATUS = IncrementalAggregateTable(
    "lead_status",
    schema_of(
        mql_id=TEXT,
        lead_status=TEXT,
        **_LEAD_STATE_FIELDS,
        **_DEAL_STATE_FIELDS,
        days_to_win=INT,
    ),
    # Leads and deals populate different columns and duplicates are identical, so max picks the only non-null value.
    merged_by=dict.fromkeys(_LEAD_STATE_FIELDS | _DEAL_STATE_FIELDS, "max"),
    derived={
        "lead_status": "case when has_lead and has_deal then 'won' when has_lead then 'open' else 'unmatched_deal' end",
        "days_to_win": "datediff(date(won_date), date(first_contact_date))",
    },
)


def _merge_payment_batch(draft: Draft, batch: DataFrame) -> None:
    # Emit an order marker row (null position) with each payment, so deduplication also counts each order once.
    entries = ORDER_CITIES_LOOKUP.join(draft, batch).selectExpr(
        "order_id",
        "purchase_date",
        *CITY_COLUMNS,
        "stack(2, payment_sequential, cents, null, 0L) as (position, cents)",
    )
    new_entries = deduplicate_across_batches(
        draft,
        SEEN_PAYMENTS_TABLE,
        materialize(entries),
        ["order_id", "position"],
        "purchase_date",
    )
    count_exprs = [
        "bigint(position is not null) as payment_count",
        "bigint(position is null) as order_count",
    ]
    CITY_TOTALS.merge(
        draft, new_entries.selectExpr(*CITY_COLUMNS, *count_exprs, "cents")
    )


def read_city_revenue(snapshot: Snapshot) -> DataFrame:
    """Return city totals ranked by revenue. Ranks are computed on read because one payment can change them all."""
    ranked_df = with_rank(snapshot.read(CITY_TOTALS.name), [], "cents", "revenue_rank")
    return ranked_df.selectExpr(
        *CITY_COLUMNS,
        "payment_count",
        "order_count",
        "cents / 100 as revenue",
        "revenue_rank",
    )


def stream_payments(
    warehouse: Warehouse,
    sources: Sources,
    payments: DataFrame,
    every: str | None = None,
) -> DataFrame:
    """Aggregate deduplicated payments for delivered orders by city and return the ranked revenue totals.

    The orders and accounts in ``sources`` must already be complete.
    """
    if not ORDER_CITIES_LOOKUP.is_in(warehouse.snapshot()):
        orders = with_account(
            get_delivered_orders(sources, "customer_id", PURCHASE_TIME_COL),
            sources,
            *CITY_COLUMNS,
        )
        with warehouse.change() as draft:
            ORDER_CITIES_LOOKUP.store(
                draft,
                orders.select(
                    "order_id",
                    truncate_to_day(PURCHASE_TIME_COL).alias("purchase_date"),
                    *CITY_COLUMNS,
                ),
            )
    CITY_TOTALS.declare(warehouse)
    amounts = payments.select(
        "order_id",
        "payment_sequential",
        zeroifnull(to_cents("payment_value")).alias("cents"),
    )
    run_merge_stream(warehouse, "payments", amounts, _merge_payment_batch, every)
    return read_city_revenue(warehouse.snapshot())


def _merge_order_batch(draft: Draft, batch: DataFrame) -> None:
    new_orders = deduplicate_across_batches(
        draft, SEEN_ORDERS_TABLE, batch, ["order_id"], "purchase_date"
    )
    timestamp_exprs = [
        f"{PURCHASE_TIME_COL} as first_purchase",
        f"{PURCHASE_TIME_COL} as last_purchase",
    ]
    DAILY_ORDERS.merge(
        draft,
        new_orders.selectExpr(
            "purchase_date", "order_status", "1L as order_count", *timestamp_exprs
        ),
    )


def stream_orders(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> DataFrame:
    """Count deduplicated orders by purchase date and status. Late orders update the totals for their purchase date."""
    DAILY_ORDERS.declare(warehouse)
    orders_with_date = orders.select(
        "order_id",
        "order_status",
        PURCHASE_TIME_COL,
        truncate_to_day(PURCHASE_TIME_COL).alias("purchase_date"),
    )
    run_merge_stream(warehouse, "orders", orders_with_date, _merge_order_batch, every)
    return warehouse.read(DAILY_ORDERS.name)


def stream_leads(
    warehouse: Warehouse, leads: DataFrame, deals: DataFrame, every: str | None = None
) -> DataFrame:
    """Match streamed leads to closed deals, regardless of arrival order or delay.

    Returns every lead or deal seen so far with status ``won``, ``open`` or ``unmatched_deal``.
    """
    LEAD_STATUS.declare(warehouse)
    lead_updates = leads.withColumn("has_lead", lit(True)).select(
        "mql_id", *_LEAD_STATE_FIELDS
    )
    deal_updates = deals.withColumn("has_deal", lit(True)).select(
        "mql_id", *_DEAL_STATE_FIELDS
    )
    run_merge_stream(
        warehouse,
        "leads",
        lead_updates.unionByName(deal_updates, allowMissingColumns=True),
        LEAD_STATUS.merge,
        every,
    )
    return warehouse.read(LEAD_STATUS.name).drop("has_lead", "has_deal")
