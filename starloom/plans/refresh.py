"""Incremental refresh: load all data received since the previous refresh and publish it atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, sha2, struct, to_json

from starloom.operators.history import filter_effective_changes
from starloom.operators.joins import balanced_join, semi_join, anti_join
from starloom.operators.tables import top_n_per_group
from starloom.plans import customer_history, facts, model
from starloom.plans.dimensions import load_dimension, load_dimensions
from starloom.plans.integrity import validate_and_summarize
from starloom.plans.leads import merge_leads, write_marketing_fact
from starloom.plans.order_files import ORDER_FILES, SourceFormat, split_csv_files
from starloom.plans.product_history import merge_product_changes, stage_product_changes
from starloom.plans.redelivery import with_last_file
from starloom.plans.staging import ORDER_TABLES, OrderSides
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.schemas import EXTRACTS, ORDER_STAGING_SCHEMA, TRANSLATION_FIELDS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Warehouse

FEEDS = (
    "order_csv_lines",
    "product_changes",
    "customer_moves",
    "marketing_leads",
    "closed_deals",
)

# Exceptions table: the file, line and reason for each loaded record that was not staged as received.
UNSTAGED_RECORDS = "order_file_exceptions"

_IDS = sorted({column for table in ORDER_TABLES for column in EXTRACTS[table].key})


def split_into_extracts(records: DataFrame) -> Sources:
    """Split denormalized order file records into the five order extracts, using each order's ``last_file``.

    Records may be duplicated or conflicting, so the latest is kept for each order, item, payment, customer
    and seller. Records with a null in any of those keys are excluded from the star schema.
    """
    valid_records = records.filter("file_name = last_file").dropna(subset=_IDS)

    def get_latest_records(table: str) -> DataFrame:
        latest = top_n_per_group(
            valid_records, EXTRACTS[table].key, [desc("file_name"), desc("line_no")]
        )
        return materialize(latest.select(*EXTRACTS[table].schema.names))

    tables = run_in_parallel(
        records.sparkSession,
        [partial(get_latest_records, table) for table in ORDER_TABLES],
    )
    return Sources.of(**dict(zip(ORDER_TABLES, tables)))


def classify_unstaged_records(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the reason for each record excluded from ``staged``: ``missing_id`` (null key), ``superseded`` (by a
    later file), ``overruled`` (a later record overwrote a value) or ``repeated`` (duplicated by a later record).
    """
    row_hash = sha2(
        to_json(
            struct(*(col(name).cast("string") for name in ORDER_STAGING_SCHEMA.names))
        ),
        256,
    )
    has_null_key = expr(" or ".join(f"{column} is null" for column in _IDS))
    lines = records.select(
        "file_name",
        "line_no",
        "last_file",
        row_hash.alias("content"),
        has_null_key.alias("unnamed"),
    )
    last_lines = (
        lines.filter("file_name = last_file")
        .groupBy("content")
        .agg(F.max("line_no").alias("staged_line"))
    )
    last_lines = semi_join(
        last_lines, staged.select(row_hash.alias("content")), "content"
    )
    reason_expr = """case when unnamed then 'missing_id' when file_name != last_file then 'superseded'
        when staged_line is null then 'overruled' when line_no != staged_line then 'repeated' end"""
    joined = balanced_join(lines, last_lines, "content", "left")
    return joined.selectExpr("file_name", "line_no", f"{reason_expr} as reason").filter(
        "reason is not null"
    )


def _ingest_orders(draft: Draft, lines: DataFrame) -> tuple[DataFrame, OrderSides]:
    records = materialize(with_last_file(ORDER_FILES.load(draft, lines)))
    order_sources = split_into_extracts(records)
    load_dimensions(
        draft,
        [d for d in model.FACT_ORDER.dimensions if d.source in ORDER_TABLES],
        order_sources,
    )
    return records, OrderSides.of(order_sources)


def _add_categories(draft: Draft, changes: DataFrame) -> None:
    """Load new categories from product changes, keeping the English name from each one's first occurrence."""
    translated_changes = filter_effective_changes(changes, "product_id").dropna(
        subset=[*TRANSLATION_FIELDS]
    )
    first_occurrences = top_n_per_group(
        translated_changes, ["product_category_name"], ["change_seq"]
    )
    load_dimension(draft, model.DIM_CATEGORY, Sources.of(products=first_occurrences))


def _stage_orders_and_moves(
    draft: Draft, records: DataFrame, sides: OrderSides, moves: DataFrame
) -> None:
    """Upsert orders into staging, apply address changes and record unstaged records.

    An address change may arrive before the customer's first order, so the new orders' customers are updated too.
    """
    staged_rows = draft.upsert(
        "order_staging", sides.paired(), records.select("order_id").dropna()
    )
    customer_ids = moves.select("customer_id").union(staged_rows.select("customer_id"))
    latest_moves = materialize(
        semi_join(
            draft.read(customer_history.LATEST_MOVES), customer_ids, "customer_id"
        )
    )
    tasks = [
        lambda: customer_history.update_customer_cities(draft, latest_moves),
        lambda: customer_history.update_staged_order_cities(draft, latest_moves),
        lambda: draft.append(
            UNSTAGED_RECORDS, classify_unstaged_records(records, staged_rows)
        ),
    ]
    run_in_parallel(draft.spark, tasks)


def _update_order_facts(
    draft: Draft, sides: OrderSides, order_ids: DataFrame
) -> dict[model.Fact, DataFrame]:
    """Replace the delivered orders' facts and backfill earlier orders' rows for late-arriving products."""
    products = (
        draft.read(model.DIM_PRODUCTS.name)
        .filter("current_flag = 'Y'")
        .select(*model.DIM_PRODUCTS.attributes)
    )
    pending_rows = anti_join(draft.read(facts.WAITING_ROWS), order_ids, "order_id")
    resolved_rows = materialize(
        semi_join(pending_rows, products, "product_id", unique=True)
    )

    def update_order_lines() -> DataFrame:
        backfill_rows = facts.with_payment_keys(
            facts.with_item_keys(resolved_rows, draft), draft
        ).select(*model.FACT_ORDER.columns)
        return facts.upsert_order_fact(
            draft,
            facts.build_order_fact_rows(draft, sides).union(backfill_rows),
            order_ids,
        )

    def update_summaries() -> DataFrame:
        """Upsert order summaries. Averages cover all of an order's items, so backfills reread those already loaded."""
        existing_rows = semi_join(draft.read("temp_order"), resolved_rows, "order_id")
        backfill_rows = balanced_join(resolved_rows, products, "product_id")
        rows = draft.upsert(
            "temp_order",
            sides.with_products(products).paired().union(backfill_rows),
            order_ids,
        )
        if not resolved_rows.isEmpty():
            rows = rows.union(materialize(existing_rows))
        summaries = facts.build_summary_fact_rows(
            draft, Sources.of(**dict.fromkeys(ORDER_TABLES, rows), products=products)
        )
        return draft.upsert(
            model.FACT_CUM_ORDER.name,
            summaries,
            order_ids.union(resolved_rows.select("order_id")),
        )

    def update_pending_rows() -> None:
        draft.upsert(
            facts.WAITING_ROWS,
            facts.find_rows_with_unmatched_product(sides, products),
            order_ids,
        )
        draft.upsert(
            facts.WAITING_ROWS,
            resolved_rows.limit(0),
            resolved_rows.select("product_id"),
        )

    order_lines, summaries, _ = run_in_parallel(
        draft.spark, [update_order_lines, update_summaries, update_pending_rows]
    )
    return {model.FACT_ORDER: order_lines, model.FACT_CUM_ORDER: summaries}


def apply_delivery(draft: Draft, delivery: Sources) -> dict[model.Fact, DataFrame]:
    """Apply one delivery of the five ``FEEDS`` to an existing warehouse and return the order fact rows written."""
    changes = delivery["product_changes"]
    moves = delivery["customer_moves"]
    dimension_tasks = [
        lambda: _ingest_orders(draft, delivery["order_csv_lines"]),
        lambda: merge_product_changes(draft, changes),
        lambda: stage_product_changes(draft, changes),
        lambda: _add_categories(draft, changes),
        lambda: customer_history.record_address_changes(draft, moves),
        lambda: merge_leads(draft, delivery),
    ]
    (records, sides), *_ = run_in_parallel(draft.spark, dimension_tasks)
    fact_tasks = [
        lambda: _update_order_facts(draft, sides, records.select("order_id").dropna()),
        lambda: _stage_orders_and_moves(draft, records, sides, moves),
        lambda: write_marketing_fact(draft),
    ]
    return run_in_parallel(draft.spark, fact_tasks)[0]


def refresh(warehouse: Warehouse, delivery: Sources, run_id: str) -> DataFrame:
    """Apply a delivery, validate all keys, publish all tables atomically and return their summary.

    ``run_id`` is the delivery's idempotency key. Retrying an interrupted run resumes with the unfinished
    tables; once the delivery is published, rerunning it changes nothing.
    """
    snapshot = warehouse.snapshot()
    if run_id in snapshot.notes.get("refreshes", []):
        return validate_and_summarize(snapshot)
    with warehouse.change(run_id) as draft:
        changed_fact_rows = apply_delivery(draft, delivery)
        draft.notes.setdefault("refreshes", []).append(run_id)
        return validate_and_summarize(draft, changed_fact_rows)


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_id: str,
    order_format: SourceFormat = "parquet",
) -> DataFrame:
    """Load new order files, product changes, address changes, leads and deals into an existing warehouse.

    With ``order_format="csv"``, orders are read from the ``*.csv`` files in ``source_dir``.
    """
    order_files = (
        {"order_csv_lines": split_csv_files(spark, source_dir)}
        if order_format == "csv"
        else {}
    )
    delivery = Sources.checked(
        spark, source_dir, tuple(feed for feed in FEEDS if feed not in order_files)
    )
    return refresh(
        Warehouse(spark, warehouse_dir), delivery.replacing(**order_files), run_id
    )
