"""Find the latest delivery of each redelivered order and diff it against staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from starloom.operators.joins import balanced_join, semi_join, anti_join
from starloom.operators.tables import union_all
from starloom.plans.staging import OrderSides, filter_sources_by_orders
from starloom.sources.csv_records import summarize_file_validation, cast_records
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    CUSTOMER_FIELDS,
    ITEM_FIELDS,
    ORDER_FIELDS,
    ORDER_STAGING_SCHEMA,
    PAYMENT_FIELDS,
    SELLER_LOCATION_FIELDS,
)
from starloom.sources.scratch import materialize


def with_last_file(records: DataFrame) -> DataFrame:
    """Add ``last_file``, each order's latest file by name. Files hold complete orders, so it supersedes the rest."""
    last_files = records.groupBy("order_id").agg(F.max("file_name").alias("last_file"))
    return balanced_join(records, last_files, "order_id", "left")


def _diff_order_part(
    part: str,
    part_no_expr: str,
    columns: Sequence[str],
    existing: DataFrame,
    incoming: DataFrame,
) -> DataFrame:
    """Diff one order part, using a single aggregation to both deduplicate and match existing and incoming rows."""
    compared_columns = [
        column
        for column in ORDER_STAGING_SCHEMA.names
        if column in columns and column not in ("order_id", part_no_expr)
    ]
    select_exprs = (
        "order_id",
        f"int({part_no_expr}) as part_no",
        f"struct({', '.join(compared_columns)}) as fields",
    )
    combined = existing.selectExpr(*select_exprs, "null as line_no").union(
        incoming.selectExpr(*select_exprs, "line_no")
    )
    paired = combined.groupBy("order_id", "part_no").agg(
        expr("max(fields) filter (where line_no is null) as old"),
        max_by("fields", "line_no").alias("new"),
    )
    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, null, '{column}')"
        for column in compared_columns
    )
    return paired.filter("not old <=> new").selectExpr(
        "order_id",
        f"'{part}' as part",
        "part_no",
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change",
        f"if(change = 'changed', concat_ws(',', {changed_columns_sql}), null) as changed_columns",
    )


def detect_order_changes(sources: Sources, records: DataFrame) -> DataFrame:
    """Return the orders, items and payments that typed records add, remove or change in the staged ``sources``.

    Only delivered orders are compared, and their existing items and payments are never joined to each other. If
    records for the same part conflict, the last one takes precedence.
    """
    incoming = materialize(with_last_file(records).filter("file_name = last_file"))
    redelivered_orders = semi_join(sources["shop_orders"], incoming, "order_id")
    existing = OrderSides.staged(
        filter_sources_by_orders(sources, materialize(redelivered_orders))
    )
    return union_all(
        [
            _diff_order_part(
                "order",
                "null",
                [*ORDER_FIELDS, *CUSTOMER_FIELDS],
                existing.payments,
                incoming,
            ),
            _diff_order_part(
                "item",
                "order_item_id",
                [*ITEM_FIELDS, *SELLER_LOCATION_FIELDS],
                existing.items,
                incoming,
            ),
            _diff_order_part(
                "payment",
                "payment_sequential",
                [*PAYMENT_FIELDS],
                existing.payments,
                incoming,
            ),
        ]
    )


def order_delivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes that valid files in ``order_update_lines`` would make to staging, without applying them."""
    sources = Sources.parquet(spark, source_dir)
    lines = sources["order_update_lines"]
    rejected_files = materialize(
        summarize_file_validation(lines, ORDER_STAGING_SCHEMA).filter("bad_count > 0")
    )
    accepted_lines = anti_join(lines, rejected_files, "file_name", unique=True)
    return detect_order_changes(
        sources, materialize(cast_records(accepted_lines, ORDER_STAGING_SCHEMA))
    )
