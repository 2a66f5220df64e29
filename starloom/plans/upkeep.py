"""Warehouse maintenance: read published tables, compact small files and find unreferenced folders."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import row_counts
from starloom.sources.warehouse import Warehouse


def list_tables(
    spark: SparkSession, warehouse_dir: str, version: int | None = None
) -> DataFrame:
    """List the published tables and their row counts at the given version (latest by default)."""
    snapshot = Warehouse(spark, warehouse_dir).snapshot(version)
    if not snapshot.version:
        raise LookupError(f"Nothing is published in {warehouse_dir}")
    return row_counts({table: snapshot.read(table) for table in snapshot}).orderBy(
        "table_name"
    )


def read_table(
    spark: SparkSession, warehouse_dir: str, table: str, version: int | None = None
) -> DataFrame:
    """Read a published table at the given version (latest by default)."""
    return Warehouse(spark, warehouse_dir).snapshot(version).read(table)


def compact_table(
    spark: SparkSession, warehouse_dir: str, table: str, cluster_by: str | None = None
) -> DataFrame:
    """Compact a table fragmented by appends and upserts into evenly sized files, purging deleted rows.

    With ``cluster_by``, each file covers a narrow range of that column, so filters on it can skip files.
    """

    def apply_layout(df: DataFrame) -> DataFrame:
        return (
            df.orderBy(cluster_by, *df.columns) if cluster_by else df.hint("rebalance")
        )

    with Warehouse(spark, warehouse_dir).change() as draft:
        return draft.rewrite(table, apply_layout)


def unused_folders(
    spark: SparkSession, warehouse_dir: str, keep_versions: int = 10
) -> DataFrame:
    """List data folders not referenced by the last ``keep_versions`` versions, for a retention job to remove."""
    warehouse = Warehouse(spark, warehouse_dir)
    return spark.createDataFrame(
        [(folder,) for folder in warehouse.unused_folders(keep_versions)],
        "folder string",
    )
