"""Large lookup tables joined to every micro-batch, bucketed so that only the batch is shuffled."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import COMPRESSION
from starloom.sources.warehouse import Draft, Snapshot


@dataclass(frozen=True)
class BucketedLookup:
    """A Spark catalog table, bucketed and sorted by ``key``.

    Its definition is stored in the warehouse manifest, so a stream can resume even if the catalog entry is lost.
    """

    name: str
    key: str

    def is_in(self, snapshot: Snapshot) -> bool:
        return self.name in snapshot.notes

    def store(self, draft: Draft, df: DataFrame) -> None:
        table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        num_buckets = get_shuffle_partitions(draft.spark)
        writer = (
            df.repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            table,
            "parquet",
            path=_get_table_path(draft, table),
            compression=COMPRESSION,
        )
        draft.notes[self.name] = {
            "table": table,
            "columns": df.schema.toNullable().toDDL(),
            "buckets": num_buckets,
        }

    def join(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Inner join the batch to the lookup table on ``key``."""
        table, columns, num_buckets = (
            snapshot.notes[self.name][field]
            for field in ("table", "columns", "buckets")
        )
        location = (
            _get_table_path(snapshot, table).replace("\\", "\\\\").replace("'", "\\'")
        )
        snapshot.spark.sql(
            f"create table if not exists {table} ({columns}) using parquet"
            f" clustered by ({self.key}) sorted by ({self.key}) into {num_buckets} buckets location '{location}'"
        )
        return batch.join(snapshot.spark.table(table), self.key)


def _get_table_path(snapshot: Snapshot, table: str) -> str:
    return f"{snapshot.root}/_streams/{table}"
