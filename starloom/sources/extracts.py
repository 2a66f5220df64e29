"""Access to one batch of marketplace source extracts."""

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import HotKeys, can_broadcast, hot_keys, salted_join
from starloom.session import run_in_parallel
from starloom.sources.csv_files import read_csv
from starloom.sources.schemas import BASE_TABLES, INPUTS, conform
from starloom.sources.scratch import materialize

# Maps each foreign key to the extract it references.
_OWNERS = {
    "order_id": "shop_orders",
    "customer_id": "shop_customers",
    "seller_id": "sellers",
    "product_id": "products",
}


def read_raw_extracts(
    spark: SparkSession, folder: str, tables: tuple[str, ...] = BASE_TABLES
) -> dict[str, DataFrame]:
    """Read Parquet extracts using the schemas stored in their files."""
    readers = [
        partial(spark.read.parquet, f"{folder}/{table}.parquet") for table in tables
    ]
    return dict(zip(tables, run_in_parallel(spark, readers)))


class Sources:
    """Extracts keyed by table name. Each is loaded lazily and only once, even across threads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = load_table
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[tuple[str, str], HotKeys] = {}
        self._locks = {table: threading.Lock() for table in INPUTS}

    @classmethod
    def of(cls, **tables: DataFrame) -> "Sources":
        return cls(tables.__getitem__)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read each ``<folder>/<table>.parquet`` file or directory with its declared schema."""
        return cls(
            lambda table: spark.read.schema(INPUTS[table].schema).parquet(
                f"{folder}/{table}.parquet"
            )
        )

    @classmethod
    def checked(
        cls, spark: SparkSession, folder: str, tables: tuple[str, ...] = BASE_TABLES
    ) -> "Sources":
        """Like ``parquet``, but fail fast if a declared column is missing or has the wrong type."""
        raw_extracts = read_raw_extracts(spark, folder, tables)
        return cls.of(
            **{
                table: conform(rows, INPUTS[table].schema, table)
                for table, rows in raw_extracts.items()
            }
        )

    @classmethod
    def csv(
        cls, spark: SparkSession, folder: str, tables: tuple[str, ...] = BASE_TABLES
    ) -> "Sources":
        """Parse each ``<folder>/<table>.csv`` file or directory once, failing fast on an invalid header or record."""

        def load_table(table: str) -> DataFrame:
            return materialize(
                read_csv(spark, f"{folder}/{table}.csv", INPUTS[table].schema)
            )

        return cls.of(
            **dict(
                zip(
                    tables,
                    run_in_parallel(
                        spark, [partial(load_table, table) for table in tables]
                    ),
                )
            )
        )

    def __getitem__(self, table: str) -> DataFrame:
        with self._locks[table]:
            if table not in self._opened:
                self._opened[table] = self._open(table)
            return self._opened[table]

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a new ``Sources`` with the given tables overridden."""
        return Sources(lambda table: tables[table] if table in tables else self[table])

    def distinct(self, table: str, *columns: str) -> DataFrame:
        """Select a table's key and ``columns``, deduplicating if the extract may contain duplicates."""
        extract = INPUTS[table]
        rows = self[table].select(*dict.fromkeys((*extract.key, *columns)))
        return rows.distinct() if extract.repeats else rows

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        *,
        origin: str,
    ) -> DataFrame:
        """Join ``rows``, derived from extract ``origin``, to ``lookup_df``, from the extract that ``key`` references.

        Hot keys are salted if the referenced extract is too large to broadcast. They are detected once, on the
        source extract, to avoid computing ``rows`` twice.
        """
        if (origin, key) not in self._hot:
            self._hot[origin, key] = (
                {} if can_broadcast(self[_OWNERS[key]]) else hot_keys(self[origin], key)
            )
        return salted_join(rows, lookup_df, key, how, hot=self._hot[origin, key])
