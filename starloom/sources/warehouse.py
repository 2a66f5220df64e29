"""Atomic multi-table commits on top of Spark's Parquet output.

Plain Parquet has no transactions, so data files are immutable. Every write goes to a new directory,
and a versioned JSON manifest, written last, lists the paths that make up each table. Readers use
the latest manifest and never see output from an interrupted run. Nothing is ever deleted, so older
versions remain readable. A warehouse supports only one writer at a time.

IDs are random, so even a small change touches most of a table's files. Upserts therefore use
merge-on-read: they append the new rows plus tombstones ("retired" in the manifest) for the replaced
keys, and readers filter out the superseded rows until the table is compacted.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, zeroifnull
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from starloom.operators.joins import can_broadcast, semi_join, bloom_prefilter
from starloom.sources.files import FileSystemClient
from starloom.sources.schemas import SchemaError
from starloom.sources.scratch import COMPRESSION, new_scratch_path

# Field metadata key for the default value Spark uses when a column is missing from a file.
_DEFAULT_METADATA_KEY = "EXISTS_DEFAULT"

# Compact a table after this many upserts to bound the merge-on-read overhead.
UPSERTS_PER_COMPACTION = 50

# Column stored with rows and tombstones: the table's upsert count at the time of the write.
_UPSERT_GENERATION = "_upserts"


class Warehouse:
    """A directory of versioned tables. ``root`` defaults to a scratch directory for this application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.files = FileSystemClient(spark, self.root)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables at ``version``, which defaults to the latest."""
        return Snapshot(self, self._manifest(version))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite ``table`` with ``df``, commit, and return the rows read back from storage."""
        with self.change() as draft:
            return draft.replace(table, df)

    @contextmanager
    def change(self, run_id: str | None = None) -> Iterator["Draft"]:
        """Stage changes to any number of tables and commit them if the block exits without an error.

        A retry with the same ``run_id`` is assumed to have the same input and reuses the output
        directories completed by earlier attempts.
        """
        if run_id is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
            raise ValueError(
                f"A run id holds only letters, digits, '_' and '-': {run_id!r}"
            )
        manifest = self._manifest(None)
        manifest["version"] += 1
        yield Draft(self, manifest, run_id)
        self.files.create_text(
            self._manifest_path(manifest["version"]), json.dumps(manifest)
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data directories not needed by the last ``keep_versions`` versions or by a run writing the next one."""
        latest = self._latest_version()
        referenced_folders = {
            (table, path.split("/")[0])
            for version in range(latest, max(latest - max(keep_versions, 1), 0), -1)
            for table, entry in self._manifest(version)["tables"].items()
            for path in [*entry["paths"], *entry["retired"]]
        }
        return [
            f"{self.root}/{table}/{folder}"
            for table in self.files.names(f"{self.root}/*")
            for folder in self.files.names(f"{self.root}/{table}/v[0-9]*.*.*.*")
            if (table, folder) not in referenced_folders
            and not folder.startswith(f"v{latest + 1}.")
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"

    def _manifest(self, version: int | None) -> dict:
        version = self._latest_version() if version is None else version
        if version == 0:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self.files.read_text(self._manifest_path(version)))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, stride = 0, 1
        while stride:
            if self.files.exists(self._manifest_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


class Snapshot:
    """A consistent view of one warehouse version. ``notes`` holds the metadata committed with it."""

    def __init__(self, warehouse: Warehouse, manifest: dict):
        self.spark = warehouse.spark
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self.root = warehouse.root
        self._tables: dict[str, dict] = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories for use by external readers."""
        if self._entry(table)["retired"]:
            raise LookupError(
                f"The files of {table} hold retired rows; compact it first"
            )
        return self._located(table, self._entry(table)["paths"])

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table. If ``partitions`` is given, list and read only the files in those partitions."""
        paths = self._entry(table)["paths"]
        if partitions is not None:
            paths = [
                path for path in paths if int(path.rpartition("=")[2]) in partitions
            ]
        return self._live_rows(table, paths)

    def _matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` using a null-safe semi join. Few non-matching rows are shuffled."""
        df = self._live_rows(
            table,
            self._entry(table)["paths"],
            None if can_broadcast(keys_df) else keys_df,
        )
        return semi_join(df, keys_df, keys_df.columns, nulls_match=True)

    def _live_rows(
        self, table: str, paths: Sequence[str], filter_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return rows not superseded by an upsert, optionally applying ``bloom_prefilter`` with ``filter_keys_df``."""
        tombstones = self._entry(table)["retired"]
        schema = (
            self.schema(table).add(_UPSERT_GENERATION, IntegerType())
            if tombstones
            else self.schema(table)
        )
        df = self._read(table, paths, schema)
        if filter_keys_df is not None:
            df = bloom_prefilter(df, filter_keys_df, filter_keys_df.columns)
        for key_columns in sorted(set(map(tuple, tombstones.values()))):
            folders = [
                folder
                for folder, columns in tombstones.items()
                if tuple(columns) == key_columns
            ]
            keys_df = self._read(
                table,
                folders,
                StructType(
                    [schema[column] for column in (*key_columns, _UPSERT_GENERATION)]
                ),
            )
            conditions = [
                df[column].eqNullSafe(keys_df[column]) for column in key_columns
            ]
            df = df.join(
                keys_df,
                [
                    *conditions,
                    zeroifnull(df[_UPSERT_GENERATION]) < keys_df[_UPSERT_GENERATION],
                ],
                "left_anti",
            )
        return df.drop(_UPSERT_GENERATION)

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"{self.root} has no table {table}")
        return self._tables[table]

    def _located(self, table: str, paths: Sequence[str]) -> list[str]:
        return [f"{self.root}/{table}/{path}" for path in paths]

    def _read(
        self, table: str, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        return self.spark.read.schema(schema or self.schema(table)).parquet(
            *self._located(table, paths)
        )


class Draft(Snapshot):
    """The uncommitted next version of a warehouse. It sees its own writes; threads may work on different tables."""

    def __init__(self, warehouse: Warehouse, manifest: dict, run_id: str | None):
        super().__init__(warehouse, manifest)
        self._files = warehouse.files
        self._run_id = run_id
        self._writes: Counter[str] = Counter()

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing one.

        ``partition_by`` is a SQL expression for the partition number. Each partition is sorted by the first column.
        """
        table_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        self._tables[table] = {
            "schema": table_schema.jsonValue(),
            "partition_by": partition_by,
            "paths": [],
            "retired": {},
        }

    def drop(self, table: str) -> None:
        """Drop a table from the next version if it exists. Its data files are not deleted."""
        self._tables.pop(table, None)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self.create(table, df.schema)
        return self.append(table, df)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return them read back from storage.

        Missing columns are filled with their default value, or null if they have none.
        """
        if table not in self:
            self.create(table, df.schema)
        entry = self._entry(table)
        df = self._aligned(table, df)
        if entry["retired"]:
            df = df.withColumn(_UPSERT_GENERATION, lit(len(entry["retired"])))
        paths = [folder := self._write(table, df, entry["partition_by"])]
        if entry["partition_by"]:
            paths = [
                f"{folder}/{partition}"
                for partition in self._files.names(
                    f"{self.root}/{table}/{folder}/partition=*"
                )
            ]
        entry["paths"] += paths
        return self._read(table, paths)

    def rewrite(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to all rows, or only those matching ``keys_df``, and return the rows written."""
        if keys_df is not None:
            return self.upsert(
                table, transform(self._matching(table, keys_df)), keys_df
            )
        existing_df = self.read(table)
        self._entry(table).update(paths=[], retired={})
        return self.append(table, transform(existing_df))

    def upsert(self, table: str, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Replace the rows matching ``keys_df`` (null-safe) with ``df`` and return the rows written."""
        if table not in self:
            return self.append(table, df)
        if len(self._entry(table)["retired"]) >= UPSERTS_PER_COMPACTION:
            self.rewrite(table, lambda existing_df: existing_df.hint("rebalance"))
        tombstones = self._entry(table)["retired"]
        tombstones[
            self._write(
                table,
                keys_df.distinct().withColumn(
                    _UPSERT_GENERATION, lit(len(tombstones) + 1)
                ),
            )
        ] = keys_df.columns
        return self.append(table, df)

    def add_column(
        self, table: str, column: str, data_type: DataType, default: str
    ) -> None:
        """Add a column without rewriting any files. Existing rows take the SQL literal ``default``."""
        schema = self.schema(table)
        if column in schema.names:
            raise SchemaError(f"{table} already has a column {column}")
        self._entry(table)["schema"] = schema.add(
            column, data_type, metadata={_DEFAULT_METADATA_KEY: default}
        ).jsonValue()

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        schema = self.schema(table)
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        if df.dtypes == expected_dtypes:
            return df
        if unexpected_columns := set(df.dtypes) - set(expected_dtypes):
            raise SchemaError(f"{table} has no columns {sorted(unexpected_columns)}")
        default_exprs = [
            f"cast({field.metadata.get(_DEFAULT_METADATA_KEY, 'null')} as {field.dataType.simpleString()}) as {field.name}"
            for field in schema
            if field.name not in df.columns
        ]
        return df.selectExpr("*", *default_exprs).select(*schema.names)

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        self._writes[table] += 1
        table_dir = f"{self.root}/{table}"
        prefix = f"v{self.version}.{self._run_id or 'run'}.{self._writes[table]}"
        if self._run_id:
            for attempt in self._files.names(f"{table_dir}/{prefix}.*"):
                if self._files.exists(f"{table_dir}/{attempt}/_SUCCESS"):
                    return attempt
        folder = f"{prefix}.{uuid.uuid4().hex[:12]}"
        if partition_by:
            df = df.withColumn("partition", expr(partition_by)).hint(
                "rebalance", "partition"
            )
            df = df.sortWithinPartitions("partition", df.columns[0])
        partition_column = "partition" if partition_by else None
        df.write.parquet(
            f"{table_dir}/{folder}",
            partitionBy=partition_column,
            compression=COMPRESSION,
        )
        return folder
