"""Bulk-load CSV staging files from upstream systems."""

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starloom.operators.constraints import ConstraintError
from starloom.operators.joins import balanced_join, anti_join
from starloom.operators.tables import union_all
from starloom.session import run_in_parallel
from starloom.sources import csv_records
from starloom.sources.csv_lines import read_records
from starloom.sources.extracts import Sources
from starloom.sources.schemas import (
    DOUBLE,
    INT,
    LEAD_STAGING_SCHEMA,
    LONG,
    ORDER_STAGING_SCHEMA,
    PRODUCT_STAGING_SCHEMA,
    TEXT,
    TIME,
    schema_of,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft, Snapshot, Warehouse

# Read either the raw CSV files or the Parquet table ``order_csv_lines``, which holds them split into records.
SourceFormat = Literal["parquet", "csv"]

QUARANTINE = "order_file_quarantine"


@dataclass(frozen=True)
class FileTable:
    """A typed table loaded from whole files, with a ``ledger`` audit table that has one row per processed file."""

    name: str
    ledger: str
    schema: StructType

    def declare(self, draft: Draft) -> None:
        """Create the empty table and its ledger if they do not exist."""
        if self.ledger in draft:
            return
        if self.name in draft:
            raise ValueError(f"{self.name} exists, and was not loaded from files")
        draft.create(
            self.name,
            StructType([*schema_of(file_name=TEXT, line_no=LONG), *self.schema]),
        )
        metric_fields = dict.fromkeys(
            ("record_count", "bad_count", "first_bad_line", "loaded_count", "checksum"),
            LONG,
        )
        draft.create(self.ledger, schema_of(file_name=TEXT, **metric_fields))

    def load(
        self, draft: Draft, lines: DataFrame, *, whole_seconds: bool = False
    ) -> DataFrame:
        """Load each file not yet in the ledger, all or nothing, and return the new records.

        An unchanged file may be redelivered, but a corrected file needs a new name. If a loaded file reappears with
        different content, it is assumed to have been incomplete and ``ConstraintError`` is raised.
        """
        if self.ledger in draft:
            self._require_unchanged(draft, lines)
            lines = anti_join(lines, draft.read(self.ledger), "file_name", unique=True)
        self.declare(draft)
        validation_summary = csv_records.summarize_file_validation(
            lines, self.schema, whole_seconds=whole_seconds
        )
        loaded_count = expr("if(bad_count = 0, record_count, 0)")
        ledger_entries = draft.append(
            self.ledger, validation_summary.withColumn("loaded_count", loaded_count)
        )
        accepted_lines = anti_join(
            lines, ledger_entries.filter("bad_count > 0"), "file_name", unique=True
        )
        return draft.append(
            self.name, csv_records.cast_records(accepted_lines, self.schema)
        )

    def _require_unchanged(self, snapshot: Snapshot, lines: DataFrame) -> None:
        loaded_files = (
            snapshot.read(self.ledger)
            .filter("bad_count = 0")
            .selectExpr("file_name", "checksum as loaded")
        )
        redelivered_files = (
            balanced_join(lines, loaded_files, "file_name")
            .groupBy("file_name", "loaded")
            .agg(csv_records.checksum())
        )
        if changed_file := redelivered_files.filter("checksum != loaded").first():
            raise ConstraintError(
                f"{changed_file.file_name} was loaded with other lines than it has now"
            )

    def read_ledger(self, snapshot: Snapshot) -> DataFrame:
        """Return each file's ``record_count``, ``bad_count``, ``first_bad_line`` and ``loaded_count``."""
        return snapshot.read(self.ledger).drop("checksum")

    def control_totals(self, snapshot: Snapshot) -> DataFrame:
        """Compute control totals of each file's stored rows, for reconciliation with the source system."""

        def build_column_exprs(template: str, *types: object) -> list[str]:
            return [
                template.format(field.name)
                for field in self.schema
                if not types or field.dataType in types
            ]

        sum_terms = {
            "row_count": ["1L"],
            "null_ids": build_column_exprs("bigint({} is null)")[:1],
            "null_fields": build_column_exprs("bigint({} is null)"),
            "text_length": ["0L", *build_column_exprs("zeroifnull(length({}))", TEXT)],
            "number_total": ["0D", *build_column_exprs("zeroifnull({})", INT, DOUBLE)],
        }
        timestamps_sql = ", ".join(
            ["cast(null as timestamp_ntz)"] * 2 + build_column_exprs("{}", TIME)
        )
        aggregations = [
            expr(f"sum({' + '.join(terms)}) as {name}")
            for name, terms in sum_terms.items()
        ]
        aggregations.append(expr(f"max(greatest({timestamps_sql})) as latest_time"))
        totals = snapshot.read(self.name).groupBy("file_name").agg(*aggregations)
        return (
            self.read_ledger(snapshot)
            .join(totals, "file_name", "left")
            .selectExpr(
                f"'{self.name}' as table_name",
                "file_name",
                "first_bad_line as first_bad_record",
                *(f"zeroifnull({name}) as {name}" for name in sum_terms),
                "latest_time",
            )
        )


ORDER_FILES = FileTable("order_file_records", "order_file_ledger", ORDER_STAGING_SCHEMA)
STAGING_FILES = (
    FileTable("order_staging", "order_staging_ledger", ORDER_STAGING_SCHEMA),
    FileTable("product_staging", "product_staging_ledger", PRODUCT_STAGING_SCHEMA),
    FileTable("mql_staging", "mql_staging_ledger", LEAD_STAGING_SCHEMA),
)


def split_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split a folder's ``*.csv`` files into records with the schema of ``order_csv_lines``."""
    return read_records(spark, source_dir, "*.csv")


def _read_csv_lines(
    spark: SparkSession, source_dir: str, source_format: SourceFormat
) -> DataFrame:
    if source_format == "csv":
        return split_csv_files(spark, source_dir)
    return Sources.parquet(spark, source_dir)["order_csv_lines"]


def csv_load_typed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    source_format: SourceFormat = "parquet",
) -> DataFrame:
    """Bulk-load the order files into a typed table, rejecting any file that contains an invalid record.

    The table ``order_file_ledger`` reports each rejected file with its first invalid line.
    """
    with Warehouse(spark, warehouse_dir).change() as draft:
        ORDER_FILES.load(draft, _read_csv_lines(spark, source_dir, source_format))
    return draft.read(ORDER_FILES.name)


def csv_folder_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bulk-load all CSV files in a folder into the three staging tables, and return control totals per file.

    Files whose names start with ``product_staging`` or ``mql_staging`` are routed to that table, and all others to
    ``order_staging``. Files containing an invalid record are rejected, and previously processed files are skipped.
    """
    table_name = expr(
        "coalesce(regexp_substr(file_name, '^(product|mql)_staging'), 'order_staging')"
    )
    lines = read_records(spark, source_dir)
    with Warehouse(spark, warehouse_dir).change() as draft:
        run_in_parallel(
            spark,
            [
                partial(target.load, draft, lines.filter(table_name == target.name))
                for target in STAGING_FILES
            ],
        )
    return union_all(target.control_totals(draft) for target in STAGING_FILES)


def csv_load_quarantine(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    source_format: SourceFormat = "parquet",
    times: Literal["seconds", "microseconds"] = "seconds",
) -> DataFrame:
    """Load the valid records of all order files; quarantine and return the invalid ones with their reasons.

    Valid records go to the table ``order_file_good_records``. ``times`` is the finest timestamp precision allowed.
    """
    lines = _read_csv_lines(spark, source_dir, source_format)
    invalid_records = csv_records.find_invalid_records(
        lines, ORDER_STAGING_SCHEMA, whole_seconds=times == "seconds"
    )
    with Warehouse(spark, warehouse_dir).change() as draft:
        quarantined = draft.replace(QUARANTINE, invalid_records)
        valid_lines = anti_join(
            lines, quarantined, ["file_name", "line_no"], unique=True
        )
        draft.replace(
            "order_file_good_records",
            csv_records.cast_records(valid_lines, ORDER_STAGING_SCHEMA),
        )
    return quarantined


def csv_read_inferred(
    spark: SparkSession, source_dir: str, source_format: SourceFormat = "parquet"
) -> DataFrame:
    """Report each column's inferred type and missing values, for files whose schema is unknown."""
    return csv_records.infer_columns(
        _read_csv_lines(spark, source_dir, source_format)
    ).drop("loaded_type")


def csv_load_inferred(
    spark: SparkSession, source_dir: str, source_format: SourceFormat = "parquet"
) -> DataFrame:
    """Load files of unknown schema, inferring each file's types from all its values, and return one row per cell."""
    parsed_df = materialize(
        csv_records.parse_inferred_rows(
            _read_csv_lines(spark, source_dir, source_format)
        )
    )
    value_types = {
        "integer_value": "BIGINT",
        "float_value": "DOUBLE",
        "text_value": "STRING",
    }
    return parsed_df.selectExpr(
        "file_name", "line_no", "posexplode(cells) as (position, cell)"
    ).selectExpr(
        *(
            "file_name",
            "line_no",
            "position + 1 as column_position",
            "cell.name as column_name",
        ),
        *(
            f"if(cell.type = '{sql_type}', cast(cell.value as {sql_type}), null) as {name}"
            for name, sql_type in value_types.items()
        ),
    )


def csv_file_table(
    spark: SparkSession,
    source_dir: str,
    file_name: str,
    source_format: SourceFormat = "csv",
) -> DataFrame:
    """Load one file of unknown schema as a table, with column names from its header and inferred types."""
    return csv_records.build_inferred_table(
        _read_csv_lines(spark, source_dir, source_format), file_name
    )
