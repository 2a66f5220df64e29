"""Exactly-once merging of streaming micro-batches into warehouse tables.

Structured Streaming discovers new input, rate-limits it and appends each batch to a Parquet journal,
using its checkpoint for exactly-once writes. Each committed batch is then merged by regular batch code
with adaptive query execution, and the batch ID is committed atomically with the table changes, so the
job can safely stop at any point. The tables are the only state: there is no watermark, and
late-arriving rows are never dropped.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from starloom.operators.joins import lookup_join
from starloom.sources.schemas import EXTRACTS
from starloom.sources.scratch import COMPRESSION
from starloom.sources.warehouse import Draft, Warehouse

MergeFn = Callable[[Draft, DataFrame], object]

_POLL_SECONDS = 1


def read_feed(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories using the extract's declared schema."""
    reader = spark.readStream.schema(EXTRACTS[table].schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_file_names(
    spark: SparkSession,
    input_dir: str,
    pattern: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``path`` of each matching file in ``input_dir``, so no file is split across batches."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", pattern)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir).select("path")


def _merge_new_batches(
    warehouse: Warehouse,
    name: str,
    journal_dir: str,
    schema: StructType,
    merge_fn: MergeFn,
) -> None:
    """Merge pending batches from the sink's log. Each entry lists one batch's files; compacted ones list all files so far."""
    state_key = f"stream_{name}"
    log_dir = f"{journal_dir}/_spark_metadata"
    state = warehouse.snapshot().notes.get(state_key, {"batch": -1, "files": 0})
    commits = sorted(
        (int(entry.partition(".")[0]), entry)
        for entry in warehouse.files.names(f"{log_dir}/[0-9]*")
    )
    for batch_id, entry in commits:
        if batch_id <= state["batch"]:
            continue
        _version, *file_records = warehouse.files.read_text(
            f"{log_dir}/{entry}"
        ).splitlines()
        if entry.endswith(".compact"):
            file_records = file_records[state["files"] :]
        elif batch_id != state["batch"] + 1:
            raise LookupError(f"{log_dir} lacks batch {state['batch'] + 1}")
        paths = [
            f"{journal_dir}/{json.loads(record)['path'].rpartition('/')[2]}"
            for record in file_records
        ]
        with warehouse.change() as draft:
            merge_fn(draft, warehouse.spark.read.schema(schema).parquet(*paths))
            state = draft.notes[state_key] = {
                "batch": batch_id,
                "files": state["files"] + len(paths),
            }


def run_merge_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    merge_fn: MergeFn,
    every: str | None = None,
) -> None:
    """Merge each micro-batch into the warehouse as one commit, resuming the stream ``name`` from its last run.

    Returns once all available input is merged, unless ``every`` sets a trigger interval such as "1 minute".
    """
    stream_dir = f"{warehouse.root}/_streams/{name}"
    writer = stream.writeStream.trigger(
        **({"processingTime": every} if every else {"availableNow": True})
    )
    writer = writer.option("compression", COMPRESSION)
    query = writer.start(
        f"{stream_dir}/journal",
        format="parquet",
        checkpointLocation=f"{stream_dir}/checkpoint",
    )
    try:
        terminated, last_merged_position = False, None
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            progress = query.lastProgress
            position = progress and (progress.batchId, progress.numInputRows)
            if terminated or position != last_merged_position:
                _merge_new_batches(
                    warehouse, name, f"{stream_dir}/journal", stream.schema, merge_fn
                )
                last_merged_position = position
    finally:
        query.stop()


def deduplicate_across_batches(
    draft: Draft,
    state_table: str,
    batch: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Return the batch's previously unseen rows and record them in ``state_table`` for later batches.

    Duplicates must have the same ``date_column`` value. The state table is partitioned by month and sorted by date,
    so a batch opens only the files for its own months and reads only its own dates, however late a row arrives.
    """
    batch = batch.select(date_column, *batch.drop(date_column).columns)
    month_expr = f"coalesce(100 * year({date_column}) + month({date_column}), 0)"
    if state_table not in draft:
        draft.create(state_table, batch.schema, partition_by=month_expr)
    month_by_date = dict(
        batch.selectExpr(f"string({date_column})", month_expr).distinct().collect()
    )
    date_literals = (
        ", ".join(f"date'{date}'" for date in month_by_date if date) or "null"
    )
    seen_df = draft.read(state_table, set(month_by_date.values())).filter(
        f"{date_column} is null or {date_column} in ({date_literals})"
    )
    # A struct key makes the join null-safe and lets deduplication within the batch reuse the join's shuffle.
    join_key = struct(*key_columns).alias("_key")
    unseen_df = lookup_join(
        batch.select("*", join_key).drop(*key_columns),
        seen_df.select(join_key),
        "_key",
        "left_anti",
    )
    columns = [
        col("_key")[column].alias(column) if column in key_columns else column
        for column in batch.columns
    ]
    return draft.append(state_table, unseen_df.distinct().select(*columns))
