"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import FileSystemClient

# Tables are mostly random IDs, which Spark's default codec cannot shrink because it only compresses repeated sequences.
COMPRESSION = "zstd"

_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_roots_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    with _roots_lock:
        if spark.sparkContext not in _roots:
            checkpoint_dir = get_checkpoint_dir(spark)
            _roots[spark.sparkContext] = FileSystemClient(
                spark, checkpoint_dir
            ).temporary_folder(checkpoint_dir)
        return f"{_roots[spark.sparkContext]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling column pruning and accurate size estimates for joins."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and sort order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return rows.checkpoint()
