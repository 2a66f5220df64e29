"""Helpers for reading corpus tables, and the input column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read ``<corpus_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def pack_row() -> Column:
    """Pack all columns into the ``carried`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("carried")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
