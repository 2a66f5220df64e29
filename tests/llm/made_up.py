"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne ru sa ti vo an er ös çe".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two words  Here ",
    "\U0001f600 é \x00 \x1c İẞ ▁ 漢字\r\n\r\n",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with 9 words per sentence and 27 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + (" " if n % 9 else ". " if n % 27 else ".\n")
        for n, word in enumerate(words, 1)
    ).strip()


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_column: str = "doc_id",
) -> DataFrame:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs from 0, coalesced to two partitions."""
    return table(spark, enumerate(texts)).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()
