"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's word shingles that appear in a document. MinHash estimates Jaccard
similarity, which determines containment only when the set sizes are known. Following LSH Ensemble (Zhu et al., 2016),
items are therefore partitioned by size, and each partition converts the containment threshold to its own Jaccard
threshold. Documents are searched in overlapping windows sized for the partition, so that threshold does not approach
zero for long texts. Every candidate is then verified against the full document.

The benchmark is sent to the executors one size-limited block at a time, so the search never shuffles document text.

Case and punctuation are ignored. Null texts, items with a null id and items shorter than one shingle never match.
Duplicate items count once. Each document row produces one output row, even if its id is null. An empty benchmark
leaves all documents uncontaminated, and an empty document table produces no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    xxhash64,
)

from starloom.llm.chunks import (
    Columns,
    counts_to_offsets,
    make_chunked_udf,
    flatten_lists,
    map_chunks,
    offsets_to_row_indices,
    concat_ranges,
)
from starloom.llm.corpus import doc_id, read_table, pack_row, sanitize_text
from starloom.llm.minhash import binomial_lower_bound, compute_minhashes
from starloom.llm.words import Words, normalize_words, sorted_unique_per_row
from starloom.operators.joins import hot_keys, salted_join
from starloom.operators.tables import union_all
from starloom.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"
_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class DecontaminationSettings:
    """Leak detection parameters and the size limit, in bytes, for each block of the benchmark index.

    ``miss_probability`` bounds the false negative rate for a leak at the threshold that spans no more text than the item.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss_probability: float = 1e-4
    block_bytes: int = 64 << 20

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    def similarity(self, item_size: float, window_size: int) -> float:
        """Return the minimum Jaccard similarity between an item and a window that meets the containment threshold."""
        intersection_size = self.threshold * item_size
        return intersection_size / (window_size + item_size - intersection_size)

    @property
    def n_hashes(self) -> int:
        """Hash count: 1.5 times the number needed for one match in the worst case (an item 1/4 the window size)."""
        return math.ceil(
            1.5 * math.log(self.miss_probability) / math.log1p(-self.similarity(1, 4))
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes, their per-text offsets and the word count of each text."""
    words = Words.of(texts)
    words = words.spelt(normalize_words(words.vocabulary))
    return *words.shingle_hashes(shingle_words), words.counts


class _SizePartition:
    """MinHash index of the items whose shingle count is in ``(stride / 2, stride]``."""

    def __init__(
        self,
        stride: int,
        items: np.ndarray,
        shingle_sets: list[np.ndarray],
        settings: DecontaminationSettings,
    ):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._stride = stride
        self._n_hashes = settings.n_hashes
        min_similarity = settings.similarity(sizes.min(), 2 * stride)
        self._least_matches = binomial_lower_bound(
            self._n_hashes, min_similarity, settings.miss_probability
        )
        hashes = compute_minhashes(
            np.concatenate(shingle_sets), counts_to_offsets(sizes)[:-1], self._n_hashes
        )
        keys = self._keyed(hashes.T).ravel()
        order = np.argsort(keys)
        self._keys, self._items = (
            keys[order],
            np.repeat(items.astype(np.int32), self._n_hashes)[order],
        )
        self._may_match = np.zeros(_FILTER_SLOTS, bool)
        self._may_match[hashes % _FILTER_SLOTS] = True

    def _keyed(self, signatures: np.ndarray) -> np.ndarray:
        return (np.arange(self._n_hashes) << 32) | signatures

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate item indices) for each window that may match. A window is two adjacent strides."""
        n_strides = -(-np.diff(offsets) // self._stride)
        text_indices = offsets_to_row_indices(counts_to_offsets(n_strides))
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(n_strides), n_strides) * self._stride
        )
        signatures = compute_minhashes(shingles, starts, self._n_hashes)
        current_hashes = signatures[:, :-1]
        next_hashes = signatures[:, 1:]
        signatures[:, :-1] = np.where(
            text_indices[1:] == text_indices[:-1],
            np.minimum(current_hashes, next_hashes),
            current_hashes,
        )
        max_matches = sum(self._may_match[row % _FILTER_SLOTS] for row in signatures)
        for window_idx in np.flatnonzero(max_matches >= self._least_matches):
            keys = self._keyed(signatures[:, window_idx])
            left = self._keys.searchsorted(keys)
            right = self._keys.searchsorted(keys, "right")
            items, match_counts = np.unique(
                self._items[concat_ranges(left, right - left)], return_counts=True
            )
            yield text_indices[window_idx], items[match_counts >= self._least_matches]


class _ItemIndex:
    """Index of one benchmark block: its size partitions, plus the full shingle sets for exact verification."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings):
        self._threshold = settings.threshold
        self._ids = items["item_id"].to_numpy()
        shingles, offsets = flatten_lists(items["shingles"])
        self._sets = np.split(shingles.view(np.uint64), offsets[1:-1])
        strides = np.array(
            [1 << int(size - 1).bit_length() for size in np.diff(offsets)]
        )
        self._partitions = []
        for stride in np.unique(strides):
            item_indices = np.flatnonzero(strides == stride)
            self._partitions.append(
                _SizePartition(
                    stride,
                    item_indices,
                    [self._sets[i] for i in item_indices],
                    settings,
                )
            )

    def leaks(self, shingles: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Return the benchmark items contained in each text."""
        candidates = [set() for _ in offsets[1:]]
        for partition in self._partitions:
            for text_idx, items in partition.candidates(shingles, offsets):
                candidates[text_idx].update(items.tolist())
        return [
            (
                list(
                    self._verified(
                        np.sort(shingles[offsets[text_idx] : offsets[text_idx + 1]]),
                        items,
                    )
                )
                if items
                else []
            )
            for text_idx, items in enumerate(candidates)
        ]

    def _verified(self, text_shingles: np.ndarray, items: set[int]) -> Iterator[dict]:
        for item in items:
            item_shingles = self._sets[item]
            containment = np.count_nonzero(
                text_shingles.take(
                    text_shingles.searchsorted(item_shingles), mode="clip"
                )
                == item_shingles
            ) / len(item_shingles)
            if containment >= self._threshold:
                yield {"item_id": self._ids[item], "containment": containment}


def _iter_item_blocks(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[pa.Table]:
    """Split the items' shingle sets into one or more blocks. Only a single-item block may exceed the size limit."""

    def shingle_items(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets, n_words = _hash_shingles(
            chunk["text"], settings.shingle_words
        )
        shingle_sets = [
            row.view(np.int64) for row in sorted_unique_per_row(shingles, offsets)
        ]
        return {
            "item_id": chunk["item_id"],
            "shingles": shingle_sets,
            "n_words": n_words,
        }

    texts = benchmark.select(col("item_id").cast("long"), sanitize_text()).dropna()
    items = map_chunks(
        texts, shingle_items, "item_id long, shingles array<long>, n_words long"
    )
    items = materialize(
        items.filter(f"n_words >= {settings.shingle_words}").drop("n_words").distinct()
    )
    too_large = expr(
        f"sum(8 * size(shingles) + {12 * settings.n_hashes}) > {settings.block_bytes} and count(*) > 1"
    )
    n_blocks, key = 1, xxhash64("item_id", "shingles")
    while (
        not items.groupBy(pmod(key, lit(n_blocks)))
        .agg(too_large.alias("large"))
        .filter("large")
        .isEmpty()
    ):
        n_blocks += 1 + n_blocks // 2
    return (
        items.filter(pmod(key, lit(n_blocks)) == block).toArrow()
        for block in range(n_blocks)
    )


def _detect_block_leaks(items: pa.Table, settings: DecontaminationSettings) -> Column:
    index = _ItemIndex(items, settings)

    def search(texts: pa.Array) -> list:
        return index.leaks(*_hash_shingles(texts, settings.shingle_words)[:2])

    return make_chunked_udf(search, _LEAKS_SCHEMA)("text")


def _with_leaks(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Return ``passthrough_col`` and ``leaks`` per document. Each block after the first adds a materialized pass."""
    rows = docs.select(passthrough_col, sanitize_text())
    blocks = _iter_item_blocks(benchmark, settings)
    digest = sha2("text", 256).alias("digest")
    result = rows.select(
        rows.columns[0],
        digest,
        _detect_block_leaks(next(blocks), settings).alias("leaks"),
    )
    block_leaks = (
        rows.select(digest, explode(_detect_block_leaks(block, settings)).alias("leak"))
        for block in blocks
    )
    if materialized_leaks := [materialize(leaks) for leaks in block_leaks]:
        extra_leaks = (
            union_all(materialized_leaks)
            .distinct()
            .groupBy("digest")
            .agg(collect_list("leak").alias("further"))
        )
        joined = salted_join(
            result,
            extra_leaks,
            "digest",
            "left",
            hot=hot_keys(rows.select(digest), "digest"),
        )
        result = joined.withColumn(
            "leaks", concat("leaks", coalesce("further", array()))
        )
    return result.select(rows.columns[0], sort_array("leaks").alias("leaks"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id`` and ``leaks``: the ``item_id`` and ``containment`` of each matched item, sorted by id.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column.
    """
    return _with_leaks(docs, doc_id(), benchmark, settings)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return (
        _with_leaks(docs, pack_row(), benchmark, settings)
        .filter("size(leaks) = 0")
        .select("carried.*")
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched item ids and maximum containment."""
    leaks = find_leaks(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 as contaminated",
        "leaks.item_id as item_ids",
        "coalesce(array_max(leaks.containment), 0) as containment",
    )
