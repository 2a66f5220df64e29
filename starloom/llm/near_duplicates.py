"""Group near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Two documents share an edge if the Jaccard similarity of their word shingle sets meets the threshold, and groups are
the connected components. The full list of pairs is never materialized, regardless of bucket size:

1. Documents with identical shingle sets are deduplicated, keeping the lowest id as their representative.
2. Each bucket's members are compared with a single pivot, which resolves almost all of a large group of duplicates.
3. Buckets that still span multiple groups are searched exhaustively in bounded-size tiles. Pairs within a group are
   skipped, and a tile emits only the edges that merge two groups.

ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one shingle is treated as a
single shingle. Rows with a null id or a null or blank text get no edges. Each input row produces one output row, and
duplicate rows produce identical output. Different texts with the same id share their edges. The threshold is
inclusive, and an empty input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    struct,
    to_json,
    when,
)

from starloom.llm.chunks import (
    Columns,
    to_list_array,
    counts_to_offsets,
    map_chunks,
    concat_ranges,
    row_sums,
)
from starloom.llm.corpus import doc_id, read_table, pack_row, sanitize_text
from starloom.llm.minhash import (
    SIGNATURE_LENGTH,
    SignatureTest,
    compute_minhashes,
    signature_bytes,
)
from starloom.llm.words import Words, sorted_unique_per_row
from starloom.operators.graph import connected_components
from starloom.operators.joins import balanced_join, semi_join, anti_join, salted_join
from starloom.sources.scratch import materialize

# Per-document overhead added to the word count, so that the number of short documents in a tile is also bounded.
_ROW_WORDS = 200


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size, per-edge false negative rate and word budget for each side of a tile."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    block_words: int = 400_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    def test(self) -> SignatureTest:
        return SignatureTest.design(self.threshold, self.miss_probability)


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    signature_test = settings.test()

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(pc.ascii_lower(chunk["text"]))
        shingle_sets = sorted_unique_per_row(
            *words.shingle_hashes(settings.shingle_words)
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        hashes = np.zeros((len(shingle_sets), SIGNATURE_LENGTH), np.uint32)
        hashes[sizes > 0] = compute_minhashes(
            np.concatenate(shingle_sets),
            counts_to_offsets(sizes)[:-1][sizes > 0],
            SIGNATURE_LENGTH,
        ).T
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "weight": words.counts + _ROW_WORDS,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": [row.tobytes() for row in signature_bytes(hashes)],
            "buckets": to_list_array(
                signature_test.band_keys(hashes).ravel(),
                np.arange(len(shingle_sets) + 1) * signature_test.bands,
            ),
        }

    schema = "doc_id long, n_shingles long, weight long, fingerprint binary, signature binary, buckets array<long>"
    return materialize(map_chunks(texts, sketch_chunk, schema))


def _assign_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Split each comparison partition (``home``) into tiles so that every probe-member pair is in exactly one.

    A tile compares one block of probes (flagged ``asks``) against one block of all members (flagged ``answers``).
    """
    block_counts = members.groupBy("home").agg(
        expr(
            f"int(ceil(sum(weight) filter (where probe) / {block_words})) as probe_blocks"
        ),
        expr(f"int(ceil(sum(weight) / {block_words})) as member_blocks"),
    )
    assignments = salted_join(members, block_counts, "home").selectExpr(
        "*",
        "pmod(hash(doc_id), probe_blocks) as own_row",
        "pmod(hash(doc_id), member_blocks) as own_column",
    )
    member_tiles = "transform(sequence(0, probe_blocks - 1), at -> struct(at as tile_row, own_column as tile_column))"
    probe_tiles = "transform(sequence(0, member_blocks - 1), at -> struct(own_row as tile_row, at as tile_column))"
    return assignments.selectExpr(
        "*",
        f"inline(if(probe, array_union({member_tiles}, {probe_tiles}), {member_tiles}))",
    ).selectExpr(
        *("home", "tile_row", "tile_column", "doc_id", "label", "probe"),
        *(
            "probe and tile_row = own_row as asks",
            "tile_column = own_column as answers",
        ),
    )


def _iter_candidates(
    tile: pa.Table, labels: np.ndarray, signature_test: SignatureTest
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the rows from other groups that share a band with it and pass the signature test.

    The caller may merge groups by mutating ``labels`` during iteration, so later rows skip those comparisons.
    """
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    band_keys = signature_test.band_keys(signatures)
    ids, is_probe, in_probe_block, in_member_block = (
        tile[name].to_numpy() for name in ("doc_id", "probe", "asks", "answers")
    )
    for row in np.flatnonzero(in_probe_block):
        candidates = np.flatnonzero(
            in_member_block & (labels != labels[row]) & (~is_probe | (ids > ids[row]))
        )
        candidates = signature_test.survivors(
            signatures,
            row,
            candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)],
        )
        if len(candidates):
            yield row, candidates


class _ShingleSets:
    """Exact shingle sets for a tile, each stored as its symmetric difference from the shingles found in most texts.

    This encoding preserves the symmetric difference between any two sets and is compact for near-duplicates.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        shingle_sets = sorted_unique_per_row(
            *Words.of(pc.ascii_lower(texts)).shingle_numbers(shingle_words)
        )
        doc_freqs = np.bincount(np.concatenate(shingle_sets))
        majority_shingles = np.flatnonzero(2 * doc_freqs > len(shingle_sets))
        differences = [
            np.setxor1d(shingles, majority_shingles, assume_unique=True)
            for shingles in shingle_sets
        ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._counts = np.array([len(difference) for difference in differences])
        self._starts = counts_to_offsets(self._counts)
        self._values = np.concatenate(differences)
        self._marked = np.zeros(len(doc_freqs), bool)

    def alike(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Check whether each candidate's Jaccard similarity to ``row`` meets the threshold, using integer arithmetic."""
        row_diff = self._values[self._starts[row] : self._starts[row + 1]]
        counts = self._counts[candidates]
        self._marked[row_diff] = True
        diff_overlaps = row_sums(
            self._marked[self._values[concat_ranges(self._starts[candidates], counts)]],
            counts_to_offsets(counts),
        )
        self._marked[row_diff] = False
        sym_diff_sizes = len(row_diff) + counts - 2 * diff_overlaps
        intersection_sizes = (
            self._sizes[row] + self._sizes[candidates] - sym_diff_sizes
        ) // 2
        return (
            intersection_sizes * threshold.denominator
            >= (intersection_sizes + sym_diff_sizes) * threshold.numerator
        )


def _find_verified_edges(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return enough edges between labels to connect each probe to every similar member of its ``home`` partition.

    Tiles are prefiltered on signatures, so a text is shuffled only to tiles where it is part of a candidate pair.
    """
    signature_test = settings.test()
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidates(
            tile, tile["label"].to_numpy(), signature_test
        ):
            has_candidate[row] = has_candidate[candidates] = True
        return tile.filter(has_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = _ShingleSets(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row, candidates in _iter_candidates(tile, labels, signature_test):
            matched_labels = np.unique(
                labels[candidates[shingle_sets.alike(row, candidates, threshold)]]
            )
            edges += [(labels[row], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[row]
        return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))

    tile_key = "home", "tile_row", "tile_column"
    tiles = balanced_join(
        _assign_tiles(materialize(members), settings.block_words), signatures, "doc_id"
    )
    filtered_tiles = tiles.groupBy(*tile_key).applyInArrow(
        prefilter_tile, tiles.schema.toNullable()
    )
    return (
        balanced_join(filtered_tiles, texts, "doc_id")
        .groupBy(*tile_key)
        .applyInArrow(verify_tile, "a long, b long")
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each shared bucket except its ``pivot``, the member with the largest total bucket size."""
    memberships = representatives.select(
        "doc_id", "weight", explode("buckets").alias("bucket")
    )
    collisions = materialize(
        salted_join(
            memberships,
            memberships.groupBy("bucket").count().filter("count > 1"),
            "bucket",
        )
    )
    pivot_scores = collisions.groupBy("doc_id").agg(
        F.sum("count").alias("reach"), collect_list("bucket").alias("buckets")
    )
    pivots = (
        pivot_scores.select("doc_id", "reach", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(expr("max(struct(reach, doc_id)).doc_id as pivot"))
    )
    return materialize(
        salted_join(collisions.drop("count"), pivots, "bucket").filter(
            "doc_id != pivot"
        )
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one ``home`` partition per pivot from the members of all its buckets, with the pivot as the only probe."""
    rows = members.selectExpr(
        "pivot as home", "stack(2, doc_id, weight, pivot, 1L) as (doc_id, weight)"
    ).distinct()
    return rows.selectExpr("*", "doc_id as label", "doc_id = home as probe")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups.

    A bucket's ``home`` is the label of its largest group, and all other members are probes. Buckets from the same set
    of near-duplicates therefore share a partition, where each pair is compared once rather than once per band.
    """
    label_counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    dominant_labels = label_counts.agg(
        expr("max(struct(count, label)).label as home"), count("*").alias("groups")
    )
    unresolved = salted_join(members, dominant_labels.filter("groups > 1"), "bucket")
    return unresolved.selectExpr(
        "home", "doc_id", "weight", "label", "label != home as probe"
    ).distinct()


def _relabel_components(
    rows: DataFrame, components: DataFrame, join_fn=balanced_join
) -> DataFrame:
    joined = join_fn(rows, components.toDF("label", "component"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` (true for that id)."""
    texts = docs.select(doc_id(), sanitize_text())
    sketches = _compute_sketches(texts, settings)
    is_eligible = expr("n_shingles > 0 and doc_id is not null")
    min_doc = F.min(struct("doc_id", "weight", "signature", "buckets")).alias("least")
    representatives = materialize(
        sketches.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(min_doc)
        .select("fingerprint", "least.*")
    )

    members = _bucket_members(representatives)
    candidate_ids = materialize(
        members.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct()
    )
    signatures = materialize(
        semi_join(
            representatives.select("doc_id", "signature"),
            candidate_ids,
            "doc_id",
            unique=True,
        )
    )
    texts = materialize(
        semi_join(texts, candidate_ids, "doc_id", unique=True).distinct()
    )

    def find_components(partition_members: DataFrame) -> DataFrame:
        return connected_components(
            _find_verified_edges(partition_members, signatures, texts, settings)
        )

    pivot_components = find_components(_group_by_pivot(members))
    merged_components = find_components(
        _find_unresolved_members(
            materialize(
                _relabel_components(
                    members.withColumn("label", col("doc_id")), pivot_components
                )
            )
        )
    )

    labels = materialize(
        _relabel_components(
            representatives.selectExpr("fingerprint", "doc_id as label"),
            pivot_components,
        )
    )
    rows = sketches.select(
        "doc_id",
        "n_shingles",
        when(is_eligible, col("fingerprint")).alias("fingerprint"),
    )
    return (
        salted_join(
            rows,
            _relabel_components(labels, merged_components, salted_join),
            "fingerprint",
            "left",
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(label, doc_id) as component_id")
        .selectExpr("*", "doc_id <=> component_id as kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest id in each group, preserving all columns. Rows with a null id are always kept.

    If several rows share that id, the one whose text sorts first is kept. Remaining ties are broken on the row's
    JSON representation, so the result is deterministic.
    """
    id_stats = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(expr("any(kept) as kept"), count("*"))
    )
    duplicate_ids = materialize(
        id_stats.toDF("doc_id", "kept", "rows").filter("not kept or rows > 1")
    )
    rows = docs.select(doc_id(), pack_row())
    deduplicated = anti_join(rows, duplicate_ids, "doc_id", unique=True)
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        canonical_row = min_by("carried", struct("carried.text", to_json("carried")))
        deduplicated = deduplicated.union(
            semi_join(rows, repeated_ids, "doc_id", unique=True)
            .groupBy("doc_id")
            .agg(canonical_row)
        )
    return deduplicated.select("carried.*")


def duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), SimilaritySettings(threshold=0.85)
    )
