"""Build an exact item co-occurrence graph without enumerating the item pairs of large baskets.

Small baskets are exploded into pairs, at most ``max_small_basket_size`` per row. For large baskets, items that
appear in exactly the same ones form an equivalence class, and the classes are partitioned into blocks. A task
processes a tile (a pair of blocks), counts shared baskets in a fixed-size matrix, and emits only each class's
degree and a spanning forest. The pairs of large baskets are therefore never shuffled or stored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from starloom.operators.joins import balanced_join
from starloom.operators.ordering import number_by_hash
from starloom.operators.tables import union_all
from starloom.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64
CLASSES_PER_BLOCK = 2048


class CooccurrenceGraph(NamedTuple):
    """``degrees`` holds the ``link_count`` per linked ``item``; ``spanning`` holds edges that preserve connectivity."""

    degrees: DataFrame
    spanning: DataFrame


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count the baskets shared by each item pair ``a`` < ``b``."""
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) as (position, a)")
        .selectExpr("a", "explode(slice(items, position + 2, size(items))) as b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _assign_equivalence_classes(basket_items: DataFrame) -> DataFrame:
    """Return each item with its class ID (``number``), the class's minimum item (``head``) and ``class_size``."""
    # Fingerprint each set of baskets by summing each of three 60-bit slices of their SHA-256 digests.
    digest = "sha2(cast(basket as string), 256)"
    hash_sums = [
        f"sum(cast(conv(substr({digest}, {start}, 15), 16, 10) as decimal(20))) as p{start}"
        for start in (1, 16, 31)
    ]
    signatures = basket_items.groupBy("item").agg(
        expr(f"struct(count(*) as baskets, {', '.join(hash_sums)}) as signature")
    )
    classes = signatures.groupBy("signature").agg(
        F.min("item").alias("head"), F.count("*").alias("class_size")
    )
    numbered_classes = materialize(
        number_by_hash(materialize(classes), ["head"], "number")
    )
    return balanced_join(signatures, numbered_classes, "signature").drop("signature")


def _build_basket_tiles(basket_classes: DataFrame, block_size: int) -> DataFrame:
    """Return one row per basket and pair of blocks it spans, listing the basket's classes in each block."""
    class_lists = materialize(
        basket_classes.groupBy("basket", expr(f"number div {block_size} as block")).agg(
            collect_list(struct("number", "class_size")).alias("classes")
        )
    )
    basket_blocks = class_lists.groupBy("basket").agg(
        collect_list("block").alias("blocks")
    )
    left = balanced_join(class_lists, basket_blocks, "basket").selectExpr(
        "basket",
        "block as block_a",
        "classes as classes_a",
        "explode(filter(blocks, b -> b >= block)) as block_b",
    )
    right = class_lists.selectExpr("basket", "block as block_b", "classes as classes_b")
    return balanced_join(left, right, ["basket", "block_b"]).drop("basket")


def _compare_blocks(
    tiles: DataFrame, candidate_pairs: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count co-occurrences within each tile and return three kinds of rows for class IDs ``a`` and ``b``.

    ``overlap``: a candidate pair shares ``count`` large baskets. ``reach``: ``a`` is linked to ``count`` items
    in one block. ``link``: a spanning forest edge that merges two components within the tile.
    """

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offset_a, offset_b = (block_id.as_py() * block_size for block_id in key)
        shared_counts, class_sizes, tile_pairs = (
            np.zeros((block_size, block_size), np.int32),
            np.zeros((2, block_size), np.int64),
            [],
        )
        for batch in batches:
            tile_pairs += zip(*(batch[side].drop_null().to_pylist() for side in "ab"))
            for class_lists in zip(
                batch["classes_a"].drop_null(), batch["classes_b"].drop_null()
            ):
                indices = [
                    class_list.values.field("number").to_numpy() % block_size
                    for class_list in class_lists
                ]
                shared_counts[np.ix_(*indices)] += 1
                for side_sizes, side_indices, class_list in zip(
                    class_sizes, indices, class_lists
                ):
                    side_sizes[side_indices] = class_list.values.field(
                        "class_size"
                    ).to_numpy()
        rows = [
            ("overlap", a, b, shared_counts[a - offset_a, b - offset_b])
            for a, b in tile_pairs
        ]

        class_ids = np.concatenate(
            (offset_a + np.arange(block_size), offset_b + np.arange(block_size))
        )
        component_ids = class_ids.copy()
        link_counts = np.zeros((2, block_size), np.int64)
        for i in np.flatnonzero(class_sizes[0]):
            is_linked = shared_counts[i] >= min_baskets
            link_counts[0, i] = class_sizes[1, is_linked].sum()
            link_counts[1, is_linked] += class_sizes[0, i] * (offset_a != offset_b)
            if len(
                ids_to_merge := np.setdiff1d(
                    component_ids[block_size:][is_linked], component_ids[i]
                )
            ):
                rows += [
                    ("link", component_ids[i], other_id, 0) for other_id in ids_to_merge
                ]
                component_ids[np.isin(component_ids, ids_to_merge)] = component_ids[i]
        rows += [
            ("reach", class_id, class_id, count)
            for class_id, count in zip(class_ids, link_counts.ravel())
            if count
        ]
        schema = pa.schema(
            {"kind": pa.string(), **dict.fromkeys(("a", "b", "count"), pa.int64())}
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    pairs_by_tile = candidate_pairs.selectExpr(
        "a", "b", f"a div {block_size} as block_a", f"b div {block_size} as block_b"
    )
    grouped = tiles.unionByName(pairs_by_tile, allowMissingColumns=True).groupBy(
        "block_a", "block_b"
    )
    return materialize(
        grouped.applyInArrow(process_tile, "kind string, a long, b long, count long")
    )


def _compute_degrees(item_links: DataFrame, *class_degrees: DataFrame) -> DataFrame:
    endpoints = item_links.selectExpr("stack(2, a, b) as item", "1L as links")
    return (
        union_all([endpoints, *class_degrees])
        .groupBy("item")
        .agg(F.sum("links").alias("link_count"))
    )


def _build_graph_with_large_baskets(
    pairs: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> CooccurrenceGraph:
    """Build the graph from combined small- and large-basket counts, including links from large baskets alone."""
    classes = materialize(_assign_equivalence_classes(large_baskets))
    representatives = classes.filter("item = head").drop("head")
    for side in "ab":
        pairs = balanced_join(
            pairs,
            classes.selectExpr(f"item as {side}", f"number as class_{side}"),
            side,
            "left",
        )
    class_pair_expr = """case
        when class_a <= class_b then struct(class_a as a, class_b as b)
        when class_a > class_b then struct(class_b as a, class_a as b)
    end"""
    pairs = pairs.selectExpr("a", "b", "shared", f"{class_pair_expr} as classes")
    pairs = materialize(pairs.filter(f"shared >= {min_baskets} or classes is not null"))
    candidate_pairs = pairs.filter("classes is not null").select("classes.*").distinct()
    tile_results = _compare_blocks(
        _build_basket_tiles(
            balanced_join(large_baskets, representatives, "item"), block_size
        ),
        candidate_pairs,
        min_baskets,
        block_size,
    )

    # A class pair that meets the threshold on large baskets alone covers all its item pairs; link the rest individually.
    overlaps = tile_results.filter("kind = 'overlap'").selectExpr(
        "struct(a, b) as classes", "count as shared_large"
    )
    item_links = (
        balanced_join(pairs, overlaps, "classes", "left")
        .fillna({"shared_large": 0})
        .filter(
            f"shared_large < {min_baskets} and shared + shared_large >= {min_baskets}"
        )
        .select("a", "b")
    )
    class_links = tile_results.filter("kind = 'link'")
    for side in "ab":
        class_links = balanced_join(
            class_links,
            representatives.selectExpr(f"number as {side}", f"item as head_{side}"),
            side,
        )
    class_degrees = (
        tile_results.filter("kind = 'reach'")
        .groupBy(col("a").alias("number"))
        .agg(expr("sum(count) - 1 as links"))
    )
    linked_items = balanced_join(classes, class_degrees.filter("links > 0"), "number")
    return CooccurrenceGraph(
        _compute_degrees(item_links, linked_items.select("item", "links")),
        item_links.union(class_links.select("head_a", "head_b")).union(
            linked_items.select("item", "head")
        ),
    )


def build_cooccurrence_graph(
    basket_items: DataFrame,
    min_baskets: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    block_size: int = CLASSES_PER_BLOCK,
) -> CooccurrenceGraph:
    """Build a graph from a (basket, item) table, linking items that share at least ``min_baskets`` distinct baskets."""
    basket_items = basket_items.toDF("basket", "item").dropna().distinct()
    frequent_items = (
        basket_items.groupBy("item").count().filter(f"count >= {min_baskets}")
    )
    basket_items = balanced_join(basket_items, frequent_items, "item", "left_semi")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("basket_size"))
    basket_items = materialize(
        balanced_join(basket_items, basket_sizes.filter("basket_size > 1"), "basket")
    )

    pairs = _count_small_basket_pairs(
        basket_items.filter(f"basket_size <= {max_small_basket_size}")
    )
    large_baskets = basket_items.filter(f"basket_size > {max_small_basket_size}")
    if large_baskets.count():
        return _build_graph_with_large_baskets(
            pairs, large_baskets, min_baskets, block_size
        )
    links = materialize(pairs.filter(f"shared >= {min_baskets}").select("a", "b"))
    return CooccurrenceGraph(_compute_degrees(links), links)
