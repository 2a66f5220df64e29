"""Tests comparing connected components, product bundles and city spelling groups with brute-force results."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starloom.operators.cooccurrence import build_cooccurrence_graph
from starloom.operators.graph import connected_components
from starloom.quality.spellings import city_spelling_groups
from starloom.reports.products import product_bundle_groups
from tests.comparing import (
    assert_same_rows,
    to_tuples,
    get_total_shuffle_bytes,
    run_reference_sql,
    watching_writes,
)
from tests.made_up import write_extracts


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_frequent_pairs(basket_items, min_baskets: int) -> list[tuple]:
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return [pair for pair, count in pair_counts.items() if count >= min_baskets]


def test_connected_components_on_chain_star_and_sparse_graphs(spread_spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, leaf) for leaf in range(400, 500))]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    components = find_connected_components(range(800), edges)
    actual = connected_components(
        spread_spark.createDataFrame(edges, "x int, y int")
    ).collect()
    assert_same_rows(
        actual,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(1, 4), (2, 1), (3, 5), (4, 9), (3, 1000)]
)
def test_cooccurrence_graph_is_independent_of_basket_size_threshold(
    spark, min_baskets, small_basket
):
    rng = random.Random(min_baskets)
    sizes = [2, 2, 3, 3, 4, 7, 12] * 12 + [45, 50]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.choices(range(70), k=size)
    ]
    basket_items += [
        (basket, item) for basket in range(-3, 0) for item in range(65, 80)
    ] + [(0, 75), (0, 76)]
    pairs = find_frequent_pairs(basket_items, min_baskets)
    graph = build_cooccurrence_graph(
        spark.createDataFrame(basket_items, "basket int, item int"),
        min_baskets,
        small_basket,
        16,
    )
    assert dict(graph.degrees.collect()) == Counter(
        item for pair in pairs for item in pair
    )
    assert find_connected_components(
        range(80), graph.spanning.collect()
    ) == find_connected_components(range(80), pairs)


@pytest.mark.parametrize(("huge_baskets", "link_count"), [(2, 1), (3, 59_999)])
def test_huge_baskets_avoid_pairwise_expansion(spark, huge_baskets, link_count):
    items_df = spark.range(60_000)
    huge_baskets_df = items_df.selectExpr(
        f"explode(sequence(-{huge_baskets}L, -1L))", "id"
    )
    basket_items_df = huge_baskets_df.union(items_df.selectExpr("id div 2", "id"))
    degrees_df = build_cooccurrence_graph(basket_items_df, 3).degrees
    assert_same_rows(
        degrees_df.groupBy("link_count").count().collect(), [(link_count, 60_000)]
    )


def test_randomly_overlapping_large_baskets_do_not_materialize_or_shuffle_pairs(spark):
    incidence_matrix = np.random.default_rng(1).random((20, 4000)) < 0.5
    written_paths = []
    basket_items_df = spark.createDataFrame(
        np.argwhere(incidence_matrix).tolist(), "basket int, item int"
    )
    shuffle_bytes_before = get_total_shuffle_bytes(spark)
    with watching_writes(lambda _, path: written_paths.append(path)):
        degrees = dict(build_cooccurrence_graph(basket_items_df, 3).degrees.collect())
    expected = (incidence_matrix.T.astype(np.float32) @ incidence_matrix >= 3).sum(
        axis=1
    ) - 1
    assert degrees == {item: count for item, count in enumerate(expected) if count > 0}
    assert get_total_shuffle_bytes(spark) - shuffle_bytes_before < expected.sum() / 2
    assert (
        max(spark.read.parquet(path).count() for path in written_paths)
        <= incidence_matrix.sum()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_product_bundle_groups(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    basket_items = to_tuples(
        run_reference_sql(
            "select order_id, product_id from order_items where product_id is not null",
            source_dir,
        )
    )
    pairs = find_frequent_pairs(basket_items, 3)
    degrees = Counter(product for pair in pairs for product in pair)
    groups = find_connected_components({product for _, product in basket_items}, pairs)
    expected = [
        (product, degrees[product], min(group), len(group))
        for product, group in groups.items()
    ]
    assert_same_rows(product_bundle_groups(spark, source_dir).collect(), expected)


def normalize_city(city: str) -> str:
    chars = (
        char
        for char in unicodedata.normalize("NFD", city)
        if not 0x300 <= ord(char) <= 0x36F
    )
    return "".join(chars).lower().strip(" ")


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_spelling_groups(source_dir: str) -> list[tuple]:
    sql = """select distinct customer_id, customer_state, customer_city, customer_zip_code_prefix
             from shop_customers where customer_state is not null and customer_city is not null"""
    account_counts, zips = Counter(), defaultdict(set)
    for _, state, city, zip_prefix in to_tuples(run_reference_sql(sql, source_dir)):
        account_counts[state, city] += 1
        zips[state, city] |= {zip_prefix} - {None}
    normalized = {spelling: normalize_city(spelling[1]) for spelling in account_counts}
    edges = [
        (a, b)
        for a, b in combinations(account_counts, 2)
        if a[0] == b[0]
        and (
            normalized[a] == normalized[b]
            or (zips[a] & zips[b] and is_one_edit_apart(normalized[a], normalized[b]))
        )
    ]
    return [
        (
            *spelling,
            account_counts[spelling],
            len(group),
            min(group, key=lambda s: (-account_counts[s], s))[1],
        )
        for spelling, group in find_connected_components(account_counts, edges).items()
    ]


@pytest.fixture
def misspelt_dir(tmp_path) -> str:
    rng = random.Random(2)
    chars = [
        "a",
        "b",
        "c",
        "A",
        " ",
        "\u00e3",
        "\u0303",
        "\U0001f600",
        "\u0130",
        "\ud55c",
    ]
    cities = ["".join(rng.choices(chars, k=rng.randint(0, 5))) for _ in range(500)]
    locations = [
        (rng.choice(["S", "T"]), rng.choice([None, *"123456"]), city) for city in cities
    ]
    locations += [
        ("U", "1", city)
        for city in (
            "ab",
            "ba",
            "q" * 3000 + "ab",
            "q" * 3000 + "ba",
            "q" * 2999 + "ab",
        )
    ]
    customers = [
        {
            "customer_id": str(i),
            "customer_state": state,
            "customer_zip_code_prefix": zip_prefix,
            "customer_city": city,
        }
        for i, (state, zip_prefix, city) in enumerate(locations)
    ]
    return write_extracts(tmp_path, shop_customers=customers)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "misspelt_dir"])
def test_city_spelling_groups(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(
        city_spelling_groups(spark, source_dir).collect(),
        expected_spelling_groups(source_dir),
    )
