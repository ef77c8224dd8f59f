"""Tests for frequent itemsets, connected components and skewed joins, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.compare import assert_rows, collect_rows
from tillroll.operators.components import find_component_roots
from tillroll.operators.itemsets import Baskets, frequent_itemsets
from tillroll.operators.joins import KeyLookup, checkpoint_with_size


@pytest.fixture(scope="module")
def contents() -> list[list[str]]:
    rng = random.Random(5)
    return [
        rng.choices("abcdefghijklmnop", k=rng.choice([1, 2, 3, 4, 4, 7, 20]))
        for _ in range(45)
    ]


def create_baskets_df(spark, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return spark.createDataFrame(rows, "basket bigint, item string")


def expected_itemset_counts(contents, sizes, min_count: int) -> list[tuple]:
    counts = Counter(
        itemset
        for items in contents
        for size in sizes
        for itemset in combinations(sorted(set(items)), size)
    )
    return [(itemset, count) for itemset, count in counts.items() if count >= min_count]


@pytest.mark.parametrize("min_count, width", [(1, 4), (3, 4), (3, 256), (10, 4)])
def test_pair_counts_are_exact_for_any_wide_basket_threshold(
    spark, contents, either_join, min_count, width
):
    baskets = Baskets(create_baskets_df(spark, contents), min_count, width=width)
    assert baskets.count == len(contents)
    assert_rows(
        baskets.item_counts(),
        [
            (*itemset, count)
            for itemset, count in expected_itemset_counts(contents, [1], 1)
        ],
    )
    assert_rows(
        baskets.frequent_pairs(),
        [
            (*itemset, count)
            for itemset, count in expected_itemset_counts(contents, [2], min_count)
        ],
    )


@pytest.mark.parametrize("width", [4, 256])
def test_larger_itemset_counts_are_exact(spark, contents, width):
    itemsets_df = frequent_itemsets(
        create_baskets_df(spark, contents), 4, max_size=4, width=width
    )
    assert_rows(
        itemsets_df,
        [
            (list(items), count)
            for items, count in expected_itemset_counts(contents, [2, 3, 4], 4)
        ],
    )


def test_full_catalogue_basket_is_counted_without_enumerating_pairs(spark):
    # Enumerating the pairs would produce 20 billion rows.
    full_catalogue_df = spark.range(200_000).select(
        lit(-1).alias("basket"), col("id").cast("string").alias("item")
    )
    baskets = Baskets(
        full_catalogue_df.unionByName(
            create_baskets_df(spark, [["1", "2"], ["1", "2", "3"]])
        ),
        3,
    )
    assert_rows(baskets.frequent_pairs(), [("1", "2", 3)])


@pytest.mark.parametrize(
    "wide, min_count, min_percent", [(3, 4, 0), (12, 13, 0), (3, 3, 20), (12, 3, 50)]
)
def test_full_catalogue_baskets_below_threshold_add_no_enumerated_pairs(
    spark, wide, min_count, min_percent
):
    num_items = 600
    full_catalogue_df = spark.range(wide * num_items).selectExpr(
        f"-1 - id DIV {num_items} AS basket", f"id % {num_items} AS item"
    )
    two_item_baskets_df = spark.range(20 * num_items).selectExpr(
        "id DIV 2 AS basket", f"id % {num_items} AS item"
    )
    baskets = Baskets(
        full_catalogue_df.union(two_item_baskets_df), min_count, min_percent=min_percent
    )
    assert baskets._listed_pairs().count() == 10 * num_items
    assert_rows(
        baskets.frequent_pairs(),
        [(item, item + 1, 20 + wide) for item in range(0, num_items, 2)],
    )


def test_wide_basket_detection_ignores_duplicate_items(spark):
    full_catalogue_df = spark.range(200_000).select(
        lit(-1).alias("basket"), col("id").cast("string").alias("item")
    )
    duplicate_items_df = spark.range(900_000).select(
        (col("id") % 3).alias("basket"), expr("string(id % 2) AS item")
    )
    assert_rows(
        Baskets(full_catalogue_df.unionByName(duplicate_items_df), 3).frequent_pairs(),
        [("0", "1", 4)],
    )


def test_connected_components_handle_long_chains_stars_and_rings(spark, either_join):
    nodes = random.Random(7).sample(range(1000), 90)
    chain = nodes[:50]
    star = nodes[50:80]
    ring = nodes[80:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows(
        roots_df,
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
            if node != min(component)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_lookup_matches_standard_join(spark, either_join, how):
    skewed_df = spark.createDataFrame(
        [(key,) for key in [1] * 40 + [2, 2, 3, 3, 4, None, None]], "key bigint"
    )
    lookup_df = skewed_df.groupBy("key").count().filter("count > 1")
    joined_df = KeyLookup(lookup_df, ["key"], weight="count").join_to(
        skewed_df, keep_unmatched=how == "left"
    )
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize(
    "value",
    [
        "binary(repeat('x', 9000))",
        "array_repeat(struct(1, 2), 500)",
        "map(1, array(repeat('x', 9000), NULL))",
    ],
)
def test_join_side_size_estimate_includes_binary_and_nested_values(spark, value):
    assert (
        9000
        < checkpoint_with_size(
            spark.range(2).selectExpr(f"if(id = 0, {value}, NULL) AS value")
        )[1]
        < 30_000
    )
