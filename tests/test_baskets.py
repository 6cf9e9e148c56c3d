"""Test frequent itemsets against brute-force enumeration for both packed and oversized baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import create_file_backed_df
from tillhouse.operators.baskets import Baskets, find_frequent_itemsets

MIN_BASKETS = 3


def generate_baskets(num_large: int) -> list[list[int]]:
    """Generate small and large baskets with duplicate, negative and very large item IDs."""
    rng = random.Random(num_large)
    items = [*range(-2, 25), 2**63 - 1]
    sizes = [rng.randint(1, 5) for _ in range(80)]
    sizes += [rng.randint(15, 30) for _ in range(num_large)]
    return [rng.choices(items, k=size) for size in sizes]


def create_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_file_backed_df(spark, rows, "basket bigint, item bigint")


def count_frequent_itemsets(baskets: list[list[int]], size: int) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= MIN_BASKETS}


@pytest.mark.parametrize("large", [0, 1, MIN_BASKETS - 1, MIN_BASKETS, 9])
def test_pair_counts_are_exact_with_any_number_of_oversized_baskets(spark, large):
    baskets = generate_baskets(large)
    grouped_baskets = Baskets.gather(
        create_basket_items_df(spark, baskets), largest_packed=5
    )
    actual = collect_sorted_rows(grouped_baskets.pairs(MIN_BASKETS).frequent)
    assert actual == sorted(
        (*pair, count) for pair, count in count_frequent_itemsets(baskets, 2).items()
    )
    assert grouped_baskets.count() == len(baskets)
    expected_item_counts = Counter(item for basket in baskets for item in set(basket))
    assert dict(grouped_baskets.item_counts().collect()) == expected_item_counts


@pytest.mark.parametrize("largest_packed", [5, 500])
def test_itemsets_of_size_two_to_four_match_brute_force(spark, largest_packed):
    baskets = generate_baskets(9)
    itemset_dfs = find_frequent_itemsets(
        create_basket_items_df(spark, baskets), MIN_BASKETS, 4, largest_packed
    )
    for size, itemset_df in zip((2, 3, 4), itemset_dfs, strict=True):
        expected = count_frequent_itemsets(baskets, size)
        assert expected
        assert collect_sorted_rows(itemset_df) == sorted(
            (list(itemset), count) for itemset, count in expected.items()
        )


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    full_catalogue_df = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    items_df = create_basket_items_df(spark, [[1, 2], [1, 2, 3]]).union(
        full_catalogue_df
    )
    assert collect_sorted_rows(
        Baskets.gather(items_df).pairs(MIN_BASKETS).frequent
    ) == [(1, 2, 3)]


def test_only_oversized_baskets_are_stored_as_one_row_per_item(spark):
    oversized_df = spark.range(50_000).selectExpr("-1L AS basket", "id AS item")
    grouped_baskets = Baskets.gather(
        create_basket_items_df(spark, [[1, 2], [2, 3], list(range(600))]).union(
            oversized_df
        )
    )
    assert spark.read.parquet(*grouped_baskets.loose.inputFiles()).count() == 50_600
    assert collect_sorted_rows(grouped_baskets.packed) == [(0, [1, 2]), (1, [2, 3])]
