"""Connected components and PageRank match single-process reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.comparing import assert_same_rows, run_reference_sql, collect_sorted_rows
from tests.tables import create_file_backed_df
from tillhouse.operators import joins
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.reports import anchor_products, client_duplicate_groups
from tillhouse.reports.clients import group_duplicates

SHOP_FIXTURES = ["small_shop", "awkward_shop", "empty_shop"]


def compute_expected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    if len(shorter) == len(longer):
        return shorter[mismatch_index + 1 :] == longer[mismatch_index + 1 :]
    return shorter[mismatch_index:] == longer[mismatch_index + 1 :]


def group_by_comparing_all_pairs(clients: list[tuple]) -> list[tuple]:
    names = {key: re.sub(" +", " ", name.lower()) for key, name, _ in clients}
    edges = [
        (left_id, right_id)
        for (left_id, _, left_area), (right_id, _, right_area) in combinations(
            clients, 2
        )
        if left_area is not None
        and left_area == right_area
        and names[left_id]
        and names[right_id]
        if is_within_one_edit(names[left_id], names[right_id])
    ]
    roots = compute_expected_components(names, edges)
    sizes = Counter(roots.values())
    return sorted((key, root, sizes[root]) for key, root in roots.items())


def test_connected_components_label_long_chains_and_hubs_with_min_id(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:200]), *[(nodes[200], leaf) for leaf in nodes[200:390]]]
    components_df = connected_components(
        create_file_backed_df(spark, edges * 2, "one bigint, other bigint")
    )
    roots = compute_expected_components(nodes, edges)
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_client_duplicate_groups_match_all_pairs_comparison(spark, request, shop):
    source_dir = request.getfixturevalue(shop)
    expected = group_by_comparing_all_pairs(
        run_reference_sql("unique_clients", source_dir)
    )
    assert collect_sorted_rows(client_duplicate_groups(spark, source_dir)) == expected


def test_fuzzy_matching_finds_single_edit_at_any_position(spark):
    rng, long_name = random.Random(0), "na" * 3000
    names = ["".join(rng.choices("abcA é😀", k=rng.randint(2, 6))) for _ in range(400)]
    clients = [
        (key, name, rng.choice([1, 2, 3, None])) for key, name in enumerate(names)
    ]
    variants = [
        long_name,
        f"x{long_name}",
        f"x{long_name}y",
        f"{long_name[:-1]}zzz",
        "",
        "",
        "a",
        "😀",
    ]
    clients += [(-key, name, 9) for key, name in enumerate(variants, 1)]
    clients_df = create_file_backed_df(
        spark, clients, "id bigint, fullname string, location_area_id bigint"
    )
    assert collect_sorted_rows(
        group_duplicates(clients_df)
    ) == group_by_comparing_all_pairs(clients)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_anchor_scores_match_twenty_iterations_of_weighted_page_rank(
    spark, request, shop
):
    source_dir = request.getfixturevalue(shop)
    edges = defaultdict(dict)
    for product, neighbour, pair_count, *_ in run_reference_sql(
        "basket_pairs", source_dir
    ):
        edges[product][neighbour] = pair_count
    scores = {product: 1 / len(edges) for product in edges}
    for _ in range(20):
        contributions = Counter()
        for product, weights in edges.items():
            total_weight = sum(weights.values())
            for neighbour, weight in weights.items():
                contributions[neighbour] += scores[product] * weight / total_weight
        scores = {
            product: 0.15 / len(edges) + 0.85 * contributions[product]
            for product in edges
        }
    expected = [
        (product, len(edges[product]), score) for product, score in scores.items()
    ]
    assert_same_rows(anchor_products(spark, source_dir).collect(), expected)


def test_page_rank_skips_broadcast_when_scores_across_iterations_exceed_limit(
    spark, monkeypatch, capsys
):
    edges = [
        (node, (node * step + 1) % 50, step) for node in range(50) for step in (1, 2)
    ]
    edges_df = create_file_backed_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    expected = page_rank(edges_df, 3, 0.85).collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 3000)
    scores_df = page_rank(edges_df, 3, 0.85)
    scores_df.explain()
    assert capsys.readouterr().out.count("ShuffledHashJoin") == 3
    assert_same_rows(scores_df.collect(), expected)
