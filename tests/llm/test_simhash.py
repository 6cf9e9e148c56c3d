"""Test SimHash fingerprints and groups against brute force, plus the pigeonhole search helpers."""

import itertools
import random
import re
import string

import numpy as np
import pytest
import xxhash

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)
from tillhouse.llm import pigeonhole
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    group_near_duplicates,
)

ALL_BITS = 2**64 - 1


def compute_expected_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_groups(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    edges = [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def corpus():
    """Return each document with its fingerprint and the minimum doc_id in its group."""
    near_duplicates = [generate_prose(1, 1500 + 6 * step) for step in range(40)]
    docs = [
        *enumerate(
            [
                *near_duplicates,
                generate_prose(2),
                generate_prose(2),
                generate_prose(2).swapcase(),
            ]
        ),
        *generate_edge_case_documents(),
    ]
    fingerprinted_docs = [
        (doc_id, text, compute_expected_fingerprint(text)) for doc_id, text in docs
    ]
    groups = compute_expected_groups([value for _, _, value in fingerprinted_docs], 2)

    def get_component_id(fingerprint):
        ids = [
            doc_id
            for doc_id, _, other in fingerprinted_docs
            if other in groups[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (doc_id, text, value, get_component_id(value))
        for doc_id, text, value in fingerprinted_docs
    ]


def test_groups_match_brute_force(spark, corpus):
    docs_df = with_clashing_columns(
        create_df(spark, [row[:2] for row in corpus]), "first", "fingerprint"
    )
    docs_df = docs_df.selectExpr("*", "map('id', doc_id) AS tags")
    rows = group_near_duplicates(
        docs_df, columns=docs_df.drop("text").columns
    ).collect()
    assert all(row.tags == {"id": row.doc_id} and row.first == "mine" for row in rows)
    assert sort_rows(
        (r.doc_id, r.fingerprint & ALL_BITS, r.component_id) for r in rows
    ) == sort_rows(
        (doc_id, fingerprint, component_id)
        for doc_id, _, fingerprint, component_id in corpus
    )
    assert (
        len({row.fingerprint for row in rows})
        > len({row.component_id for row in rows}) + 5
    )


def test_keeps_exactly_one_row_per_group(spark, corpus):
    docs_df = with_clashing_columns(
        create_df(spark, [row[:2] for row in corpus]), "count", "doc_rank"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (doc_id, text)
        for doc_id, text, _, component_id in corpus
        if doc_id == component_id
    }
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("distance, crowded", [(2, 2048), (2, 4), (3, 30), (0, 2048)])
def test_hamming_edges_preserve_components_of_clustered_fingerprints(
    spark, distance, crowded
):
    rng, fingerprints = random.Random(distance), set()
    for value in [rng.getrandbits(64) for _ in range(20)] + [0] * 10:
        for _ in range(20):
            value ^= pigeonhole.to_bitmask(rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value - (value >> 63 << 64))
    fingerprints |= {rng.getrandbits(14) for _ in range(200)}
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, distance, crowded).distinct().collect()
    assert find_connected_components(fingerprints, edges) == compute_expected_groups(
        fingerprints, distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).exponential(size=(4, 50, 4)).cumsum(axis=2))
    thresholds, totals = pigeonhole.allocate_thresholds(costs)
    valid_plans = [
        plan
        for plan in itertools.product(range(-1, 4), repeat=4)
        if sum(plan) + 4 == 3 + 1
    ]
    for query_idx, chosen_plan in enumerate(thresholds):
        plan_costs = {
            plan: sum(cost[query_idx, t] for cost, t in zip(costs, plan) if t >= 0)
            for plan in valid_plans
        }
        assert (
            plan_costs[tuple(chosen_plan)]
            == pytest.approx(min(plan_costs.values()))
            == totals[query_idx]
        )


def test_correlated_bits_are_grouped_and_their_partition_is_not_probed():
    values = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    correlated_bits = range(0, 63, 3)
    correlated_mask = np.uint64(pigeonhole.to_bitmask(correlated_bits))
    values = np.where(values & 1, values | correlated_mask, values & ~correlated_mask)
    bits = pigeonhole.to_bit_matrix(values)
    partitions = pigeonhole.partition_bits_by_correlation(
        bits.T.astype(float) @ bits, len(values), 3
    )
    assert set(partitions[0]) == set(correlated_bits)
    histograms = [
        np.bincount(
            pigeonhole.compute_slice_values(bits, bit_slice),
            minlength=1 << pigeonhole.SLICE_BITS,
        )
        for bit_slice in pigeonhole.slice_partitions(partitions)
    ]
    thresholds = pigeonhole.ProbePlanner(
        partitions, np.array(histograms), 2
    ).thresholds(values)
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 0).all()


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_partition_count(10**power, 2) for power in (5, 10)] == [
        3,
        2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []
