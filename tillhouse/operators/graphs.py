"""Iterative graph algorithms implemented with joins and aggregations.

A node's neighbours are never collected into a single task, and state is checkpointed to shared
storage, so the algorithms tolerate both high-degree nodes and executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, repeated_lookup
from tillhouse.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its connected component.

    `edges` has two id columns. Roots and isolated nodes are omitted. Large-star and small-star
    steps (Kiveris et al., 2014) alternate until every component is a star. The number of
    iterations is roughly logarithmic in the length of the longest path.
    """
    src, dst = edges.columns
    oriented_edges = materialize(
        edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while True:
        node_count, unconverged_count = _count_nodes(oriented_edges)
        if not unconverged_count:
            return oriented_edges.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )
        oriented_edges = materialize(
            _small_star(
                materialize(_large_star(oriented_edges, node_count)), node_count
            )
        )


def assign_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group_id` and `group_size` by connected component of `node`; rows may share a node."""
    grouped = materialize(
        lookup(members, connected_components(edges), "node")
        .withColumn("group_id", F.coalesce("root", "node"))
        .drop("root")
    )
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    multi_member_groups = group_sizes.filter(F.col("group_size") > 1)
    return lookup(grouped, multi_member_groups, "group_id").fillna({"group_size": 1})


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its `neighbours` count and `score`.

    `edges` has `source`, `target` and `weight` columns, and every node must appear as both a
    source and a target. It is read more than once, so it should be materialized.
    """
    nodes = materialize(
        edges.groupBy("source").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("outflow")
        )
    )
    node_count = max(nodes.count(), 1)
    # Co-locate edges by target so that most of the aggregation happens map-side.
    transitions = materialize(
        lookup(edges, nodes, "source", "inner", most_rows=node_count)
        .select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
        .hint("rebalance", "target")
    )
    next_score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select("source", F.lit(1 / node_count).alias("score"))
    join_scores = repeated_lookup(
        transitions, scores, "source", node_count * iterations
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_scores(scores)
            .groupBy("target")
            .agg(next_score)
            .toDF("source", "score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return nodes.join(scores, "source").select(
        F.col("source").alias("node"), "neighbours", "score"
    )


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Count all nodes and the unconverged ones, which are neither roots nor single-edge leaves."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_states = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("open")
    )
    return tuple(node_states.agg(F.count("*"), F.count_if("open")).first())


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined = lookup(
        edges, _parents(edges).toDF("low", "parent"), "low", most_rows=node_count
    )
    return joined.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, node_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    joined = lookup(edges, _parents(edges), "high", most_rows=node_count)
    child = F.coalesce(F.nullif("low", "parent"), "high")
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()
