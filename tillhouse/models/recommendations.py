"""Recommend products that a client has not purchased yet.

Candidates are scored with association rules: each purchase adds to the score of products that
co-occur with it more often than expected by chance. Popularity breaks ties and fills the remaining
slots. Only these candidates are scored, which avoids a full client-by-product matrix.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import day
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import expanding_lookup, lookup
from tillhouse.operators.keys import top_n_per_group
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.skew import in_bounded_tasks, transform_by_key
from tillhouse.reports.baskets import to_basket_items, count_frequent_pairs
from tillhouse.schema import ORDERS
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

TOP_K = 10
TEST_DAYS = 28
MIN_RULE_BASKETS = 3
# Minimum increase in the probability that a basket contains the rule's consequent.
MIN_RULE_STRENGTH = 0.04
_RULE_PRIOR_BASKETS = 10
_POPULARITY_WEIGHT = 0.5
# Scale scores to integers so that sums do not depend on aggregation order.
_SCORE_SCALE = 1_000_000_000
_RANKS_PER_BLOCK = 1000
# Memory cost of aggregating one score row, relative to an order line.
_RULE_WEIGHT = 0.25


def mine_rules(lines: DataFrame) -> DataFrame:
    """Return association rules from `product_id` to `other_id` with their `strength`."""
    baskets = Baskets.gather(to_basket_items(lines))
    pair_counts = count_frequent_pairs(baskets, MIN_RULE_BASKETS)
    expected_count = (
        F.col("own_baskets") / max(baskets.count(), 1) * F.col("other_baskets")
    )
    strength = (F.col("together") - expected_count) / (
        F.col("own_baskets") + _RULE_PRIOR_BASKETS
    )
    rules = pair_counts.select("product_id", "other_id", strength.alias("strength"))
    return rules.filter(F.col("strength") >= MIN_RULE_STRENGTH)


def recommend(lines: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Return, for each client, the `top_k` products in `lines` that they have not purchased."""
    purchases = materialize(transform_by_key(lines, ["client_id"], _count_purchases))
    rules, popularity_scores = run_concurrently(
        lines.sparkSession,
        lambda: materialize(mine_rules(lines)),
        lambda: _popular_candidates(purchases, top_k),
    )
    rule_scores = expanding_lookup(purchases, rules, "product_id").select(
        "client_id",
        F.col("other_id").alias("product_id"),
        (F.col("times") * F.col("strength")).alias("score"),
    )
    purchased = purchases.select(
        "client_id", "product_id", F.lit(True).alias("is_bought")
    )
    int_score = (F.col("score") * _SCORE_SCALE).cast("bigint")
    scores = union_all([rule_scores, popularity_scores, purchased]).withColumn(
        "score", int_score
    )
    return transform_by_key(
        scores, ["client_id"], lambda df: _select_top_products(df, top_k), _RULE_WEIGHT
    )


def backtest_recommendations(lines: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Recommend from lines before `cutoff_date` and flag subsequent purchases with `is_hit`."""
    order_lines = materialize(
        lines.select("order_id", "product_id", "client_id", "order_date")
    )
    valid_lines = order_lines.dropna(subset=["client_id", "order_date"])
    is_training = F.col("order_date") < day(cutoff_date)
    holdout = (
        valid_lines.filter(~is_training).select("client_id", "product_id").distinct()
    )
    return (
        recommend(valid_lines.filter(is_training))
        .join(
            holdout.withColumn("is_hit", F.lit(True)),
            ["client_id", "product_id"],
            "left",
        )
        .select(
            "client_id", "place", "product_id", F.isnotnull("is_hit").alias("is_hit")
        )
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recommend ten new products to each client and evaluate them on the last four weeks.

    Only lines before that holdout period are used for training.

    Returns one row per `client_id` and rank (`place`, best first), with the `product_id` and an
    `is_hit` flag for whether the client ordered it during the holdout period.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    run_date = star.load_date(ORDERS)
    cutoff_date = run_date and run_date - timedelta(TEST_DAYS)
    return backtest_recommendations(star.lines(keep_copies=True), cutoff_date)


def _count_purchases(lines: DataFrame) -> DataFrame:
    purchase_count = F.count_distinct("order_date").alias("times")
    return lines.groupBy("client_id", "product_id").agg(purchase_count)


def _select_top_products(scores: DataFrame, top_k: int) -> DataFrame:
    """Return each client's `top_k` products by total score, excluding past purchases."""
    candidates = (
        scores.groupBy("client_id", "product_id")
        .agg(F.sum("score").alias("score"), F.max("is_bought").alias("is_bought"))
        .filter(F.isnull("is_bought"))
    )
    ranked = top_n_per_group(
        candidates, ["client_id"], [F.desc("score"), "product_id"], top_k
    )
    return ranked.select("client_id", "place", "product_id")


def _popular_candidates(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return enough of the most popular products to fill each client's `top_k` slots.

    If a client has purchased n products, the top n + `top_k` include at least `top_k` new ones.
    Long rank ranges are split into blocks so that they can be exploded in separate tasks.
    """
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = with_running_totals(
        buyer_counts, [F.desc("count"), "product_id"], {"rank": F.lit(1)}
    )
    rank_limits = purchases.groupBy("client_id").agg(
        (F.count("*") + top_k).alias("depth")
    )
    block_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_BLOCK))
    block_end = F.least(F.col("start") + (_RANKS_PER_BLOCK - 1), "depth")
    client_count = rank_limits.count()
    blocks = in_bounded_tasks(
        rank_limits.withColumn("start", F.explode(block_starts)),
        ["client_id", "start"],
        purchases.count() + top_k * client_count,
    )
    ranks = blocks.select(
        "client_id", F.explode(F.sequence("start", block_end)).alias("rank")
    )
    score = _POPULARITY_WEIGHT / max(client_count, 1) * F.col("count")
    candidates = lookup(ranks, ranked, "rank", "inner")
    return candidates.select("client_id", "product_id", score.alias("score"))
