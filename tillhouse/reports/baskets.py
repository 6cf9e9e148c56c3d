"""Market basket analysis. A basket is the set of products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets, find_frequent_itemsets
from tillhouse.operators.frames import union_all
from tillhouse.operators.graphs import assign_groups, page_rank
from tillhouse.operators.joins import star_join
from tillhouse.sources.scratch import materialize
from tillhouse.star import open_star_schema

MIN_PAIR_BASKETS = 5
MIN_BUNDLE_BASKETS = 10
# Two products are linked into a family if their Jaccard similarity is at least 1 / this value.
FAMILY_ONE_IN = 5
PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def to_basket_items(lines: DataFrame) -> DataFrame:
    """Convert order lines to the (`basket`, `item`) rows that the basket operators expect."""
    return lines.select("order_id", "product_id").dropna().toDF("basket", "item")


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each (`item`, `other`) pair in both directions as (`product_id`, `other_id`)."""
    both_directions = F.expr(
        "stack(2, item, other, other, item) AS (product_id, other_id)"
    )
    return pairs.select(both_directions, "together")


def count_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return frequent pairs in both directions, with `own_baskets` and `other_baskets` counts."""
    item_counts = materialize(baskets.item_counts())
    return star_join(
        symmetrise_pairs(baskets.pairs(min_baskets).frequent),
        {
            "product_id": item_counts.toDF("product_id", "own_baskets"),
            "other_id": item_counts.toDF("other_id", "other_baskets"),
        },
    )


def association_rules(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Compute confidence and lift for ordered product pairs in at least `min_baskets` baskets."""
    baskets = Baskets.gather(to_basket_items(lines))
    pair_count = F.col("together")
    antecedent_count = F.col("own_baskets").cast("double")
    # This order of operations gives identical floating-point results in both directions.
    lift = (
        pair_count
        * float(baskets.count())
        / (antecedent_count * F.col("other_baskets"))
    )
    return count_frequent_pairs(baskets, min_baskets).select(
        "product_id",
        "other_id",
        pair_count,
        (pair_count / antecedent_count).alias("confidence"),
        lift.alias("lift"),
    )


def find_product_families(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Group sold products into families: connected components of strongly associated pairs."""
    baskets = Baskets.gather(to_basket_items(lines))
    item_counts = materialize(baskets.item_counts())
    pairs = star_join(
        baskets.pairs(min_baskets).frequent,
        {"item": item_counts, "other": item_counts.toDF("other", "other_baskets")},
    )
    union_count = F.col("baskets") + F.col("other_baskets") - F.col("together")
    edges = pairs.filter(F.col("together") * FAMILY_ONE_IN >= union_count).select(
        "item", "other"
    )
    return (
        assign_groups(item_counts.select(F.col("item").alias("node")), edges)
        .select("node", "group_id", "group_size")
        .toDF("product_id", "family_id", "family_size")
    )


def rank_anchor_products(
    lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Run PageRank on the graph of frequent product pairs, weighted by co-occurrence count."""
    pairs = materialize(
        Baskets.gather(to_basket_items(lines)).pairs(min_baskets).frequent
    )
    edges = symmetrise_pairs(pairs).toDF("source", "target", "weight")
    scores = page_rank(edges, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING)
    return scores.withColumnRenamed("node", "product_id")


def find_bundles(lines: DataFrame, min_baskets: int = MIN_BUNDLE_BASKETS) -> DataFrame:
    """Find all itemsets of three or four products that occur in at least `min_baskets` baskets."""
    _, *bundles = find_frequent_itemsets(
        to_basket_items(lines), min_baskets, largest_set=4
    )
    product_columns = [F.get("items", i).alias(f"product_{i + 1}") for i in range(4)]
    return union_all(bundles).select(
        *product_columns, F.col("together").alias("basket_count")
    )


def basket_pairs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift.

    Returns one row per `product_id` and `other_id`, in both directions. `together` is their
    co-occurrence count, `confidence` is the fraction of the first product's baskets that contain
    the other, and `lift` is the ratio of that fraction to the one expected under independence.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return association_rules(star.lines(keep_copies=True))


def product_families(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group products that are frequently bought together, directly or transitively.

    Two products are linked if they co-occur in at least five baskets and have a Jaccard
    similarity of at least 0.2.

    Returns one row per sold `product_id` with its `family_id` (the smallest id in the family)
    and `family_size`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return find_product_families(star.lines(keep_copies=True))


def anchor_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph.

    Central products drive other purchases, so their absence costs more than their own sales.

    Returns one row per `product_id` in a frequent pair, with its number of `neighbours` and its
    PageRank `score`. The scores sum to 1.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return rank_anchor_products(star.lines(keep_copies=True))


def frequent_bundles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find bundle candidates: itemsets of three or four products in at least ten baskets.

    Returns one row per itemset: `product_1` to `product_4` in ascending order (`product_4` is null
    for a set of three), and the exact `basket_count`.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return find_bundles(star.lines(keep_copies=True))
