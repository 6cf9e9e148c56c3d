"""Exact frequent itemset mining over baskets.

Pairs are counted with the "stripes" pattern (Lin and Dyer, 2010) rather than shuffled one by one.
Each item in a basket is emitted with an array of the items that sort after it, and these stripes
are shuffled by item and aggregated.

Stripe volume is quadratic in basket size, so baskets are packed into one row only up to a size
limit. Oversized baskets, such as a default order id that contains the whole catalogue, stay
distributed and are handled by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): if two items
share k baskets, the smallest of these is not among the k - 1 largest baskets of either. Each item's
k - 1 largest oversized baskets (its suffix) can therefore be withheld from candidate generation.
Every frequent pair still appears in the remaining baskets (the prefix), and only those candidates
are verified against the suffix. Results are exact, with no truncation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_filter_pushdown, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import top_n_per_group
from tillhouse.operators.skew import transform_by_key
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

MAX_PACKED_BASKET_SIZE = 500

# At this sample fraction, a basket below the count threshold has at most about 10,000 lines.
_PROBE_SHARE, _HUGE_SIGHTINGS = 0.002, 10
# Memory cost of counting one pair, relative to an order line.
_PAIR_WEIGHT = 0.25


@dataclass(frozen=True)
class ItemPairs:
    """Co-occurring item pairs, ordered so that `item` < `other`.

    Attributes:
        frequent: one row per pair whose basket count (`together`) meets the minimum support.
        loose_meetings: co-occurrences in oversized baskets, if any, with one row per pair and
            `basket`. Complete for every frequent pair.
    """

    frequent: DataFrame
    loose_meetings: DataFrame | None


@dataclass(frozen=True)
class Baskets:
    """Sets of items, keyed by the `context` columns and `basket`.

    Attributes:
        packed: one row per basket within the size limit, with its sorted `items`.
        loose: one row per `item` of any oversized baskets, with the approximate basket `size`.
    """

    context: Sequence[str]
    packed: DataFrame
    loose: DataFrame | None
    largest_packed: int

    @classmethod
    def gather(
        cls,
        lines: DataFrame,
        context: Sequence[str] = (),
        largest_packed: int = MAX_PACKED_BASKET_SIZE,
    ) -> "Baskets":
        """Build baskets from non-null rows of context, `basket` and `item`; duplicates are allowed.

        Lines are shuffled once. Baskets that sampling identifies as too large for one row are
        handled separately; any other oversized baskets are exploded again after aggregation.
        """
        keys, oversized_dfs = [*context, "basket"], []
        sample_counts = (
            lines.select(*keys).sample(_PROBE_SHARE, seed=0).groupBy(*keys).count()
        )
        hot_keys = sample_counts.filter(F.col("count") >= _HUGE_SIGHTINGS)
        if not hot_keys.isEmpty():
            size = (F.col("count") / _PROBE_SHARE).cast("bigint").alias("size")
            hot_keys = materialize(hot_keys.select(*keys, size))
            oversized_dfs.append(lookup(lines, hot_keys, keys, "inner").distinct())
            lines = lookup(lines, hot_keys, keys, "left_anti")

        size, observation = F.size("items"), Observation()
        baskets = lines.groupBy(*keys).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        packed = materialize(baskets.observe(observation, F.max(size).alias("size")))
        if (observation.get.get("size") or 0) > largest_packed:
            oversized = packed.filter(size > largest_packed)
            item = F.explode("items").alias("item")
            oversized_dfs.append(oversized.select(*keys, size.alias("size"), item))
            packed = packed.filter(size <= largest_packed)
        exploded = materialize(union_all(oversized_dfs)) if oversized_dfs else None
        return cls(context, packed, exploded, largest_packed)

    def count(self) -> int:
        """Return the number of baskets."""
        if self.loose is None:
            return self.packed.count()
        return self.packed.count() + self.loose.select(*self._key).distinct().count()

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        items = self.packed.select(*self.context, F.explode("items").alias("item"))
        if self.loose is not None:
            items = items.union(self.loose.select(*items.columns))
        return items.groupBy(*items.columns).agg(F.count("*").alias("baskets"))

    def pairs(self, min_support: int) -> ItemPairs:
        """Find pairs that co-occur in at least `min_support` baskets within a context."""
        stripes = self._packed_stripes()
        if self.loose is None:
            return ItemPairs(self._count_pairs(stripes, min_support), None)

        # Rank one basket beyond the suffix to detect whether any prefix has oversized baskets.
        keys = [*self.context, "item"]
        largest_first = [F.desc("size"), "basket"]
        ranked = materialize(
            top_n_per_group(self.loose, keys, largest_first, min_support)
        )
        max_rank = ranked.agg(F.max("place")).first()[0] or 0
        suffix = ranked.filter(F.col("place") < min_support)
        cooccurrences = []
        if max_rank == min_support:
            prefix = self.loose.join(suffix, [*self._key, "item"], "left_anti")
            prefix_stripes = self._loose_stripes(materialize(prefix))
            stripes = stripes.unionByName(prefix_stripes)
            cooccurrences = [_explode_cooccurrences(prefix_stripes)]

        candidates = materialize(self._count_pairs(stripes, min_support - max_rank))
        suffix_pairs = materialize(
            self._meet_in_withheld(candidates, suffix, min_support)
        )
        frequent = (
            candidates.unionByName(
                suffix_pairs.select(*keys, "other", F.lit(1).alias("together"))
            )
            .groupBy(*keys, "other")
            .agg(F.sum("together").alias("together"))
            .filter(F.col("together") >= min_support)
        )
        return ItemPairs(frequent, union_all([*cooccurrences, suffix_pairs]))

    def followers(self, pairs: ItemPairs, pivot_col: str) -> "Baskets":
        """Build a conditional basket for each basket and pivot item, keyed by `pivot_col`.

        Each frequent pair is an edge from its pivot to a neighbour. Packed baskets stay arrays and
        are intersected with the pivot's adjacency list, which avoids enumerating pairs.
        Intersections with fewer than two items are dropped.
        """
        edges = materialize(
            _orient_pairs_by_degree(pairs.frequent, self.context, pivot_col)
        )
        neighbour = F.coalesce(F.nullif("item", pivot_col), "other").alias("item")
        context = [*self.context, pivot_col]
        # Edges point to the higher-degree item, so with m pairs each list is shorter than sqrt(2m).
        adjacency = materialize(
            edges.groupBy(*context).agg(F.collect_list(neighbour).alias("retinue"))
        )
        pivots = self.packed.filter(F.size("items") > 2).withColumn(
            pivot_col, F.explode("items")
        )
        overlap = F.sort_array(F.array_intersect("retinue", "items")).alias("items")
        projected = lookup(pivots, adjacency, context, "inner").select(
            *context, "basket", overlap
        )
        packed = prevent_filter_pushdown(projected, "items").filter(F.size("items") > 1)
        oversized = None
        if pairs.loose_meetings is not None:
            matched = lookup(
                pairs.loose_meetings, edges, [*self.context, "item", "other"], "inner"
            )
            lines = materialize(matched.select(*context, "basket", neighbour))
            regrouped = Baskets.gather(lines, context, self.largest_packed)
            packed = packed.unionByName(regrouped.packed)
            oversized = regrouped.loose
        return Baskets(context, materialize(packed), oversized, self.largest_packed)

    @property
    def _key(self) -> list[str]:
        return [*self.context, "basket"]

    def _packed_stripes(self) -> DataFrame:
        all_but_last = F.slice("items", 1, F.size("items") - 1)
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        return self.packed.select(
            *self._key, "items", F.posexplode(all_but_last).alias("position", "item")
        ).select(*self._key, "item", later_items.alias("partners"))

    def _loose_stripes(self, prefix: DataFrame) -> DataFrame:
        """Build stripes in bounded blocks for oversized-basket rows left after prefix filtering."""
        block_counts = prefix.groupBy(*self._key).agg(
            F.ceil(F.count("*") / self.largest_packed).alias("blocks")
        )
        items = materialize(lookup(prefix, block_counts, self._key, "inner"))
        block_id = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block")
        blocks = items.groupBy(*self._key, block_id).agg(
            F.collect_list("item").alias("partners")
        )
        # An explicit partition count stops AQE from coalescing small partitions before the explode.
        replicated = items.repartition(
            shuffle_partitions(prefix.sparkSession), *self._key, "item"
        )
        replicated = replicated.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        stripes = lookup(replicated, blocks, [*self._key, "block"], "inner")
        later_items = F.filter("partners", lambda other: other > F.col("item")).alias(
            "partners"
        )
        return materialize(stripes.select(*self._key, "item", later_items))

    def _count_pairs(self, stripes: DataFrame, min_support: int) -> DataFrame:
        keys = [*self.context, "item"]

        def count_support(df: DataFrame) -> DataFrame:
            counts = (
                _explode_cooccurrences(df)
                .groupBy(*keys, "other")
                .agg(F.count("*").alias("together"))
            )
            return counts.filter(F.col("together") >= min_support)

        return transform_by_key(
            stripes.drop("basket"),
            keys,
            count_support,
            F.size("partners") * _PAIR_WEIGHT,
        )

    def _meet_in_withheld(
        self, candidates: DataFrame, suffix: DataFrame, min_support: int
    ) -> DataFrame:
        """Find co-occurrences in suffix baskets for candidates that can reach `min_support`."""
        suffix_baskets = suffix.groupBy(*self.context, "item").agg(
            F.collect_list("basket")
        )
        for side in ("item", "other"):
            side_baskets = suffix_baskets.toDF(*self.context, side, f"{side}_reserve")
            candidates = lookup(
                candidates, side_baskets, [*self.context, side], "inner"
            )
        upper_bound = F.col("together") + F.least(
            F.size("item_reserve"), F.size("other_reserve")
        )
        probes = materialize(
            candidates.filter(upper_bound >= min_support)
            .withColumn(
                "basket", F.explode(F.array_union("item_reserve", "other_reserve"))
            )
            .select(*self._key, "item", "other")
        )
        for side in ("item", "other"):
            items = self.loose.select(*self._key, F.col("item").alias(side))
            probes = lookup(probes, items, [*self._key, side], "left_semi")
        return probes


def find_frequent_itemsets(
    lines: DataFrame,
    min_support: int,
    largest_set: int,
    largest_packed: int = MAX_PACKED_BASKET_SIZE,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of frequent itemsets for each size from 2 to `largest_set`.

    Rows hold the sorted `items` and their basket count (`together`), at least `min_support`.

    Larger itemsets reduce to pair counting: one item of each frequent pair is added to the context,
    and its frequent neighbours in a basket form a smaller conditional basket. Only combinations
    that are already frequent are extended.
    """
    baskets = Baskets.gather(lines, largest_packed=largest_packed)
    for size in range(2, largest_set + 1):
        pairs = baskets.pairs(min_support)
        pairs = ItemPairs(materialize(pairs.frequent), pairs.loose_meetings)
        items = F.sort_array(F.array(*baskets.context, "item", "other"))
        yield pairs.frequent.select(items.alias("items"), "together")
        if size < largest_set:
            baskets = baskets.followers(pairs, f"leader_{size}")


def _explode_cooccurrences(stripes: DataFrame) -> DataFrame:
    return stripes.withColumn("other", F.explode("partners")).drop("partners")


def _orient_pairs_by_degree(
    pairs: DataFrame, context: Sequence[str], pivot_col: str
) -> DataFrame:
    """Make each pair's lower-degree item its pivot, keeping best sellers' adjacency lists short."""
    endpoints = pairs.select(*context, F.explode(F.array("item", "other")).alias("end"))
    degrees = endpoints.groupBy(*context, "end").count()
    for side in ("item", "other"):
        pairs = lookup(
            pairs, degrees.toDF(*context, side, f"{side}_partners"), [*context, side]
        )
    item_is_pivot = F.col("item_partners") <= F.col("other_partners")
    pivot = F.when(item_is_pivot, F.col("item")).otherwise(F.col("other"))
    return pairs.select(*context, "item", "other", pivot.alias(pivot_col))
