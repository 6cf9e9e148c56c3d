"""Mix sources to target weights by systematic sampling, using only built-in expressions.

Sampling documents independently misses a target by about the square root of the source's size.
Instead, each source's documents are sorted longest first and assigned consecutive intervals whose
lengths are their expected copy counts. The intervals are shifted by a single random offset, and a
document is emitted once per integer in its interval (Madow, 1949). Each document therefore gets
its expected count rounded up or down, and a source misses its target by at most the size of its
longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    pack_input_columns,
    null_safe_join_key,
    key_columns,
    text_or_empty,
)
from tillhouse.operators.joins import content_hash, lookup
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize

# Takes one row per `source`, with its `source_key`, and adds a non-negative integer `weight`.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copy counts are fixed-point multiples of 2**-24, so sums are exact in any order.
_FRACTION_BITS = 24
# Rows that share this key are adjacent in their source's sampling order.
_SAMPLING_KEY = [*DOCUMENT_KEY, "source_key"]
_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")


def weight_by_source(weights: Mapping[str | None, int], default: int = 0) -> Weighting:
    """Assign the given weights to the listed sources (null allowed), and `default` to the rest."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[int]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(sources, ["source_key"], {"rank": F.lit(1)})
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        ).drop("rank")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its `source_size` and `target`, and its `copies` in the mix.

    The budget is split across sources by weight. Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed to the other sources by weight.

    A null source is treated as a separate source, and a null text has size 0. Sources with no
    words or zero weight get no copies. Ties in size are broken by a hash of id and text, so results
    are deterministic. Duplicate rows are counted and sampled individually. Empty input returns an
    empty result.

    Args:
        budget: the word count of the mix, as a multiple of the total input word count.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    key_exprs = [*key_columns(), null_safe_join_key("source").alias("source_key")]
    keyed = docs.select("source", *key_exprs, size)
    doc_sizes = materialize(
        keyed.groupBy(keyed.columns).agg(F.count("*").alias("rows"))
    )
    sources = doc_sizes.groupBy("source", "source_key").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    targets = _compute_source_targets(
        weighting(materialize(sources)), budget, max_copies
    )

    scale = 1 << _FRACTION_BITS
    expected_copies = F.zeroifnull(
        F.round(F.try_divide("target", "source_size") * scale)
    ).cast("bigint")
    prefix_sums = _add_prefix_sums(
        lookup(doc_sizes.drop("source"), targets, "source_key").withColumn(
            "due", expected_copies
        ),
        order=[F.desc("size"), F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY],
    )
    start = F.col("due_before") + F.pmod(
        F.xxhash64(F.lit(seed), "source_key"), F.lit(scale)
    )
    intervals = materialize(
        prefix_sums.select(
            *_SAMPLING_KEY,
            "size",
            "source_size",
            "target",
            "rows",
            "due",
            start.alias("start")
        )
    )
    return _sample_copy_counts(
        docs.select(pack_input_columns(docs, None, _OUTPUT_COLUMNS), *key_exprs),
        intervals,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode a `plan_mix` result into one row per copy, with a zero-based `copy` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn("copy", F.explode(copy_indices))


def _sample_copy_counts(documents: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the integers in each row's interval. A key's intervals run consecutively from `start`."""

    def count_copies(row_offset: Column | int) -> Column:
        start = F.col("start") + row_offset * F.col("due")
        end = start + F.col("due")
        return F.shiftright(end, _FRACTION_BITS) - F.shiftright(start, _FRACTION_BITS)

    unique_keys = intervals.filter(F.col("rows") == 1).withColumn(
        "copies", count_copies(0)
    )
    sampled_unique = documents.join(unique_keys, _SAMPLING_KEY).select(
        "document.*", *_OUTPUT_COLUMNS
    )
    duplicate_keys = intervals.filter(F.col("rows") > 1)
    if duplicate_keys.isEmpty():
        return sampled_unique

    # A materialized id breaks ties between identical rows, so range partitioning can split them.
    duplicates = materialize(
        lookup(documents, duplicate_keys, _SAMPLING_KEY, "inner").withColumns(
            {
                "content": content_hash(documents),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    numbered = with_running_totals(
        duplicates, [*_SAMPLING_KEY, "content", "serial"], {"number": F.lit(1)}
    )
    # Rows that share a key are numbered consecutively, so each remainder occurs once per key.
    sampled_duplicates = numbered.withColumn(
        "copies", count_copies(F.col("number") % F.col("rows"))
    )
    return sampled_unique.union(
        sampled_duplicates.select("document.*", *_OUTPUT_COLUMNS)
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute capped per-source targets that sum to the budget, by water-filling.

    Sources reach their caps in order of size per weight. Assuming that only the sources before a
    given one are capped gives a lower bound on the words per unit of weight. The largest of these
    bounds is exact.
    """
    sources = materialize(sources)
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [cap / weight, "source_key"],
        {"caps": cap, "weights": weight},
    )
    remaining_words = budget * (total_words or 0) - (F.col("caps") - cap)
    remaining_weight = (total_weight or 0) - (F.col("weights") - weight)
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(cap.cast("double"), words_per_weight * weight)
    return sources.select("source_key", "source_size", target.alias("target"))


def _add_prefix_sums(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `due_before`, the exclusive prefix sum of `due` * `rows` within each source.

    Large sources are range-partitioned and summed in parallel. Each range is then offset by the
    totals of its source's preceding ranges, of which there is at most one per shuffle partition.
    """
    # Materialize to pin the range boundaries, which Spark would otherwise resample.
    partitioned = materialize(
        df.repartitionByRange("source_key", *order).withColumn(
            "range", F.spark_partition_id()
        )
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    range_key = ["source_key", "range"]
    expected_copies = F.col("due") * F.col("rows")
    totals = partitioned.groupBy(range_key).agg(F.sum(expected_copies).alias("total"))
    offsets = totals.select(
        *range_key,
        sum_preceding(F.col("total"), ["source_key"], ["range"]).alias("shift")
    )
    with_offsets = lookup(partitioned, materialize(offsets), range_key)
    return with_offsets.withColumn(
        "due_before", F.col("shift") + sum_preceding(expected_copies, range_key, order)
    )
