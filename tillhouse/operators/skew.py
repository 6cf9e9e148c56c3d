"""Per-key transformations that shuffle once without sending a hot key to a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.session import shuffle_partitions

# Target and maximum rows per task, for rows about as wide as an order line. The target is exceeded
# only once all shuffle partitions are in use; more partitions are added to stay within the maximum.
USUAL_ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 1_000_000

_SAMPLE_FRACTION = 0.002
# A key with fewer samples has under ten thousand rows, which a single task handles easily.
_MIN_HOT_KEY_SAMPLES = 20
# A key is hot if this many keys of its size would fill an average partition or a maximum-size task.
_HOT_KEYS_PER_PARTITION = 4
_MAX_HOT_KEYS = 20_000


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    weight: Column | float = 1,
    key_source: DataFrame | None = None,
    hot_work: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute `transform(rows)` with skew handling. It must not combine rows of different keys.

    Non-skewed keys are shuffled once into partitions of bounded size, so aggregations in
    `transform` that group by them need no further shuffle. Hot keys bypass that shuffle, so each
    aggregation combines their rows map-side and then shuffles by its own finer-grained keys.

    Args:
        rows: read more than once, so it should come directly from columnar files.
        weight: the memory `transform` needs per row, relative to an order line.
        key_source: a cheaper DataFrame with roughly the same keys as `rows`, of the same types.
        hot_work: an equivalent implementation of `transform` to use for hot keys.
    """
    is_hot, regular_load = _estimate_skew(
        rows if key_source is None else key_source, keys, weight
    )
    if is_hot is None:
        return transform(in_bounded_tasks(rows, keys, regular_load))
    regular_df = in_bounded_tasks(rows.filter(~is_hot), keys, regular_load)
    return transform(regular_df).unionByName(
        (hot_work or transform)(rows.filter(is_hot))
    )


def in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str | Column], row_count: float
) -> DataFrame:
    """Repartition by non-skewed `keys` into enough partitions for `row_count` narrow rows.

    AQE coalesces partitions by compressed size, but ids take about 30 times as much space in a
    hash table. Coalescing is therefore allowed only if one partition per core is small enough.
    """
    spark = rows.sparkSession
    num_partitions = shuffle_partitions(spark)
    if row_count <= USUAL_ROWS_PER_TASK * min(
        spark.sparkContext.defaultParallelism, num_partitions
    ):
        return rows.repartition(*keys)
    num_tasks = max(
        min(row_count / USUAL_ROWS_PER_TASK, num_partitions),
        row_count / MOST_ROWS_PER_TASK,
    )
    return rows.repartition(math.ceil(num_tasks), *keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys that would skew a shuffle, or None if there are none.

    Null is treated as a normal key. Sampling affects only how rows are routed, never the result.
    """
    return _estimate_skew(rows, keys, 1)[0]


def _estimate_skew(
    rows: DataFrame, keys: Sequence[str], weight: Column | float
) -> tuple[Column | None, float]:
    """Return the `find_hot_keys` predicate and the estimated total weight of the other rows."""
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_weights = rows.select(
        F.expr(key_hash_sql).alias("key"), F.lit(weight).alias("weight")
    )
    # The key hash is never null, so the rollup row with a null key is the grand total.
    key_stats = (
        key_weights.sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(
            F.count("*").alias("count"),
            (total("weight") / _SAMPLE_FRACTION).alias("load"),
        )
        .filter(F.isnull("key") | (F.col("count") >= _MIN_HOT_KEY_SAMPLES))
    )
    loads = dict(
        key_stats.select("key", "load").orderBy(F.desc("load")).take(1 + _MAX_HOT_KEYS)
    )
    total_load = loads.pop(None, 0)
    task_load = min(
        total_load / shuffle_partitions(rows.sparkSession), MOST_ROWS_PER_TASK
    )
    # At most _MAX_HOT_KEYS keys can reach this threshold, so all of them were collected above.
    hot_threshold = max(task_load / _HOT_KEYS_PER_PARTITION, total_load / _MAX_HOT_KEYS)
    hot_loads = {key: load for key, load in loads.items() if load >= hot_threshold}
    regular_load = total_load - sum(hot_loads.values())
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_loads)
    return (
        F.expr(f"{key_hash_sql} IN ({hot_keys_sql})") if hot_keys_sql else None
    ), regular_load
