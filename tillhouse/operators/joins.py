"""Many-to-one joins that handle large dimensions and skewed join keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from tillhouse.operators.frames import estimate_plan_bytes, create_literal_df
from tillhouse.operators.skew import in_bounded_tasks
from tillhouse.session import shuffle_partitions

# Maximum uncompressed size of a broadcast dimension.
BROADCAST_LIMIT_BYTES = 64 << 20
# Dimensions read from files this small are not worth measuring; Spark's own threshold applies.
SMALL_FILES_BYTES = 2 << 20

# Sample one in this many fact rows to detect skewed keys.
_SAMPLE_ONE_IN = 100
_ROWS_PER_SALT = 1000
_SALTS_PER_PARTITION = 4
_MAX_SALTED_KEYS = 10_000
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType)

_JoinKeys = tuple[str, ...]


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    most_rows: int | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row, or a small bounded number of rows, per key.

    The dimension is measured and broadcast if it is small enough. Otherwise both sides are
    shuffled, and skewed keys, including null, are salted across many tasks.

    Args:
        facts: its join columns are scanned an extra time if the dimension is large.
        dimension: read twice, so materialize it first if it is expensive to compute.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        most_rows: a known upper bound on the row count of a dimension with fixed-width
            columns, which avoids measuring it.
    """
    return _join_all(facts, {_as_keys(on): dimension}, how, facts, most_rows)


def salted_lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted `lookup` with no size check, for a dimension that grows with the facts."""
    keys = _as_keys(on)
    return _salted_join(
        facts, dimension, keys, how, _find_skewed_keys(facts, [keys])[keys]
    )


def expanding_lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner `lookup` that fans out narrow, materialized facts, limiting rows per task."""
    keys, fact_count = _as_keys(on), facts.count()
    if (broadcast_dim := _try_broadcast(dimension)) is not None:
        return in_bounded_tasks(facts, [content_hash(facts)], fact_count).join(
            broadcast_dim, list(keys)
        )
    salt_counts = _find_skewed_keys(facts, [keys])[keys]
    return _salted_join(facts, dimension, keys, "inner", salt_counts, fact_count)


def repeated_lookup(
    facts: DataFrame, dim_template: DataFrame, on: str | Sequence[str], total_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function for inner lookups of the same facts in successive narrow dimensions.

    Each broadcast is first collected on the driver, so the dimensions are broadcast only if
    their combined size fits the limit: `total_rows` rows with the schema of `dim_template`.
    """
    keys = _as_keys(on)
    if fits_broadcast(dim_template, total_rows):
        return lambda dim: facts.join(F.broadcast(dim), list(keys))
    salt_counts = _find_skewed_keys(facts, [keys])[keys]
    return lambda dim: _salted_join(
        facts, dim, keys, "inner", salt_counts, hint="shuffle_hash"
    )


def star_join(
    facts: DataFrame,
    dimensions: Mapping[str | _JoinKeys, DataFrame],
    key_source: DataFrame | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Run a left `lookup` against several dimensions, each keyed by its join column or columns.

    Skewed keys for all large dimensions are detected in a single scan of just the join columns.

    Args:
        key_source: a cheaper DataFrame with roughly the same keys as `facts`, of the same types.
        narrow: whether fact rows are about as wide as order lines. Such rows compress so well
            that shuffle partitions must be sized by row count rather than bytes.
    """
    dims_by_keys = {_as_keys(on): dimension for on, dimension in dimensions.items()}
    key_source = facts if key_source is None else key_source
    return _join_all(facts, dims_by_keys, "left", key_source, narrow=narrow)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `lookup` could use `df` as its dimension without shuffling the facts."""
    return _try_broadcast(df) is not None


def fits_broadcast(df: DataFrame, most_rows: int | None = None) -> bool:
    """Return whether broadcast joins are enabled and `df` is within the broadcast size limit."""
    broadcast_enabled = _is_broadcast_enabled(df.sparkSession)
    return broadcast_enabled and _size_in_bytes(df, most_rows) <= BROADCAST_LIMIT_BYTES


def content_hash(df: DataFrame) -> Column:
    """Hash all columns. Maps and variants, which Spark cannot hash, are cast to string first."""
    values = []
    for field in df.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        values.append(value if _is_hashable(field.dataType) else value.cast("string"))
    return F.xxhash64(*values)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _join_all(
    facts: DataFrame,
    dimensions: Mapping[_JoinKeys, DataFrame],
    how: str,
    key_source: DataFrame,
    most_rows: int | None = None,
    narrow: bool = False,
) -> DataFrame:
    broadcast_dims = {
        keys: _try_broadcast(dim, most_rows) for keys, dim in dimensions.items()
    }
    skewed_joins = _find_skewed_keys(
        key_source, [keys for keys in broadcast_dims if broadcast_dims[keys] is None]
    )
    fact_count = key_source.count() if narrow and skewed_joins else None
    for keys, dim in dimensions.items():
        if keys in skewed_joins:
            facts = _salted_join(facts, dim, keys, how, skewed_joins[keys], fact_count)
        else:
            facts = facts.join(broadcast_dims[keys], list(keys), how)
    return facts


def _as_keys(on: str | Sequence[str]) -> _JoinKeys:
    return (on,) if isinstance(on, str) else tuple(on)


def _try_broadcast(
    dimension: DataFrame, most_rows: int | None = None
) -> DataFrame | None:
    if not _is_broadcast_enabled(dimension.sparkSession):
        return None
    if most_rows is None and estimate_plan_bytes(dimension) <= SMALL_FILES_BYTES:
        return dimension
    return F.broadcast(dimension) if fits_broadcast(dimension, most_rows) else None


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _size_in_bytes(dimension: DataFrame, most_rows: int | None = None) -> int:
    fixed_bytes = _row_bytes(len(dimension.columns))
    if most_rows is not None:
        return most_rows * fixed_bytes
    variable_bytes = [
        F.zeroifnull(_value_bytes(dimension[field.name], field.dataType))
        for field in dimension.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return dimension.agg(F.sum(sum(variable_bytes, F.lit(fixed_bytes)))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate bytes from element count for arrays of fixed-width elements, else string length."""
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        field_types = (
            [field.dataType for field in element_type]
            if isinstance(element_type, StructType)
            else [element_type]
        )
        if all(
            isinstance(field_type, _FIXED_WIDTH_TYPES) for field_type in field_types
        ):
            return F.array_size(value).cast("bigint") * _row_bytes(len(field_types))
    return F.octet_length(value.cast("string"))


def _row_bytes(num_fields: int) -> int:
    """Estimate row size as eight bytes each for every field, the null bitmap and the row pointer."""
    return 8 * (num_fields + 2)


def _find_skewed_keys(
    df: DataFrame, joins: Sequence[_JoinKeys]
) -> dict[_JoinKeys, dict[int, int]]:
    """For each join, map the hashes of a bounded number of its most frequent keys to salt counts.

    The sample is collected once, so it is consistent across both join sides and task retries.
    """
    if not joins:
        return {}
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    num_salts = F.least(
        F.ceil(F.col("count") * _SAMPLE_ONE_IN / _ROWS_PER_SALT), F.lit(max_salts)
    )
    key_hashes = F.array([_key_hash(df, keys) for keys in joins])
    key_counts = (
        df.select(*{key for keys in joins for key in keys})
        .sample(1 / _SAMPLE_ONE_IN, seed=0)
        .select(F.posexplode(key_hashes).alias("number", "key"))
        .groupBy("number", "key")
        .count()
        .withColumn("salts", num_salts)
        .filter(F.col("salts") > 1)
    )
    salt_counts_by_join: dict[_JoinKeys, dict[int, int]] = {keys: {} for keys in joins}
    for row in key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS * len(joins)):
        salt_counts_by_join[joins[row.number]][row.key] = row.salts
    return salt_counts_by_join


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: _JoinKeys,
    how: str,
    salt_counts: Mapping[int, int],
    fact_count: int | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Run a salted shuffle join, replicating dimension rows only for skewed keys.

    Salts are derived from row content, so a retried task sends each row to the same partition.
    """
    # A single salt is a no-op. The placeholder entry keeps the plan the same for all input sizes.
    entries = sorted(salt_counts.items()) or [(0, 1)]
    salt_counts_df = create_literal_df(
        facts.sparkSession, entries, "_key bigint, _salts bigint"
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key", _key_hash(facts, keys))
        joined = hashed.join(F.broadcast(salt_counts_df), "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = content_hash(facts)
    salted_facts = with_salt(
        facts, F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    )
    if fact_count is not None:
        salted_facts = in_bounded_tasks(salted_facts, [*keys, "_salt"], fact_count)
    replicated_dim = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if hint:
        replicated_dim = replicated_dim.hint(hint)
    return salted_facts.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def _key_hash(facts: DataFrame, keys: _JoinKeys) -> Column:
    """Hash the join key, including nulls, consistently on both sides of the join."""
    return F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
