"""Primary and foreign key audits. File storage enforces no constraints, so the data is checked."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.dates import day
from tillhouse.functions.measures import total
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import is_broadcastable, star_join
from tillhouse.schema import (
    ALL_KEYS,
    ALL_TABLES,
    DIMENSIONS,
    Key,
    Table,
    foreign_keys_of,
)
from tillhouse.sources.layers import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.star import StarSchema, open_star_schema

# Key columns per dimension: its primary key first, then the foreign keys that reference it.
_KEYS_BY_DIMENSION = [
    [key for key in ALL_KEYS if key.dimension is dimension] for dimension in DIMENSIONS
]


def audit_keys(
    tables: Mapping[Table, DataFrame], count_rows: bool = False
) -> DataFrame:
    """Return one row per key with its violation count and an overall `accepted` flag.

    A primary key has one violation per row with a null key and one per duplicated value.
    A foreign key has one violation per row whose non-null value has no parent.

    Args:
        count_rows: add `table_rows`, the row count of the key's table. Needs no extra scan.
    """
    value = F.col("value")
    parent_rows = F.col("rows")[0]
    pk_errors = F.when(value.isNull(), parent_rows).when(parent_rows > 1, 1)
    is_orphan = value.isNotNull() & (parent_rows == 0)

    def audit_key(key: Key) -> Column:
        dimension_index, key_index = _key_position(key)
        in_dimension = F.col("dimension") == dimension_index
        row_count = F.col("rows")[key_index]
        metrics = {
            "violations": pk_errors if key.is_primary else F.when(is_orphan, row_count)
        }
        if count_rows:
            metrics["table_rows"] = row_count
        return F.struct(
            F.lit(key.table.name).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.lit("pk" if key.is_primary else "fk").alias("kind"),
            *[
                total(F.when(in_dimension, metric)).alias(name)
                for name, metric in metrics.items()
            ],
        )

    audit = _count_id_usage(tables).agg(
        F.array([audit_key(key) for key in ALL_KEYS]).alias("keys")
    )
    accepted = F.forall("keys", lambda key: key.violations == 0)
    return audit.select(F.inline("keys"), accepted.alias("accepted"))


def audit_warehouse(
    spark: SparkSession, warehouse: Warehouse, count_rows: bool = False
) -> DataFrame:
    """Run `audit_keys` on the current warehouse, treating tables never loaded as empty."""

    def read_table(table: Table) -> DataFrame:
        if warehouse.holds(table):
            return warehouse.read(table)
        return create_literal_df(spark, [], table.ddl)

    return audit_keys(
        for_each_table(spark, ALL_TABLES, read_table).results_or_raise(), count_rows
    )


def list_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """List a dimension's null and duplicate primary key values with their violation type."""
    violation_type = (
        F.when(F.isnull("key_value"), "null_key")
        .when(F.col("variants") == 1, "equal_rows")
        .otherwise("conflict")
    )
    return (
        df.groupBy(*table.columns)
        .count()
        .groupBy(F.col(table.primary_key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.isnull("key_value") | (F.col("row_count") > 1))
        .select(
            F.lit(table.name).alias("table_name"), "*", violation_type.alias("problem")
        )
    )


def list_missing_ids(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """List the ids missing from each foreign key's `parent_name` table, with child row counts."""
    metadata = F.array(
        [F.array([_key_metadata(key) for key in keys]) for keys in _KEYS_BY_DIMENSION]
    )
    return (
        _count_id_usage(tables)
        .filter(F.isnotnull("value") & (F.col("rows")[0] == 0))
        .select(
            "dimension", "value", F.posexplode("rows").alias("holder", "child_rows")
        )
        .filter(F.col("child_rows") > 0)
        .withColumn("names", metadata[F.col("dimension")][F.col("holder")])
        .select("names.*", F.col("value").alias("missing_id"), "child_rows")
    )


def find_orphans(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Look up every foreign key of `table` without dropping or duplicating rows.

    If a parent is too large to broadcast, the missing ids are found first by an anti join on the
    distinct child ids. They are usually few enough to broadcast, which avoids shuffling `df`.

    Returns `df` with helper columns added and, per foreign key column, a predicate that is true
    where the value is non-null but has no parent.
    """
    lookups, is_orphan = {}, {}
    for key in foreign_keys_of(table):
        column = key.column
        match_flag = f"_listed_{key.column}"
        ids = (
            parents[key.dimension]
            .select(key.dimension.primary_key)
            .toDF(column)
            .distinct()
        )
        if is_broadcastable(ids):
            is_orphan[column] = F.isnotnull(column) & F.isnull(match_flag)
        else:
            ids = materialize(
                df.select(column).distinct().join(ids, column, "left_anti")
            )
            is_orphan[column] = F.isnotnull(match_flag)
        lookups[column] = ids.withColumn(match_flag, F.lit(True))
    return star_join(df, lookups, narrow=table not in DIMENSIONS), is_orphan


def key_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit the seven primary and eight foreign keys. Any violation fails the whole audit.

    Returns fifteen rows of `table_name`, `column_name`, `kind` (`pk` or `fk`), `violations` (see
    `audit_keys`), and the overall `accepted` flag.
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    return audit_keys(star.tables(ALL_TABLES))


def pk_violations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List primary key violations: null keys, exact duplicates and conflicting rows.

    Returns one row per `table_name` and `key_value` with its `row_count`, its number of distinct
    rows (`variants`), and the `problem`: `null_key`, `equal_rows` (safe to deduplicate) or
    `conflict` (needs manual resolution).
    """
    star = open_star_schema(spark, source_dir, warehouse_dir)
    dimensions = star.tables(DIMENSIONS)
    return union_all(list_key_violations(df, table) for table, df in dimensions.items())


def fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned foreign key values and the reason their parent is missing.

    Returns one row per child `table_name`, `column_name` and `missing_id`, with the number of
    `child_rows` referencing it. The `cause` is `cleaned_away` if the parent is in the latest raw
    dump, `deleted` if it is only in an earlier one, and `unknown` if it is in none.
    """
    star = StarSchema(spark, source_dir)
    missing_ids = list_missing_ids(star.tables(ALL_TABLES))
    raw_parent_ids = union_all(
        star.dumps.all_dumps(table).select(
            F.lit(table.name).alias("parent_name"),
            F.col(table.primary_key).alias("missing_id"),
            (F.col("load_date") == day(star.dumps.latest_date(table))).alias(
                "is_latest"
            ),
        )
        for table in DIMENSIONS
    )
    causes = raw_parent_ids.groupBy("parent_name", "missing_id").agg(
        F.when(F.bool_or("is_latest"), "cleaned_away")
        .otherwise("deleted")
        .alias("cause")
    )
    return (
        missing_ids.join(causes, ["parent_name", "missing_id"], "left")
        .select("table_name", "column_name", "missing_id", "child_rows", "cause")
        .fillna({"cause": "unknown"})
    )


def _count_id_usage(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the `rows` in each key column, per `dimension` and id `value`.

    All keys are checked with one scan per table and one aggregation instead of eight joins.
    Partial aggregation before the shuffle avoids skew, even for a hot key on a third of the
    fact rows, and nothing is broadcast.
    """

    def unpivot_keys(table: Table) -> Column:
        entries = [
            "{}, {}, `{}`".format(*_key_position(key), key.column)
            for key in ALL_KEYS
            if key.table is table
        ]
        return F.expr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (dimension, holder, value)"
        )

    counts = [
        F.count_if(F.col("holder") == i)
        for i in range(max(map(len, _KEYS_BY_DIMENSION)))
    ]
    return (
        union_all(tables[table].select(unpivot_keys(table)) for table in ALL_TABLES)
        .groupBy("dimension", "value")
        .agg(F.array(counts).alias("rows"))
    )


def _key_position(key: Key) -> tuple[int, int]:
    dimension_index = DIMENSIONS.index(key.dimension)
    return dimension_index, _KEYS_BY_DIMENSION[dimension_index].index(key)


def _key_metadata(key: Key) -> Column:
    return F.struct(
        F.lit(key.table.name).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        F.lit(key.dimension.name).alias("parent_name"),
    )
