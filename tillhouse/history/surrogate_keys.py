"""Stable 32-bit surrogate keys for client, product and store ids."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.dates import is_in_dates
from tillhouse.operators.cleaning import conform
from tillhouse.operators.joins import star_join
from tillhouse.operators.running import with_running_totals
from tillhouse.schema import ORDERS, Table, foreign_keys_of
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.tables import PartitionedTable, StoredTable
from tillhouse.star import StarSchema

UNKNOWN_KEY = 0
MAX_KEY = 2**31 - 1


class SurrogateKeyMap:
    """An append-only mapping from every `id` ever seen in a dimension to its surrogate `key`."""

    def __init__(self, spark: SparkSession, base_dir: str, table: Table):
        self._table = table
        self._stored = PartitionedTable.named(
            spark,
            base_dir,
            f"{table.name}_keys",
            "id bigint, key int, first_key int",
            "first_key",
        )

    def read(self) -> DataFrame:
        """Return all `id` to `key` mappings."""
        return self._stored.read().select("id", "key")

    def extend(self, dumps: DataFrame, deliveries: Mapping[date, int]) -> None:
        """Assign sequential keys to unseen ids in all dumps that are new or have gained rows.

        Ids are ordered by first load date and then by ascending id, so processing a backlog yields
        the same keys as processing its dumps one at a time.
        """
        ingested = next(reversed(self._stored.notes().values()), {})
        pending = {
            day: count
            for day, count in deliveries.items()
            if ingested.get(str(day)) != count
        }
        if not pending:
            return
        existing_keys = self.read()
        new_ids = materialize(
            conform(
                dumps.filter(is_in_dates("load_date", pending)),
                self._table,
                keep_copies=True,
            )
            .groupBy(F.col(self._table.primary_key).alias("id"))
            .agg(F.min("load_date").alias("first_seen"))
            .dropna()
            .join(existing_keys, "id", "left_anti")
        )
        key_count = existing_keys.count()
        if key_count + new_ids.count() > MAX_KEY:
            raise OverflowError(
                f"{self._table.name} has more ids than 32-bit keys can number"
            )
        numbered = with_running_totals(
            new_ids, ["first_seen", "id"], {"place": F.lit(1)}
        )
        key = (key_count + F.col("place")).cast("int")
        entries = numbered.select(
            "id", key.alias("key"), F.lit(key_count + 1).alias("first_key")
        )
        manifest = ingested | {str(day): count for day, count in pending.items()}
        self._stored.replace_partitions([key_count + 1], entries, notes=manifest)


def add_surrogate_keys(
    lines: DataFrame,
    key_maps: Mapping[Table, DataFrame],
    raw_lines: DataFrame | None = None,
) -> DataFrame:
    """Add `client_key`, `product_key` and `store_key`: null for a null id, 0 for an unknown id.

    Args:
        raw_lines: the lines before deduplication, which are cheaper to scan for hot keys.
    """
    foreign_keys = foreign_keys_of(ORDERS)
    key_names = {fk.column: fk.column.replace("_id", "_key") for fk in foreign_keys}
    lookups = {
        fk.column: key_maps[fk.dimension].toDF(fk.column, key_names[fk.column])
        for fk in foreign_keys
    }
    key_cols = [
        F.when(F.isnotnull(column), F.coalesce(name, F.lit(UNKNOWN_KEY))).alias(name)
        for column, name in key_names.items()
    ]
    return star_join(lines, lookups, raw_lines, narrow=True).select(
        *lines.columns, *key_cols
    )


def star_surrogate_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign stable 32-bit keys to clients, products and stores, and add them to the order fact.

    Source ids can exceed 32 bits. Surrogate keys start at 1, have no gaps and are never reused. An
    id keeps its key when its record is updated, deleted or reinserted.

    Returns every line once, with `client_key`, `product_key` and `store_key` as described in
    `add_surrogate_keys`.
    """
    star = StarSchema(spark, source_dir)
    base_dir = target_dir or scratch_folder(spark, "keyed_star")

    def update_key_map(table: Table) -> DataFrame:
        key_map = SurrogateKeyMap(spark, base_dir, table)
        key_map.extend(star.dumps.all_dumps(table), star.dumps.deliveries(table))
        return key_map.read()

    dimensions = [fk.dimension for fk in foreign_keys_of(ORDERS)]
    key_maps = for_each_table(spark, dimensions, update_key_map).results_or_raise()
    fact_table = StoredTable.named(spark, base_dir, ORDERS.warehouse_name)
    keyed_lines = add_surrogate_keys(
        star.lines(), key_maps, star.lines(keep_copies=True)
    )
    fact_table.replace(keyed_lines, star.load_date(ORDERS))
    return fact_table.read()
