"""Build a small, referentially consistent sample of the star schema for tests and development."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.operators.joins import lookup
from tillhouse.schema import CLIENTS, ORDERS, PRODUCTS, STORES, Table, foreign_keys_of
from tillhouse.sources.layers import FileWarehouse, Warehouse
from tillhouse.star import StarSchema

_HASH_BUCKETS = 1_000_000


def sample_lines_by_client(
    orders_df: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Return all order lines for a sampled fraction of the clients.

    Clients are bucketed by a hash of their ID, so the bucket is the same for all of a client's
    lines and deterministic across runs and clusters, and Spark can filter during the scan.
    """
    bucket = F.pmod(F.xxhash64("client_id", F.lit(seed)), F.lit(_HASH_BUCKETS))
    return orders_df.filter(
        F.isnotnull("client_id") & (bucket < fraction * _HASH_BUCKETS)
    )


def write_sample(
    table_dfs: Mapping[Table, DataFrame], target: Warehouse, fraction: float
) -> None:
    """Write the sampled order lines and the clients, products and stores they reference."""
    target.replace(ORDERS, sample_lines_by_client(table_dfs[ORDERS], fraction), None)
    orders_df = target.read(ORDERS)
    fk_columns = {fk.dimension: fk.column for fk in foreign_keys_of(ORDERS)}

    def write_dimension(table: Table) -> None:
        keys_df = orders_df.select(
            F.col(fk_columns[table]).alias(table.primary_key)
        ).distinct()
        target.replace(
            table,
            lookup(table_dfs[table], keys_df, table.primary_key, "left_semi"),
            None,
        )

    for_each_table(
        orders_df.sparkSession, list(fk_columns), write_dimension
    ).results_or_raise()


def sample_star_by_client(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a test warehouse for a fraction of the clients and return all their order lines.

    Sampling by client rather than by line keeps each order history complete, so jobs behave the
    same on the sample as on the full dataset. The sample is deterministic for a given input.
    """
    target = FileWarehouse(spark, warehouse_dir)
    write_sample(
        StarSchema(spark, source_dir).tables((ORDERS, CLIENTS, PRODUCTS, STORES)),
        target,
        fraction,
    )
    return target.read(ORDERS)
