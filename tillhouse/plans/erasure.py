"""Erase clients from every layer, keeping their sales as anonymized order lines."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.functions.casts import parse
from tillhouse.functions.dates import day
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup
from tillhouse.plans.silver import is_snapshot_current
from tillhouse.schema import CLIENTS, ORDERS, Table
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.layers import FileWarehouse, Lake
from tillhouse.sources.scratch import materialize

_CLIENT_COLUMNS = {CLIENTS: "id", ORDERS: "client_id"}
_REPORT_COLUMNS = (
    "layer string, table_name string, load_date date, erased_rows bigint, row_count bigint, "
    "null_id_rows bigint, client_count bigint"
)


@dataclass(frozen=True)
class ErasureResult:
    """Result of a client erasure.

    Attributes:
        report: one row per `layer`, `table_name` and `load_date` with its `erased_rows`, and the
            `row_count`, `null_id_rows` and distinct `client_count` after the erasure.
        left_behind: superseded folders written by other runs. They may still contain client data,
            so the erasure is complete only once the storage owner has deleted them.
    """

    report: DataFrame
    left_behind: list[str]


@dataclass(frozen=True)
class _ErasureTarget:
    """A stored snapshot or table that may contain client data."""

    layer: str
    load_date: date | None
    read: Callable[[], DataFrame]
    replace: Callable[[DataFrame], None]


def erase_clients(
    lake: Lake, warehouse: FileWarehouse, client_ids_df: DataFrame
) -> ErasureResult:
    """Delete the given clients and null out `client_id` on their order lines.

    All other data is unchanged. Each snapshot is overwritten atomically, and only if it contains
    one of the clients. An interrupted erasure is therefore safe to retry, and rerunning a
    completed one writes nothing.
    """
    erasure_ids_df = materialize(
        client_ids_df.select(F.col("id").cast("bigint").alias("_client")).distinct()
    )

    def erase_from_table(table: Table) -> list[tuple]:
        targets = _find_erasure_targets(lake, warehouse, table)
        return [
            (t.layer, table.name, t.load_date, *_erase(t, table, erasure_ids_df))
            for t in targets
        ]

    reports = for_each_table(
        lake.spark, list(_CLIENT_COLUMNS), erase_from_table
    ).results_or_raise()
    leftover_paths = []
    for table in _CLIENT_COLUMNS:
        for stored_table in (
            lake.bronze(table),
            lake.silver(table),
            warehouse.stored(table),
        ):
            stored_table.show_current()
            leftover_paths += stored_table.discard_unused()
    report_rows = [row for report in reports.values() for row in report]
    return ErasureResult(
        create_literal_df(lake.spark, report_rows, _REPORT_COLUMNS), leftover_paths
    )


def find_closed_accounts(source: DumpFolder) -> DataFrame:
    """Return each client `id` that appears in an earlier raw dump but not in the latest."""
    last_seen_df = (
        source.all_dumps(CLIENTS)
        .groupBy("id")
        .agg(F.max("load_date").alias("last_seen"))
    )
    return (
        last_seen_df.filter(F.col("last_seen") < day(source.latest_date(CLIENTS)))
        .select("id")
        .dropna()
    )


def _find_erasure_targets(
    lake: Lake, warehouse: FileWarehouse, table: Table
) -> Iterator[_ErasureTarget]:
    """Yield a table's erasure targets, bronze first so silver can reference the new write ID."""
    bronze = lake.bronze(table)
    silver = lake.silver(table)
    gold = warehouse.stored(table)
    synced_dates = {
        load_date
        for load_date in bronze.dates()
        if is_snapshot_current(lake, table, load_date)
    }
    for layer, dated_table in {"bronze": bronze, "silver": silver}.items():
        for load_date in dated_table.dates():
            label = (
                bronze.write_id(load_date)
                if dated_table is silver and load_date in synced_dates
                else None
            )
            replace = partial(dated_table.replace_date, load_date, label=label)
            yield _ErasureTarget(
                layer, load_date, partial(dated_table.read_date, load_date), replace
            )
    if warehouse.holds(table):
        gold_load_date = gold.load_date()
        yield _ErasureTarget(
            "gold",
            gold_load_date,
            gold.read,
            partial(gold.replace, label=gold_load_date),
        )


def _erase(
    target: _ErasureTarget, table: Table, erasure_ids_df: DataFrame
) -> tuple[int, ...]:
    """Rewrite a target if any row matches; return the match count and post-erasure counts."""
    id_column = _CLIENT_COLUMNS[table]
    df = target.read()
    keyed_df = df.withColumn(
        "_client", parse(F.col(id_column).cast("string"), "bigint")
    )
    flagged_df = lookup(
        keyed_df, erasure_ids_df.withColumn("_is_erased", F.lit(True)), "_client"
    )
    is_retained = F.isnull("_is_erased")
    erased_count = 0
    # A single match triggers the rewrite; the full count is observed during the write.
    if not flagged_df.filter(~is_retained).isEmpty():
        observation = Observation()
        flagged_df = flagged_df.observe(
            observation, F.count("_is_erased").alias("hits")
        )
        if table is CLIENTS:
            target.replace(flagged_df.filter(is_retained).drop("_client", "_is_erased"))
        else:
            anonymized_df = flagged_df.withColumn(
                id_column, F.when(is_retained, F.col(id_column))
            )
            target.replace(anonymized_df.drop("_client", "_is_erased"))
        erased_count = observation.get["hits"]
    count_exprs = (
        F.count("*"),
        F.count_if(F.isnull(id_column)),
        F.count_distinct(id_column),
    )
    return erased_count, *target.read().agg(*count_exprs).first()
