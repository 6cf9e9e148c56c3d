"""A client dimension that uses soft deletes to keep references from historical orders valid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day
from tillhouse.history.merging import IncrementalLoad, TableState, validate_load_order
from tillhouse.operators.cleaning import conform
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.schema import CLIENTS
from tillhouse.sources.dumps import DumpFolder
from tillhouse.sources.tables import StoredTable

CLIENT_STATE_SCHEMA = (
    "id bigint, fullname string, location_area_id bigint, first_seen date, last_seen date, "
    "change_count bigint, is_active boolean"
)


def upsert_clients(stored: TableState, dump: DataFrame, load_date: date) -> None:
    """Idempotently upsert one raw dump, marking clients missing from it as inactive."""
    validate_load_order(stored, load_date)
    load_date_lit = day(load_date)
    attributes = F.struct(*CLIENTS.attributes)
    clients_df = deduplicate_by_key(conform(dump, CLIENTS, keep_copies=True), CLIENTS)
    incoming_df = clients_df.select("id", attributes.alias("new"))
    is_active = F.isnotnull("new")
    has_changed = (
        is_active & F.isnotnull("first_seen") & ~attributes.eqNullSafe(F.col("new"))
    )
    upserted_df = incoming_df.join(stored.read(), "id", "full").select(
        "id",
        *[
            F.coalesce("new", attributes)[name].alias(name)
            for name in CLIENTS.attributes
        ],
        F.coalesce("first_seen", load_date_lit).alias("first_seen"),
        F.when(is_active, load_date_lit)
        .otherwise(F.col("last_seen"))
        .alias("last_seen"),
        (F.zeroifnull("change_count") + has_changed.cast("bigint")).alias(
            "change_count"
        ),
        is_active.alias("is_active"),
    )
    stored.replace(upserted_df, load_date)


def clients_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert new client dumps into a dimension with each client's latest values (SCD Type 1).

    Each dump is committed separately, so an interrupted run resumes from its last commit.
    Late-arriving dumps and dumps with appended data are replayed in load date order.

    Returns one row per `id` ever seen, with its latest attributes, `first_seen`, `last_seen`,
    `change_count` (times its attributes changed) and `is_active` (present in the latest dump).
    """
    source = DumpFolder(spark, source_dir)
    target_table = StoredTable.named(
        spark, target_dir, "lasting_clients", CLIENT_STATE_SCHEMA
    )
    state = IncrementalLoad(target_table, source.deliveries(CLIENTS))
    for load_date in state.pending:
        upsert_clients(state, source.dump(CLIENTS, load_date).rows, load_date)
    return target_table.read()
