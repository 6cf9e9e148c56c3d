"""A key holding a third of the rows neither changes results nor causes partition skew."""

from itertools import accumulate

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillhouse.operators import joins, skew
from tillhouse.operators.running import with_running_totals
from tillhouse.operators.skew import find_hot_keys, transform_by_key

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


def create_skewed_facts(session: SparkSession, hot_key: str) -> DataFrame:
    return session.range(ROW_COUNT).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key", "id"
    )


def get_largest_partition_share(df: DataFrame) -> float:
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / ROW_COUNT
    )


@pytest.mark.parametrize("hot_key", ["8", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_avoids_skew_above_broadcast_limit(session, monkeypatch, how, hot_key):
    monkeypatch.setattr(joins, "SMALL_FILES_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    facts = create_skewed_facts(session, hot_key)
    dimension = session.range(0, 1000, 2).selectExpr(
        "int(id) AS key", "hex(id) AS name"
    )
    joined = joins.lookup(facts, dimension, "key", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(dimension, "key", how)
    )
    assert get_largest_partition_share(joined) < 0.2


@pytest.mark.parametrize(
    "value", ["array(struct(map('id', id)))", "cast(id AS variant)"]
)
def test_salted_lookup_supports_unhashable_column_types(session, value):
    facts = create_skewed_facts(session, "8").selectExpr(
        "key", f"{value} AS `odd.na``me`"
    )
    joined = joins.salted_lookup(facts, session.range(1000).toDF("key"), "key", "inner")
    assert joined.columns == facts.columns and joined.count() == ROW_COUNT
    assert get_largest_partition_share(joined) < 0.2


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (1 << 20, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    session, monkeypatch, capsys, name_length, is_broadcast
):
    monkeypatch.setattr(joins, "SMALL_FILES_BYTES", 0)
    dimension = session.range(100).selectExpr(
        "id AS key", f"repeat('x', {name_length}) AS name"
    )
    joins.lookup(create_skewed_facts(session, "8"), dimension, "key").explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("hot_key", ["8", "NULL"])
def test_transform_by_key_distributes_hot_key_across_partitions(session, hot_key):
    facts = create_skewed_facts(session, hot_key)
    deduplicated = transform_by_key(
        facts.union(facts), ["key"], lambda df: df.distinct()
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(facts)
    assert get_largest_partition_share(deduplicated) < 0.2


def test_find_hot_keys_returns_none_for_uniform_or_empty_input(session):
    assert (
        find_hot_keys(session.range(5_000_000).selectExpr("id % 200 AS key"), ["key"])
        is None
    )
    assert find_hot_keys(session.range(0), ["id"]) is None


@pytest.mark.parametrize("hot_key", ["8", "NULL"])
def test_hot_key_predicate_matches_only_hot_key(session, hot_key):
    facts = create_skewed_facts(session, hot_key)
    hot_key_rows = facts.filter(find_hot_keys(facts, ["key"]))
    assert collect_sorted_rows(hot_key_rows) == collect_sorted_rows(
        facts.filter(f"key <=> {hot_key}")
    )
    assert hot_key_rows.filter(~find_hot_keys(hot_key_rows, ["key"])).isEmpty()


def test_running_totals_accumulate_across_partitions(session):
    totals = with_running_totals(
        session.range(1000), [F.desc("id")], {"so_far": F.col("id")}
    )
    descending_ids = range(999, -1, -1)
    assert dict(totals.collect()) == dict(
        zip(descending_ids, accumulate(descending_ids))
    )


@pytest.mark.parametrize("rows, weight", [(200_000, 1), (800_000, 1), (200_000, 4)])
def test_task_count_scales_with_row_count_and_weight(spark, monkeypatch, rows, weight):
    monkeypatch.setattr(skew, "USUAL_ROWS_PER_TASK", 5000)
    monkeypatch.setattr(skew, "MOST_ROWS_PER_TASK", 20_000)
    repartitioned = transform_by_key(spark.range(rows), ["id"], lambda df: df, weight)
    assert get_largest_partition_share(repartitioned) * ROW_COUNT * weight < 25_000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_fan_out_join_bounds_partition_size(session, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "SMALL_FILES_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "USUAL_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(skew, "MOST_ROWS_PER_TASK", 1000)
    facts = create_skewed_facts(session, "8")
    dimension = session.range(2000).selectExpr("id % 1000 AS key", "id AS other")
    joined = joins.expanding_lookup(facts, dimension, "key")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(dimension, "key")
    )
    assert get_largest_partition_share(joined) < 0.15
