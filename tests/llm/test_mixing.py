"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    with_clashing_columns,
)
from tillhouse.llm.mixing import (
    weight_round_robin,
    explode_copies,
    weight_by_source,
    plan_mix,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 70, "é": 820, None: 100}
    docs = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan = plan_mix(
        create_df(spark, docs, DOCUMENT_SCHEMA), weight_round_robin([5, 2, 1])
    )
    # "Z" and null start above their caps; redistributing their excess pushes "a" above its cap.
    expected_targets = {"Z": 30.0, "a": 210.0, "é": 460.0, None: 300.0}
    assert dict(plan.select("source", "target").collect()) == expected_targets


def test_sampling_meets_source_targets_and_is_deterministic(spark_without_broadcasts):
    rng = random.Random(0)
    docs = create_df(
        spark_without_broadcasts,
        [
            (n, "w " * rng.randint(1, 80), rng.choice("aaaaaabbcde"))
            for n in range(4000)
        ],
        DOCUMENT_SCHEMA,
    )
    weighting = weight_by_source({"a": 2, "b": 3, "c": 9, "d": 1})
    plan = plan_mix(docs, weighting)
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(rows[0].source_size for rows in rows_by_source.values())
    )
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        } and sampling_rate <= 3
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1.001
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= 80
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), weighting)
    ) == collect_sorted_rows(plan)
    copy_counts_df = explode_copies(plan).groupBy("doc_id").count()
    assert collect_sorted_rows(copy_counts_df) == collect_sorted_rows(
        plan.filter("copies > 0").select("doc_id", "copies")
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_source_with_duplicate_rows_meets_target(request, session):
    rows = [(n, "w " * 10, "a", "en") for n in range(100)]
    rows += [
        (7, "w " * 10, "b", lang) for lang in ("en", "de", None) for _ in range(100)
    ]
    rows += [(8, "w " * 9, "b", "en"), *[(None, "w " * 7, "b", "en")] * 13]
    docs = create_df(
        request.getfixturevalue(session), rows, f"{DOCUMENT_SCHEMA}, lang string"
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("lang"), "lang"))
    plan = plan_mix(docs, weight_round_robin([1])).drop("tags")
    downsampled_rows = plan.filter("source = 'b'").collect()
    assert len(downsampled_rows) == 314 and {
        row.copies for row in downsampled_rows
    } == {0, 1}
    assert {row.target for row in downsampled_rows} == {2050}
    assert abs(sum(row.size * row.copies for row in downsampled_rows) - 2050) <= 10
    rerun_plan = plan_mix(docs.repartition(5, "lang"), weight_round_robin([1])).drop(
        "tags"
    )
    assert collect_sorted_rows(rerun_plan) == collect_sorted_rows(plan)


def test_plan_includes_all_edge_case_rows(spark):
    docs = [
        (n, text, "words" if (text or "").strip() else None)
        for n, text in generate_edge_case_documents()
    ]
    docs.append((*docs[-1][:2], "other"))
    input_df = with_clashing_columns(
        create_df(spark, docs, DOCUMENT_SCHEMA), "size", "source_key", "range"
    )
    plan = plan_mix(input_df, weight_round_robin([1])).collect()
    assert len(plan) == len(docs) and {row.source_key for row in plan} == {"mine"}
    assert {
        (row.size, row.target, row.copies) for row in plan if row.source is None
    } == {(0, 0, 0)}
    source_rows = [row for row in plan if row.source == "words"]
    assert source_rows[0].source_size == sum(row.size for row in source_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            create_df(spark, [], DOCUMENT_SCHEMA), weight_round_robin([1])
        ).collect()
        == []
    )
