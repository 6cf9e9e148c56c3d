"""Tests that each pipeline stage handles its injected cases and leaves other rows unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_df,
    generate_junk_text,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tillhouse.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, JUNK = range(100), range(100, 130)
COPY, NEAR_COPY, FIRST_HOST, SECOND_HOST, LEAK = range(200, 205)
PASSAGE = " ".join(words(500, 60))
ITEM = generate_prose(501, 30)


def write_corpus(spark, corpus_dir, texts, benchmark_item=ITEM):
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    labels = [(n, int(n in CLEAN), 0) for n in range(130)] + [(LEAK, None, None)]
    tables = {
        "documents": with_clashing_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "score", "size", "copy"
        ),
        "labels": create_df(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": create_df(
            spark, [(1, benchmark_item), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each stage."""
    texts = [
        *[(n, generate_prose(n, 60 + 50 * n)) for n in CLEAN],
        *[(n, generate_junk_text(n, 20 * n - 1900)) for n in JUNK],
        (COPY, generate_prose(1, 110)),
        (NEAR_COPY, generate_prose(99, 5009)),
        *[
            (n, f"{generate_prose(n, 75)} {PASSAGE} {generate_prose(n + 9, 80)}")
            for n in (FIRST_HOST, SECOND_HOST)
        ],
        (LEAK, f"{generate_prose(LEAK, 75)} {ITEM} {generate_prose(LEAK + 9)}"),
        *generate_edge_case_documents(),
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    return [df.collect() for df in stage_dfs]


def count_dropped_ids(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_rejects_junk_and_empty_texts(outputs):
    dropped_ids = count_dropped_ids(*outputs[0:2]).keys()
    assert {*JUNK, 9000, 9001, 9002} <= dropped_ids <= {*JUNK, *range(9000, 9008)}


def test_keeps_one_document_per_duplicate_group(outputs):
    assert count_dropped_ids(*outputs[1:3]) == {COPY: 1, NEAR_COPY: 1, 2**40: 1}


def test_removes_only_later_occurrence_of_duplicate_passage(outputs):
    [changed_row] = set(outputs[3]) - set(outputs[2])
    assert (
        changed_row.text
        == f"{generate_prose(SECOND_HOST, 75)} {generate_prose(SECOND_HOST + 9, 80)}"
    )
    assert changed_row.n_chars == len(changed_row.text) and not count_dropped_ids(
        *outputs[2:4]
    )


def test_drops_contaminated_document(outputs):
    assert count_dropped_ids(*outputs[3:5]) == {LEAK: 1}


def test_drops_contaminated_document_after_line_dedup_removes_part_of_item(
    spark, tmp_path
):
    lines = [" ".join(words(600 + count, count)) for count in (38, 2, 7, 1)]
    benchmark_item = "\n".join(lines)
    contaminated_docs = [
        (n, f"{generate_prose(n, 25)} {benchmark_item} {generate_prose(n + 9, 25)}")
        for n in (1, 2)
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*contaminated_docs, (3, generate_prose(3))], benchmark_item
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    deduped_df = materialize(corpus_pipeline.cut_repeated_text(spark, docs, corpus_dir))
    second_doc_text = deduped_df.filter("doc_id = 2").first().text
    assert lines[0] in second_doc_text and lines[2] not in second_doc_text
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, corpus_dir)
    assert [row.doc_id for row in clean_df.collect()] == [3]


def test_mixing_upsamples_and_downsamples_without_modifying_rows(outputs):
    assert set(outputs[5]) < set(outputs[4]) and max(Counter(outputs[5]).values()) in (
        2,
        3,
    )
    assert {row[5:] for row in outputs[5]} == {("mine",) * 4}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
