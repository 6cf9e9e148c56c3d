"""Test job output schemas and results on the sample corpus against independent references."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import connect, sort_rows, run_reference_sql, collect_sorted_rows
from tests.llm.test_simhash import compute_expected_fingerprint, compute_expected_groups
from tests.llm.test_suffix_dedup import compute_expected_removals
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main

SCORE_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"


def table(corpus_dir, query):
    return connect(corpus_dir).sql(query).fetchall()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def check_schema_and_collect(df, schema_prefix):
    """Assert that the schema starts with `schema_prefix` and return the sorted rows."""
    assert ", ".join(map(" ".join, df.dtypes)).startswith(schema_prefix)
    return sorted(df.collect())


@pytest.fixture(scope="module")
def docs(small_shop):
    return table(small_shop, "SELECT doc_id, text FROM documents ORDER BY 1")


def test_quality_rules_agree_with_unseen_labels(spark, medium_shop):
    rows = check_schema_and_collect(
        queries.quality_rules(spark, medium_shop),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    labels = dict(table(medium_shop, "SELECT doc_id, quality FROM labels"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept != labels[row.doc_id] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )


@pytest.mark.parametrize(
    "job, label, rare, least_f1",
    [("quality_classifier", "quality", 0, 0.9), ("toxicity_scores", "toxic", 1, 0.7)],
)
def test_scores_predict_held_out_labels_without_label_or_metadata_leakage(
    spark, medium_shop, tmp_path, job, label, rare, least_f1
):
    rows = check_schema_and_collect(
        getattr(queries, job)(spark, medium_shop), SCORE_SCHEMA
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    labels = dict(table(medium_shop, f"SELECT doc_id, {label} FROM labels"))
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter(
        (row.predicted == rare, labels[row.doc_id] == rare) for row in eval_rows
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= least_f1
    )

    masking_query = "SELECT doc_id, text, 'xx' AS lang FROM documents ORDER BY text"
    connect(medium_shop).sql(masking_query).write_parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = [value ^ is_held_out(doc_id) for doc_id, value in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    rerun_rows = check_schema_and_collect(
        getattr(queries, job)(spark, str(tmp_path)), SCORE_SCHEMA
    )
    assert [row[:4] for row in rerun_rows] == [row[:4] for row in rows]


def test_fingerprints_are_sixteen_hex_digits(spark, small_shop, docs):
    fingerprints = {doc_id: compute_expected_fingerprint(text) for doc_id, text in docs}
    groups = compute_expected_groups(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(n for n, other in fingerprints.items() if other in groups[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    result_df = queries.simhash_near_dedup(spark, small_shop)
    assert (
        check_schema_and_collect(
            result_df, "doc_id bigint, fingerprint string, component_id bigint"
        )
        == expected
    )


def test_deduplicated_text_digest_matches_brute_force(spark, small_shop, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in compute_expected_removals(docs, 200)
    ]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert (
        check_schema_and_collect(queries.suffix_array_dedup(spark, small_shop), schema)
        == expected
    )


def test_flags_only_documents_containing_benchmark_items(spark, medium_shop):
    reference_query = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged_df = queries.benchmark_decontamination(spark, medium_shop).filter(
        "contaminated"
    )
    assert (
        collect_sorted_rows(flagged_df.select("doc_id"))
        == sort_rows(table(medium_shop, reference_query))
        != []
    )


def test_source_mixing_approximates_target_sizes(spark, medium_shop):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = check_schema_and_collect(queries.source_mixing(spark, medium_shop), schema)
    source_doc_ids = table(
        medium_shop, "SELECT source, list(doc_id) FROM documents GROUP BY 1 ORDER BY 1"
    )
    weights = [(5, 2, 1)[rank % 3] for rank in range(len(source_doc_ids))]
    for weight, (_, ids) in zip(weights, source_doc_ids):
        source_rows = [row for row in rows if row.doc_id in ids]
        assert source_rows[0].target == pytest.approx(
            sum(r.size for r in rows) * weight / sum(weights)
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_counts_removed_characters_and_tokens_per_document(spark, small_shop, docs):
    dedup_rows = sorted(queries.substring_dedup(spark, small_shop).collect())
    token_count_rows = sorted(queries.token_counts(spark, small_shop).collect())
    for (_, text), row, counts in zip(docs, dedup_rows, token_count_rows, strict=True):
        assert row.n_removed == sum(end - start for start, end in row.removed_spans)
        assert row.n_chars == len(text) == row.n_removed + len(row.kept_text)
        assert len(text.split()) == counts.n_words <= counts.n_tokens < counts.n_bytes


def test_chat_formatting_cli_output_matches_reference_sql(spark, medium_shop, tmp_path):
    main(
        [
            "chat_formatting",
            "--corpus-dir",
            medium_shop,
            "--output-dir",
            f"{tmp_path}/out",
        ]
    )
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    actual = sort_rows(row.asDict(recursive=True).values() for row in rows)
    assert actual == sort_rows(run_reference_sql("chat_perspectives", medium_shop))
