"""Tests for the quality and toxicity classifiers: held-out accuracy, thresholds and edge cases."""

import random

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_junk_text,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)
from tillhouse.llm import text_cnn, toxicity
from tillhouse.llm.quality_ranker import classify_quality, fit_preferences, train_ranker
from tillhouse.llm.training import sample_labelled_documents, sigmoid

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (9003, None),
    (9004, 0),
    (9004, 1),
    (9000, 0),
    (9001, 7),
    (777_777, 1),
]


def generate_text_with_phrase(seed, phrase):
    tokens = generate_prose(seed, 80).split(" ")
    tokens.insert(random.Random(seed).randrange(len(tokens)), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents (every fifth is junk) and a ranker trained on half of their labels."""
    texts = [
        (
            generate_prose(n, 20 + n % 200)
            if n % 5
            else generate_junk_text(n // 5, 20 + n % 200)
        )
        for n in range(400)
    ]
    labels = create_df(
        spark,
        [(n, int(n % 5 != 0)) for n in range(200)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    docs = create_df(spark, enumerate(texts))
    return docs, train_ranker(
        docs.union(create_df(spark, generate_edge_case_documents())), labels
    )


def test_ranker_rejects_held_out_junk(graded):
    rows = classify_quality(*graded).collect()
    assert {row.doc_id for row in rows if not row.accepted} == set(range(0, 400, 5))
    assert all(row.accepted == (row.score >= 0.3) for row in rows)


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_quality_threshold_matches_requested_quantile(graded, share):
    rejected_count = (
        classify_quality(*graded, reject_share=share).filter("NOT accepted").count()
    )
    assert 400 * share - 4 <= rejected_count <= 400 * share


def test_edge_case_texts_get_quality_scores(spark, graded):
    docs = with_clashing_columns(
        create_df(spark, generate_edge_case_documents()),
        "score",
        "strength",
        "document",
    )
    rows = classify_quality(docs, graded[1]).collect()
    assert len(rows) == len(generate_edge_case_documents()) and {
        row.strength for row in rows
    } == {"mine"}
    assert all(0 <= row.score <= 1 for row in rows)
    assert not any(row.accepted for row in rows if not (row.text or "").strip())
    assert all(row.accepted for row in rows if row.doc_id in (None, -5, 2**40, 9008))


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = np.array([2.0, -1.0, 0.0]), rng.normal(
        size=(2, 20_000, 3)
    )
    left_wins = (rng.random(20_000) < sigmoid((left - right) @ true_weights))[:, None]
    fitted_weights = fit_preferences(
        np.where(left_wins, left, right), np.where(left_wins, right, left), penalty=1
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_sample_is_bounded_and_independent_of_row_order(spark):
    docs = create_df(spark, [(n, f"text {n:05}") for n in range(100)] * 2)
    labels = create_df(spark, [(n, int(n < 3)) for n in range(100)], LABEL_SCHEMA)
    assert sample_labelled_documents(docs, labels, 20).count() == 3 + 20
    sample = collect_sorted_rows(sample_labelled_documents(docs, labels, 20, 55))
    assert len(sample) == 3 + 5
    assert sample == collect_sorted_rows(
        sample_labelled_documents(docs.repartition(5), labels, 5)
    )


def test_detects_toxic_words_in_unseen_forms_and_at_end_of_long_texts(spark):
    # "grawlix" is a placeholder for an insult.
    texts = [
        (
            generate_text_with_phrase(n, f"grawlix{n}")
            if n % 4 == 0
            else generate_prose(n, 80)
        )
        for n in range(400)
    ]
    docs = create_df(
        spark,
        [
            *enumerate([*texts, generate_prose(0, 30_000) + " Grawlixes!"]),
            *generate_edge_case_documents(),
        ],
    )
    labels = create_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = toxicity.train_toxicity_model(docs, labels)
    rows = toxicity.score_toxicity(
        with_clashing_columns(docs, "score", "label"), model
    ).collect()
    assert {row.doc_id for row in rows if row.score >= 0.5} == set(range(0, 401, 4))
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}


def test_wider_cnn_filters_learn_word_order():
    texts = [
        generate_text_with_phrase(n, "you zork" if n % 2 else "zork you").encode()
        for n in range(2000)
    ]
    labels = np.arange(2000) % 2
    model = text_cnn.fit_cnn(
        text_cnn.table_rows(texts[:1600]), labels[:1600], steps=1500, seed=0
    )
    assert ((model.probabilities(texts[1600:]) >= 0.5) == labels[1600:]).mean() > 0.95


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"shy": (0.105, 0.255), None: (0.705, 0.9), "sure": (0.0, 1.0)}
    rows = [
        (lang, scores[n % 2])
        for lang, scores in scores_by_lang.items()
        for n in range(50)
    ]
    rows += [("rare", 0.1), ("rare", 0.2)]
    scored_df = create_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, lang string, score double",
    )
    scored_df = with_clashing_columns(scored_df, "language", "threshold", "label")
    labels = create_df(spark, [(n, n % 2) for n in range(len(rows))], LABEL_SCHEMA)
    results = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labels)
    ).collect()
    thresholds = {row.lang: row.threshold for row in results}
    assert thresholds == {"shy": 0.25, None: 0.71, "sure": 0.5, "rare": 0.5}
    assert {row.doc_id for row in results if row.flagged} == set(range(1, 150, 2))


@pytest.mark.parametrize("texts", [[], [generate_prose(0), generate_junk_text(0)]])
def test_accepts_all_documents_when_labels_are_empty(spark, texts):
    docs = create_df(spark, enumerate(texts))
    labels = create_df(spark, [], LABEL_SCHEMA)
    classified_df = classify_quality(docs, train_ranker(docs, labels))
    assert classified_df.filter("accepted").count() == len(texts)
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    )
    assert scored_df.filter("score < 0.5").count() == len(texts)
