"""Test text statistics against a Python reference and rule weighting against known accuracies."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_junk_text,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
)
from tillhouse.llm.quality_rules import (
    BASE_COUNTS,
    PROSE_RULES,
    Rule,
    estimate_accuracies,
    apply_quality_rules,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed


def test_counts_match_reference_implementation(spark):
    texts = [
        "a b c a b c",
        "a a a",
        "a a a a",
        "x y\nx y\n \n \nx y\r\nx y",
        "<#> a|b",
        generate_junk_text(3),
    ]
    docs = [*enumerate(texts), *generate_edge_case_documents()]
    result_df = apply_quality_rules(
        with_clashing_columns(create_df(spark, docs), "words", "Kept", "document")
    )
    actual = collect_sorted_rows(
        result_df.select("doc_id", *BASE_COUNTS, "base_failed")
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in docs
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert collect_sorted_rows(result_df.select("words", "document").distinct()) == [
        ("mine", "mine")
    ]


def test_keeps_prose_and_rejects_junk_despite_noisy_rule(spark):
    docs = [
        (n, generate_junk_text(n // 5) if n % 5 == 0 else generate_prose(n, 100 + n))
        for n in range(200)
    ]
    noisy_rule = Rule("noise", "word_chars % 2 = 0", "word_chars % 2 = 1")
    rows = apply_quality_rules(
        create_df(spark, docs), [*PROSE_RULES, noisy_rule]
    ).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(range(0, 200, 5))
    assert sum(row.kept and "noise" in row.objections for row in rows) > 50


def test_keeps_all_documents_in_clean_corpus(spark):
    result_df = apply_quality_rules(
        create_df(spark, [(n, generate_prose(n)) for n in range(30)])
    )
    assert result_df.filter("kept").count() == 30


def test_estimates_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    estimates = estimate_accuracies(Counter(map(tuple, votes.tolist())), 5)
    assert estimates.good_share == pytest.approx(0.7, abs=0.02)
    assert estimates.on_good == pytest.approx(accuracies, abs=0.02)
    assert estimates.on_bad == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_df(spark, [])).collect() == []
