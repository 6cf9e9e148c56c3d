"""Tests for line and passage deduplication against a brute-force reference."""

import random
import re
from collections import Counter

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tillhouse.llm.line_dedup import remove_repeated_units

WORD_PATTERN = re.compile(r"[^\W_]+")


def compute_expected_removals(
    docs, min_words=3, passage_words=50, max_short_line_frequency=2
):
    seen, results = set(), {}
    lines = [line for _, text in set(docs) for line in (text or "").split("\n")]
    line_counts = Counter(
        " ".join(WORD_PATTERN.findall(line)).lower() for line in lines
    )
    for doc_id, text in sort_rows(set(docs)):
        full_text = text or ""
        units = [
            (("line", *[word.lower() for word in line_words]), line.span())
            for line in re.finditer(r"[^\n]*\n?", full_text)
            if len(line_words := WORD_PATTERN.findall(line[0])) >= min_words
            or (
                line_words
                and line_counts[" ".join(line_words).lower()] > max_short_line_frequency
            )
        ]
        tokens = list(re.finditer(r"([^\W_]+)(?:[^\w\n]|_)*", full_text))
        normalized_words = [token[1].lower() for token in tokens]
        for i in range(len(tokens) - passage_words + 1):
            span = tokens[i].start(), tokens[i + passage_words - 1].end()
            units.append((("passage", *normalized_words[i : i + passage_words]), span))
        removal_mask = bytearray(len(full_text))
        for unit, (start, end) in units:
            if unit in seen:
                removal_mask[start:end] = b"\1" * (end - start)
            seen.add(unit)
        kept_text = text and "".join(
            char for char, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc_id, text] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_text
    return sort_rows((doc_id, *results[doc_id, text]) for doc_id, text in docs)


def collect_removals(df):
    rows = df.collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_text) for row in rows
    )


def test_removes_duplicate_lines_and_passages_after_first_occurrence(spark):
    passage = " ".join(words(0, 50))
    texts = [
        "Accept all cookies.\nOK\nfirst story",
        "😀 second story\n  ACCEPT  all, cookies!\nOK\nAccept all cookies",
        f"before {passage} after",
        f"pasted into {passage}, another line",
        f"too short: {passage.rsplit(' ', 1)[0]} x",
        generate_prose(1),
        generate_prose(1),
    ]
    docs = [*enumerate(texts), *generate_edge_case_documents()]
    input_df = with_clashing_columns(
        create_df(spark, docs), "spans", "group", "kept_text"
    )
    actual = collect_removals(remove_repeated_units(input_df))
    assert actual == compute_expected_removals(docs)
    text_by_id = {doc_id: text for doc_id, _, text in actual}
    assert [text_by_id[n] for n in (1, 3, 6)] == [
        "😀 second story\nOK\n",
        "pasted into another line",
        "",
    ]
    assert [text_by_id[n] for n in (0, 2, 4, 5)] == [texts[n] for n in (0, 2, 4, 5)]


def test_matches_brute_force_with_dense_duplicates_and_line_shared_by_all_documents(
    spark_without_broadcasts,
):
    rng = random.Random(0)
    tokens = ["a ", "B ", "c, ", "\n"]
    weights = [5, 5, 5, 1]
    docs = [
        (
            n,
            "same in all\n"
            + "".join(rng.choices(tokens, weights, k=rng.randint(0, 30))),
        )
        for n in range(3000)
    ]
    result_df = remove_repeated_units(
        create_df(spark_without_broadcasts, docs), passage_words=10
    )
    assert collect_removals(result_df) == compute_expected_removals(
        docs, passage_words=10
    )


def test_deduplicates_short_lines_above_frequency_threshold(spark):
    # Synthetic boilerplate. Duplicates of the last row do not add to the frequency of "Yes".
    texts = [
        "Read more\nShare\nYes\n\n",
        "READ MORE!\n\nShare\nShare",
        "read more\n\nYes",
    ]
    result_df = remove_repeated_units(
        create_df(spark, [*enumerate(texts), *[(2, texts[2])] * 3])
    )
    expected = [(0, texts[0]), (1, "\n"), *[(2, "\nYes")] * 4]
    assert collect_sorted_rows(result_df.select("doc_id", "kept_text")) == expected


def test_paragraph_mode_removes_only_whole_paragraphs(spark):
    texts = ["a b c\nd e f\n\ng h i", "a b c\nx y z\n \nA b\nc d e f\n\nlast"]
    result_df = remove_repeated_units(
        create_df(spark, enumerate(texts)), by_paragraph=True
    )
    expected = [(0, texts[0]), (1, "a b c\nx y z\n \nlast")]
    assert collect_sorted_rows(result_df.select("doc_id", "kept_text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(create_df(spark, [])).collect() == []
