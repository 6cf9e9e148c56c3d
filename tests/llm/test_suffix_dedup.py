"""Test substring deduplication against brute force, plus index level merging across batches."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import sort_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tillhouse.llm.suffix_dedup import remove_indexed_duplicates, deduplicate_substrings
from tillhouse.llm.suffix_index import SuffixIndex, sample_suffixes


def compute_expected_removals(docs, window_size):
    contents = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        c[i : i + window_size]
        for c in contents
        for i in range(len(c) - window_size + 1)
    )
    for (doc_id, _), content in zip(docs, contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if window_counts[content[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def collect_removals(df):
    rows = df.collect()
    return sort_rows(
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes)) for r in rows
    )


def test_removal_matches_brute_force(spark):
    shared_text = generate_prose(0, 200).encode("ascii", "ignore").decode()
    texts = [
        *[f"{generate_prose(n, 60)}{n}{shared_text[:199]}{n}" for n in (1, 2)],
        *[f"{n}{shared_text[300:500]}{n}{generate_prose(n, 60)}" for n in (3, 4)],
        f"{shared_text[600:900]} twice in one text {shared_text[600:900]}",
        *["x" * 150, "x" * 150],
        *[
            generate_prose(5, 400),
            generate_prose(5, 400),
            generate_prose(5, 400).replace(" the ", " thé ", 3),
        ],
    ]
    docs = [*enumerate(texts), *generate_edge_case_documents()]
    result_df = deduplicate_substrings(
        with_clashing_columns(create_df(spark, docs), "start", "removed_spans")
    )
    expected = sort_rows(compute_expected_removals(docs, 200))
    assert collect_removals(result_df) == expected
    assert [spans for doc_id, spans, _ in expected if doc_id in (0, 2)] == [
        [],
        [(1, 201)],
    ]


@pytest.mark.parametrize("crowded", [1, 8, 10**6])
def test_result_is_independent_of_skew_threshold(spark, tmp_path, crowded):
    rng = random.Random(crowded)
    docs = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(300)]
    docs += [(300 + n, docs[n % 3][1]) for n in range(150)]
    index = SuffixIndex(spark, str(tmp_path), min_bytes=18)
    index.add(create_df(spark, docs))
    assert collect_removals(
        remove_indexed_duplicates(create_df(spark, docs), index, crowded)
    ) == sort_rows(compute_expected_removals(docs, 18))


def test_handles_skew_from_near_duplicates_and_shared_passage(spark, tmp_path):
    base_words = words(0, 120)
    passage = generate_prose(1, 60)
    texts = [
        " ".join([*base_words[: n % 120], str(n % 150), *base_words[n % 120 + 1 :]])
        for n in range(700)
    ]
    texts += [
        f"{generate_prose(n // 2, 30)} {passage} {generate_prose(n // 3, 30)}"
        for n in range(300)
    ]
    docs = list(enumerate(texts))
    index = SuffixIndex(spark, str(tmp_path))
    index.add(create_df(spark, docs))
    assert collect_removals(
        remove_indexed_duplicates(create_df(spark, docs), index)
    ) == sort_rows(compute_expected_removals(docs, 200))


def test_index_levels_merge_like_binary_counter_and_persist(spark, tmp_path):
    rng, docs, level_sizes = random.Random(0), [], []
    for batch in range(5):
        texts = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(4)]
        texts[0] = docs[batch][1] if docs else texts[0]
        docs += enumerate(texts, start=4 * batch)
        index = SuffixIndex(spark, str(tmp_path), min_bytes=40, buckets=3)
        index.add(create_df(spark, docs[-4:]))
        level_sizes.append([level.suffixes for level in index.levels])
    assert level_sizes == [[4], [8], [8, 4], [16], [16, 4]]
    reopened_index = SuffixIndex(spark, str(tmp_path))
    assert collect_removals(
        remove_indexed_duplicates(create_df(spark, docs), reopened_index)
    ) == sort_rows(compute_expected_removals(docs, 40))
    assert spark.catalog.listTables() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=60).map(str.encode), max_size=5),
    st.integers(1, 12),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_prefix(
    texts, window_size
):
    runs, offsets, prefixes = sample_suffixes(texts, window_size)
    covered_windows, prefix_by_window = [], {}
    for doc_idx, start, count, prefix in zip(
        runs.owners, offsets, runs.windows, prefixes
    ):
        for i in range(start, start + count):
            covered_windows.append((doc_idx, i))
            assert (
                prefix_by_window.setdefault(texts[doc_idx][i : i + window_size], prefix)
                == prefix
            )
    assert covered_windows == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window_size + 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(create_df(spark, []), batches=1).collect() == []
