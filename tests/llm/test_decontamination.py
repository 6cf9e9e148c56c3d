"""Tests that injected benchmark items are detected and each search step matches brute force."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    generate_prose,
    with_clashing_columns,
    words,
)
from tillhouse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillhouse.llm.window_search import (
    HammingIndex,
    BenchmarkMatcher,
    estimate_hamming_radius,
    simhash,
    window_simhashes,
)
from tillhouse.llm.words import TokenizedTexts

ITEM_SCHEMA = "item_id bigint, text string"
ITEMS = [
    (1, generate_prose(101, 14)),
    (2, generate_prose(102, 60)),
    (3, generate_prose(103, 700)),
    (4, generate_prose(102, 60)),
    (None, generate_prose(104, 20)),
    (5, None),
    (6, "Two words"),
]
DOCS = [
    (0, f"{generate_prose(0, 30)} {generate_prose(101, 14)} {generate_prose(1, 30)}"),
    (
        1,
        generate_prose(102, 60).upper().replace(" ", " ,\n")
        + " "
        + generate_prose(101, 14),
    ),
    (
        2,
        generate_prose(2, 3000)
        + " "
        + generate_prose(103, 700).replace(".\n", "edited.\n", 2),
    ),
    (3, generate_prose(102, 58)),
    (4, f"{generate_prose(104, 20)} {generate_prose(4)}"),
    (5, f"{generate_prose(5)} {generate_prose(102, 30)}"),
    (6, " ".join(generate_prose(102, 60).split()[30:]) + " " + generate_prose(6)),
    *generate_edge_case_documents(),
]


@pytest.mark.parametrize("block_bytes", [4 << 20, 400])
def test_detects_full_and_edited_items_but_not_half_items(spark, block_bytes):
    docs = with_clashing_columns(
        create_df(spark, [*DOCS, DOCS[0]]), "similarity", "closest"
    )
    leaks_df = find_leaks(
        docs, create_df(spark, ITEMS, ITEM_SCHEMA), block_bytes=block_bytes
    )
    contaminated_df = flag_contaminated(docs, leaks_df).filter("contaminated")
    actual = collect_sorted_rows(
        contaminated_df.select(
            "doc_id", "n_items", "item_id", "similarity", "start", "end"
        )
    )
    expected = [(0, 1, 1), (0, 1, 1), (1, 2, 1), (2, 1, 3), (3, 1, 2), (4, 1, None)]
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == pytest.approx([1, 1, 1, 686 / 706, 54 / 56, 1])
    assert DOCS[0][1][actual[0][4] : actual[0][5]] == ITEMS[0][1]
    clean_df = drop_contaminated(docs, leaks_df)
    assert clean_df.columns == docs.columns and clean_df.count() == len(DOCS) - 5


def test_empty_tables_have_no_leaks(spark):
    for docs, items in ((DOCS, []), ([], ITEMS)):
        assert (
            find_leaks(
                create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
            ).collect()
            == []
        )


def test_ignores_template_shared_by_many_items():
    template = generate_prose(7, 100)
    items = [f"{template} {generate_prose(200 + n, 6)}".encode() for n in range(50)]
    text = f"{template} {generate_prose(300, 6)}".encode()
    assert BenchmarkMatcher(items[:1], 5, 20, 0.8).matches([text])
    assert not BenchmarkMatcher(items, 5, 20, 0.8).matches([text])


@pytest.mark.parametrize("edits, least_found", [(0, 200), (1, 200), (2, 199)])
def test_most_edited_items_are_within_hamming_radius(spark, edits, least_found):
    items = [words(1000 + n, 100) for n in range(200)]
    texts = []
    for n, item in enumerate(items):
        edited_words = [
            "edited" if i in (30, 60)[:edits] else word for i, word in enumerate(item)
        ]
        texts.append(" ".join([*words(n, 40), *edited_words, *words(500 + n, 40)]))
    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    leaks = find_leaks(create_df(spark, enumerate(texts)), benchmark_df).collect()
    assert len(leaks) >= least_found and all(
        row.doc_rank == row.item_id for row in leaks
    )


def test_hamming_radius_increases_as_similarity_decreases():
    assert [
        estimate_hamming_radius(similarity) for similarity in (1, 0.9, 0.8, 0.7)
    ] == [0, 12, 15, 19]


def test_checks_every_window_sharing_a_shingle_with_an_item():
    items = [words(700 + n, 3 + n) for n in range(8)]
    texts = [words(800 + n, n) for n in range(60)]
    encoded = [
        [" ".join(text).encode() for text in corpus] for corpus in (items, texts)
    ]
    item_hashes, text_hashes = (
        [TokenizedTexts([text]).shingles(2)[0] for text in corpus] for corpus in encoded
    )
    expected = {
        (text_index, item_index)
        for text_index, text_shingles in enumerate(text_hashes)
        for item_index, item_shingles in enumerate(item_hashes)
        for start in range(max(len(text_shingles) - len(item_shingles), 0) + 1)
        if set(window := text_shingles[start : start + len(item_shingles)])
        & set(item_shingles)
        and np.bitwise_count(simhash(window) ^ simhash(item_shingles)) <= 23
    }
    matches = BenchmarkMatcher(encoded[0], 2, 23, 0.001).matches(encoded[1])
    assert {match[:2] for match in matches} == expected != set()


def test_matches_every_ngram_but_not_shorter_or_cross_document_sequences():
    item = words(8, 60)
    matcher = BenchmarkMatcher(
        [b"", generate_prose(9, 8).encode(), " ".join(item).encode()], 5, 15, 0.8, 13
    )
    ngrams = [" ".join(item[start : start + 13]) for start in range(48)]
    shorter_ngrams = [" ".join(item[start : start + 12]) for start in range(49)]
    texts = [f"before {ngram} after" for ngram in ngrams + shorter_ngrams]
    texts += [" ".join(item[:9]), " ".join(item[5:13])]
    matches = matcher.matches([text.encode() for text in texts])
    assert matches == [
        (n, 2, 9 / 56, 7, 7 + len(ngram)) for n, ngram in enumerate(ngrams)
    ]


def test_sliding_window_simhashes_match_brute_force():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    for size, actual in window_simhashes(
        hashes, [1, 2, 3, 4, 7, 8, 9, 31, 64, 65, 257, 300, 301]
    ):
        assert actual.tolist() == [
            simhash(hashes[start : start + size]) for start in range(301 - size)
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 15])
def test_hamming_index_finds_all_entries_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 100, np.uint64)
    noise = np.packbits(rng.random((20_000, 64)) < (radius + 1) / 64, axis=1).view(
        np.uint64
    )
    queries = rng.choice(entries, 20_000) ^ noise.ravel()
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert HammingIndex(entries, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )
