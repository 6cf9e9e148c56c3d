"""Test token counts against quadratic greedy matching and a WordPiece tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    create_df,
    generate_edge_case_documents,
    with_clashing_columns,
    words,
)
from tillhouse.llm.token_counts import (
    COUNT_COLUMNS,
    count_tokens,
    aggregate_token_counts,
    get_vocabulary_path,
)
from tillhouse.llm.word_pieces import PieceAutomaton, read_vocabulary


def count_tokens_greedily(word, vocab, max_token_len):
    remaining, count = b" " + word, 0
    while remaining:
        match_len = next(
            (
                n
                for n in range(min(max_token_len, len(remaining)), 0, -1)
                if remaining[:n] in vocab
            ),
            0,
        )
        if not match_len:
            return 0
        remaining, count = remaining[match_len:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}| ", fullmatch=True), max_size=25),
    st.from_regex(rb"[abc]{1,12}", fullmatch=True),
)
def test_automaton_count_matches_greedy_reference(vocab, word):
    assert PieceAutomaton(vocab).count(word) == count_tokens_greedily(word, vocab, 5)


def test_counts_match_wordpiece_tokenizer(tmp_path):
    suffix_tokens = ["##" + word[-2:] for word in words(1, 40)]
    vocab = sorted({"[UNK]", *[word[:4] for word in words(0, 900)], *suffix_tokens})
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    automaton = PieceAutomaton(read_vocabulary(str(tmp_path / "vocab.txt")))
    tokenizer = WordPiece(
        {token: n for n, token in enumerate(vocab)}, unk_token="[UNK]"
    )
    for word in words(2, 2000):
        assert (automaton.count(word.encode()) or 1) == len(tokenizer.tokenize(word))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_counts_tokens_in_edge_case_documents(spark, name):
    vocab = set(read_vocabulary(get_vocabulary_path(name)))
    docs = generate_edge_case_documents()
    expected = []
    max_token_len = max(map(len, vocab))
    for doc_id, text in docs:
        content = (text or "").encode()
        counts = [
            count_tokens_greedily(word, vocab, max_token_len)
            for word in content.split()
        ]
        expected.append((doc_id, len(content), len(counts), sum(counts), 0, "mine"))
    counts_df = count_tokens(
        with_clashing_columns(create_df(spark, docs), "counts", "n_tokens"), vocab
    )
    assert collect_sorted_rows(
        counts_df.select("doc_id", *COUNT_COLUMNS, "counts")
    ) == sort_rows(expected)


def test_aggregated_totals_count_unknown_words_as_one_token(spark):
    counts_df = count_tokens(
        create_df(spark, [(1, "abb ac"), (1, "ab")]), [b" a", b"b"]
    )
    assert collect_sorted_rows(aggregate_token_counts(counts_df, "doc_id")) == [
        (1, 2, 8, 3, 6, 1, 2.0)
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_df(spark, []), []).collect() == []
