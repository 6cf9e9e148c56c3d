"""WordPiece token counts, for sizing a corpus without materializing its tokens."""

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import pack_input_columns
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.word_pieces import PieceAutomaton

COUNT_COLUMNS = ("n_bytes", "n_words", "n_tokens", "n_unknown")

_MOST_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED_WORD = 32


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add the `COUNT_COLUMNS` for each row's full text, without a shuffle.

    Words are split on ASCII whitespace and tokenised by greedy longest match. A word that cannot
    be tokenised this way counts as one token and is included in `n_unknown`. Null and empty texts
    have zero counts, duplicate rows get identical counts, and empty input returns an empty result.

    Args:
        vocabulary: word pieces, as returned by `read_vocabulary`.
    """
    spark = docs.sparkSession
    broadcast_cache = spark.sparkContext.broadcast(
        _TokenCountCache(PieceAutomaton(vocabulary))
    )

    def compute_counts(texts: Sequence[bytes]) -> list[tuple[int, ...]]:
        rows = []
        for text in texts:
            tokens_per_word = list(map(broadcast_cache.value.__getitem__, text.split()))
            num_unknown = tokens_per_word.count(0)
            rows.append(
                (
                    len(text),
                    len(tokens_per_word),
                    sum(tokens_per_word) + num_unknown,
                    num_unknown,
                )
            )
        return rows

    counts = map_texts(
        spark,
        compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    with_counts = docs.select(
        pack_input_columns(docs, None, COUNT_COLUMNS), counts.alias("counts")
    )
    return with_counts.select("document.*", "counts.*")


def aggregate_token_counts(counts_df: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the output of `count_tokens` per group, adding the document count and tokens per word."""
    return counts_df.groupBy(*group_columns).agg(
        F.count("*").alias("n_documents"),
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        F.try_divide(F.sum("n_tokens"), F.sum("n_words")).alias("tokens_per_word"),
    )


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the vocabularies, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class _TokenCountCache(dict):
    """A bounded cache of token counts by word. Most words recur, so this avoids recomputation."""

    def __init__(self, automaton: PieceAutomaton):
        super().__init__()
        self._automaton = automaton

    def __missing__(self, word: bytes) -> int:
        count = self._automaton.count(word)
        if len(self) >= _MOST_REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED_WORD:
            self[word] = count
        return count
