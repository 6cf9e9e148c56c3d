"""Substring deduplication by hashing text units, keeping the first occurrence of each.

Units are lines or paragraphs. Line hashing misses a passage pasted into the middle of a line, so
every window of `passage_words` words is also a unit. To limit their number, windows that share an
anchor are first treated as a single unit, and are hashed individually only where the same anchor
appears in different contexts.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_on_document_key,
)
from tillhouse.llm.hashing import (
    BASES,
    RollingHash,
    group_windows_by_anchor,
    expand_group_indices,
)
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tillhouse.llm.tasks import map_batches, map_texts, flat_map_texts
from tillhouse.llm.words import TokenizedTexts, decode
from tillhouse.operators.joins import salted_lookup
from tillhouse.sources.scratch import materialize, short_lived_shuffles

# Units are duplicates if both `group` and `digest` match. `digest` is null when inconclusive.
_UNIT_SCHEMA = "group bigint, digest bigint, start int, end int, short boolean"
_LINE_BREAK, _SPACE = ord("\n"), ord(" ")


def remove_repeated_units(
    docs: DataFrame,
    by_paragraph: bool = False,
    min_words: int = 3,
    passage_words: int = 50,
    max_short_occurrences: int = 2,
) -> DataFrame:
    """Add `removed_spans` (character offsets in the original text) and `kept_text` to each row.

    Units are compared by a 128-bit hash of their words, ignoring case, punctuation and whitespace.
    The first occurrence in the document with the lowest `doc_id` is kept. A line is removed with
    its line break, and a passage up to the next word on its line. Duplicates are detected on the
    original input only.

    Null texts stay null, and null ids sort last. Different texts with the same id are ordered by
    hash, while duplicate rows count as one document and get the same result. Empty input returns
    an empty result.

    Args:
        by_paragraph: split units only at blank lines.
        min_words: lines with fewer words are short and may repeat by chance. Lines with no words
            are ignored.
        max_short_occurrences: keep a short line if it occurs at most this many times in the corpus.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    extract_units = partial(
        _extract_units,
        by_paragraph=by_paragraph,
        min_words=min_words,
        passage_words=passage_words,
    )
    spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
    with short_lived_shuffles(spark):
        candidates = _find_duplicate_candidates(
            flat_map_texts(texts, extract_units, _UNIT_SCHEMA), max_short_occurrences
        )
        unresolved = (
            candidates.filter(~F.col("settled")).groupBy(*DOCUMENT_KEY).agg(spans_agg)
        )
        passages = flat_map_texts(
            join_on_document_key(texts, unresolved, "inner"),
            partial(_extract_passages, passage_words=passage_words),
            _UNIT_SCHEMA,
            "spans",
        )
        duplicates = candidates.union(_find_duplicate_candidates(passages)).filter(
            "settled"
        )
        spans = materialize(
            map_batches(
                duplicates.groupBy(*DOCUMENT_KEY).agg(spans_agg),
                _merged,
                f"{DOCUMENT_KEY_SCHEMA}, removed_spans {SPANS_TYPE}",
            )
        )
    deduplicated_text = map_texts(spark, _remove_text_spans, "string", "removed_spans")
    return join_on_document_key(docs, spans).withColumns(
        {
            "removed_spans": F.coalesce("removed_spans", F.array().cast(SPANS_TYPE)),
            "kept_text": F.coalesce(deduplicated_text, "text"),
        }
    )


def _find_duplicate_candidates(
    units: DataFrame, max_short_occurrences: int = 1
) -> DataFrame:
    """Return confirmed duplicates (`settled`) and all units in groups with mixed or null digests."""
    units = materialize(units)
    sort_key = F.struct(*DOCUMENT_KEY, "start")
    digests_match = (F.min("digest") == F.max("digest")) & (
        F.count("digest") == F.count("*")
    )
    is_repeated = F.count("*") > F.when(
        F.every("short"), max_short_occurrences
    ).otherwise(1)
    # Duplicate rows count as one document and must not inflate a short line's frequency.
    countable_units = units.filter(~F.col("short")).union(
        units.filter(F.col("short")).distinct()
    )
    groups = (
        countable_units.groupBy("group")
        .agg(
            F.min(sort_key).alias("earliest"),
            digests_match.alias("settled"),
            is_repeated.alias("repeats"),
        )
        .filter(F.col("repeats") | ~F.col("settled"))
    )
    joined = salted_lookup(
        units.drop("digest", "short"), materialize(groups), "group", "inner"
    )
    candidates = joined.filter(~F.col("settled") | (sort_key > F.col("earliest")))
    return materialize(candidates.select(*DOCUMENT_KEY, "start", "end", "settled"))


class _TextLayout:
    """Word and line offsets for a batch of texts, used to extract units."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = TokenizedTexts(texts)
        self.hashes = [RollingHash(self.words.hashes, base) for base in BASES]
        self.line_breaks = np.flatnonzero(self.words.characters == _LINE_BREAK)

    def line_bounds(self, by_paragraph: bool) -> np.ndarray:
        """Return the start offset of each line or paragraph, plus the end offset of the last."""
        bounds = np.concatenate([[0], self.line_breaks + 1])
        if not by_paragraph:
            return bounds
        is_blank = np.maximum.reduceat(self.words.characters, bounds[:-1]) <= _SPACE
        return np.union1d(bounds[1:][is_blank], self.words.character_bounds)

    def passage_bounds(
        self, start_words: np.ndarray, end_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to character ranges, extended to the next word or line break."""
        next_word = np.append(self.words.starts, len(self.words.characters))[end_words]
        next_break = self.line_breaks[
            np.searchsorted(self.line_breaks, self.words.ends[end_words - 1])
        ]
        return self.words.starts[start_words], np.minimum(next_word, next_break)

    def rows(
        self, groups, digests, starts, ends, null_mask=None, is_short=None
    ) -> tuple:
        """Return units in the format that `flat_map_texts` expects."""
        text_indices = np.searchsorted(self.words.character_bounds, starts, "right") - 1
        text_offsets = self.words.character_bounds[text_indices]
        digests = pa.array(digests.view(np.int64), mask=null_mask)
        is_short = np.zeros(len(starts), bool) if is_short is None else is_short
        return (
            text_indices,
            groups.view(np.int64),
            digests,
            starts - text_offsets,
            ends - text_offsets,
            is_short,
        )


def _extract_units(
    texts: Sequence[bytes], by_paragraph: bool, min_words: int, passage_words: int
) -> tuple:
    layout = _TextLayout(texts)
    bounds = layout.line_bounds(by_paragraph)
    word_bounds = np.searchsorted(layout.words.starts, bounds)
    word_counts = np.diff(word_bounds)
    lines = np.flatnonzero(word_counts)
    line_units = (
        *[
            hashes.between(word_bounds[lines], word_bounds[lines + 1])
            for hashes in layout.hashes
        ],
        bounds[lines],
        # Exclude the separator line break that follows each text.
        bounds[lines + 1] - np.isin(bounds[lines + 1], layout.words.character_bounds),
        np.zeros(len(lines), bool),
        word_counts[lines] < min_words,
    )
    # Anchors and lines use different hash bases, so they never share a group.
    anchor_words = max(passage_words // 3, 1)
    candidates = layout.hashes[1].sliding(anchor_words)
    runs = group_windows_by_anchor(
        candidates, layout.words.bounds, passage_words, anchor_words
    )
    word_ranges = runs.starts, runs.starts + runs.windows + passage_words - 1
    run_units = (
        runs.anchor_hashes,
        layout.hashes[0].between(*word_ranges),
        *layout.passage_bounds(*word_ranges),
        runs.recur,
        np.zeros(len(runs.starts), bool),
    )
    return layout.rows(*map(np.concatenate, zip(line_units, run_units)))


def _extract_passages(
    texts: Sequence[bytes], spans: pa.Array, passage_words: int
) -> tuple:
    """Return a unit for every window of `passage_words` words within each text's spans."""
    layout = _TextLayout(texts)
    text_offsets = np.repeat(
        layout.words.character_bounds[:-1], pc.list_value_length(spans)
    )
    start_words, end_words = (
        np.searchsorted(layout.words.starts, text_offsets + bound.to_numpy())
        for bound in spans.flatten().flatten()
    )
    span_indices, offsets = expand_group_indices(
        np.maximum(end_words - start_words - passage_words + 1, 0)
    )
    word_ranges = (
        start_words[span_indices] + offsets,
        start_words[span_indices] + offsets + passage_words,
    )
    digests = [hashes.between(*word_ranges) for hashes in layout.hashes]
    return layout.rows(*digests, *layout.passage_bounds(*word_ranges))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        span_bounds = (
            [field.to_pylist() for field in row.values.flatten()]
            for row in batch["spans"]
        )
        yield *(batch[name] for name in DOCUMENT_KEY), [
            merge_spans(zip(*pair)) for pair in span_bounds
        ]


def _remove_text_spans(texts: Sequence[bytes], spans: pa.Array) -> list[str | None]:
    """Remove each text's spans, returning null for unchanged texts to avoid serializing them."""
    pairs = zip(texts, spans.to_pylist())
    return [
        remove_spans(decode(text), text_spans) if text_spans else None
        for text, text_spans in pairs
    ]
