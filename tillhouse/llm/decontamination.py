"""Detect benchmark items that have leaked into a corpus.

A SimHash is computed for every document window of the same length as an item. All windows within a
Hamming radius of the item's SimHash are candidates, and each is verified by the exact weighted
similarity of its word shingles. A verbatim copy has distance zero regardless of case, punctuation
and spacing, so it is never missed. An edited copy is missed if its fingerprint falls outside the
radius. Windows that share no shingle with the benchmark cannot pass verification and are skipped.

The benchmark is broadcast to the executors in blocks of bounded size. Each block requires one
shuffle-free pass over the documents.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY, join_on_document_key, text_or_empty
from tillhouse.llm.tasks import flat_map_texts
from tillhouse.llm.window_search import (
    HammingIndex,
    BenchmarkMatcher,
    estimate_hamming_radius,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import is_broadcastable
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize

_LEAK_SCHEMA = "item_id bigint, similarity double, start int, end int"
# Number of index slots that use about as much memory in the matcher as one byte of text.
_SLOTS_PER_BYTE = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int | None = None,
    block_bytes: int = 4 << 20,
    piece_words: int | None = None,
) -> DataFrame:
    """Return one row per `DOCUMENT_KEY` and leaked `item_id`, with the best window's `similarity`.

    `start` and `end` are that window's character offsets; ties go to the first window. Items are
    deduplicated by text, keeping the lowest id. A document or item whose text is null or shorter
    than a shingle matches nothing. Duplicate rows count once.

    Args:
        items: benchmark rows with an integer `item_id` and a `text`.
        radius: maximum Hamming distance, out of 64 bits. The default is derived from
            `min_similarity` (15 for 0.8), giving about 97% recall for windows at exactly that
            similarity and higher recall above it.
        block_bytes: size limit for a benchmark block, which may be exceeded by one item.
        piece_words: also search for each item's word n-grams of this length, and report a leak if
            one appears verbatim in a text. Its `similarity` is measured against the whole item and
            may be arbitrarily low. An n-gram shared by several items in a block is attributed to
            the one with the lowest id.
    """
    radius = estimate_hamming_radius(min_similarity) if radius is None else radius
    leaks = []
    for item_ids, texts in _iter_benchmark_blocks(items, block_bytes, radius):
        matcher = BenchmarkMatcher(
            texts, shingle_words, radius, min_similarity, piece_words
        )
        leaks.append(_scan_for_leaks(docs, item_ids, matcher))
    return union_all(leaks).distinct()


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add a `contaminated` flag to every document, based on the output of `find_leaks`.

    `n_items` is the number of leaked items. `item_id`, `similarity`, `start` and `end` describe the
    most similar item, with ties broken by lowest id, and are null for a clean document.
    """
    leak = F.struct("item_id", "similarity", "start", "end")
    best_match = F.min_by(
        leak, F.struct(-F.col("similarity"), "item_id", "start", "end")
    )
    summary = leaks.groupBy(*DOCUMENT_KEY).agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        best_match.alias("closest"),
    )
    flagged = join_on_document_key(
        docs, summary.select(*DOCUMENT_KEY, "contaminated", "n_items", "closest.*")
    )
    return flagged.withColumns(
        {
            "contaminated": F.col("contaminated").isNotNull(),
            "n_items": F.zeroifnull("n_items"),
        }
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents matched by `find_leaks`. Small key sets are broadcast to avoid a shuffle."""
    leak_keys = materialize(leaks.select(*DOCUMENT_KEY).distinct())
    return join_on_document_key(
        docs,
        F.broadcast(leak_keys) if is_broadcastable(leak_keys) else leak_keys,
        "left_anti",
    )


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, radius: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the ids and texts of each benchmark block, or one empty block if there are no items."""
    unique_items = items.groupBy(text_or_empty().cast("binary").alias("text")).agg(
        F.min(F.col("item_id").cast("bigint")).alias("item_id")
    )
    item_size = (
        F.length("text") + HammingIndex.slots_per_entry(radius) // _SLOTS_PER_BYTE
    )
    with_offsets = with_running_totals(unique_items, ["text"], {"bytes": item_size})
    with_blocks = materialize(
        with_offsets.withColumn(
            "block", F.floor((F.col("bytes") - item_size) / block_bytes)
        )
    )
    for block in range((with_blocks.agg(F.max("block")).first()[0] or 0) + 1):
        rows = with_blocks.filter(F.col("block") == block).collect()
        rows.sort(key=lambda row: (row.item_id is None, row.item_id, row.text))
        if rows or block == 0:
            yield [row.item_id for row in rows], [bytes(row.text) for row in rows]


def _scan_for_leaks(
    docs: DataFrame, item_ids: Sequence[int], matcher: BenchmarkMatcher
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast((item_ids, matcher))

    def match_batch(texts: Sequence[bytes]) -> list[Sequence]:
        ids, block_matcher = broadcast_block.value
        matches = [
            (text_idx, ids[item_idx], *window)
            for text_idx, item_idx, *window in block_matcher.matches(texts)
        ]
        return list(zip(*matches)) or [()]

    try:
        return materialize(flat_map_texts(docs, match_batch, _LEAK_SCHEMA))
    finally:
        broadcast_block.destroy()
