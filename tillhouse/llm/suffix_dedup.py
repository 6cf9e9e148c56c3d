"""Exact substring deduplication using a `SuffixIndex`.

The index rules out most of a corpus as unique. Runs whose sampled suffix has a match are extracted
as fragments and partitioned by that suffix. Each task sorts all suffixes of its fragments to the
full window length to determine exactly which windows are duplicated. Hot groups that are too large
for one task are split first: identical fragments are collapsed into counts, and the distinct ones
are re-anchored where they differ from the rest of the group.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    join_on_document_key,
    key_columns,
)
from tillhouse.llm.hashing import (
    AnchorRuns,
    RollingHash,
    group_windows_by_anchor,
    expand_group_indices,
)
from tillhouse.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from tillhouse.llm.suffix_index import (
    POSITION_COLUMNS,
    SuffixIndex,
    get_anchor_width,
    sample_suffixes,
)
from tillhouse.llm.tasks import map_batches, map_texts, flat_map_texts
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import top_n_per_group
from tillhouse.sources.scratch import materialize, scratch_folder, short_lived_shuffles

# If a suffix occurs more often than this in one level, its fragments are split across tasks.
_HOT_SUFFIX_THRESHOLD = 256
_FRAGMENTS_PER_STEP = 128
# Number of fragments sampled from a hot group to identify its common content.
_SAMPLES_PER_HOT_GROUP = 8


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Index the documents in batches and remove duplicate substrings of at least `min_bytes`.

    See `remove_indexed_duplicates` for the output. Increasing `batches` reduces the space needed
    for shuffles and does not affect the result.
    """
    spark = docs.sparkSession
    index = SuffixIndex(spark, scratch_folder(spark, "suffix-index"), min_bytes)
    batch_column = F.pmod(F.xxhash64(*key_columns()), F.lit(batches))
    with short_lived_shuffles(spark):
        for batch_id in range(batches):
            index.add(docs.filter(batch_column == batch_id))
        return remove_indexed_duplicates(docs, index)


def remove_indexed_duplicates(
    docs: DataFrame, index: SuffixIndex, hot_threshold: int = _HOT_SUFFIX_THRESHOLD
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` columns for each row's UTF-8 text.

    A byte is removed if it lies in a substring of `index.min_bytes` bytes that also occurs
    elsewhere, in the same text or another. Every occurrence is removed, including the first.
    Spans are maximal and use zero-based byte offsets. They may split a multi-byte character, so
    the result is binary. Null text is treated as empty, duplicate rows match each other, and empty
    input returns an empty result.

    Args:
        docs: all documents that were added to the index.
    """
    spark = docs.sparkSession
    min_bytes = index.min_bytes
    matched = flat_map_texts(
        join_on_document_key(docs.select("doc_id", "text"), index.unmatched()),
        partial(_extract_matched_fragments, min_bytes=min_bytes),
        "start int, prefix binary, content binary",
        "unique_runs",
    )
    group_key = F.xxhash64("prefix").alias("group")
    fragments = materialize(
        matched.select(
            *POSITION_COLUMNS, group_key, "content", F.lit(1).alias("copies")
        )
    )
    hot_groups = index.frequent_prefixes(hot_threshold).select(group_key)
    unique_ranges = _find_unique_window_ranges(
        _split_hot_groups(fragments, hot_groups, min_bytes, hot_threshold), min_bytes
    )
    # Subtract unique windows from the candidates to avoid mapping duplicates back to documents.
    candidates = fragments.select(
        *POSITION_COLUMNS, (F.length("content") - min_bytes + 1).alias("windows")
    )
    signed_ranges = candidates.withColumn("sign", F.lit(1)).union(
        unique_ranges.withColumn("sign", F.lit(-1))
    )
    ranges_by_document = signed_ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "windows", "sign")).alias("findings")
    )
    spans = map_batches(
        ranges_by_document,
        partial(_compute_duplicate_spans, min_bytes=min_bytes),
        f"{DOCUMENT_KEY_SCHEMA}, removed_spans {SPANS_TYPE}",
    )
    return join_on_document_key(docs, materialize(spans)).withColumns(
        {
            "removed_spans": F.coalesce("removed_spans", F.array().cast(SPANS_TYPE)),
            "kept_bytes": map_texts(
                spark, _remove_byte_spans, "binary", "removed_spans"
            ),
        }
    )


def _split_hot_groups(
    fragments: DataFrame, hot_groups: DataFrame, min_bytes: int, hot_threshold: int
) -> DataFrame:
    """Split hot groups into groups of bounded size, keeping identical windows together."""
    small_groups = []
    for split_func in (_split_at_rare_anchors, _split_into_windows):
        hot_groups = materialize(hot_groups)
        if hot_groups.isEmpty():
            break
        small_groups.append(lookup(fragments, hot_groups, "group", "left_anti"))
        deduplicated = materialize(
            _count_copies(lookup(fragments, hot_groups, "group", "left_semi"))
        )
        fragments = materialize(_count_copies(split_func(deduplicated, min_bytes)))
        hot_groups = (
            fragments.groupBy("group").count().filter(F.col("count") > hot_threshold)
        )
    return union_all([*small_groups, fragments])


def _split_at_rare_anchors(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Regroup by anchors that are absent from a sample of the hot group (cf. Jain et al., 2020).

    Fragments in a hot group are variants of one text, so these anchors fall where they differ.
    Any sample gives correct results, provided the whole group uses the same one.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _FRAGMENTS_PER_STEP):
                yield _extract_rare_anchor_runs(
                    batch[start : start + _FRAGMENTS_PER_STEP], min_bytes
                )

    sampled = top_n_per_group(
        fragments, ["group"], [F.xxhash64("content")], _SAMPLES_PER_HOT_GROUP
    )
    group_samples = materialize(
        sampled.groupBy("group").agg(F.collect_list("content").alias("examples"))
    )
    with_samples = lookup(
        fragments.sortWithinPartitions("group"), group_samples, "group", "inner"
    )
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, copies bigint, start int, group bigint, content binary"
    )
    return map_batches(with_samples, split_batches, schema)


def _split_into_windows(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Explode fragments into windows as a last resort, so each group holds one distinct window."""
    offset = F.explode(F.sequence(F.lit(0), F.length("content") - min_bytes))
    window = F.col("content").substr(F.col("offset") + 1, F.lit(min_bytes))
    return fragments.withColumn("offset", offset).withColumns(
        {
            "start": F.col("start") + F.col("offset"),
            "group": F.xxhash64(window),
            "content": window,
        }
    )


def _count_copies(fragments: DataFrame) -> DataFrame:
    position_aggs = [F.min(name).alias(name) for name in POSITION_COLUMNS]
    return fragments.groupBy("group", "content").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _find_unique_window_ranges(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Find ranges of windows that occur exactly once, using a suffix array per chunk of groups."""

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in _rebatch_by_group(batches):
            row_indices, offsets, window_counts = _find_unique_windows(chunk, min_bytes)
            *key, starts = (
                chunk[name].to_numpy()[row_indices] for name in POSITION_COLUMNS
            )
            yield *key, starts + offsets, window_counts

    partitioned = fragments.repartition("group").sortWithinPartitions("group")
    return map_batches(
        partitioned, find_ranges, f"{DOCUMENT_KEY_SCHEMA}, start int, windows int"
    )


def _extract_matched_fragments(
    texts: Sequence[bytes], unique_runs: pa.Array, min_bytes: int
) -> tuple:
    runs, offsets, prefixes = sample_suffixes(texts, min_bytes)
    counts = pc.list_value_length(unique_runs).fill_null(0).to_numpy()
    unique_run_keys = (
        np.repeat(np.arange(len(texts)), counts) << 32
        | unique_runs.flatten().to_numpy()
    )
    matched_indices = np.flatnonzero(
        ~np.isin(runs.owners << 32 | offsets, unique_run_keys, assume_unique=True)
    )
    matched_runs = AnchorRuns(*[field[matched_indices] for field in runs])
    contents = _extract_run_bytes(b"".join(texts), matched_runs, min_bytes)
    return (
        matched_runs.owners,
        offsets[matched_indices],
        prefixes.take(matched_indices),
        contents,
    )


def _extract_rare_anchor_runs(fragments: pa.RecordBatch, min_bytes: int) -> tuple:
    anchor_width = get_anchor_width(min_bytes)
    contents = fragments["content"].to_pylist()
    groups = fragments["group"].to_numpy()
    bounds = np.cumsum([0, *map(len, contents)])

    def compute_hashes(parts: Sequence[bytes]) -> np.ndarray:
        return RollingHash(np.frombuffer(b"".join(parts), np.uint8)).sliding(
            anchor_width
        )

    candidate_hashes = compute_hashes(contents)
    group_bounds = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
    for start, end in pairwise(group_bounds):
        group_hashes = candidate_hashes[bounds[start] : bounds[end]]
        # Anchors in the sample get the maximum hash, so windows with no other anchor share a group.
        group_hashes[
            np.isin(group_hashes, compute_hashes(fragments["examples"][start].as_py()))
        ] = np.iinfo(np.uint64).max
    runs = group_windows_by_anchor(candidate_hashes, bounds, min_bytes, anchor_width)
    *passthrough_columns, starts = (
        fragments[name].to_numpy()[runs.owners]
        for name in (*DOCUMENT_KEY, "copies", "start")
    )
    return (
        *passthrough_columns,
        starts + runs.starts - bounds[runs.owners],
        groups[runs.owners] ^ runs.anchor_hashes.view(np.int64),
        _extract_run_bytes(b"".join(contents), runs, min_bytes),
    )


def _extract_run_bytes(content: bytes, runs: AnchorRuns, min_bytes: int) -> list[bytes]:
    ends = runs.starts + runs.windows + min_bytes - 1
    return [
        content[start:end] for start, end in zip(runs.starts.tolist(), ends.tolist())
    ]


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `group` into small chunks without splitting any group."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        groups = rows["group"].to_numpy()
        split_points = np.unique(
            np.searchsorted(groups, groups[::_FRAGMENTS_PER_STEP])
        ).tolist() or [0]
        yield from (rows[start:end] for start, end in pairwise(split_points))
        pending = rows[split_points[-1] :]
    if pending is not None and len(pending):
        yield pending


def _find_unique_windows(
    fragments: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, offset and length of each range of windows unique in this batch."""
    encoded = fragments["content"].dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    distinct_contents = encoded.dictionary.to_pylist()
    copy_counts = np.bincount(content_ids, fragments["copies"].to_numpy())
    bounds = np.cumsum([0, *map(len, distinct_contents)])
    window_content_ids, offsets = expand_group_indices(np.diff(bounds) - min_bytes + 1)

    content = np.frombuffer(b"".join(distinct_contents), np.uint8)
    windows = sliding_window_view(content, min_bytes)[
        bounds[window_content_ids] + offsets
    ]
    windows = windows.view(f"S{min_bytes}").ravel()
    suffix_array = windows.argsort()
    sorted_windows = windows[suffix_array]
    equals_next = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
    is_unique = copy_counts[window_content_ids] == 1
    is_unique[suffix_array[np.concatenate([equals_next, equals_next + 1])]] = False

    continues_range = is_unique & np.roll(is_unique, 1) & (offsets > 0)
    range_starts = np.flatnonzero(is_unique & ~continues_range)
    range_ends = np.flatnonzero(is_unique & ~np.roll(continues_range, -1))
    row_indices = np.unique(content_ids, return_index=True)[1]
    return (
        row_indices[window_content_ids[range_starts]],
        offsets[range_starts],
        range_ends - range_starts + 1,
    )


def _compute_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple]:
    """Convert each document's signed window ranges into byte spans of duplicated content."""

    def to_spans(signed_ranges: pa.StructArray) -> list[tuple[int, int]]:
        starts, window_counts, signs = (
            field.to_numpy() for field in signed_ranges.flatten()
        )
        endpoints, inverse = np.unique(
            np.concatenate([starts, starts + window_counts]), return_inverse=True
        )
        duplicate_indices = np.flatnonzero(
            np.bincount(inverse, np.concatenate([signs, -signs])).cumsum() > 0
        )
        ends = endpoints[duplicate_indices + 1] + min_bytes - 1
        return merge_spans(zip(endpoints[duplicate_indices].tolist(), ends.tolist()))

    for batch in batches:
        yield *(batch[name] for name in DOCUMENT_KEY), [
            to_spans(row.values) for row in batch["findings"]
        ]


def _remove_byte_spans(texts: Sequence[bytes], spans: pa.Array) -> list[bytes]:
    return [
        remove_spans(text, text_spans)
        for text, text_spans in zip(texts, spans.to_pylist())
    ]
