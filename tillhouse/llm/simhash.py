"""Near-duplicate detection using SimHash (Charikar, 2002) with a generalised pigeonhole search.

Texts are read once and never shuffled. Exact duplicates share a fingerprint and only distinct
fingerprints are searched, so any number of duplicates costs the same as a single document.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm import pigeonhole
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    pack_input_columns,
    key_columns,
)
from tillhouse.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SLICE_BITS,
    ProbePlanner,
    to_bit_matrix,
    generate_flip_masks,
    to_bitmask,
)
from tillhouse.llm.tasks import map_batches, map_texts
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.sources.scratch import materialize

_SEED = 42
# Buckets with more distinct fingerprints than this skip pairwise comparison.
_HOT_BUCKET_THRESHOLD = 2048


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row with its 64-bit `fingerprint` and the `component_id` of its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    The `component_id` is the group's minimum `doc_id`, and is null only if all its ids are null.
    Null texts and texts without words have fingerprint zero and are matched like any other.
    Duplicate rows are all kept and share a group. Empty input returns an empty result.

    Args:
        columns: the input columns to return. They are shuffled once.
    """
    document = pack_input_columns(docs, columns, ("fingerprint", "component_id"))
    grouped = _assign_group_representatives(docs, shingle_words, max_distance, document)
    return grouped.select(
        "document.*", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the minimum `doc_id`, per `group_near_duplicates` group."""
    grouped = _assign_group_representatives(docs, shingle_words, max_distance)
    is_representative = F.struct(*DOCUMENT_KEY) == F.struct(
        *[F.col("first")[name].alias(name) for name in DOCUMENT_KEY]
    )
    key_counts = materialize(
        grouped.filter(is_representative).groupBy(*DOCUMENT_KEY).count()
    )
    unique_docs = join_on_document_key(
        docs, key_counts.filter(F.col("count") == 1).select(*DOCUMENT_KEY), "left_semi"
    )
    duplicate_keys = key_counts.filter(F.col("count") > 1).select(*DOCUMENT_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    # Rows with the same id and text may differ in other columns, so break ties deterministically.
    deduplicated = (
        join_on_document_key(docs, duplicate_keys, "left_semi")
        .select(F.struct("*").alias("document"), *key_columns())
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("document", F.col("document").cast("string")).alias("document"))
    )
    return unique_docs.union(deduplicated.select("document.*"))


def fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    simhashes = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *[words[shift:] for shift in range(min(shingle_words, len(words)))]
        )
        hashes = np.array(
            [xxh64_intdigest(b" ".join(shingle), _SEED) for shingle in shingles],
            np.uint64,
        )
        majority = 2 * to_bit_matrix(hashes).sum(axis=0, dtype=np.uint32) > len(hashes)
        simhashes[i] = np.packbits(majority, bitorder="little").view(np.int64)[0]
    return simhashes


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_threshold: int = _HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges connecting all fingerprints within `max_distance`.

    Each fingerprint is indexed by its value in every bit partition, and probes the values within
    its own thresholds. Fingerprints that belong to or probe a hot bucket are matched with each
    other by `_find_edges_by_bit_flips` instead, which preserves connectivity while bounding the
    number of comparisons per fingerprint.

    Args:
        fingerprints_df: a materialized DataFrame of distinct `fingerprint` values.
    """
    planner = _fit_planner(fingerprints_df, max_distance)
    masks = _to_mask_array([to_bitmask(partition) for partition in planner.partitions])
    indexed = fingerprints_df.select(
        "fingerprint", F.posexplode(masks).alias("part", "mask")
    ).select(
        "fingerprint",
        "part",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    probes = map_batches(
        fingerprints_df,
        partial(_generate_probes, planner),
        "fingerprint bigint, part int, value bigint",
    )
    bucket_key = ["part", "value"]
    hot_buckets = materialize(
        indexed.groupBy(bucket_key).count().filter(F.col("count") > hot_threshold)
    )
    if hot_buckets.isEmpty():
        return _find_verified_pairs(probes, indexed, max_distance)
    hot_rows = lookup(indexed.union(probes), hot_buckets, bucket_key, "left_semi")
    return _find_verified_pairs(
        probes, lookup(indexed, hot_buckets, bucket_key, "left_anti"), max_distance
    ).union(
        _find_edges_by_bit_flips(
            materialize(hot_rows.select("fingerprint").distinct()), max_distance
        )
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_columns: Column
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `fingerprint` and group representative.

    The representative's key and id are stored in the `first` column.
    """
    fingerprint = map_texts(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprinted = materialize(
        docs.select(
            "doc_id", *key_columns(), fingerprint.alias("fingerprint"), *extra_columns
        )
    )
    key_and_id = F.struct(*DOCUMENT_KEY, "doc_id")
    deduplicated = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(key_and_id).alias("first"))
    )
    edges = find_hamming_edges(deduplicated.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "root")
    with_roots = materialize(
        deduplicated.join(components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    assignments = salted_lookup(
        with_roots.drop("first"), representatives, "root", "inner"
    )
    return salted_lookup(fingerprinted, assignments, "fingerprint", "inner")


def _fit_planner(fingerprints_df: DataFrame, max_distance: int) -> ProbePlanner:
    """Fit a probe planner to the bit correlations and value frequencies of all fingerprints."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(float) @ bits.astype(float)

    def count_slice_values(bits: np.ndarray) -> np.ndarray:
        slice_values = [
            pigeonhole.compute_slice_values(bits, bit_slice) for bit_slice in bit_slices
        ]
        return np.array(
            [np.bincount(values, minlength=1 << SLICE_BITS) for values in slice_values]
        )

    total = fingerprints_df.count()
    cooccurrences = _sum_bit_statistics(
        fingerprints_df, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    num_partitions = pigeonhole.choose_partition_count(total, max_distance)
    partitions = pigeonhole.partition_bits_by_correlation(
        cooccurrences, total, num_partitions
    )
    bit_slices = pigeonhole.slice_partitions(partitions)
    histograms = _sum_bit_statistics(
        fingerprints_df, count_slice_values, (len(bit_slices), 1 << SLICE_BITS)
    )
    return ProbePlanner(partitions, histograms, max_distance)


def _sum_bit_statistics(
    fingerprints_df: DataFrame,
    count_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_func` to each batch's `to_bit_matrix` output and sum the fixed-shape results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            sums += count_func(to_bit_matrix(batch["fingerprint"].to_numpy())).astype(
                np.int64
            )
        yield np.flatnonzero(sums), sums[sums != 0]

    cell_totals = (
        map_batches(fingerprints_df, sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    totals = np.zeros(shape, np.int64)
    for cell, total in cell_totals.collect():
        totals.flat[cell] = total
    return totals


def _generate_probes(
    planner: ProbePlanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        queries = batch["fingerprint"].to_numpy()
        thresholds = planner.thresholds(queries)
        for partition_id, partition in enumerate(planner.partitions):
            for flip_mask in generate_flip_masks(
                partition, thresholds[:, partition_id].max(initial=-1)
            ):
                active_queries = queries[
                    thresholds[:, partition_id] >= flip_mask.bit_count()
                ]
                values = (
                    active_queries ^ _to_signed_int64(flip_mask)
                ) & _to_signed_int64(to_bitmask(partition))
                yield active_queries, np.full(
                    len(active_queries), partition_id, np.int32
                ), values


def _find_verified_pairs(
    probes: DataFrame, indexed: DataFrame, max_distance: int
) -> DataFrame:
    query = F.col("fingerprint")
    candidate = F.col("other")
    return (
        probes.join(
            indexed.withColumnRenamed("fingerprint", "other"), ["part", "value"]
        )
        .filter(
            (candidate < query)
            & (F.bit_count(query.bitwiseXOR(candidate)) <= max_distance)
        )
        .select("fingerprint", "other")
    )


def _find_edges_by_bit_flips(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Find edges with a meet-in-the-middle search, at a fixed cost per fingerprint.

    Every fingerprint within ceil(max_distance / 2) bits of a point is a near duplicate of every
    fingerprint within floor(max_distance / 2) bits of it. Linking the former to the minimum of
    the latter therefore yields the same connected components as linking all pairs.
    """

    def expand_neighbors(radius: int) -> DataFrame:
        with_flips = fingerprints_df.withColumn(
            "flip",
            F.explode(
                _to_mask_array(generate_flip_masks(range(FINGERPRINT_BITS), radius))
            ),
        )
        return with_flips.select(
            "fingerprint", F.expr("fingerprint ^ flip").alias("point")
        )

    representatives = (
        expand_neighbors(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        expand_neighbors(max_distance - max_distance // 2)
        .join(representatives, "point")
        .select("fingerprint", "other")
    )


def _to_mask_array(masks: Sequence[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{_to_signed_int64(value)}L' for value in masks)})"
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
