"""Shared classifier utilities for bounded, deterministic sampling of labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    key_columns,
    text_or_empty,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.scratch import materialize


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping other values and ids with both labels."""
    label = F.col("label").try_cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    max_bytes_per_class: int | None = None,
) -> DataFrame:
    """Sample full documents for training, returning `text`, `label` and the sort key `draw`.

    The texts with the lowest `draw` in each class are selected. `draw` is a hash of the text, so
    the sample is independent of ids and row order. Texts are deduplicated, so a large group of
    duplicates cannot dominate the sample.
    """
    candidates = materialize(
        docs.select(
            "doc_id", *key_columns(), F.octet_length(text_or_empty()).alias("size")
        )
        .join(filter_valid_labels(labels), "doc_id")
        .groupBy("text_hash", "size", "label")
        .agg(F.min("doc_rank").alias("doc_rank"))
        .withColumn("draw", F.col("text_hash"))
    )

    def sample_class(label: int) -> DataFrame:
        ranked = candidates.filter(F.col("label") == label).orderBy(
            "draw", *DOCUMENT_KEY
        )
        if max_bytes_per_class is None:
            return ranked.limit(max_per_class)
        ranked = ranked.filter(F.col("size") <= max_bytes_per_class).limit(
            max_per_class
        )
        with_totals = with_running_totals(
            ranked, ["draw", *DOCUMENT_KEY], {"bytes": F.col("size")}
        )
        return with_totals.filter(F.col("bytes") <= max_bytes_per_class)

    sampled_keys = union_all(map(sample_class, (0, 1))).select(
        *DOCUMENT_KEY, "label", "draw"
    )
    sample = join_on_document_key(
        docs.select("doc_id", "text"), F.broadcast(sampled_keys), "inner"
    )
    return sample.select("text", "label", "draw").distinct()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
