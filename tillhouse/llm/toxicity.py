"""Toxicity detection using a convolutional classifier with per-language thresholds.

A single model scores all languages from the text alone. Its confidence varies by language, so the
decision threshold is calibrated separately for each language using all of its labels.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    pack_input_columns,
    null_safe_join_key,
    text_or_empty,
)
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.text_cnn import TextCnn, fit_cnn, table_rows
from tillhouse.llm.training import sample_labelled_documents, filter_valid_labels
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    max_bytes_per_class: int = 16 << 20,
    steps: int = 600,
    seed: int = 0,
) -> TextCnn:
    """Train the CNN on a sample of full documents, where `label` 1 means toxic.

    Null labels, conflicting labels and labels for unknown documents are ignored, and identical
    texts are deduplicated. If either class is missing, the model classifies nothing as toxic.

    Args:
        labels: rows of `doc_id` and `label`.
        max_per_class: maximum number of documents sampled per class.
        max_bytes_per_class: maximum text bytes per class, limiting what is collected to the driver.
    """
    sample = sample_labelled_documents(docs, labels, max_per_class, max_bytes_per_class)
    rows = sample.select(text_or_empty().cast("binary"), "label").collect()
    examples = sorted((bytes(text), label) for text, label in rows)
    documents = [table_rows([text])[0] for text, _ in examples]
    return fit_cnn(
        documents, np.array([label for _, label in examples], int), steps, seed
    )


def score_toxicity(
    docs: DataFrame, model: TextCnn, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each row's full text and materialize the result.

    Null texts and texts with no words score 0, identical texts get the same score, and empty input
    gives empty output. The model has a fixed size, so it is broadcast and no shuffle is needed.

    Args:
        columns: the input columns to return. Defaults to all.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score = map_texts(
        spark, lambda texts: broadcast_model.value.probabilities(texts), "double"
    )
    try:
        scored = materialize(
            docs.select(
                pack_input_columns(docs, columns, ["score"]), score.alias("score")
            )
        )
    finally:
        broadcast_model.destroy()
    return scored.select("document.*", "score")


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return the `threshold` that maximises F1 over all labelled rows of each `lang`.

    Ties go to the threshold closest to the default. Null is treated as a separate language.
    Languages with fewer than `min_per_class` labels in either class are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scored.select("doc_id", "lang", score_bin.alias("step"))
        .join(filter_valid_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(
            F.struct(F.sum("label").alias("toxic"), F.count("*").alias("all")).alias(
                "counts"
            )
        )
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "counts"))).alias(
                "by_step"
            )
        )
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .select("lang", "step", F.try_element_at("by_step", "step").alias("counts"))
    )
    lang_window = Window.partitionBy("lang")
    running_window = lang_window.orderBy(F.desc("step"))
    toxic = F.sum("counts.toxic")
    labelled = F.sum("counts.all")
    all_toxic = toxic.over(lang_window)
    threshold_metrics = histogram.select(
        "lang",
        (F.col("step") / _THRESHOLD_STEPS).alias("threshold"),
        (
            2 * toxic.over(running_window) / (labelled.over(running_window) + all_toxic)
        ).alias("f1"),
        F.least(all_toxic, labelled.over(lang_window) - all_toxic).alias("fewest"),
    )
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        threshold_metrics.filter(
            (F.col("fewest") >= min_per_class) & (F.col("threshold") > 0)
        )
        .groupBy("lang")
        .agg(F.max_by("threshold", sort_key).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's language-specific `threshold` (or the default) and a `flagged` column."""
    by_language = thresholds.select(
        null_safe_join_key("lang").alias("language"), "threshold"
    )
    keyed_docs = scored.select(
        pack_input_columns(scored, None, ["threshold", "flagged"]),
        null_safe_join_key("lang").alias("language"),
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return lookup(keyed_docs, materialize(by_language), "language").select(
        "document.*",
        threshold.alias("threshold"),
        (F.col("document.score") >= threshold).alias("flagged"),
    )
