"""A quality classifier trained on pairwise comparisons (Bradley and Terry, 1952).

The probability that one document is preferred to another is the sigmoid of the difference in
their strengths, where strength is a linear function of text features. Documents are accepted if
their strength reaches a corpus-wide quantile.
"""

import math
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import pack_input_columns
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.training import sample_labelled_documents, sigmoid
from tillhouse.llm.words import CODE_POINTS, TokenizedTexts
from tillhouse.sources.scratch import materialize

# Characters are classified by these sets, falling back to the first matching Unicode category.
_CHARACTER_SETS = ("\n", " \t\r", ".,;:", "!?")
_UNICODE_CATEGORIES = (("Lu",), ("L", "M"), ("N",), ("P", "S"), ("",))
_NUM_CHARACTER_CLASSES = len(_CHARACTER_SETS) + len(_UNICODE_CATEGORIES)
_REPEAT_WIDTHS = (1, 2, 5)

# Clipping limit and histogram bin width for strengths, which are log-odds.
_STRONGEST, _BIN = 30.0, 1 / 256
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """A linear model of a text's strength: the log-odds that it is high quality."""

    lowest: np.ndarray
    highest: np.ndarray
    weights: np.ndarray
    offset: float

    def strengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's strength, clipping features to the range seen in training."""
        features = extract_text_features(texts)
        strengths = (features.clip(self.lowest, self.highest) * self.weights).sum(
            axis=1
        )
        has_words = features[:, 0] > 0
        return np.where(has_words, strengths + self.offset, -np.inf).clip(
            -_STRONGEST, _STRONGEST
        )


def classify_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    threshold: float = 0.3,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `score` from 0 to 1, and mark rows that score at least `threshold` as `accepted`.

    Scores are the ranker's probabilities, with the smallest log-odds shift that makes `threshold`
    their `reject_share` quantile over all rows. Ties at the quantile are all accepted, so identical
    texts get the same result. Null texts and texts with no words have the lowest strength. Empty
    input returns an empty result.

    Args:
        reject_share: the fraction of rows to reject. Defaults to the ranker's expected fraction of
            bad documents in `docs`, capped so that none predicted to be good are rejected.
        columns: the input columns to return. Defaults to all.
    """
    strength = map_texts(docs.sparkSession, ranker.strengths, "double")
    scored = materialize(
        docs.select(
            pack_input_columns(docs, columns, ("score", "accepted")),
            strength.alias("strength"),
        )
    )
    histogram = dict(
        scored.groupBy(F.floor(F.col("strength") / _BIN)).count().collect()
    )
    threshold_logit = math.log(threshold / (1 - threshold))
    shift = threshold_logit - _quantile(
        histogram, reject_share, nearest=threshold_logit
    )
    score = 1 / (1 + F.exp(-(F.col("strength") + shift)))
    return scored.select(
        "document.*", score.alias("score"), (score >= threshold).alias("accepted")
    )


def train_ranker(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_pairs: int = 50_000,
) -> QualityRanker:
    """Train on pairs in which a document with `label` 1 is preferred to one with `label` 0.

    Null labels, conflicting labels and labels for unknown documents are ignored. If either class
    is missing there are no pairs, and all texts with words are scored as equally good.

    Args:
        labels: rows of `doc_id` and `label`.
        max_per_class: the maximum sample size per class. Only features are collected, not texts.
        max_pairs: the maximum number of pairs to draw from the sample.
    """
    features = map_texts(docs.sparkSession, _extract_feature_lists, "array<double>")
    sample = sample_labelled_documents(docs, labels, max_per_class)
    rows = sorted(sample.select("draw", "label", features.alias("features")).collect())
    is_good = np.array([row.label == 1 for row in rows], bool)
    if is_good.all() or not is_good.any():
        return QualityRanker(*np.zeros((3, 1)), offset=_STRONGEST / 2)

    feature_matrix = np.array([row.features for row in rows])
    scale = np.maximum(feature_matrix.std(axis=0), 1e-3)
    rng = np.random.default_rng(0)
    num_pairs = min(max_pairs, is_good.sum() * (~is_good).sum())
    winners, losers = (
        rng.choice(feature_matrix[mask], num_pairs) for mask in (is_good, ~is_good)
    )
    # Scale the penalty, since a document appears in many pairs but is only one observation.
    weights = (
        fit_preferences(winners / scale, losers / scale, penalty=num_pairs / len(rows))
        / scale
    )

    # Comparisons identify strengths only up to a constant, so calibrate them against the labels.
    strengths = feature_matrix @ weights
    centred = np.column_stack([strengths - strengths.mean(), np.ones(len(rows))])
    slope, offset = _fit_logistic(
        centred * np.where(is_good, 1, -1)[:, None], penalty=0.1
    )
    offset -= slope * strengths.mean()
    return QualityRanker(
        feature_matrix.min(axis=0),
        feature_matrix.max(axis=0),
        slope * weights,
        float(offset),
    )


def fit_preferences(
    winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised Bradley-Terry feature weights to winner/loser pairs."""
    return _fit_logistic(winners - losers, penalty)


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a row of document-level, vocabulary-independent features for each text."""
    words = TokenizedTexts(texts)
    num_texts = len(texts)
    char_counts = np.diff(words.character_bounds)
    word_counts = np.diff(words.bounds)

    def average_per_word(
        text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, values, minlength=num_texts) / np.maximum(
            word_counts, 1
        )

    def compute_repeat_rate(width: int) -> np.ndarray:
        hashes, start_words = words.shingles(width)
        # Pack the text index into the high bits, so a single sort covers all texts.
        low_bits = np.uint64(64 - num_texts.bit_length())
        text_indices = words.owners[start_words].astype(np.uint64)
        keys = np.sort(
            text_indices << low_bits | hashes >> np.uint64(num_texts.bit_length())
        )
        return average_per_word(
            (keys[1:][keys[1:] == keys[:-1]] >> low_bits).astype(np.int64)
        )

    char_classes = _build_character_class_table().take(words.characters, mode="clip")
    flat_indices = (
        np.repeat(np.arange(num_texts) * _NUM_CHARACTER_CLASSES, char_counts)
        + char_classes
    )
    word_lengths = words.ends - words.starts
    ratios = np.column_stack(
        [
            np.bincount(
                flat_indices, minlength=num_texts * _NUM_CHARACTER_CLASSES
            ).reshape(num_texts, _NUM_CHARACTER_CLASSES)
            / char_counts[:, None],
            average_per_word(words.owners[word_lengths <= 3]),
            average_per_word(words.owners[word_lengths >= 12]),
            *map(compute_repeat_rate, _REPEAT_WIDTHS),
        ]
    )
    mean_length = average_per_word(words.owners, word_lengths)
    return np.column_stack(
        [np.log1p(word_counts), np.log1p(mean_length), ratios, np.sqrt(ratios)]
    )


def _extract_feature_lists(texts: Sequence[bytes]) -> list[list[float]]:
    return extract_text_features(texts).tolist()


def _fit_logistic(features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, treating every row as positive."""
    weights = np.zeros(features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ candidate).sum()
            + penalty * candidate @ candidate / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        residuals = sigmoid(-features @ weights)
        hessian = (
            features.T * (residuals * (1 - residuals))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ residuals - penalty * weights)
        if np.abs(step).max() < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def _quantile(
    histogram: Mapping[int, int], reject_share: float | None, nearest: float
) -> float:
    """Return the strength closest to `nearest` that has `reject_share` of the rows below it."""
    bins = np.array(sorted(histogram), int)
    counts = np.array([histogram[bin_id] for bin_id in bins], float)
    expected_bad = min(counts @ sigmoid(-_BIN * (bins + 0.5)), counts[bins < 0].sum())
    reject_count = expected_bad if reject_share is None else reject_share * counts.sum()
    cutoff_index = np.searchsorted(counts.cumsum(), round(reject_count), "right")
    lower_bound = _BIN * (bins[cutoff_index - 1] + 1) if cutoff_index else -np.inf
    upper_bound = _BIN * bins[cutoff_index] if cutoff_index < len(bins) else np.inf
    # Subtract an epsilon so rounding cannot push a strength on a bin edge below the cutoff.
    return float(np.clip(nearest, lower_bound, upper_bound)) - 1e-9


@cache
def _build_character_class_table() -> np.ndarray:
    @cache
    def get_char_class(category: str) -> int:
        return [
            category.startswith(prefixes) for prefixes in _UNICODE_CATEGORIES
        ].index(True)

    categories = map(unicodedata.category, map(chr, range(CODE_POINTS)))
    char_classes = np.fromiter(map(get_char_class, categories), np.uint8)
    for char_class, characters in enumerate(
        _CHARACTER_SETS, start=len(_UNICODE_CATEGORIES)
    ):
        char_classes[list(map(ord, characters))] = char_class
    return char_classes
