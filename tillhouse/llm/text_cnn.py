"""A small convolutional text classifier (Kim, 2014) with hashed word embeddings.

A word's embedding is the sum of the table rows indexed by the hashes of the word and its stems, so
no vocabulary is needed and the model generalises to unseen inflections. Convolutional filters of
several widths are followed by max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.training import sigmoid
from tillhouse.llm.words import TokenizedTexts

FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 16
_DIMENSIONS = 8
_TABLE_BITS = 20
_STEM_LENGTHS = (3, 4, 6)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Embedding 0 is fixed at zero. Texts are padded with it so that every word starts a window.
_PADDING = 0
_WINDOWS_PER_STEP = 1 << 13
_TEXTS_PER_CLASS_AND_STEP = 8
_LEARNING_RATE = 0.03
# Smoothing pseudo-count, and the document frequency at which an embedding's learning rate halves.
_SMOOTHING_DOCUMENTS = 10
_HALF_TRUST_DOCUMENTS = 50


@dataclass
class TextCnn:
    """The model parameters and forward pass.

    Attributes:
        filters: shape `[max filter width * embedding dim, filters]`, zero beyond a filter's width.
    """

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each full text, or 0 if it has no words."""
        documents = table_rows(texts)
        log_odds = self.log_odds(self.pool(documents)[0])
        return np.where(
            [len(doc) >= _MAX_FILTER_WIDTH for doc in documents], sigmoid(log_odds), 0.0
        )

    def pool(self, documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each document and filter."""
        max_activations = np.full(
            (len(documents), len(self.output)), -np.inf, np.float32
        )
        max_positions = np.zeros(max_activations.shape, np.int64)
        filter_indices = np.arange(len(self.output))
        for doc, doc_max, doc_positions in zip(
            documents, max_activations, max_positions
        ):
            for start in range(0, len(doc) - _MAX_FILTER_WIDTH + 1, _WINDOWS_PER_STEP):
                chunk = doc[start : start + _WINDOWS_PER_STEP + _MAX_FILTER_WIDTH - 1]
                embeddings = self.table.take(chunk.T, axis=0).sum(axis=0)
                num_windows = len(embeddings) - _MAX_FILTER_WIDTH + 1
                windows = np.hstack(
                    [
                        embeddings[shift : shift + num_windows]
                        for shift in range(_MAX_FILTER_WIDTH)
                    ]
                )
                activations = self.filters.T @ windows.T
                argmax = activations.argmax(axis=1)
                np.copyto(
                    doc_positions,
                    start + argmax,
                    where=activations[filter_indices, argmax] > doc_max,
                )
                np.maximum(doc_max, activations[filter_indices, argmax], out=doc_max)
        return np.maximum(max_activations + self.filter_bias, 0), max_positions

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        """Compute the output layer's logits from the pooled activations."""
        return (pooled * self.output).sum(axis=1, dtype=float) + self.output_bias


def table_rows(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Encode each text as the embedding table indices of its words, followed by padding."""
    words = TokenizedTexts(texts)
    # Odd multipliers stop a short word's hash from colliding with its identically spelled stems.
    stems = [
        words.stem_hashes(length) * np.uint64(2 * length + 1)
        for length in _STEM_LENGTHS
    ]
    hashes = np.column_stack([words.hashes, *stems])
    embedding_ids = np.full(
        (len(hashes) + (_MAX_FILTER_WIDTH - 1) * len(texts), hashes.shape[1]),
        _PADDING,
        np.int32,
    )
    embedding_ids[np.arange(len(hashes)) + (_MAX_FILTER_WIDTH - 1) * words.owners] = (
        np.maximum(hashes >> np.uint64(64 - _TABLE_BITS), 1)
    )
    return np.split(
        embedding_ids,
        words.bounds[1:] + (_MAX_FILTER_WIDTH - 1) * np.arange(1, len(texts) + 1),
    )[:-1]


def fit_cnn(
    documents: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> TextCnn:
    """Train on the output of `table_rows` using AdaGrad and class-balanced mini-batches.

    If either class is missing, training is skipped and the model gives every text a low score.
    """
    rng = np.random.default_rng(seed)
    doc_counts = np.zeros((2, 1 << _TABLE_BITS))
    for embedding_ids, label in zip(documents, labels):
        doc_counts[label, embedding_ids.ravel()] += 1
    doc_counts[:, _PADDING] = 0
    model = _init_model(doc_counts, rng)
    has_words = np.array([len(doc) >= _MAX_FILTER_WIDTH for doc in documents], bool)
    class_indices = [np.flatnonzero(has_words & (labels == label)) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output[:] = 0
        return model

    dense_params = [model.filters, model.filter_bias, model.output, model.output_bias]
    dense_accumulators = [np.full_like(param, 1e-3) for param in dense_params]
    embedding_accumulators = np.full((len(model.table), 1), 1e-2, np.float32)
    embedding_rates = _LEARNING_RATE * _compute_update_scales(doc_counts)
    for _ in range(steps):
        batch = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_CLASS_AND_STEP)
                for indices in class_indices
            ]
        )
        dense_grads, embedding_ids, embedding_grads = _compute_gradients(
            model, [documents[i] for i in batch], labels[batch]
        )
        for param, accumulator, grad in zip(
            dense_params, dense_accumulators, dense_grads
        ):
            accumulator += grad**2
            param -= _LEARNING_RATE * grad / np.sqrt(accumulator)
        np.add.at(
            embedding_accumulators,
            embedding_ids,
            (embedding_grads**2).sum(axis=1, keepdims=True),
        )
        np.subtract.at(
            model.table,
            embedding_ids,
            embedding_rates[embedding_ids]
            * embedding_grads
            / np.sqrt(embedding_accumulators[embedding_ids]),
        )
    return model


def _compute_gradients(
    model: TextCnn, documents: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the mean logistic loss for the dense layers and active embeddings."""
    pooled, max_positions = model.pool(documents)
    logit_grads = (sigmoid(model.log_odds(pooled)) - labels) / len(labels)
    # Max pooling backpropagates each filter's gradient through its argmax window only.
    activation_grads = logit_grads[:, None] * model.output * (pooled > 0)
    embedding_ids = np.array(
        [
            doc[positions[:, None] + np.arange(_MAX_FILTER_WIDTH)]
            for doc, positions in zip(documents, max_positions)
        ]
    )
    windows = model.table[embedding_ids].sum(axis=3).reshape(*max_positions.shape, -1)
    window_grads = (activation_grads[:, :, None] * model.filters.T).reshape(
        -1, _DIMENSIONS
    )
    dense_grads = [
        np.einsum("df,dfw->wf", activation_grads, windows) * _build_filter_mask(),
        activation_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        embedding_ids.ravel(),
        window_grads.repeat(embedding_ids.shape[3], axis=0).astype(np.float32),
    )


def _init_model(doc_counts: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """Initialise the model with filters that activate on words associated with label 1.

    Max pooling updates only one word out of hundreds at a time, so with uninformative embeddings
    the model tends to overfit to rare words instead of finding predictive ones. To avoid this,
    each embedding's first dimension starts from its naive Bayes log-count ratio (Wang and Manning,
    2012).

    Args:
        doc_counts: the document frequency for each label and embedding table row.
    """
    class_priors = (doc_counts.sum(axis=1, keepdims=True) + 1) / (doc_counts.sum() + 2)
    smoothed = doc_counts + _SMOOTHING_DOCUMENTS * class_priors
    log_ratio = np.log(smoothed[1] / class_priors[1] * class_priors[0] / smoothed[0])
    table = rng.standard_normal((1 << _TABLE_BITS, _DIMENSIONS), np.float32)
    table *= 0.3 * _compute_update_scales(doc_counts)
    table[:, 0] = 0.5 * np.maximum(log_ratio, 0)

    filters = rng.normal(0, 0.2, _build_filter_mask().shape)
    filters[::_DIMENSIONS] += 0.3
    num_filters = filters.shape[1]
    output_weights = np.resize([0.1, 0.1, 0.1, -0.1], num_filters)
    filters[::_DIMENSIONS, output_weights < 0] = 0
    dense_params = (
        filters * _build_filter_mask(),
        np.zeros(num_filters),
        output_weights,
        np.array([-3.0]),
    )
    return TextCnn(table, *[param.astype(np.float32) for param in dense_params])


def _compute_update_scales(doc_counts: np.ndarray) -> np.ndarray:
    """Return each embedding's update scale in [0, 1), damping rare ones to limit overfitting."""
    doc_frequency = doc_counts.sum(axis=0, dtype=np.float32)[:, None]
    return doc_frequency / (doc_frequency + _HALF_TRUST_DOCUMENTS)


def _build_filter_mask() -> np.ndarray:
    word_offsets = np.arange(_MAX_FILTER_WIDTH * _DIMENSIONS) // _DIMENSIONS
    return word_offsets[:, None] < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
