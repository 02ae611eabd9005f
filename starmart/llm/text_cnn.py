"""A convolutional text classifier in NumPy (Kim, "CNNs for Sentence Classification", 2014).

A word vector is the sum of the hashed embeddings of the word and its stems, so inflected forms
share parameters. Filters of several widths are convolved over the vectors, k-max pooling keeps
each filter's top responses across the whole text, and a logistic output layer combines them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from starmart.llm.batches import chunk_slices, ranges
from starmart.llm.words import Words, table_rows

EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOL_TOP_K = 3
STEM_LENGTHS = (4, 5, 6)

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_FILTER_WIDTHS = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
# Restricts each filter to its own kernel width within a maximum-width window.
_FILTER_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * _FILTER_WIDTHS[:, None]
)
_STEPS, _TEXTS_PER_CLASS = 300, 16
_DENSE_RATE = 0.01
_EMBEDDING_RATE = 2.5
_DROPOUT = 0.1


@dataclass
class TextCnn:
    """A text CNN over hashes seen in training. Unknown hashes share a final, all-zero embedding."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the positive-class probability for each text."""
        words = Words(texts)
        starts, ends, word_ids = words.distinct()
        vectors = self.embeddings[
            table_rows(self.hashes, hash_word_features(words, starts, ends))
        ].sum(axis=1)
        word_positions, text_offsets, padded_length = _padded_layout(words.counts)
        padded = np.zeros((padded_length, EMBEDDING_DIM))
        padded[word_positions] = vectors[word_ids]
        pooled = [
            maxima.T
            for maxima, _ in _k_max_pool(
                self.filters @ _sliding_windows(padded).T, text_offsets
            )
        ]
        return self.decide(self.activate(np.stack(pooled, axis=1))).round(9)

    def activate(self, pooled: np.ndarray) -> np.ndarray:
        """Add the filter biases and apply ReLU. `pooled` has shape (texts, top k, filters)."""
        return np.maximum(pooled + self.filter_biases, 0)

    def decide(self, hidden: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((hidden * self.weights).sum(axis=(1, 2)) + self.bias) / 2
        )


def fit_text_cnn(
    texts: Sequence[bytes], labels: Sequence[bool], prevalence: float
) -> TextCnn:
    """Train on class-balanced batches, then correct the bias for the true positive-class prior.

    Near-duplicate texts are deduplicated to avoid overfitting to their rare words. If either class
    has no examples, the model predicts `prevalence` for every text.
    """
    examples_by_class: tuple[dict, dict] = ({}, {})
    for chunk in chunk_slices(np.array([len(text) for text in texts])):
        words = Words(texts[chunk])
        hashes_by_text = np.split(
            hash_word_features(words, words.starts, words.ends),
            np.cumsum(words.counts)[:-1],
        )
        for hashes, label in zip(hashes_by_text, labels[chunk], strict=True):
            examples_by_class[label].setdefault(_min_hash(hashes[:, 0]), hashes)
    negatives, positives = (list(examples.values()) for examples in examples_by_class)

    rng = np.random.default_rng(0)
    model = _init_model(negatives, positives, rng)
    if negatives and positives:
        for text in negatives + positives:
            text[:] = table_rows(model.hashes, text)
        _train(model, [negatives, positives], rng)
    else:
        model.weights[:] = 0
    model.bias += np.log(prevalence / (1 - prevalence))
    return model


def hash_word_features(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the 32-bit hashes of each word and its prefix stems."""
    stems = [
        words.hashes(starts, np.minimum(starts + n, ends), kind=n) for n in STEM_LENGTHS
    ]
    return np.column_stack([words.hashes(starts, ends), *stems]).astype(np.uint32)


def _min_hash(word_hashes: np.ndarray) -> bytes:
    """Return the two smallest word trigram hashes, which near duplicates are likely to share."""
    shingles = word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:]
    return (np.sort(shingles)[:2] if len(shingles) else word_hashes).tobytes()


def _padded_layout(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return word positions, text offsets and total length, padded so no window spans two texts."""
    padded_lengths = word_counts + _MAX_KERNEL_WIDTH
    text_offsets = np.cumsum(padded_lengths) - padded_lengths
    return (
        ranges(text_offsets + _MAX_KERNEL_WIDTH, word_counts),
        text_offsets,
        padded_lengths.sum() + _MAX_KERNEL_WIDTH - 1,
    )


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Return one row of concatenated vectors for each maximum-width sliding window."""
    num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
    return np.hstack(
        [vectors[shift : shift + num_windows] for shift in range(_MAX_KERNEL_WIDTH)]
    )


def _k_max_pool(
    responses: np.ndarray, text_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top k responses per filter and text, largest first, with their position masks.

    The padding before each text has a response of 0, so pooled values are never negative.
    """
    window_counts = np.diff(text_offsets, append=responses.shape[1])
    for _ in range(POOL_TOP_K):
        maxima = np.maximum.reduceat(responses, text_offsets, axis=1)
        max_mask = responses > np.repeat(maxima - 1e-9, window_counts, axis=1)
        yield maxima, max_mask
        responses[max_mask] = 0


def _init_model(negatives: list, positives: list, rng: np.random.Generator) -> TextCnn:
    """Initialize from naive Bayes, since max pooling alone is slow to find discriminative words.

    The first embedding dimension is the hash's log odds in positive versus negative texts, counted
    over each text's distinct words, minus two standard errors. Hashes seen once get no embedding.
    """

    def distinct_word_features(features: np.ndarray) -> np.ndarray:
        return features[np.unique(features[:, 0], return_index=True)[1]].ravel()

    hashes_by_class = [
        np.sort(
            np.concatenate(
                [np.empty(0, np.uint32), *map(distinct_word_features, examples)]
            )
        )
        for examples in (negatives, positives)
    ]
    hashes, counts = np.unique(np.concatenate(hashes_by_class), return_counts=True)
    hashes = hashes[counts > 1]
    neg_counts, pos_counts = (
        class_hashes.searchsorted(hashes, "right")
        - class_hashes.searchsorted(hashes)
        + 0.5
        for class_hashes in hashes_by_class
    )
    log_odds = np.log(pos_counts / (len(hashes_by_class[1]) + 1)) - np.log(
        neg_counts / (len(hashes_by_class[0]) + 1)
    )

    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, EMBEDDING_DIM))
    embeddings[:-1, 0] = np.maximum(
        log_odds - 2 * np.sqrt(1 / pos_counts + 1 / neg_counts), 0
    )
    embeddings[-1] = 0
    filters = rng.normal(0, 0.3, _FILTER_MASK.shape)
    filters[:, ::EMBEDDING_DIM] = np.abs(filters[:, ::EMBEDDING_DIM])
    biases = np.zeros(len(filters))
    weights = np.full((POOL_TOP_K, len(filters)), 0.05)
    return TextCnn(
        hashes, embeddings, filters * _FILTER_MASK, biases, weights, np.zeros(1)
    )


def _train(
    model: TextCnn, examples_by_class: list[list[np.ndarray]], rng: np.random.Generator
) -> None:
    """Train the dense weights with Adam and the embeddings with SGD to keep rare words near zero.

    The embedding learning rate scales down with the epoch count to avoid overfitting small samples.
    """
    epochs = _STEPS * _TEXTS_PER_CLASS / min(map(len, examples_by_class))
    embedding_lr = _EMBEDDING_RATE / np.sqrt(max(epochs, 1))
    dense_params = [model.filters, model.filter_biases, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    labels = np.repeat([0, 1], _TEXTS_PER_CLASS)
    for step in range(1, _STEPS + 1):
        batch = [
            examples_by_class[label][rng.integers(len(examples_by_class[label]))]
            for label in labels
        ]
        masked_batch = [_apply_dropout(text, len(model.hashes), rng) for text in batch]
        dense_gradients, feature_ids, embedding_gradients = compute_gradients(
            model, masked_batch, labels
        )
        np.subtract.at(
            model.embeddings, feature_ids, embedding_lr * embedding_gradients
        )
        model.embeddings[-1] = 0
        for param, gradient, m, v in zip(
            dense_params, dense_gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= _DENSE_RATE * m / (1 - 0.9**step) / denominator


def _apply_dropout(
    feature_ids: np.ndarray, unknown_id: int, rng: np.random.Generator
) -> np.ndarray:
    """Mask random features and whole words so the model learns to predict from one word or stem."""
    draws = np.minimum(rng.random(feature_ids.shape), rng.random((len(feature_ids), 1)))
    return np.where(draws < _DROPOUT, unknown_id, feature_ids)


def compute_gradients(
    model: TextCnn, batch: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the mean log loss for texts encoded as per-word embedding indices.

    Returns the dense gradients, the embedding indices in the windows selected by pooling, and the
    gradients for those embeddings.
    """
    word_positions, text_offsets, padded_length = _padded_layout(
        np.array([len(feature_ids) for feature_ids in batch])
    )
    feature_ids = np.full((padded_length, 1 + len(STEM_LENGTHS)), len(model.hashes))
    feature_ids[word_positions] = np.concatenate(batch)
    windows = _sliding_windows(
        sum(model.embeddings.take(ids, axis=0) for ids in feature_ids.T)
    )
    top_indices = np.empty((len(batch), *model.weights.shape), np.int64)
    for rank, (_, max_mask) in enumerate(
        _k_max_pool(model.filters @ windows.T, text_offsets)
    ):
        top_indices[:, rank] = [
            text_mask.argmax(axis=1)
            for text_mask in np.split(max_mask, text_offsets[1:], axis=1)
        ]
    top_indices += text_offsets[:, None, None]
    hidden = model.activate((windows[top_indices] * model.filters).sum(axis=-1))

    logit_gradients = (model.decide(hidden) - labels)[:, None, None] / len(batch)
    pooled_gradients = (logit_gradients * model.weights * (hidden > 0))[..., None]
    dense_gradients = [
        (pooled_gradients * windows[top_indices]).sum(axis=(0, 1)) * _FILTER_MASK,
        pooled_gradients.sum(axis=(0, 1, 3)),
        (logit_gradients * hidden).sum(axis=0),
        logit_gradients.sum(axis=(0, 1)),
    ]
    embedding_gradients = (pooled_gradients * model.filters).reshape(
        *top_indices.shape, _MAX_KERNEL_WIDTH, 1, EMBEDDING_DIM
    )
    return (
        dense_gradients,
        feature_ids[top_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)],
        embedding_gradients,
    )
