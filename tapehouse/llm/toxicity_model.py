"""Toxicity classifier: a recurrent network over sliding windows of word and character n-gram embeddings.

The odds that a text is toxic are the summed odds of its top-k highest-scoring windows. Clean text therefore never
dilutes a toxic passage, and weak signals accumulate. Labels are per document, so training uses the same top-k windows.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.batches import (
    TokenisedTexts,
    get_bytes_and_offsets,
    sizes_to_offsets,
    split_words,
    expand_ranges,
    iter_text_slices,
    split_ranges_by_weight,
)
from tapehouse.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)

WINDOW_SIZE = 32
WINDOW_STRIDE = 24
TOP_K_WINDOWS = 4

_WIDTH, _HIDDEN, _KEYS = 8, 12, 8
_NGRAM_BYTES = (4, 6)
_NGRAM_HASH_BITS = 18
_GRAMS_AT_ONCE = 2**18
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_STEP = 32
_DROPOUT = 0.15
_CONFIDENT_LOGIT = 5.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each step uses a mini-batch with equal numbers of toxic and clean texts.

    `label_noise` is the fraction of toxic labels expected to be wrong, which the loss is adjusted to tolerate.
    """

    steps: int = 300
    rate: float = 0.02
    embedding_rate: float = 0.3
    label_noise: float = 0.1
    seed: int = 0


class _WordFeatures(NamedTuple):
    """Input features of distinct words: each word's embedding row index and its hashed character n-grams."""

    rows: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> _WordFeatures:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return _WordFeatures(
            self.rows[indices],
            self.grams[expand_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass
class ToxicityModel:
    """Classifier bounded in size by `vocabulary` and the fixed n-gram table. The last word vector is for OOV words."""

    vocabulary: pa.Array
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a binary array is toxic. A text without words scores zero."""
        scores = np.zeros(len(texts))
        for text_slice in iter_text_slices(texts):
            words = _read(texts[text_slice])
            windows, bounds = _build_windows(words.codes, words.offsets)
            logits = self.window_logits(
                self.embed(_featurize_words(words.distinct, self.vocabulary)), windows
            )
            top_indices, bounds = _top_window_indices(logits, bounds)
            pooled = np.logaddexp.reduceat(
                logits[top_indices], bounds[:-1], dtype=np.float64
            )
            scores[text_slice] = sigmoid(pooled) * (np.diff(words.offsets) > 0)
        return scores

    def embed(self, features: _WordFeatures) -> np.ndarray:
        """Concatenate each word's embedding with its pooled n-gram embeddings, and append a zero row for padding."""
        embeddings = np.zeros((len(features.rows) + 1, 2 * _WIDTH), np.float32)
        embeddings[:-1, :_WIDTH] = self.word_vectors[features.rows]
        for start in range(0, len(features.grams), _GRAMS_AT_ONCE):
            vectors = self.gram_vectors.take(
                features.grams[start : start + _GRAMS_AT_ONCE], axis=0
            )
            first, last = (
                np.searchsorted(
                    features.offsets, [start, start + len(vectors) - 1], side="right"
                )
                - 1
            )
            word_starts = np.maximum(features.offsets[first : last + 1] - start, 0)
            embeddings[first : last + 1, _WIDTH:] += np.add.reduceat(
                vectors, word_starts
            )
        embeddings[:-1, _WIDTH:] /= np.sqrt(np.diff(features.offsets))[:, None]
        return embeddings

    def window_logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, math.ceil(windows.shape[1] / _WINDOW_BATCH_SIZE), axis=1
        )
        return np.concatenate(
            [
                forward(self.weights, embeddings.take(batch, axis=0), batch >= 0)[0]
                for batch in batches
            ]
        )


def train(
    texts: pa.Array, labels: np.ndarray, vocabulary_size: int, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model to binary texts and boolean labels. If only one class is present, the model always predicts it."""
    rng = np.random.default_rng(config.seed)
    words = _read(texts)
    # Arrow would otherwise retain the memory used for tokenization for the lifetime of the process.
    pa.default_memory_pool().release_unused()
    doc_freqs = np.zeros(len(words.distinct), np.int32)
    for codes in np.split(words.codes, words.offsets[1:-1]):
        doc_freqs[codes] += 1
    most_frequent = np.argsort(-doc_freqs, kind="stable")[:vocabulary_size]
    vocabulary = words.distinct.take(most_frequent[doc_freqs[most_frequent] > 1])
    model = ToxicityModel(
        vocabulary,
        np.zeros((len(vocabulary) + 1, _WIDTH), np.float32),
        np.zeros((2**_NGRAM_HASH_BITS, _WIDTH), np.float32),
        init_weights(rng, 2 * _WIDTH, _HIDDEN, _KEYS),
    )
    indices_by_class = [
        np.flatnonzero((labels == label) & (np.diff(words.offsets) > 0))
        for label in (False, True)
    ]
    if not all(map(len, indices_by_class)):
        model.weights["output"][:] = 0
        model.weights["bias"][:] = (
            _CONFIDENT_LOGIT if len(indices_by_class[True]) else -_CONFIDENT_LOGIT
        )
        return model

    features = _featurize_words(words.distinct, vocabulary)
    _init_embeddings(model, words, features, labels)
    optimiser = Adam(model.weights)
    for step in range(config.steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in indices_by_class]
        )
        windows, bounds = _select_top_windows(model, words, features, batch_indices)
        token_mask = windows >= 0
        batch_features = features.take(windows[token_mask])
        # Dropout on the word embeddings forces the network to learn from the character n-grams as well.
        dropout_mask = np.ones((len(batch_features.rows), 2 * _WIDTH), np.float32)
        dropout_mask[rng.random(len(dropout_mask)) < _DROPOUT, :_WIDTH] = 0
        embedded = np.zeros((*windows.shape, 2 * _WIDTH), np.float32)
        embedded[token_mask] = model.embed(batch_features)[:-1] * dropout_mask

        logits, trace = forward(model.weights, embedded, token_mask, traced=True)
        d_logits = _loss_gradient(
            logits, bounds, labels[batch_indices], config.label_noise
        )
        gradients, d_embedded = backward(model.weights, trace, d_logits)
        decay = 1 - step / config.steps
        optimiser.step(gradients, config.rate * decay)
        _update_embeddings(
            model,
            batch_features,
            -config.embedding_rate * decay * d_embedded[token_mask] * dropout_mask,
        )
    return model


def _read(texts: pa.Array) -> TokenisedTexts:
    """Lowercase texts and tokenize on whitespace and punctuation, dictionary-encoding one slice at a time."""
    distinct = [pa.array([], pa.large_binary())]
    codes = [np.empty(0, np.int32)]
    sizes = []
    for text_slice in iter_text_slices(texts):
        lowered = (
            text.as_py().decode(errors="replace").lower().encode()
            for text in texts[text_slice]
        )
        words = split_words(
            pa.array(
                [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered],
                pa.large_binary(),
            )
        )
        codes.append(words.codes + sum(map(len, distinct)))
        distinct.append(words.distinct)
        sizes += np.diff(words.offsets).tolist()
    merged = pa.concat_arrays(distinct).dictionary_encode()
    return TokenisedTexts(
        merged.dictionary,
        merged.indices.to_numpy()[np.concatenate(codes)],
        sizes_to_offsets(sizes),
    )


def _featurize_words(words: pa.Array, vocabulary: pa.Array) -> _WordFeatures:
    word_ids = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    offsets = sizes_to_offsets(
        len(_NGRAM_BYTES) * _count_ngram_starts(pc.binary_length(words).to_numpy())
    )
    ngram_hashes = np.empty(offsets[-1], np.int32)
    for start, stop in split_ranges_by_weight(np.diff(offsets), _GRAMS_AT_ONCE):
        ngram_hashes[offsets[start] : offsets[stop]] = _hash_char_ngrams(
            words[start:stop]
        )
    return _WordFeatures(word_ids, ngram_hashes, offsets)


def _count_ngram_starts(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(lengths + 3 - min(_NGRAM_BYTES), 1)


def _hash_char_ngrams(words: pa.Array) -> np.ndarray:
    """Hash all byte n-grams of the words, using spaces as word boundary markers."""
    spaces = [pa.scalar(b" " * count, words.type) for count in (1, 8, 0)]
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(spaces[0], words, *spaces[1:])
    )
    starts = expand_ranges(
        offsets[:-1], _count_ngram_starts(pc.binary_length(words).to_numpy())
    )
    packed_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=1)[starts]
    hashes = [
        (packed_bytes & np.uint64(256**size - 1)) * _HASH_MULTIPLIER
        >> np.uint64(64 - _NGRAM_HASH_BITS)
        for size in _NGRAM_BYTES
    ]
    return np.stack(hashes, axis=1, dtype=np.int32, casting="unsafe").ravel()


def _build_windows(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of word codes, shaped (step, window) and padded with -1, and each text's window bounds."""
    last_starts = np.maximum(np.diff(offsets) - WINDOW_SIZE, 0)
    counts = 1 + (last_starts + WINDOW_STRIDE - 1) // WINDOW_STRIDE
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_ids] + np.minimum(
        WINDOW_STRIDE * expand_ranges(np.zeros_like(counts), counts),
        last_starts[text_ids],
    )
    positions = starts + np.arange(WINDOW_SIZE)[:, None]
    return np.append(codes, np.int32(-1))[
        np.where(positions < offsets[text_ids + 1], positions, -1)
    ], sizes_to_offsets(counts)


def _init_embeddings(
    model: ToxicityModel,
    words: TokenisedTexts,
    features: _WordFeatures,
    labels: np.ndarray,
) -> None:
    """Initialize each embedding from the posterior probability that its word or n-gram is a toxicity marker.

    This substitutes for pre-trained vectors. With random initialization, the model overfits a small sample instead of
    generalizing.
    """
    tables = (model.word_vectors, model.gram_vectors)
    doc_freqs = [np.zeros((2, len(table))) for table in tables]
    for codes, label in zip(
        np.split(words.codes, words.offsets[1:-1]), labels.astype(int)
    ):
        doc_features = features.take(codes)
        doc_freqs[0][label, doc_features.rows] += 1
        doc_freqs[1][label, doc_features.grams] += 1
    for table, (clean_freqs, toxic_freqs) in zip(tables, doc_freqs):
        # Assume that 1 in 1,000 features is a toxicity marker, and that 95% of the texts containing a marker are toxic.
        base_rate = min(
            toxic_freqs.sum() / (toxic_freqs.sum() + clean_freqs.sum()), 0.9
        )
        log_likelihood_ratio = toxic_freqs * math.log(
            0.95 / base_rate
        ) + clean_freqs * math.log(0.05 / (1 - base_rate))
        table[:, 0] = 2 * sigmoid(log_likelihood_ratio - math.log(1_000))


def _top_window_indices(
    logits: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's top-k windows by logit, and each text's bounds within those indices."""
    counts = np.diff(bounds)
    ranked = np.lexsort((-logits, np.repeat(np.arange(len(counts)), counts)))
    top_counts = np.minimum(counts, TOP_K_WINDOWS)
    return ranked[expand_ranges(bounds[:-1], top_counts)], sizes_to_offsets(top_counts)


def _select_top_windows(
    model: ToxicityModel,
    words: TokenisedTexts,
    features: _WordFeatures,
    text_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(words.offsets)[text_ids]
    unique_codes, codes = np.unique(
        words.codes[expand_ranges(words.offsets[text_ids], sizes)], return_inverse=True
    )
    windows, bounds = _build_windows(codes, sizes_to_offsets(sizes))
    top_indices, bounds = _top_window_indices(
        model.window_logits(model.embed(features.take(unique_codes)), windows), bounds
    )
    return np.append(unique_codes, -1)[windows[:, top_indices]], bounds


def _loss_gradient(
    logits: np.ndarray, bounds: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Return the gradient of the mean document-level cross-entropy with respect to each window's logit."""
    counts = np.diff(bounds)
    pooled = np.logaddexp.reduceat(logits, bounds[:-1])
    predicted = sigmoid(pooled)
    soft_labels = (
        labels * predicted / (predicted + max(label_noise, 1e-9) * (1 - predicted))
    )
    return (
        np.repeat(predicted - soft_labels, counts)
        * np.exp(logits - np.repeat(pooled, counts))
        / len(labels)
    )


def _update_embeddings(
    model: ToxicityModel, features: _WordFeatures, delta: np.ndarray
) -> None:
    sizes = np.diff(features.offsets)
    ngram_delta = delta[:, _WIDTH:] / np.sqrt(sizes, dtype=np.float32)[:, None]
    np.add.at(model.word_vectors, features.rows, delta[:, :_WIDTH])
    np.add.at(model.gram_vectors, features.grams, np.repeat(ngram_delta, sizes, axis=0))
