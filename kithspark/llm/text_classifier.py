"""A document classifier that runs a recurrent network over all overlapping windows of a text.

Each word is represented by the sum of learned embeddings for the word and its character n-grams, so the
model generalizes to unseen spellings of a known stem. Labels apply to texts rather than windows, so
training uses multiple-instance learning: a text is represented by its window most likely to be positive.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithspark.llm.gru import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
    softmax,
)
from kithspark.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    counts_to_offsets,
    split_batches,
    mix64,
    concat_ranges,
)

# Character n-gram lengths in bytes. N-grams include the space on either side of the word.
GRAM_BYTES = (4, 6, 8)
# A word or n-gram gets a dedicated embedding if its log ratio and G-test show that it is far more common
# in positive texts. All other features are hashed into the shared embeddings.
MIN_LOG_RATIO = 2
MIN_EVIDENCE = 20
SHARED_VECTORS = 4096
# Shared embeddings are down-weighted so they learn more slowly; otherwise they overfit small training sets.
SHARED_WEIGHT = 0.15
# Inference batch size: large enough to amortize interpreter overhead, small enough to fit in the CPU cache.
WINDOWS_PER_PASS = 1024
# Each word expands to many n-grams, so feature extraction uses smaller chunks than other operations.
FEATURE_CHUNK_BYTES = 1 << 19
# Number of hash bits in the prefilter that lets out-of-vocabulary features skip the binary search.
PREFILTER_BITS = 20


class ClassifierConfig(NamedTuple):
    """Network and training hyperparameters. ``window`` and ``stride`` are measured in words."""

    window: int = 64
    stride: int = 48
    n_inputs: int = 8
    n_hidden: int = 8
    n_steps: int = 200
    texts_per_step: int = 32
    learning_rate: float = 0.03
    seed: int = 0


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in split_batches(
            [pa.record_batch({"text": texts})], FEATURE_CHUNK_BYTES
        )
    )


def _features(distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the words and their character n-grams, and the word id for each hash."""
    words = TokenizedTexts(distinct_words, ALPHANUMERIC_TABLE)
    data = np.append(words.data[-1], words.data)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    word_ids = np.arange(len(words), dtype=np.int32)
    hashes = [words.hashes()]
    feature_word_ids = [word_ids]
    for size in GRAM_BYTES:
        counts = np.maximum(words.ends - words.starts + 3 - size, 0)
        hashes.append(
            mix64(uint64_view[concat_ranges(words.starts, counts)] << (64 - 8 * size))
        )
        feature_word_ids.append(np.repeat(word_ids, counts))
    return np.concatenate(hashes), np.concatenate(feature_word_ids)


def _look_up(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted vocabulary and return the matches' indices in ``hashes`` and in ``vocabulary``."""
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - PREFILTER_BITS)] = True
    candidates = np.flatnonzero(
        prefilter[(hashes >> (64 - PREFILTER_BITS)).view(np.int64)]
    )
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == hashes[candidates]
    return candidates[is_match], vocab_indices[is_match]


def _count_feature_usage(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's feature hashes with the document frequency of the word each one came from."""
    for chunk in _chunk_texts(texts):
        words = _words(chunk)
        ids, distinct = words.encoded()
        pairs = np.sort(np.repeat(np.arange(len(chunk)), words.counts) << 32 | ids)
        doc_freqs = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF, minlength=len(distinct)
        )
        hashes, word_ids = _features(distinct)
        yield hashes, doc_freqs[word_ids]


def select_features(
    positive: pa.Array, negative: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of features that get a dedicated embedding, and their positive/negative log ratios."""
    candidates = np.zeros(0, np.uint64)
    pos_counts = np.zeros(0)
    for hashes, counts in _count_feature_usage(positive):
        candidates, indices = np.unique(
            np.append(candidates, hashes), return_inverse=True
        )
        pos_counts = np.bincount(indices, np.append(pos_counts, counts))
    n_pos, n_neg = pos_counts.sum() + 1, 1
    candidates = candidates[pos_counts > 2]
    pos_counts = pos_counts[pos_counts > 2]
    neg_counts = np.full(len(candidates), 0.1)
    for hashes, counts in _count_feature_usage(negative):
        matched, indices = _look_up(candidates, hashes)
        neg_counts += np.bincount(indices, counts[matched], len(candidates))
        n_neg += counts.sum()
    pooled = (pos_counts + neg_counts) / (n_pos + n_neg)
    log_ratio = np.log(pos_counts / n_pos) - np.log(neg_counts / n_neg)
    g_stat = 2 * (
        pos_counts * np.log(pos_counts / n_pos / pooled)
        + neg_counts * np.log(neg_counts / n_neg / pooled)
    )
    is_selected = (log_ratio >= MIN_LOG_RATIO) & (g_stat >= MIN_EVIDENCE)
    return candidates[is_selected], log_ratio[is_selected]


class TextWindows:
    """The overlapping windows of a batch of texts. A text with no words gets a single all-padding window.

    ``ids`` holds one row of word ids per window, with the highest id reserved for padding. The windows
    of text ``t`` start at row ``first[t]``.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: np.ndarray, settings: ClassifierConfig
    ):
        words = _words(texts)
        ids, distinct = words.encoded()
        counts = (
            -(-np.maximum(words.counts - settings.window, 0) // settings.stride) + 1
        )
        self.first = counts_to_offsets(counts)
        starts = (
            np.repeat(words.first[:-1], counts)
            + concat_ranges(0, counts) * settings.stride
        )
        positions = starts[:, None] + np.arange(settings.window)
        positions[positions >= np.repeat(words.first[1:], counts)[:, None]] = len(ids)
        self.ids = np.append(ids, np.int32(len(distinct)))[positions]

        features = [np.zeros(0, np.int32)]
        feature_weights = [np.zeros(0, np.float32)]
        counts = []
        for chunk in _chunk_texts(distinct):
            hashes, word_ids = _features(chunk)
            matched, vocab_indices = _look_up(vocabulary, hashes)
            counts.append(np.bincount(word_ids))
            rows = (hashes % np.uint64(SHARED_VECTORS)).astype(np.int32) + len(
                vocabulary
            )
            weights = (SHARED_WEIGHT / counts[-1]).astype(np.float32)[word_ids]
            rows[matched], weights[matched] = (
                vocab_indices,
                np.bincount(word_ids[matched])[word_ids[matched]] ** -0.5,
            )
            order = np.argsort(word_ids, kind="stable")
            features.append(rows[order])
            feature_weights.append(weights[order])
        self._features = np.concatenate(features)
        self._shares = np.concatenate(feature_weights)
        self._n_features = np.concatenate([*counts, [0]])
        self._first_feature = counts_to_offsets(self._n_features)

    def features_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word's index in ``ids``, the embedding row and the weight for each feature of these words."""
        counts = self._n_features[ids]
        entries = concat_ranges(self._first_feature[ids], counts)
        return (
            np.repeat(np.arange(len(ids)), counts),
            self._features[entries],
            self._shares[entries],
        )

    def word_vectors(self, embedding: np.ndarray) -> np.ndarray:
        """Return the input vector for each word id."""
        vectors = np.zeros((len(self._n_features), embedding.shape[1]), np.float32)
        for dim, column in enumerate(np.ascontiguousarray(embedding.T)):
            weighted = column.take(self._features) * self._shares
            vectors[:-1, dim] = np.add.reduceat(weighted, self._first_feature[:-2])
        return vectors


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    ).astype(np.float32)


class TextClassifier:
    """A trained network with a logistic calibration that maps a text's maximum window logit to its score."""

    def __init__(
        self,
        settings: ClassifierConfig,
        vocabulary: np.ndarray,
        weights: Weights,
        calibration: np.ndarray,
    ):
        self.settings = settings
        self.vocabulary = vocabulary
        self.weights = weights
        self.calibration = calibration

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's calibrated probability of being positive and its maximum uncalibrated window score."""
        summary = self._summary(TextWindows(texts, self.vocabulary, self.settings))
        return sigmoid(summary @ self.calibration), sigmoid(summary[:, 1])

    def _summary(self, windows: TextWindows) -> np.ndarray:
        """Return ``[1, max window logit]`` per text. Max pooling keeps benign content from diluting the score."""
        vectors = windows.word_vectors(self.weights["embedding"])
        batches = np.split(
            windows.ids, range(WINDOWS_PER_PASS, len(windows.ids), WINDOWS_PER_PASS)
        )
        logits = np.concatenate(
            [forward(self.weights, vectors.take(ids.T, axis=0)) for ids in batches]
        )
        logits = logits.astype(np.float64)
        offsets = windows.first[:-1]
        return np.column_stack(
            [np.ones(len(offsets)), np.maximum.reduceat(logits, offsets)]
        )

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        prior: float,
        settings: ClassifierConfig,
    ) -> Self:
        """Train on texts with boolean labels, where ``prior`` is the positive rate in the full population.

        If either class has no examples, the model predicts the prior for every text.
        """
        if not 0 < settings.stride <= settings.window:
            raise ValueError("stride must be from 1 to the window's length")
        rng = np.random.default_rng(settings.seed)
        vocabulary, log_ratios = select_features(
            texts.filter(labels), texts.filter(~labels)
        )
        weights = init_weights(settings.n_inputs, settings.n_hidden, rng)
        # Initialize one dimension from each feature's log ratio to speed up convergence on rare words.
        weights["embedding"] = np.zeros(
            (len(vocabulary) + SHARED_VECTORS, settings.n_inputs), np.float32
        )
        weights["embedding"][: len(vocabulary), 0] = log_ratios / 4
        model = cls(
            settings, vocabulary, weights, np.array([np.log(prior / (1 - prior)), 0])
        )
        if 0 < labels.sum() < len(labels):
            windows = TextWindows(texts, vocabulary, settings)
            model._train(windows, labels, rng)
            sample_weights = np.where(
                labels, prior / labels.mean(), (1 - prior) / (1 - labels.mean())
            )
            model.calibration = _fit_logistic_regression(
                model._summary(windows), labels, sample_weights
            )
        return model

    def _train(
        self, windows: TextWindows, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on class-balanced batches, using each text's top window by initial score and two random windows."""
        settings = self.settings
        embedding = self.weights["embedding"]
        optimizer = Adam(self.weights)
        offsets = windows.first[:-1]
        counts = np.diff(windows.first)
        initial_scores = windows.word_vectors(embedding)[:, 0][windows.ids].sum(axis=1)
        top_windows = np.lexsort([-initial_scores, np.repeat(offsets, counts)])[offsets]
        class_indices = np.flatnonzero(labels), np.flatnonzero(~labels)
        for step in range(settings.n_steps):
            batch = np.concatenate(
                [
                    rng.choice(rows, settings.texts_per_step // 2)
                    for rows in class_indices
                ]
            )
            random_windows = offsets[batch] + rng.integers(
                counts[batch], size=(2, len(batch))
            )
            ids = windows.ids[np.append(top_windows[batch], random_windows)].T
            positions, features, feature_weights = windows.features_of(ids.ravel())
            inputs = _sum_by_group(
                positions, embedding[features] * feature_weights[:, None], ids.size
            )
            tape = []
            logits = forward(
                self.weights, inputs.reshape(*ids.shape, -1), tape
            ).reshape(3, len(batch))
            errors = sigmoid(np.logaddexp.reduce(logits)) - labels[batch]
            grads, d_inputs = backward(
                self.weights, tape, (softmax(logits) * errors).ravel()
            )
            d_inputs = d_inputs.reshape(inputs.shape)
            grads["embedding"] = _sum_by_group(
                features, d_inputs[positions] * feature_weights[:, None], len(embedding)
            )
            optimizer.step(
                grads, settings.learning_rate * (1 - step / settings.n_steps)
            )


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method. A unit L2 penalty keeps the weights finite on separable data."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * sample_weights * probs * (1 - probs)) @ inputs + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (sample_weights * (probs - labels)) + weights
        )
    return weights
