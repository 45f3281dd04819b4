"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors.

Random indexing with permutations follows Sahlgren, Holst and Kanerva (2008). Temperature scaling follows
Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import repartition_small_file
from nestloom.llm.batches import (
    TokenizedTexts,
    aggregate_text_counts,
    hash_strings,
    splitmix64,
    split_words,
)
from nestloom.llm.classifiers import (
    Adam,
    apply_text_udf,
    prior_logit,
    sigmoid,
    get_consistent_labels,
    with_texts,
)
from nestloom.llm.rows import bounded_sample
from nestloom.llm.vectors import as_matrix
from nestloom.workspace import temporary_tables

# Words are hashed into this many buckets, so the embedding table's size does not depend on the corpus.
VOCABULARY = 1 << 16
DIMENSIONS = 32
INDEX_ENTRIES = 4
CONTEXT_WORDS = 2
FEATURES = 3 * DIMENSIONS + 2
WORDS_AT_ONCE = 1 << 16
HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_ROWS = 128


def build_word_vectors(texts: DataFrame) -> np.ndarray:
    """Build unit-length vectors for the hashed words in the ``text`` column.

    Each word's hash defines a sparse index vector with a few entries of 1 or -1. Its word vector is the sum of its
    neighbours' index vectors over all occurrences, each rotated by relative position, then centred and normalised.
    """
    sums = aggregate_text_counts(
        texts, VOCABULARY * DIMENSIONS, _accumulate_context_vectors
    ).reshape(VOCABULARY, DIMENSIONS)
    seen = sums.any(axis=1)
    vectors = _normalize_rows(sums.astype(np.float32))
    vectors[seen] -= vectors.sum(axis=0) / (seen.sum() + 1)
    return _normalize_rows(vectors)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool each text's word vectors into ``FEATURES`` features, which are all zero if the text has no words.

    The features are the means of the word vectors, their squares and the products of adjacent vectors, plus two
    derived measures of repetitiveness: the norm of the mean vector and the mean cosine similarity of adjacent words.
    """
    words = _tokenize(texts)
    moments = np.zeros((len(texts), 3, DIMENSIONS), np.float32)
    for sums, word_ids in zip(
        moments, words.by_text((words.hashes() % VOCABULARY).astype(np.intp))
    ):
        for start in range(0, len(word_ids), WORDS_AT_ONCE):
            with_overlap = vectors.take(
                word_ids[start : start + WORDS_AT_ONCE + 1], axis=0
            )
            chunk = with_overlap[:WORDS_AT_ONCE]
            sums[0] += np.einsum("wd->d", chunk)
            sums[1] += np.einsum("wd,wd->d", chunk, chunk)
            sums[2] += np.einsum("wd,wd->d", with_overlap[:-1], with_overlap[1:])
    moments /= np.maximum(words.counts, 1)[:, None, None]
    repetitiveness = [np.linalg.norm(moments[:, 0], axis=1), moments[:, 2].sum(axis=1)]
    return np.column_stack([moments.reshape(len(texts), -1), *repetitiveness])


class MlpClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit divided by ``temperature``."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int):
        """Fit the weights on a stratified 80% split and calibrate the temperature on the remaining 20%."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        self.centre = np.zeros(num_features)
        self.scale = np.ones(num_features)
        self.temperature = 1.0
        self.weights = {
            "hidden": rng.normal(
                0, 0.3 / num_features**0.5, (num_features, HIDDEN_UNITS)
            ),
            "hidden_bias": np.zeros(HIDDEN_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.array([prior_logit(labels)]),
        }
        if len(np.unique(labels)) < 2:
            return
        self.centre = features.mean(axis=0, dtype=float)
        self.scale = features.std(axis=0, dtype=float) + 1e-4
        by_class = np.lexsort((rng.random(len(labels)), labels))
        calibration_idx = by_class[4::5]
        train_idx = np.delete(by_class, np.s_[4::5])
        optimiser = Adam(self.weights, rate=0.003, decay=0.3)
        for batch_idx in rng.choice(train_idx, (TRAINING_STEPS, BATCH_ROWS)):
            optimiser.step(self.gradients(features[batch_idx], labels[batch_idx]))
        self.temperature = fit_temperature(
            self.logits(features[calibration_idx]), labels[calibration_idx]
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        inputs, hidden, logits = self._layers(features)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (hidden > 0)
        return {
            "hidden": inputs.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for ``logits`` that minimises cross-entropy, or 1 if either class is missing.

    Targets are smoothed as in Platt (1999) to avoid overconfidence when every row is classified correctly.
    """
    num_positive = labels.sum()
    if num_positive in (0, len(labels)):
        return 1.0
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )

    def cross_entropy(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(0.1, 10, 201), key=cross_entropy))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: MlpClassifier

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null, empty and blank texts all get the same score."""
        return apply_text_udf(
            lambda texts: self.network.probabilities(pool(self.vectors, texts)), text
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    sample_size: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all ``(doc_id, text)`` rows and the network on at most ``sample_size`` labelled rows.

    ``labels`` has ``doc_id`` and a 0/1 label in ``column``. Null, conflicting and unmatched labels are ignored,
    and duplicates are counted once. If either class is missing, e.g. with empty tables, every text is scored with
    the smoothed prior of label 1. No other columns of either table are read.
    """
    with temporary_tables(documents.sparkSession):
        vectors = build_word_vectors(
            repartition_small_file(documents.select(F.col("text").cast("string")))
        )
        valid_labels = get_consistent_labels(documents, labels, column)
        sample = with_texts(
            bounded_sample(
                valid_labels, "doc_id", sample_size, valid_labels.count(), seed
            ),
            documents,
        )
        features = apply_text_udf(partial(pool, vectors), F.col("text"), "array<float>")
        rows = (
            sample.select("doc_id", "label", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    network = MlpClassifier(
        as_matrix(rows["features"], FEATURES, np.float32),
        rows["label"].to_numpy(),
        seed,
    )
    return QualityModel(vectors, network)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words and punctuation runs. Case is preserved because all-caps text signals low quality."""
    return split_words(pc.replace_substring_regex(texts, "[[:punct:]]+", r" \0 "))


def _accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    words = _tokenize(texts)
    hashes = hash_strings(words.vocabulary)
    doc_indices = words.owners()
    row_offsets = (hashes % VOCABULARY * DIMENSIONS).astype(np.intp)
    bits = (
        splitmix64(hashes)
        .view(np.uint8)
        .reshape(-1, 8)[:, :INDEX_ENTRIES]
        .astype(np.intp)
    )
    signs = 1 - 2 * (bits >> 7)
    for distance in range(1, CONTEXT_WORDS + 1):
        same_text = doc_indices[distance:] == doc_indices[:-distance]
        left = words.codes[:-distance][same_text]
        right = words.codes[distance:][same_text]
        for targets, neighbours, rotation in (
            (left, right, distance),
            (right, left, -distance),
        ):
            flat_indices = ((bits + rotation) % DIMENSIONS).take(neighbours, axis=0)
            flat_indices += row_offsets[targets, None]
            np.add.at(
                sums, flat_indices.ravel(), signs.take(neighbours, axis=0).ravel()
            )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
