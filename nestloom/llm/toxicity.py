"""Toxicity classifier that scores a text's overlapping windows with a recurrent network and takes the maximum.

Each word is represented by its embedding concatenated with its pooled character n-gram embeddings. Labels are
document-level, so training alternates between selecting each document's top-scoring window and fitting those windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import union_all
from nestloom.llm.batches import (
    TokenizedTexts,
    hash_strings,
    concat_ranges,
    splitmix64,
    sorted_distinct,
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
from nestloom.llm.recurrent import AttentiveGru
from nestloom.llm.rows import bounded_sample, uniform
from nestloom.workspace import temporary_tables

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
NGRAM_LENGTHS = (4, 5)
EMBEDDING_DIM = 6
HIDDEN_UNITS = 12
INFERENCE_BATCH_SIZE = 512
WORDS_AT_ONCE = 8192
# Punctuation stripped from both ends of each word.
EDGE_PUNCTUATION = ".,:;!?\"'()[]{}<>*_~#$%&|/-«»“”‘’¿¡…"

TRAINING_PASSES = 2
STEPS_PER_PASS = 100
TRAINING_BATCH_SIZE = 96
EMBEDDING_LEARNING_RATE = 0.1
# Toxic documents scoring at or below this quantile of the clean scores may be mislabelled, so training skips them.
LABEL_NOISE_QUANTILE = 0.75
# Each feature's toxic and clean counts are smoothed with this many pseudo-documents at the overall class ratio.
PRIOR_DOCUMENTS = 8


@dataclass(frozen=True)
class Reading:
    """Texts encoded as sliding windows for the network.

    ``windows`` holds vocabulary indices, with the vocabulary size as the padding index. ``owners`` maps each window
    to its text. Word i has embedding row ``word_rows[i]`` and the next ``gram_counts[i]`` entries of ``gram_rows``.
    """

    windows: np.ndarray
    owners: np.ndarray
    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_counts: np.ndarray

    def subset(self, window_indices: np.ndarray) -> "Reading":
        word_ids, windows = np.unique(self.windows[window_indices], return_inverse=True)
        ngram_indices = concat_ranges(
            (np.cumsum(self.gram_counts) - self.gram_counts)[word_ids],
            self.gram_counts[word_ids],
        )
        word_features = (
            self.word_rows[word_ids],
            self.gram_rows[ngram_indices],
            self.gram_counts[word_ids],
        )
        return Reading(windows, self.owners[window_indices], *word_features)

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window."""
        return np.lexsort((-scores, self.owners))[
            np.flatnonzero(np.diff(self.owners, prepend=-1))
        ]


class Embedding:
    """Embedding table for features (words or n-grams) that occur in at least two training documents.

    The last row represents out-of-vocabulary features and stays zero. The first component is initialized to the
    feature's smoothed log odds ratio of toxicity minus two standard errors, clipped at zero. This focuses training
    on the few relevant words in a toxic document and prevents overfitting to rare ones.
    """

    def __init__(
        self,
        toxic_counts: np.ndarray,
        clean_counts: np.ndarray,
        keys: np.ndarray,
        rng: np.random.Generator,
    ):
        in_vocab = toxic_counts + clean_counts > 1
        prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
        toxic_counts = toxic_counts[in_vocab] + PRIOR_DOCUMENTS * prior
        clean_counts = clean_counts[in_vocab] + PRIOR_DOCUMENTS * (1 - prior)
        log_odds_bound = np.log(
            toxic_counts / clean_counts * (1 - prior) / prior
        ) - 2 * np.sqrt(1 / toxic_counts + 1 / clean_counts)
        self._keys = pd.Index(keys[in_vocab])
        self.vectors = rng.normal(
            0, 0.02, (len(log_odds_bound) + 1, EMBEDDING_DIM)
        ).astype(np.float32)
        self.vectors[:-1, 0] = np.maximum(log_odds_bound, 0)
        self.vectors[-1] = 0

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is out of vocabulary."""
        return self._keys.get_indexer(keys)

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        for column, gradient in zip(self.vectors.T, gradients.T):
            np.subtract.at(column, rows, EMBEDDING_LEARNING_RATE * gradient)
        self.vectors[-1] = 0


class ToxicityModel:
    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int = 0):
        """Train on in-memory texts. Use :func:`fit_toxicity_model` to sample them from a corpus."""
        rng = np.random.default_rng(seed)
        words = _tokenize(texts)
        pa.default_memory_pool().release_unused()
        word_features = np.ones(len(words.vocabulary), int), hash_strings(
            words.vocabulary
        )
        self.words = Embedding(
            *_document_frequencies(words, labels, [word_features]), rng
        )
        self.grams = Embedding(
            *_document_frequencies(words, labels, _hash_char_ngrams(words.vocabulary)),
            rng,
        )
        self.network = AttentiveGru(2 * EMBEDDING_DIM, HIDDEN_UNITS, rng)
        if len(np.unique(labels)) < 2:
            self.network.weights["output_bias"] += prior_logit(labels)
        else:
            self._train(self._read(words), labels.astype(np.float32), rng)

    def score(self, text: Column) -> Column:
        """Return the maximum probability of label 1 over all windows.

        A null text or one with no words is scored as a single window of padding.
        """
        return apply_text_udf(self.probabilities, text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        encoded = self._read(_tokenize(texts))
        logits = self._logits(encoded)
        return sigmoid(logits[encoded.worst_windows(logits)].astype(float))

    def _read(self, words: TokenizedTexts) -> Reading:
        pad_id = len(words.vocabulary)
        window_counts = 1 + -(
            -np.maximum(words.counts - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        text_ends = np.cumsum(words.counts)[text_ids]
        starts = (
            text_ends
            - words.counts[text_ids]
            + WINDOW_STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts)
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        windows = np.append(words.codes, np.int32(pad_id))[
            np.where(positions < text_ends[:, None], positions, -1)
        ]

        ngram_rows, ngram_counts = [], []
        for ngrams_per_word, keys in _hash_char_ngrams(words.vocabulary):
            rows = self.grams.rows(keys)
            ngram_rows.append(rows[rows >= 0].astype(np.int32))
            ngram_counts.append(
                np.diff(
                    np.append(0, np.cumsum(rows >= 0))[
                        np.append(0, np.cumsum(ngrams_per_word))
                    ]
                )
            )
        word_rows = np.append(self.words.rows(hash_strings(words.vocabulary)), -1)
        return Reading(
            windows,
            text_ids,
            word_rows,
            np.concatenate(ngram_rows),
            np.concatenate([*ngram_counts, [0]]),
        )

    def _inputs(self, encoded: Reading) -> np.ndarray:
        """Concatenate each distinct word's embedding with its summed n-gram embeddings scaled by 1/sqrt(count)."""
        counts = encoded.gram_counts
        offsets = np.append(0, np.cumsum(counts))
        pooled = np.zeros((len(counts), EMBEDDING_DIM), np.float32)
        for start in range(0, len(counts), WORDS_AT_ONCE):
            batch_counts = counts[start : start + WORDS_AT_ONCE]
            ngram_vectors = self.grams.vectors.take(
                encoded.gram_rows[offsets[start] : offsets[start + len(batch_counts)]],
                axis=0,
            )
            word_ids = np.repeat(np.arange(len(batch_counts)), batch_counts)
            sums = np.column_stack(
                [
                    np.bincount(word_ids, column, len(batch_counts))
                    for column in ngram_vectors.T
                ]
            )
            pooled[start : start + len(batch_counts)] = (
                sums / np.sqrt(np.maximum(batch_counts, 1))[:, None]
            )
        return np.hstack([self.words.vectors[encoded.word_rows], pooled])

    def _logits(self, encoded: Reading) -> np.ndarray:
        inputs = self._inputs(encoded)
        batches = np.split(
            encoded.windows,
            range(INFERENCE_BATCH_SIZE, len(encoded.windows), INFERENCE_BATCH_SIZE),
        )
        return np.concatenate(
            [self.network.logits(inputs.take(windows.T, axis=0)) for windows in batches]
        )

    def _train(
        self, encoded: Reading, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on batches of equal parts positives, hard negatives and random windows from clean texts.

        Positives and hard negatives are the top-scoring windows of toxic and clean texts, respectively.
        """
        optimizer = Adam(self.network.weights, rate=0.02)
        clean_windows = np.flatnonzero(labels[encoded.owners] == 0)
        initial_word_scores = self._inputs(encoded)[:, ::EMBEDDING_DIM].sum(axis=1)
        for pass_index in range(TRAINING_PASSES):
            scores = (
                self._logits(encoded)
                if pass_index
                else initial_word_scores[encoded.windows].max(axis=1)
            )
            top_windows = encoded.worst_windows(scores)
            positives = np.array(
                sorted(top_windows[labels == 1], key=scores.__getitem__)
            )
            hard_negatives = top_windows[labels == 0]
            num_noisy = min(
                len(positives) // 2,
                (
                    scores[positives]
                    <= np.quantile(scores[hard_negatives], LABEL_NOISE_QUANTILE)
                ).sum(),
            )
            pools = positives[num_noisy:], hard_negatives, clean_windows
            for _ in range(STEPS_PER_PASS):
                batch = encoded.subset(
                    np.concatenate(
                        [rng.choice(pool, TRAINING_BATCH_SIZE // 3) for pool in pools]
                    )
                )
                self._learn(batch, labels[batch.owners], optimizer)

    def _learn(self, batch: Reading, labels: np.ndarray, optimizer: Adam) -> None:
        weight_grads, input_grads = self.network.gradients(
            self._inputs(batch)[batch.windows.T], labels
        )
        optimizer.step(weight_grads)
        word_ids = batch.windows.T.ravel()
        counts = batch.gram_counts
        word_grads = np.column_stack(
            [
                np.bincount(word_ids, column)
                for column in input_grads.reshape(len(word_ids), -1).T
            ]
        )
        ngram_grads = (
            word_grads[:, EMBEDDING_DIM:] / np.sqrt(np.maximum(counts, 1))[:, None]
        )
        self.words.descend(
            batch.word_rows, word_grads[:, :EMBEDDING_DIM].astype(np.float32)
        )
        self.grams.descend(
            batch.gram_rows, np.repeat(ngram_grads.astype(np.float32), counts, axis=0)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    sample_rows: Sequence[int] = (1600, 800),
    sample_bytes: int = 8 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a stratified sample of ``(doc_id, text)`` rows, without truncating the texts.

    ``sample_rows`` gives the maximum number of clean and toxic rows. Sampling for a class also stops once it reaches
    ``sample_bytes`` of text. ``labels`` has ``doc_id`` and a 0/1 label in ``column``. Null labels, conflicting labels
    and labels with no matching document are ignored, and duplicates count once. If either class is missing, as with
    empty tables, every text is scored with the smoothed prior of label 1. No other column of either table is read.
    """
    with temporary_tables(documents.sparkSession):
        valid_labels = get_consistent_labels(documents, labels, column)
        class_dfs = [valid_labels.where(F.col("label") == label) for label in (0, 1)]
        class_samples = (
            bounded_sample(df, "doc_id", size, df.count(), seed)
            for df, size in zip(class_dfs, sample_rows)
        )
        label_window = Window.partitionBy("label").orderBy(
            uniform("doc_id", seed), "doc_id"
        )
        preceding_bytes = F.sum(F.octet_length("text")).over(
            label_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sample = with_texts(union_all(class_samples), documents).withColumn(
            "spent", F.coalesce(preceding_bytes, F.lit(0))
        )
        train_table = (
            sample.where(F.col("spent") < sample_bytes).toArrow().sort_by("doc_id")
        )
    return ToxicityModel(
        train_table["text"].combine_chunks(), train_table["label"].to_numpy(), seed
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), EDGE_PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.indices.to_numpy()[words.codes], words.counts, normalized.dictionary
    )


def _hash_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-word character n-gram counts and hashes in batches. Words are padded with a space on each side."""
    for start in range(0, max(1, len(vocabulary)), WORDS_AT_ONCE):
        words = vocabulary[start : start + WORDS_AT_ONCE]
        padded = f" {' '.join(words.to_numpy(zero_copy_only=False))}{' ' * max(NGRAM_LENGTHS)}"
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        spans = pc.utf8_length(words).to_numpy() + 1
        remaining = np.repeat(np.cumsum(spans), spans) - np.arange(spans.sum()) + 1
        hashes = np.zeros(len(remaining), np.uint64)
        hashes_by_length = []
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = (
                hashes * splitmix64(np.array([length], np.uint64))
                + code_points[length - 1 :][: len(remaining)]
            )
            if length in NGRAM_LENGTHS:
                hashes_by_length.append(hashes)
        counts = np.maximum(spans[:, None] + 2 - NGRAM_LENGTHS, 0).sum(axis=1)
        yield counts, np.column_stack(hashes_by_length)[
            remaining[:, None] >= NGRAM_LENGTHS
        ]


def _document_frequencies(
    words: TokenizedTexts,
    labels: np.ndarray,
    feature_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's toxic document frequency, clean document frequency and key.

    ``feature_batches`` has the format yielded by :func:`_hash_char_ngrams`.
    """
    lengths, keys = map(np.concatenate, zip(*feature_batches))
    feature_ids, unique_keys = pd.factorize(keys, size_hint=WORDS_AT_ONCE)
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros((2, len(unique_keys)))
    for label, codes in zip(labels, words.by_text(words.codes)):
        word_ids = sorted_distinct(codes)
        counts[
            int(label),
            sorted_distinct(
                feature_ids[concat_ranges(starts[word_ids], lengths[word_ids])]
            ),
        ] += 1
    return counts[1], counts[0], unique_keys
