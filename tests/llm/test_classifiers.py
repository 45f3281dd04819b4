"""Tests for the quality and toxicity classifiers. All low-quality and toxic examples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestloom.llm import quality
from nestloom.llm.classifiers import sigmoid, get_consistent_labels
from nestloom.llm.quality import (
    MlpClassifier,
    fit_quality_model,
    fit_temperature,
    pool,
    build_word_vectors,
)
from nestloom.llm.recurrent import AttentiveGru
from nestloom.llm.toxicity import fit_toxicity_model
from tests.llm.support import generate_words, generate_text, with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, value int"
WORDS = generate_words(400)
TOXIC_WORDS = [f"xqwyj{suffix}" for suffix in ("a", "er", "ing", "ish", "oid", "us")]


def scores(spark, model, texts: list[str | None]) -> list[float]:
    scored = frame(spark, enumerate(texts), SCHEMA).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(collect_rows(scored))]


def assert_gradient(loss_fn, values: np.ndarray, gradient: np.ndarray) -> None:
    for index in np.ndindex(values.shape):
        values[index] += 1e-6
        loss_plus = loss_fn()
        values[index] -= 2e-6
        loss_minus = loss_fn()
        values[index] += 1e-6
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-6
        )


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> float:
    return (np.logaddexp(0, logits) - labels * logits).mean()


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(18)
    network = AttentiveGru(3, 4, rng)
    inputs = rng.normal(size=(5, 2, 3))
    labels = np.array([0.0, 1.0])
    network.weights = {
        name: rng.normal(0, 0.7, weight.shape)
        for name, weight in network.weights.items()
    }
    gradients, input_gradient = network.gradients(inputs, labels)
    for values, gradient in [
        (inputs, input_gradient),
        *((network.weights[name], gradients[name]) for name in gradients),
    ]:
        assert_gradient(
            lambda: cross_entropy(network.logits(inputs), labels), values, gradient
        )


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(19).normal(size=(2000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = MlpClassifier(features[:1500], labels[:1500], seed=0)
    assert (
        (network.probabilities(features[1500:]) > 0.5) == labels[1500:]
    ).mean() > 0.95
    features, labels = features[:9], labels[:9]
    for name, gradient in network.gradients(features, labels).items():
        assert_gradient(
            lambda: cross_entropy(network.logits(features), labels),
            network.weights[name],
            gradient,
        )


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(20)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_words_with_identical_contexts_have_identical_vectors(spark):
    texts = [
        "the cat sat down",
        "the dog sat down",
        "down sat fish the",
        *(" ".join(WORDS[n::50]) for n in range(50)),
    ]
    documents = frame(spark, enumerate(texts), SCHEMA)
    vectors = build_word_vectors(documents)
    cat, dog, fish = pool(vectors, pa.array(["cat", "dog", "fish"]))[
        :, : quality.DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ fish < 0.7
    assert (build_word_vectors(documents.repartition(5)) == vectors).all()


def test_pooling_is_independent_of_chunk_size(monkeypatch):
    vectors = (
        np.random.default_rng(21)
        .normal(size=(quality.VOCABULARY, quality.DIMENSIONS))
        .astype(np.float32)
    )
    texts = pa.array([" ".join(WORDS), "one"])
    expected = pool(vectors, texts)
    monkeypatch.setattr(quality, "WORDS_AT_ONCE", 7)
    assert pool(vectors, texts) == pytest.approx(expected, abs=1e-5)


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(22)

    def make_text(high_quality: bool) -> str:
        words = rng.choices(WORDS, k=rng.randint(30, 90))
        return (
            " ".join(words)
            if high_quality
            else rng.choice([" | ".join(words), f"{words[0]} " * len(words)])
        )

    texts = [make_text(n % 4 > 0) for n in range(600)]
    labels = frame(spark, [(n, int(n % 4 > 0)) for n in range(500)], LABELS_SCHEMA)
    model = fit_quality_model(
        frame(spark, enumerate(texts), SCHEMA), labels, "value", sample_size=400
    )
    assert [score >= 0.5 for score in scores(spark, model, texts[500:])] == [
        n % 4 > 0 for n in range(500, 600)
    ]


def test_detects_toxicity_at_any_position_and_in_unseen_spellings(spark):
    rng = random.Random(23)

    def make_text(
        toxic_word: str, length: int = 60, position: int | None = None
    ) -> str:
        words = rng.choices(WORDS, k=length)
        words.insert(
            rng.randint(0, length) if position is None else position, toxic_word
        )
        return " ".join(words)

    documents = frame(
        spark,
        [(n, make_text("" if n % 4 else rng.choice(TOXIC_WORDS))) for n in range(600)],
        SCHEMA,
    )
    model = fit_toxicity_model(
        documents,
        frame(spark, [(n, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA),
        "value",
    )
    toxic_texts = [make_text(TOXIC_WORDS[0], 81, position) for position in range(82)]
    toxic_texts += [
        make_text(TOXIC_WORDS[1], 200_000, 200_000),
        make_text("(XQWYJEST!)"),
        TOXIC_WORDS[2],
    ]
    assert min(scores(spark, model, toxic_texts)) >= 0.7
    assert (
        max(
            scores(
                spark,
                model,
                [
                    None,
                    "",
                    make_text("", 200_000),
                    *(make_text("") for _ in range(100)),
                ],
            )
        )
        < 0.3
    )


def test_ignores_null_conflicting_invalid_and_unmatched_labels(spark):
    labels = frame(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (9, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    documents = frame(spark, [(n, "") for n in (1, 1, 2, 3, 4, None)], SCHEMA)
    assert collect_rows(get_consistent_labels(documents, labels, "value")) == [
        (1, 1.0),
        (2, 0.0),
    ]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_edge_case_rows_and_missing_classes(spark, fit):
    texts = [
        None,
        "",
        " \n",
        "\x00 🎬 ...",
        "x" * 1_000_000,
        generate_text(random.Random(24), WORDS, 50_000),
    ]
    documents = with_conflicting_columns(
        frame(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")], SCHEMA)
    )
    labels = with_conflicting_columns(
        frame(spark, [(n, n % 2) for n in range(5)], LABELS_SCHEMA)
    )
    actual = scores(spark, fit(documents, labels, "value"), texts)
    assert all(0 <= score <= 1 for score in actual) and actual[:3] == pytest.approx(
        [actual[0]] * 3, abs=1e-6
    )
    assert scores(
        spark, fit(documents, labels.filter("value = 1"), "value"), texts
    ) == pytest.approx([0.75] * 6)
    assert (
        scores(
            spark,
            fit(frame(spark, [], SCHEMA), frame(spark, [], LABELS_SCHEMA), "value"),
            texts,
        )
        == [0.5] * 6
    )
