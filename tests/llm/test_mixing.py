import random

import numpy as np
import pytest

from nestloom.llm import mixing
from nestloom.llm.mixing import (
    MarginalTarget,
    with_mixture_attributes,
    mix,
    mixture_report,
)
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
MARGINS = [
    MarginalTarget("source", {"a": 2, "b": 1, "c": 1}),
    MarginalTarget("lang", {"en": 3, None: 2}),
    MarginalTarget("topic", exponent=0),
]
TARGET_SHARES = [[0.5, 0.25, 0.25], [0.6, 0.4], [0.5, 0.5]]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng, rows = random.Random(13), []
    for doc_id in range(20_000):
        source = rng.choice("aaaabbc")
        lang = "en" if rng.random() < (0.8 if source == "a" else 0.4) else None
        rows.append(
            (
                doc_id,
                source,
                lang,
                int(rng.random() < (0.3 if lang else 0.6)),
                rng.randint(1, 200),
            )
        )
    return rows


def test_rates_match_reference_raking_and_sample_matches_rates(
    spark, corpus, written_plans
):
    token_counts = np.zeros((3, 2, 2))
    for _, source, lang, topic, count in corpus:
        token_counts["abc".index(source), int(lang is None), topic] += count
    fitted = token_counts.copy()
    for axis in [0, 1, 2] * 100:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.3
            * token_counts.sum()
            * np.reshape(TARGET_SHARES[axis], marginal.shape)
            / marginal
        )

    mixed = mix(frame(spark, corpus, SCHEMA), MARGINS, token_share=0.3, tolerance=1e-4)
    for source, lang, topic, rate in collect_rows(
        mixed.select("source", "lang", "topic", "rate").distinct()
    ):
        assert rate == pytest.approx(
            (fitted / token_counts)["abc".index(source), int(lang is None), topic],
            rel=1e-3,
        )
    for *_, expected, sampled in collect_rows(mixture_report(mixed, MARGINS)):
        assert sampled == pytest.approx(expected, rel=0.06)
    assert not any(
        operator in plan
        for plan in written_plans
        for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )


def test_caps_small_stratum_rate_and_redistributes_shortfall(spark):
    input_rows = [
        (1, "a", "en", 0, 900),
        (2, "a", "de", 0, 10),
        (3, "b", "en", 0, 100),
        (4, "b", "de", 0, 990),
    ]
    margins = [
        MarginalTarget("source", {"a": 1, "b": 1}),
        MarginalTarget("lang", {"en": 149, "de": 151}),
    ]
    rates = dict(
        collect_rows(
            mix(frame(spark, input_rows, SCHEMA), margins, 0.3, max_sweeps=3).select(
                "doc_id", "rate"
            )
        )
    )
    assert max(rates.values()) <= 1 and 10 * rates[2] + 990 * rates[4] == pytest.approx(
        302
    )


def test_upsamples_small_source_up_to_max_epochs(spark):
    documents = frame(
        spark, [(n, "a" if n else "b", "en", 0, 10) for n in range(10)], SCHEMA
    )
    for max_epochs, copies in ((1, 1), (3, 3), (9, 5)):
        mixed = mix(
            documents,
            [MarginalTarget("source", exponent=0)],
            token_share=1,
            max_epochs=max_epochs,
        )
        assert collect_rows(mixed.where("doc_id = 0").select("rate", "copies")) == [
            (copies, copies)
        ]


def test_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, corpus, monkeypatch, configure
):
    documents = frame(spark, corpus[:2000], SCHEMA)
    expected = collect_rows(mix(documents, MARGINS[:2], max_sweeps=2))
    monkeypatch.setattr(mixing, "BROADCAST_LEVELS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_rows(mix(documents.repartition(7), MARGINS[:2], max_sweeps=2))
        == expected
    )


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, "a", None, None, 10),
        (1, "a", None, None, 10),
        (2, "a", None, None, None),
        (3, "a", None, None, -5),
    ]
    input_rows += [
        (4, "unlisted", None, None, 10),
        (5, None, "en", 1, 0),
        (None, "a", None, None, 10),
    ]
    mixed = mix(with_conflicting_columns(frame(spark, input_rows, SCHEMA)), MARGINS)
    actual = collect_rows(mixed.select("doc_id", "n_tokens", "rate"))
    assert actual == [(1, 10, 1.0), (2, 0, 1.0), (3, 0, 1.0), (4, 10, 0.0), (5, 0, 0.5)]
    assert collect_rows(mix(frame(spark, [], SCHEMA), MARGINS)) == []


def test_token_counts_and_topics_for_edge_case_texts(spark):
    texts = [None, "", " a\n\tb ", "planets and comets", "comets or planets " * 200_000]
    documents = frame(
        spark,
        [(n, text, None) for n, text in enumerate(texts)],
        "doc_id long, text string, lang string",
    )
    documents = with_conflicting_columns(documents)
    actual = collect_rows(
        with_mixture_attributes(documents, ["lang"]).select(
            "doc_id", "n_tokens", "topic"
        )
    )
    assert actual == [
        (0, 0, None),
        (1, 0, None),
        (2, 2, None),
        (3, 3, actual[3][2]),
        (4, 600_000, actual[3][2]),
    ]
    assert actual[3][2] in range(8)
    assert collect_rows(
        with_mixture_attributes(documents.where("doc_id = 3"), ["topic"])
    ) == [(3, "extra", 3)]
