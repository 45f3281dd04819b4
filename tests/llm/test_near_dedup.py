import random
import re
from itertools import combinations

import numpy as np
import pytest

from nestloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
    similarity_sketch,
)
from nestloom.workspace import get_shared_folder
from tests.llm.support import (
    generate_words,
    generate_text,
    find_component_ids,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows

SCHEMA = "doc_id long, text string"
WORDS = generate_words(3000)


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in find_component_ids(shingles, edges).items()
    )


@pytest.mark.parametrize("size", [1, 5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(40):
        elements = rng.integers(1 << 63, size=4 * size, dtype=np.uint64)
        sketch_a = similarity_sketch(elements[: 3 * size], 160)
        sketch_b = similarity_sketch(elements[size:], 160)
        assert (
            max(sketch_a.max(), similarity_sketch(elements[:1], 160).max()) >> 40
            < 2 * 160
        )
        estimates.append((sketch_a == sketch_b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 1.3 * (0.25 / 160) ** 0.5


@pytest.mark.parametrize("block_rows", [512, 8])
def test_dense_clusters_chains_and_templates_match_brute_force(
    spark, many_partitions, block_rows
):
    rng = random.Random(3)
    original = rng.sample(WORDS, 100)
    template = generate_text(rng, WORDS, 90)
    chain_words = rng.sample(WORDS, 300)

    def make_variant(num_edits: int) -> str:
        edit_positions = rng.sample(range(100), num_edits)
        return " ".join(
            rng.choice(WORDS) if i in edit_positions else word
            for i, word in enumerate(original)
        )

    texts = [make_variant(rng.choice([0, 1, 2, 2, 3, 4])) for _ in range(60)]
    texts += [
        f"{template} {generate_text(rng, WORDS, rng.randint(8, 25))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [generate_text(rng, WORDS, rng.randint(1, 80)) for _ in range(40)]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = near_duplicates(
        frame(spark, texts.items(), SCHEMA),
        SimilarityConfig(shingle_words=4),
        block_rows,
    )
    assert sorted(collect_rows(result)) == brute_force_dedup(texts, 4)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(random.Random(4), WORDS, 400_000)
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "",
        5: "One  TWO",
        6: "one\ttwo",
        7: "É",
        8: "é",
        9: "one two one two",
    }
    # Jaccard similarity is exactly 0.8 for the pair with 5 and 4 shingles, and 0.75 for the pair with 4 and 3.
    texts |= {
        10: "a b c d e f g h i",
        11: "a b c d e f g h",
        12: "k l m n o p q r",
        13: "k l m n o p q",
    }
    texts |= {
        14: long_text,
        15: f"{long_text} end",
        16: long_text[: len(long_text) // 2],
    }
    null_or_duplicate_id_rows = [(None, "one two"), (6, "one\ttwo"), (7, None)]
    documents = with_conflicting_columns(
        frame(spark, [*texts.items(), *null_or_duplicate_id_rows], SCHEMA)
    )
    expected = brute_force_dedup(texts, 5)
    assert sorted(collect_rows(near_duplicates(documents))) == expected
    assert [row[0] for row in expected if not row[3]] == [6, 11, 15]

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(collect_rows(deduplicated.select("doc_id"))) == [
        row[:1] for row in expected if row[3]
    ]


def test_empty_input_returns_no_rows_and_leaves_no_intermediate_tables(spark):
    initial_count = len((get_shared_folder(spark) / "nestloom").children())
    assert collect_rows(near_duplicates(frame(spark, [], SCHEMA))) == []
    assert len((get_shared_folder(spark) / "nestloom").children()) == initial_count + 1
