import math

import numpy as np
import pytest

from nestloom.llm.embedding_dedup import embedding_duplicates, normalize_rows
from tests.llm.support import find_component_ids, with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors: np.ndarray, cosine, rng: np.random.Generator) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = find_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in sorted(component_ids.items())
    ]


def run(spark, vectors: np.ndarray, **options) -> list[tuple]:
    return sorted(
        collect_rows(
            embedding_duplicates(
                frame(spark, enumerate(vectors.tolist()), SCHEMA), **options
            )
        )
    )


def test_recall_for_pairs_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:2000], 0.901, rng),
            rotate_vectors(base_vectors[2000:], 0.899, rng),
        ]
    )
    actual_links, exact_links = (
        np.array([row[1] for row in rows])
        for rows in (run(spark, vectors), brute_force_dedup(vectors))
    )
    assert (actual_links <= exact_links).all()
    assert actual_links.sum() >= 0.97 * exact_links.sum() > 0


@pytest.mark.parametrize("block_rows", [1024, 64])
def test_dense_cluster_with_borderline_pairs_matches_brute_force(
    spark, many_partitions, block_rows
):
    rng = np.random.default_rng(9)
    base_vectors = normalize_rows(rng.normal(size=(500, 32)))
    cluster = rotate_vectors(
        base_vectors[[0] * 300], rng.uniform(0.93, 1, (300, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, base_vectors[[1] * 40], 3 * base_vectors[2:30]]
        )
    )
    assert run(spark, vectors, block_rows=block_rows) == brute_force_dedup(vectors)


def test_handles_edge_case_rows(spark):
    duplicates = [[1.0, 0.0], [1e300, 1e299], [1e-300, 0.0], [2.0]]
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-1.0, 0.0],
    ]
    input_rows = [
        *enumerate(duplicates + singletons),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    result = embedding_duplicates(
        with_conflicting_columns(frame(spark, input_rows, SCHEMA))
    )
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(collect_rows(result)) == [(n, 3, 0, n == 0) for n in range(4)] + [
        (n, 0, n, True) for n in range(4, 12)
    ]


def test_handles_input_without_valid_vectors(spark):
    assert collect_rows(embedding_duplicates(frame(spark, [], SCHEMA))) == []
    assert collect_rows(embedding_duplicates(frame(spark, [(1, None)], SCHEMA))) == [
        (1, 0, 1, True)
    ]
