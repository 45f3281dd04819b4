import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestloom.llm import impact_search
from nestloom.llm.impact_search import Shard, build_index, search, quantize_vector
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_rows

SCHEMA = "vec_id long, values array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            (vec_id for vec_id in vectors if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("largest", "levels"),
    [(150, 32), (2, 32), (10**8, 3)],
    ids=["usual", "ties", "coarse"],
)
def test_search_across_shards_and_blocks_matches_brute_force(spark, largest, levels):
    matrix = np.random.default_rng(6).integers(-largest, largest + 1, (1200, 12))
    matrix[::3], matrix[50] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist(), start=-200))
    df = frame(spark, vectors.items(), SCHEMA)
    index = build_index(df, "vec_id", "values", levels, shard_rows=300)
    result = search(
        index,
        df.filter("vec_id % 25 = 0"),
        "vec_id",
        "values",
        5,
        skip_own_id=True,
        block_rows=20,
    )
    assert sorted(collect_rows(result)) == brute_force_top_k(
        vectors, range(-200, 1000, 25), 5
    )


def test_score_bounds_terminate_traversal_early():
    vectors = np.random.default_rng(7).integers(-20, 21, (2000, 16))
    vectors[:6] *= 15
    table = pa.table(
        {"shard": np.zeros(2000, int), "id": np.arange(2000), "vector": list(vectors)}
    )
    shard = Shard(vectors, impact_search._build_segments(16, 32, table))
    impacts = [abs(impact) for stage in shard.stages for _, impact, _ in stage]
    assert impacts == sorted(impacts, reverse=True)
    shard.stages[1:] = [None] * (len(shard.stages) - 1)
    candidate_mask = shard.possible_members(vectors[:1], k=1)
    assert (
        candidate_mask[0, 0]
        and candidate_mask.sum() <= impact_search.CANDIDATES_PER_RESULT
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [0.5, -0.001],
        1: [1.0],
        2: [],
        3: [0.0, 0.0],
        4: [1e6, 1.0, 2.0],
    }
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1.0],
        [2e7, 2e7],
    ]
    input_rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=5),
        (None, [1.0, 1.0]),
        (1, [1.0]),
        (1, [2.0]),
    ]
    df = with_conflicting_columns(
        frame(spark, input_rows, "vec_id long, embedding array<double>")
    )
    df = df.withColumn("values", quantize_vector(F.col("embedding"), 256))
    result = search(
        build_index(df, "vec_id", "values"), df, "vec_id", "values", 5, skip_own_id=True
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(collect_rows(result)) == brute_force_top_k(
        quantized, valid_vectors, 5
    )


def test_handles_empty_input_and_zero_vectors(spark):
    empty = frame(spark, [], SCHEMA)
    zeros = frame(spark, [(1, [0]), (2, [0])], SCHEMA)
    ties = [(1, 1, 1, 0), (2, 1, 1, 0)]
    for corpus, queries, expected in (
        (empty, zeros, []),
        (zeros, empty, []),
        (zeros, zeros, ties),
    ):
        assert (
            collect_rows(
                search(
                    build_index(corpus, "vec_id", "values"),
                    queries,
                    "vec_id",
                    "values",
                    1,
                )
            )
            == expected
        )
