"""Exact top-k inner-product search using score-at-a-time traversal of an impact-ordered index.

The traversal follows Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006).
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import get_shuffle_partitions, with_column_no_pushdown
from nestloom.llm.batches import MATRIX_CELLS
from nestloom.llm.grouping import apply_to_blocks
from nestloom.llm.rows import deduplicate_by_key
from nestloom.llm.vectors import as_matrix, is_finite
from nestloom.operators.ordering import top_n_per_group
from nestloom.workspace import materialize

# The inner product of two vectors fits in a long if both squared norms are below this limit.
MAX_SQUARED_LENGTH = 9e18
# Maximum number of early-termination checks while traversing a shard's postings.
MAX_EARLY_STOP_CHECKS = 8
# A query terminates early once at most this many top-k candidates remain per requested result.
CANDIDATES_PER_RESULT = 16
QUERY_BATCH_SIZE = 128


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component in double precision, or null unless all are finite and fit in a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = is_finite(vector) & F.forall(scaled, lambda x: F.abs(x) < 2.0**62)
    return F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index of integer vectors, partitioned into ``shards`` of bounded size.

    ``vectors`` has ``(shard, id, vector)``. ``segments`` has ``(shard, dimension, impact, postings)``. Postings are
    the positions, in a shard's id order, of the vectors whose component in ``dimension`` is quantized to ``impact``.
    """

    vectors: DataFrame
    segments: DataFrame
    shards: int
    width: int


def build_index(
    rows: DataFrame,
    id_col: str,
    vector_col: str,
    levels: int = 32,
    shard_rows: int = 8192,
) -> ImpactIndex:
    """Index a column of integer vectors, with ``levels`` impact levels per sign and about ``shard_rows`` per shard.

    Drops rows with a null id, a null vector, a null component, or a norm so large that a score might
    overflow a long. Rows are deduplicated by id, keeping the smallest vector. Short and empty
    vectors are zero-padded. Other columns are ignored.
    """
    vectors, num_vectors, width = _get_valid_vectors(rows, id_col, vector_col)
    num_shards = max(1, math.ceil(num_vectors / shard_rows))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))
    schema = "shard long, dimension long, impact long, postings array<int>"
    num_partitions = min(num_shards, get_shuffle_partitions(rows))
    segments = apply_to_blocks(
        vectors,
        ["shard"],
        partial(_build_segments, width, levels),
        schema,
        num_partitions,
    )
    return ImpactIndex(vectors, materialize(segments), num_shards, width)


def search(
    index: ImpactIndex,
    rows: DataFrame,
    id_col: str,
    vector_col: str,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` matches per query, ranked by descending inner product, as ``(query_id, rank, id, score)``.

    Ties are broken by ascending id. Query rows are validated and deduplicated as in :func:`build_index`. Each block
    of about ``block_rows`` queries is cogrouped with each shard, so neither side is broadcast or fully held in memory.
    """
    queries, num_queries, width = _get_valid_vectors(rows, id_col, vector_col)
    num_blocks = max(1, math.ceil(num_queries / block_rows))
    all_blocks, all_shards = (
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
        for count in (num_blocks, index.shards)
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    ).withColumn("shard", all_shards)
    indexed = index.vectors.withColumn("block", all_blocks)
    vectors = indexed.withColumn("is_query", F.lit(False)).unionByName(
        queries.withColumn("is_query", F.lit(True))
    )

    def group_by_shard_block(df: DataFrame):
        num_partitions = min(
            2 * num_blocks * index.shards, get_shuffle_partitions(rows)
        )
        return df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    search_fn = partial(_search_shard, max(width, index.width), k, skip_own_id)
    cogrouped = group_by_shard_block(
        index.segments.withColumn("block", all_blocks)
    ).cogroup(group_by_shard_block(vectors))
    hits = cogrouped.applyInArrow(
        lambda left, right: search_fn(left, right), "query_id long, id long, score long"
    )
    top_k = top_n_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc("id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "id", "score")


class Shard:
    """An in-memory shard whose segments are sorted by descending absolute impact and split into stages."""

    def __init__(self, vectors: np.ndarray, segments: pa.Table):
        self.vectors = vectors
        postings = (
            posting_list.values.to_numpy() for posting_list in segments["postings"]
        )
        segment_tuples = zip(
            segments["dimension"].to_pylist(), segments["impact"].to_pylist(), postings
        )
        sorted_segments = sorted(segment_tuples, key=lambda segment: -abs(segment[1]))
        end_offsets = np.cumsum([len(positions) for _, _, positions in sorted_segments])
        self.stages = [[] for _ in range(MAX_EARLY_STOP_CHECKS)]
        for segment, end_offset in zip(sorted_segments, end_offsets):
            self.stages[
                (end_offset - 1) * MAX_EARLY_STOP_CHECKS // end_offsets[-1]
            ].append(segment)

        # Precompute each vector's residual norm after every stage. The residual consists of its unread components
        # and the quantization error of the others. A margin covers rounding error in single-precision sums.
        residuals = vectors.astype(float)
        margin = (vectors.shape[1] + 8) * 2.0**-21 * np.linalg.norm(residuals, axis=1)
        self.unseen_lengths = []
        for stage in self.stages:
            for dimension, impact, positions in stage:
                residuals[positions, dimension] -= impact
            self.unseen_lengths.append(
                (np.linalg.norm(residuals, axis=1) + margin).astype(np.float32)
            )

    def possible_members(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a vectors-by-queries boolean mask of the candidates for each query's top ``k``.

        By the Cauchy-Schwarz inequality, a score differs from its accumulator by at most the query's norm
        times the vector's residual norm. A vector is pruned only when ``k`` others are guaranteed to score higher.
        """
        candidate_mask = np.ones((len(self.vectors), len(queries)), bool)
        if len(self.vectors) <= k:
            return candidate_mask
        active_queries = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, np.float32)
        query_norms = np.linalg.norm(queries.astype(float), axis=1).astype(np.float32)
        accumulators = np.zeros(candidate_mask.shape, np.float32)
        for stage, residual_norms in zip(self.stages, self.unseen_lengths):
            for dimension, impact, positions in stage:
                accumulators[positions] += impact * weights[dimension]
            error_bounds = np.outer(residual_norms, query_norms[active_queries])
            kth_lower_bound = np.partition(accumulators - error_bounds, -k, axis=0)[-k]
            candidate_mask[:, active_queries] = candidates = (
                accumulators + error_bounds >= kth_lower_bound
            )
            still_active = candidates.sum(axis=0) > CANDIDATES_PER_RESULT * k
            if not still_active.any():
                break
            active_queries = active_queries[still_active]
            weights = weights.compress(still_active, axis=1)
            accumulators = accumulators.compress(still_active, axis=1)
        return candidate_mask

    def best(
        self, query: np.ndarray, positions: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rescore ``positions`` (sorted ascending) exactly and return the top ``k`` with their scores."""
        scores = self.vectors[positions] @ query
        order = np.argsort(-scores, kind="stable")[:k]
        return positions[order], scores[order]


def _get_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, int, int]:
    """Return the valid, deduplicated ``(id, vector)`` rows, their count, and the maximum vector width."""
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = with_column_no_pushdown(
        deduplicate_by_key(rows, "id", "vector"), "vector", F.col("vector")
    )
    rows = materialize(rows.filter(squared_norm < MAX_SQUARED_LENGTH))
    num_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return rows, num_rows, width or 1


def _build_segments(width: int, levels: int, shard: pa.Table) -> pa.Table:
    vectors = as_matrix(shard.sort_by("id")["vector"], width, np.int64)
    step = max(1, math.ceil(np.abs(vectors).max() / levels))
    quantized = np.rint(vectors / step).astype(np.int64)
    positions, dimensions = np.nonzero(quantized)
    keys = quantized[positions, dimensions] * width + dimensions
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "shard": np.full(len(keys), shard["shard"][0].as_py()),
            "dimension": keys % width,
            "impact": keys // width * step,
            "postings": pa.ListArray.from_arrays(
                offsets, positions[order].astype(np.int32)
            ),
        }
    )


def _search_shard(
    width: int, k: int, skip_own_id: bool, segments: pa.Table, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by("id")
    is_query = rows["is_query"].to_numpy()
    ids = rows["id"].to_numpy()
    vectors = as_matrix(rows["vector"], width, np.int64)
    shard = Shard(vectors[~is_query], segments)
    indexed_ids = ids[~is_query]
    queries = vectors[is_query]
    query_ids = ids[is_query]

    hits = [np.empty((0, 3), np.int64)]
    batch_size = min(QUERY_BATCH_SIZE, 1 + MATRIX_CELLS // (1 + len(indexed_ids)))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        candidate_mask = shard.possible_members(queries[batch], k + skip_own_id)
        if skip_own_id:
            candidate_mask &= indexed_ids[:, None] != query_ids[batch]
        for query_id, query, is_candidate in zip(
            query_ids[batch], queries[batch], candidate_mask.T
        ):
            positions, scores = shard.best(query, np.flatnonzero(is_candidate), k)
            hits.append(
                np.column_stack(
                    [np.full(len(positions), query_id), indexed_ids[positions], scores]
                )
            )
    return pa.table(dict(zip(["query_id", "id", "score"], np.concatenate(hits).T)))
