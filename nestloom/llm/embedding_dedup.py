"""Near-duplicate detection for embeddings using spherical k-means cells and tiled cosine similarity within each cell.

The approach follows Abbas et al., "SemDeDup" (2023), except that a vector is assigned to several cells.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.llm.batches import MATRIX_CELLS, intersection_sizes
from nestloom.llm.components import find_component_roots, with_components
from nestloom.llm.grouping import apply_to_blocks, assign_tiles
from nestloom.llm.rows import bounded_sample, deduplicate_by_key
from nestloom.llm.vectors import as_matrix, is_finite
from nestloom.workspace import keeps_only_result, materialize

KMEANS_STEPS = 10
SAMPLE_PER_CELL = 32
TRIAL_PAIRS = 2000
NO_CORE = -1


@dataclass(frozen=True)
class IvfQuantizer:
    """Unit-length ``centroids`` and ``probes``, the number of nearest cells that each vector is assigned to."""

    centroids: np.ndarray
    probes: int


def fit_quantizer(
    sample: np.ndarray, num_cells: int, threshold: float, recall: float, seed: int
) -> IvfQuantizer:
    """Fit spherical k-means on shuffled unit vectors and choose enough probes for the target ``recall``.

    Near-duplicate centroids are merged, since they would split a cluster of duplicates across cells.
    """
    centroids = _deduplicate_centroids(sample[:num_cells], threshold)
    for _ in range(KMEANS_STEPS):
        nearest = np.concatenate(
            [
                cosines.argmax(axis=1)
                for cosines in _centroid_dot_products(sample, centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        updated = np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        centroids = _deduplicate_centroids(normalize_rows(updated), threshold)
    return IvfQuantizer(
        centroids,
        _estimate_num_probes(
            sample, centroids, threshold, recall, np.random.default_rng(seed)
        ),
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@keeps_only_result
def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 200_000,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors by double-precision cosine similarity and return ``(vec_id, n_links, component_id, kept)``.

    About ``2 * sqrt(row count)`` cells are fitted on at most ``sample_size`` vectors. Each vector is assigned to
    enough cells to reach the target ``recall`` for pairs exactly at ``threshold``; more similar pairs have higher
    recall. No edge has a similarity below ``threshold``. The smallest id of each component is marked ``kept``.

    Large cells are compared in tiles of about ``block_rows`` by ``block_rows``. Vectors within half the threshold
    angle of a centroid form its *core*. They all match each other, so their edges are counted without comparison.

    A vector that is null, empty or zero, or has a null or non-finite component, matches nothing. Short
    vectors are zero-padded. Rows with a null id are dropped, rows are deduplicated by id keeping
    the smallest vector, and other columns are ignored.
    """
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    df = deduplicate_by_key(df, "id", "vector")
    valid_df = df.filter(
        is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    num_rows, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()

    edges = df.select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("parent")
    )
    if num_rows:
        num_cells = min(
            math.ceil(2 * math.sqrt(num_rows)),
            math.ceil(min(num_rows, sample_size) / SAMPLE_PER_CELL),
        )
        sample = bounded_sample(
            valid_df,
            "id",
            min(sample_size, num_cells * SAMPLE_PER_CELL),
            num_rows,
            seed,
        ).toArrow()
        cells = fit_quantizer(
            normalize_rows(as_matrix(sample["vector"], width, float)),
            num_cells,
            threshold,
            recall,
            seed,
        )
        edges = edges.union(
            materialize(_find_edges_in_cells(valid_df, cells, threshold, block_rows))
        )
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return with_components(degrees, edges).withColumnRenamed("id", "vec_id")


def _find_edges_in_cells(
    vectors: DataFrame, cells: IvfQuantizer, threshold: float, block_rows: int
) -> DataFrame:
    """Return ``(id, n_links, parent)`` rows, each with a partial edge count and a parent in the same component."""
    schema = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, cells array<int>, core int"
    assigned = materialize(
        vectors.mapInArrow(partial(_place, cells, threshold), schema)
    )

    # Both broadcast tables have at most one row per centroid.
    core_members = assigned.filter(F.col("core") != NO_CORE)
    core_stats = core_members.groupBy("core").agg(
        (F.count("*") - 1).alias("n_links"), F.min("id").alias("parent")
    )
    core_edges = core_members.join(F.broadcast(core_stats), "core").select(
        "id", "n_links", "parent"
    )

    members = assigned.withColumn("group", F.explode("cells"))
    largest_cores = (
        members.filter(F.col("core") != NO_CORE)
        .groupBy("group")
        .agg(F.mode("core", True).alias("largest"))
    )
    members = members.join(F.broadcast(largest_cores), "group", "left").withColumns(
        {
            "settled": F.col("core").eqNullSafe(F.col("largest")),
            "load": F.lit(1 / block_rows),
        }
    )
    compare = partial(_compare_tile, cells.centroids.shape[1], cells.probes, threshold)
    tiles = assign_tiles(members.drop("largest")).drop("load")
    return core_edges.union(
        apply_to_blocks(
            tiles, ["group", "tile"], compare, "id long, n_links long, parent long"
        )
    )


def _place(
    cells: IvfQuantizer, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in filter(len, batches):
        vectors = normalize_rows(
            as_matrix(batch["vector"], cells.centroids.shape[1], float)
        )
        nearest, cores = [], []
        for cosines in _centroid_dot_products(vectors, cells.centroids):
            nearest.extend(
                np.argpartition(-cosines, cells.probes - 1)[:, : cells.probes].astype(
                    np.int32
                )
            )
            cores.append(
                np.where(
                    cosines.max(axis=1) >= core_threshold,
                    cosines.argmax(axis=1),
                    NO_CORE,
                )
            )
        batch = batch.append_column("cells", pa.array(nearest, pa.list_(pa.int32())))
        yield batch.append_column("core", pa.array(np.concatenate(cores), pa.int32()))


def _compare_tile(
    width: int, probes: int, threshold: float, tile: pa.Table
) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    cores = tile["core"].to_numpy()
    left = np.flatnonzero(tile["left"].to_numpy())
    right = np.flatnonzero(tile["right"].to_numpy())
    vectors = _rescale_rows(as_matrix(tile["vector"], width, float))
    norms = np.linalg.norm(vectors, axis=1)
    left_idx, right_idx = np.nonzero(
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    src, dst = left[left_idx], right[right_idx]
    uncounted = (src != dst) & ((cores[src] != cores[dst]) | (cores[src] == NO_CORE))
    src, dst = src[uncounted], dst[uncounted]

    if len(src):
        # Two vectors may share several cells, so count their edge only in the lowest-numbered one.
        cell = tile["group"][0].as_py()
        nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
        earlier_cells = [
            cell_ids[cell_ids < cell]
            for cell_ids in as_matrix(tile["cells"], probes, int)[nodes]
        ]
        is_first = (
            intersection_sizes(earlier_cells, earlier_cells)[
                endpoints[: len(src)], endpoints[len(src) :]
            ]
            == 0
        )
        src, dst = src[is_first], dst[is_first]

    # A ``settled`` vector is never on the left side, so its edges are counted where it is the destination.
    degrees = np.bincount(
        np.concatenate([src, dst[tile["settled"].to_numpy()[dst]]]), minlength=len(ids)
    )
    parents = ids[find_component_roots(len(ids), src, dst)]
    return pa.table({"id": ids, "n_links": degrees, "parent": parents}).filter(
        (degrees > 0) | (parents != ids)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _centroid_dot_products(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = max(1, MATRIX_CELLS // 4 // len(centroids))
    return (
        vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(vectors), batch_size)
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    first_match = [
        (cosines >= threshold - 1e-9).argmax(axis=1)
        for cosines in _centroid_dot_products(centroids, centroids)
    ]
    return centroids[np.concatenate(first_match) == np.arange(len(centroids))]


def _estimate_num_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed for ``recall`` by pairing sampled vectors with copies rotated by the threshold angle."""
    if sample.shape[1] == 1:
        return 1
    vectors = sample[rng.integers(len(sample), size=TRIAL_PAIRS)]
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    required_probes = [
        np.maximum((-before).argsort().argsort(), (-after).argsort().argsort()).min(
            axis=1
        )
        + 1
        for before, after in zip(
            _centroid_dot_products(vectors, centroids),
            _centroid_dot_products(rotated, centroids),
        )
    ]
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
