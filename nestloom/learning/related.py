"""Find each movie's approximate nearest neighbours by topic and cast.

Each movie is represented as a sparse TF-IDF vector of its terms, genres and people, which latent semantic
analysis reduces to a dense *topic* vector. Individual people are too rare to influence a topic, so the sparse
*cast* vector is kept as well, and the score is a weighted sum of the two cosine similarities.

Initial candidates are generated as in an LSH forest (Bawa, Condie and Ganesan, 2005): movies are sorted
several times by locality-sensitive keys, and each sort order is split into evenly sized blocks, which are
searched exhaustively. The neighbour lists are then refined with NN-Descent (Dong, Charikar and Li, 2011)
until they converge. Blocks depend only on the data, the cost is linear, and a large group of identical
movies simply spans more blocks. Similarities are exact, but a few true neighbours are missed.

Movies are shuffled as integer indices assigned in id order. Nearby blocks overlap heavily, so they are searched in
groups (*bundles*) that receive each vector once and return only the pairs that could enter a top-k list.

The task functions are closures that use only NumPy and Arrow, so executors do not need this package installed.
"""

import math
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestloom.catalogue import NESTED_LIST_FIELDS
from nestloom.operators.analysis import analyze, unpivot_text_columns
from nestloom.operators.indexing import (
    repartition_by_document,
    inverse_document_frequency,
)
from nestloom.operators.nesting import join_lists, unnest
from nestloom.operators.ordering import add_row_numbers, page_number, top_n_per_group
from nestloom.operators.skew import join_by_frequency, salted_join
from nestloom.workspace import IterationState, keeps_only_result, materialize

HASHED_FEATURES = 1 << 15
TOPICS = 48
POWER_ITERATIONS = 2
CAST_WEIGHT = 0.3
SIGNATURE_BITS = 62
# The neighbour lists have converged when an iteration replaces less than this fraction of their entries.
CONVERGENCE_THRESHOLD = 0.01
# Values are rounded to multiples of 1 / FIXED_POINT, so sums are exact regardless of order.
FIXED_POINT = 1 << 16
# Approximate maximum number of vectors per task.
MEMBERS_PER_BUNDLE = 1 << 19
# Similarities are rounded to integer multiples of 1 / SCORE_SCALE.
SCORE_SCALE = 100_000.0


@keeps_only_result
def related_movies(
    movies: DataFrame,
    stop_words: DataFrame,
    count: int = 10,
    orders: int = 8,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, rank, related_id, similarity)`` for up to ``count`` neighbours per movie, ranked by similarity."""
    return find_nearest_neighbours(
        embed_movies(movies, stop_words, seed), count, orders, block_size, seed
    )


def embed_movies(movies: DataFrame, stop_words: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(id, topics, cast)``. Both vectors have unit norm, or are zero if the movie has no shared features."""
    sparse_vectors = materialize(_weighted_features(movies, stop_words))
    basis = np.random.default_rng(seed).standard_normal((HASHED_FEATURES, TOPICS))
    for _ in range(POWER_ITERATIONS):
        basis = _subspace_iteration_step(sparse_vectors, basis)
    return _with_topics(sparse_vectors, basis, unit=True).select("id", "topics", "cast")


def _weighted_features(movies: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(id, features, cast)``, with TF-IDF vectors stored as arrays of ``(feature, weight)``.

    Text, genre and person features are L2-normalized separately.
    """
    terms = analyze(
        repartition_by_document(unpivot_text_columns(movies, ["title", "description"])),
        stop_words,
    )
    feature_type = F.when(F.col("list_name") == "genre", "genre").otherwise("person")
    feature_dfs = (
        terms.select("id", F.lit("text"), "term"),
        unnest(movies, NESTED_LIST_FIELDS).select("id", feature_type, "child_id"),
    )
    text_counts, link_counts = (
        df.toDF("id", "kind", "value")
        .groupBy("id", "kind", F.xxhash64("kind", "value").alias("feature"))
        .count()
        for df in feature_dfs
    )
    counts = materialize(text_counts.unionByName(link_counts))
    idf = inverse_document_frequency(F.lit(movies.count()), F.col("holders"))
    doc_frequencies = counts.groupBy("feature").agg(F.count("*").alias("holders"))
    shared_features = materialize(
        doc_frequencies.filter(F.col("holders") > 1).withColumn("idf", idf)
    )

    weight = (1 + F.log("count")) * F.col("idf")
    type_window = Window.partitionBy("id", "kind").orderBy("feature")
    unbounded_window = type_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normalized_weight = weight / F.sqrt(F.sum(weight * weight).over(unbounded_window))
    entry = F.struct("feature", "weight")
    feature_lists = (
        repartition_by_document(
            join_by_frequency(counts, shared_features, "feature", "holders").drop(
                "holders"
            )
        )
        .withColumn("weight", normalized_weight.cast("float"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("features"),
            F.sort_array(
                F.collect_list(F.when(F.col("kind") == "person", entry))
            ).alias("cast"),
        )
    )
    return join_lists(movies.select("id"), feature_lists)


def _with_topics(
    sparse_vectors: DataFrame, basis: np.ndarray, unit: bool = False
) -> DataFrame:
    """Add ``topics`` by projecting hashed features onto the fixed-size ``basis``. L2-normalize if ``unit`` is set."""
    broadcast_basis = sparse_vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis.T, dtype=np.float32)
    )

    @F.arrow_udf("array<float>")
    def project(features: pa.Array) -> pa.Array:
        columns, weights = (field.to_numpy() for field in features.flatten().flatten())
        columns, rows = (
            columns % HASHED_FEATURES,
            features.value_parent_indices().to_numpy(),
        )
        topics = np.column_stack(
            [
                np.bincount(rows, topic[columns] * weights, len(features))
                for topic in broadcast_basis.value
            ]
        )
        if unit:
            topics = topics / np.maximum(
                np.linalg.norm(topics, axis=1, keepdims=True), 1e-12
            )
        return pa.array(list(topics.astype(np.float32)), pa.list_(pa.float32()))

    return sparse_vectors.withColumn("topics", project("features"))


def _subspace_iteration_step(
    sparse_vectors: DataFrame, basis: np.ndarray
) -> np.ndarray:
    """Run one step of subspace iteration (Halko, Martinsson and Tropp, 2011) in a single pass over the movies."""
    topic_columns = [f"topic_{number}" for number in range(TOPICS)]

    def sum_by_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((TOPICS, HASHED_FEATURES))
        for batch in batches:
            columns, weights = (
                field.to_numpy() for field in batch["features"].flatten().flatten()
            )
            columns = columns % HASHED_FEATURES
            rows = batch["features"].value_parent_indices().to_numpy()
            for total, topic in zip(
                sums, batch["topics"].flatten().to_numpy().reshape(-1, TOPICS).T
            ):
                total += np.bincount(
                    columns,
                    np.rint(topic[rows] * weights * FIXED_POINT),
                    HASHED_FEATURES,
                )
        nonzero_columns = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_columns, *(total[nonzero_columns] for total in sums)],
            names=["column", *topic_columns],
        )

    schema = ", ".join(["column long", *(f"{name} double" for name in topic_columns)])
    partial_sums = (
        _with_topics(sparse_vectors, basis)
        .select("features", "topics")
        .mapInArrow(sum_by_feature, schema)
    )
    totals = (
        partial_sums.groupBy("column").sum(*topic_columns).toArrow().sort_by("column")
    )
    columns, *sums = (column.to_numpy() for column in totals.columns)
    singular_vectors, singular_values, _ = np.linalg.svd(
        np.stack(sums, axis=1), full_matrices=False
    )
    rank = np.count_nonzero(singular_values > 1e-6 * singular_values.max(initial=0))
    new_basis = np.zeros_like(basis)
    new_basis[columns, :rank] = singular_vectors[:, :rank]
    return new_basis


def find_nearest_neighbours(
    vectors: DataFrame, count: int, orders: int, block_size: int, seed: int = 0
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each row from :func:`embed_movies`. Higher ``orders`` improves recall."""
    id_mapping = add_row_numbers(vectors.select("id").distinct(), ["id"], "movie")
    vectors = materialize(vectors.join(id_mapping, "id", "left"))
    num_movies = vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    positions = materialize(_lsh_sort_positions(vectors, num_movies, orders, seed))
    num_blocks = max(1, round(num_movies / block_size))
    initial_block_id = F.col("order") * num_blocks + page_number(
        F.col("place"), max(1, math.ceil(num_movies / num_blocks))
    )
    null_threshold = F.lit(None).cast("int").alias("floor")
    members = positions.groupBy("movie").agg(
        F.collect_list(initial_block_id).alias("blocks"), null_threshold
    )
    num_partitions = max(
        parallelism, math.ceil(4 * num_movies * orders / MEMBERS_PER_BUNDLE)
    )
    state = IterationState()
    top_k = state.advance(
        _top_k_neighbours(
            _search_blocks(members, vectors, count, 1, num_partitions), count
        )
    )

    neighbourhoods_per_block = math.ceil(block_size / (2 * count))
    num_refinement_blocks = math.ceil(num_movies / neighbourhoods_per_block)
    num_bundles = max(
        parallelism, math.ceil(num_refinement_blocks * block_size / MEMBERS_PER_BUNDLE)
    )
    # The loop terminates because every non-final iteration strictly improves some neighbour lists.
    for order in cycle(range(orders) if num_blocks > 1 else ()):
        members = _neighbourhood_members(
            top_k,
            positions.filter(F.col("order") == order),
            count,
            neighbourhoods_per_block,
        )
        # Use more partitions than bundles so that two bundles rarely hash to the same partition.
        candidates = _search_blocks(
            members,
            vectors,
            count,
            math.ceil(num_refinement_blocks / num_bundles),
            4 * num_bundles,
        )
        top_k = state.advance(
            _top_k_neighbours(
                candidates.unionByName(
                    top_k.drop("rank").withColumn("is_new", F.lit(False))
                ),
                count,
            )
        )
        if top_k.filter("is_new").count() < CONVERGENCE_THRESHOLD * count * num_movies:
            break
    with_ids = salted_join(
        top_k, id_mapping.toDF("related_id", "related"), "related"
    ).join(id_mapping, "movie")
    return with_ids.select(
        "id", "rank", "related_id", (F.col("score") / SCORE_SCALE).alias("similarity")
    )


def _neighbourhood_members(
    top_k: DataFrame, positions: DataFrame, count: int, neighbourhoods_per_block: int
) -> DataFrame:
    """Return ``(movie, blocks, floor)``: each movie's blocks and its lowest top-k score, or null if its list is not full.

    A neighbourhood consists of a movie, its neighbours and its reverse neighbours. Nearby neighbourhoods share a block.
    """
    reverse_neighbours = top_n_per_group(
        top_k.drop("rank"),
        ["related"],
        [F.desc("score"), F.asc("movie")],
        count,
        "rank",
    )
    self_pairs = top_k.filter(F.col("rank") == 1).select(
        "movie", F.col("movie").alias("member")
    )
    neighbourhoods = self_pairs.union(top_k.select("movie", "related")).union(
        reverse_neighbours.select("related", "movie")
    )
    blocks = F.collect_set(page_number(F.col("place"), neighbourhoods_per_block)).alias(
        "blocks"
    )
    members = (
        neighbourhoods.join(positions, "movie")
        .groupBy(F.col("member").alias("movie"))
        .agg(blocks)
    )
    thresholds = top_k.filter(F.col("rank") == count).select(
        "movie", F.col("score").alias("floor")
    )
    return members.join(thresholds, "movie", "left")


def _lsh_sort_positions(
    vectors: DataFrame, num_movies: int, orders: int, seed: int
) -> DataFrame:
    """Return ``(movie, order, place)``: each movie's 1-based position in each sort order.

    Each order sorts by a random-hyperplane signature of the topic vector. Odd-numbered orders
    sort by a MinHash of the cast first.
    """
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (TOPICS, orders * SIGNATURE_BITS)
    )

    @F.arrow_udf("array<long>")
    def compute_signatures(topics: pa.Array) -> pa.Array:
        sign_bits = topics.flatten().to_numpy().reshape(-1, TOPICS) @ hyperplanes > 0
        signatures = sign_bits.reshape(-1, orders, SIGNATURE_BITS) @ (
            1 << np.arange(SIGNATURE_BITS)
        )
        return pa.array(list(signatures), pa.list_(pa.int64()))

    cast_minhash = F.array_min(
        F.transform(
            "cast", lambda person: F.xxhash64(person["feature"], "order", F.lit(seed))
        )
    )
    exploded = vectors.select(
        "id",
        "movie",
        "cast",
        F.posexplode(compute_signatures("topics")).alias("order", "signature"),
    )
    sort_keys = {
        "person": F.when(F.col("order") % 2 == 1, cast_minhash),
        "tie": F.xxhash64("id", "order"),
    }
    keyed = materialize(exploded.withColumns(sort_keys).drop("id", "cast"))
    numbered = add_row_numbers(keyed, ["order", "person", "signature", "tie", "movie"])
    return numbered.select(
        "movie",
        "order",
        (F.col("row_no") - F.col("order").cast("long") * num_movies).alias("place"),
    )


def _search_blocks(
    members: DataFrame,
    vectors: DataFrame,
    count: int,
    bundle_size: int,
    num_partitions: int,
) -> DataFrame:
    """For each ``(movie, blocks, floor)``, find the top ``count`` neighbours per block that score at least ``floor``."""

    def search_block(
        topics: np.ndarray, persons: pa.Array, weights: pa.Array
    ) -> tuple[np.ndarray, ...]:
        scores = (1 - CAST_WEIGHT) * topics @ topics.T
        rows = persons.value_parent_indices().to_numpy()
        persons = persons.flatten().to_numpy()
        weights = weights.flatten().to_numpy()
        person_order = np.argsort(persons)
        _, starts, sizes = np.unique(
            persons[person_order], return_index=True, return_counts=True
        )
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            movies = rows[person_order[start : start + size]]
            person_weights = weights[person_order[start : start + size]]
            scores[movies[:, None], movies] += CAST_WEIGHT * np.outer(
                person_weights, person_weights
            )
        np.fill_diagonal(scores, -np.inf)
        k = min(count, len(topics) - 1)
        src = np.repeat(np.arange(len(topics)), k)
        dst = np.argpartition(-scores, k, axis=1)[:, :k].ravel()
        return src, dst, np.rint(scores[src, dst] * SCORE_SCALE).astype(np.int32)

    def search_bundle(bundle: pa.Table) -> pa.Table:
        movies = bundle["movie"].to_numpy()
        thresholds = bundle["floor"].fill_null(np.iinfo(np.int32).min).to_numpy()
        blocks, topics, *cast = (
            bundle[name].combine_chunks()
            for name in ("blocks", "topics", "feature", "weight")
        )
        topics = topics.flatten().to_numpy().reshape(-1, TOPICS)
        parent_rows = blocks.value_parent_indices().to_numpy()
        blocks = blocks.flatten().to_numpy()
        block_order = np.lexsort((movies[parent_rows], blocks))
        candidates = []
        for rows in np.split(
            parent_rows[block_order], np.flatnonzero(np.diff(blocks[block_order])) + 1
        ):
            src, dst, scores = search_block(
                topics[rows].astype(float), *(field.take(rows) for field in cast)
            )
            meets_threshold = scores >= thresholds[rows[src]]
            candidates.append(
                (
                    movies[rows[src[meets_threshold]]],
                    movies[rows[dst[meets_threshold]]],
                    scores[meets_threshold],
                )
            )
        src, dst, scores = map(np.concatenate, zip(*candidates))
        pair_order = np.lexsort((-scores, dst, src))
        unique_indices = pair_order[
            (np.diff(src[pair_order], prepend=0) != 0)
            | (np.diff(dst[pair_order], prepend=0) != 0)
        ]
        return pa.table(
            {
                "movie": src[unique_indices],
                "related": dst[unique_indices],
                "score": scores[unique_indices],
            }
        )

    bundle_ids = F.array_distinct(
        F.transform("blocks", lambda block: page_number(block, bundle_size))
    )
    bundle_members = (
        members.join(
            vectors.select("movie", "topics", "cast.feature", "cast.weight"), "movie"
        )
        .withColumn("bundle", F.explode(bundle_ids))
        .withColumn(
            "blocks",
            F.filter(
                "blocks",
                lambda block: page_number(block, bundle_size) == F.col("bundle"),
            ),
        )
    )
    grouped = bundle_members.repartition(num_partitions, "bundle").groupBy("bundle")
    return grouped.applyInArrow(
        search_bundle, "movie long, related long, score int"
    ).withColumn("is_new", F.lit(True))


def _top_k_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    aggregations = (F.max("score").alias("score"), F.bool_and("is_new").alias("is_new"))
    distinct_pairs = (
        pairs.repartition("movie").groupBy("movie", "related").agg(*aggregations)
    )
    return top_n_per_group(
        distinct_pairs, ["movie"], [F.desc("score"), F.asc("related")], count, "rank"
    )
