"""Detect near-duplicate texts using fast similarity sketches, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.frames import repartition_small_file
from nestloom.llm.batches import (
    intersection_sizes,
    splitmix64,
    sorted_distinct,
    split_words,
    slice_text_batches,
)
from nestloom.llm.components import (
    connected_components,
    spanning_edges,
    with_components,
)
from nestloom.llm.grouping import with_salted_group_aggregates
from nestloom.llm.rows import filter_by_ids, deduplicate_by_key
from nestloom.workspace import keeps_only_result, materialize

# Probability that the sketch filter rejects a pair at the similarity threshold before exact verification.
SKETCH_MISS_PROBABILITY = 1e-6
SHINGLES_PER_BLOCK = 500_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    sets = []
    for hashes in words.by_text(words.hashes()):
        num_shingles = max(1, len(hashes) - width + 1)
        shingles = hashes[:num_shingles]
        for offset in range(1, min(width, len(hashes))):
            shingles = splitmix64(shingles) + hashes[offset : offset + num_shingles]
        sets.append(sorted_distinct(shingles))
    return sets


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Return ``size`` coordinates, each matching between non-empty sets with probability equal to Jaccard similarity.

    Every pass assigns each element to a bin, with a value greater than those of all earlier passes, and each bin
    keeps its minimum. The first ``size`` passes select bins by hash. Pass ``size + i`` assigns every element
    to bin i, so no bin stays empty. The loop exits once all bins are filled, as later passes cannot change them.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    sketch = np.full(size, empty_sentinel, np.uint64)
    passes_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, passes_per_batch):
        passes = np.arange(
            start, min(start + passes_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = splitmix64(elements ^ splitmix64(passes))
        bins = np.where(passes < size, (hashes & 0xFFFFFF) * size >> 24, passes - size)
        np.minimum.at(
            sketch, bins.ravel().astype(np.intp), (passes << 40 | hashes >> 24).ravel()
        )
        if sketch.max() < empty_sentinel:
            break
    return sketch


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH banding parameters for near-duplicate detection.

    With the defaults, banding misses a pair right at the threshold about three times in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 5

    @property
    def sketch_size(self) -> int:
        return self.bands * self.band_size

    def may_hold(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Flag candidate pairs by their signatures (one byte per coordinate), with a margin from Hoeffding's bound."""
        left_signatures, right_signatures = (
            np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1)
            for side in (left, right)
        )
        margin = math.sqrt(-math.log(SKETCH_MISS_PROBABILITY) / (2 * self.sketch_size))
        match_counts = np.array(
            [
                (right_signatures == signature).sum(axis=1, dtype=np.uint16)
                for signature in left_signatures
            ]
        )
        return match_counts >= (self.min_percent / 100 - margin) * self.sketch_size

    def holds(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Flag pairs whose full shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
        left_sets, right_sets = (
            [np.frombuffer(payload, np.uint64) for payload in side]
            for side in (left, right)
        )
        intersection = intersection_sizes(left_sets, right_sets)
        union = (
            np.add.outer([len(s) for s in left_sets], [len(s) for s in right_sets])
            - intersection
        )
        return 100 * intersection >= self.min_percent * union


@keeps_only_result
def near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Cluster documents with similar shingle sets and return ``(doc_id, n_shingles, component_id, kept)``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Identical shingle sets are deduplicated first.
    Documents that share a band and match on enough sketch coordinates form candidate groups, within which
    edges are verified on the full sets. The smallest id in each component is marked ``kept``. Each task compares
    blocks of about ``block_rows`` documents, fewer if they are long; the block size does not affect the result.

    A null or blank text has an empty set and matches nothing. Long texts are not truncated. Rows with
    a null id are dropped, duplicate ids keep the smallest text, and other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    texts = deduplicate_by_key(texts, "id", "text")
    schema = "id long, n_shingles long, fingerprint binary, bands array<long>, signature binary"
    sketches = materialize(
        repartition_small_file(texts).mapInArrow(
            partial(_sketch_texts, similarity), schema
        )
    )

    nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)
    exact_duplicates = with_salted_group_aggregates(
        nonempty_sketches.select("id", "fingerprint"),
        ["fingerprint"],
        ["id"],
        {"parent": F.min("id")},
    )
    exact_duplicates = materialize(
        exact_duplicates.filter(F.col("id") != F.col("parent")).select("id", "parent")
    )
    distinct_sketches = filter_by_ids(
        nonempty_sketches, "id", exact_duplicates.select("id"), keep=False
    )

    candidates = materialize(
        _candidate_groups(distinct_sketches, similarity, block_rows)
    )
    candidate_texts = filter_by_ids(texts, "id", candidates.select("id")).join(
        candidates, "id"
    )
    sets = materialize(
        candidate_texts.mapInArrow(
            partial(_shingle_texts, similarity), "group long, id long, payload binary"
        )
    )
    load = F.greatest(
        F.lit(1 / block_rows), F.length("payload") / (8 * SHINGLES_PER_BLOCK)
    )
    verified_edges = spanning_edges(sets.withColumn("load", load), similarity.holds)

    components = with_components(
        sketches.select("id", "n_shingles"), exact_duplicates.union(verified_edges)
    )
    return components.withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`near_duplicates` marks as ``kept``, with all their columns."""
    duplicate_ids = (
        near_duplicates(documents, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return filter_by_ids(
        deduplicate_by_key(documents, "doc_id", "text"),
        "doc_id",
        duplicate_ids,
        keep=False,
    )


def _candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return ``(id, group)`` for each document that may have a near duplicate. All its candidates share its group."""
    banded = sketches.select("id", F.explode("bands").alias("band"))
    # Key each bucket by a hash of its members, so that identical buckets are compared once rather than in every band.
    aggregates = {"size": F.count("*"), "group": F.bit_xor(F.xxhash64("id"))}
    collisions = with_salted_group_aggregates(
        banded,
        ["band"],
        ["id"],
        aggregates,
        lambda buckets: buckets.filter(F.col("size") > 1),
    )
    signatures = sketches.select(
        "id", F.col("signature").alias("payload"), F.lit(1 / block_rows).alias("load")
    )
    members = materialize(
        collisions.select("group", "id").distinct().join(signatures, "id")
    )
    components = connected_components(spanning_edges(members, similarity.may_hold))
    ids_with_root = F.explode(F.array("id", "component_id"))
    return components.select(
        ids_with_root.alias("id"), F.col("component_id").alias("group")
    ).distinct()


def _sketch_texts(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size = similarity.sketch_size
    for batch in slice_text_batches(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sketches = [
            (
                similarity_sketch(shingles, size)
                if len(shingles)
                else np.zeros(size, np.uint64)
            )
            for shingles in sets
        ]
        coordinates = splitmix64(
            np.array(sketches) ^ splitmix64(np.arange(size, dtype=np.uint64))
        )
        bands = (
            coordinates.reshape(len(sets), similarity.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "bands": pa.array(list(bands), pa.list_(pa.int64())),
                "signature": pa.array(
                    map(bytes, coordinates.astype(np.uint8)), pa.binary()
                ),
            }
        )


def _shingle_texts(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        payloads = [
            shingles.tobytes()
            for shingles in shingle_sets(batch["text"], similarity.shingle_words)
        ]
        yield pa.record_batch(
            {
                "group": batch["group"],
                "id": batch["id"],
                "payload": pa.array(payloads, pa.binary()),
            }
        )
