"""Pack documents into parallel sequences of context windows, called lanes, using a sharded search index.

Each step queries every shard with a batch of seed documents, one per lane. The hits are merged, and the lanes select
documents sequentially. A lane accepts a hit only if no shard truncated a higher-scoring one, and otherwise retries in
a later step. Each selection is therefore the best unused document in the corpus, regardless of the page size.

A step's initial page size is a small multiple of the hits the previous step needed. The index is periodically
compacted to drop packed documents, so that the cost of a step scales with the remaining data.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from nestloom.llm.batches import downcast_unsigned, release_memory, sorted_distinct
from nestloom.llm.grouping import apply_to_blocks
from nestloom.paths import Path
from nestloom.workspace import new_temp_table_path, temporary_tables

WINDOWS_PER_LANE, DOCUMENTS_PER_LANE = 64, 256
SEEDS_PER_STEP, SEEDS_PER_MERGE = 1024, 128
HITS_PER_STEP = 2048
FEWEST_HITS, HITS_MARGIN = 128, 4
# Compact the index once less than this fraction of its tokens is needed, merging shards up to this many documents.
REWRITE_SHARE, DOCUMENTS_PER_JOIN = 0.7, 2048
SCORES_PER_RUN = 8
# ``file`` stores the ``Bm25Index`` of the documents ``ids``, with token counts ``lengths``. Both are int64 arrays.
SHARD_SCHEMA = "shard long, ids binary, lengths binary, file string"
# ``documents`` are shard-local positions, relative to the shard offset ``first``.
HITS_SCHEMA = (
    "block long, first long, scores binary, documents binary, held_back binary"
)
RANKING_SCHEMA = "seed long, documents binary, complete boolean"


class LaneState:
    """Tracks lane assignments. Documents are numbered globally across shards; ``lengths`` are their token counts."""

    def __init__(self, lengths: np.ndarray, count: int, window: int):
        self.lengths = lengths
        self.window = window
        self.taken = 0
        self.unused = np.ones(len(lengths), bool)
        self.lane_of = np.zeros(len(lengths), np.int32)
        self.turn_of = np.zeros(len(lengths), np.int64)
        self.filled = np.zeros(count, np.int64)
        self.last = np.zeros(count, np.int64)
        for lane in range(count):
            self._take(lane, np.array([lane]))
        self.seeds = self.last.copy()

    def needed(self) -> np.ndarray:
        """Return a mask of the documents that can still be retrieved or used as a seed."""
        mask = self.unused.copy()
        mask[self.seeds] = mask[self.last] = True
        return mask

    def step(self, search: Callable, page: int) -> int:
        """Extend the shortest lanes using ``search(seeds, unused, page)`` and return the most hits any lane needed.

        If ``page`` hits are not enough for a lane, it and all later lanes retry with ``HITS_PER_STEP``.
        """
        shortest_lanes = np.argsort(self.filled, kind="stable")[:SEEDS_PER_STEP]
        seeds = self.seeds[shortest_lanes]
        unused = self.unused.copy()
        max_hits_needed = 0
        results = search(seeds, unused, page)
        for i, lane in enumerate(shortest_lanes):
            max_hits_needed = max(max_hits_needed, self._reach(lane, *results[i]))
            if max_hits_needed > page:
                page = HITS_PER_STEP
                results[i:] = search(seeds[i:], unused, page)
            self.choose(lane, *results[i])
        return max_hits_needed

    def choose(self, lane: int, hits: np.ndarray, complete: bool) -> None:
        """Fill the lane's window from its seed's top ``hits``. ``complete`` means the hits were not truncated."""
        hits = hits[self.unused[hits]]
        boundary = self._crossing(lane, hits)
        if len(hits):
            self._take(lane, hits[: boundary + 1])
        elif (
            complete
            and self.last[lane] == self.seeds[lane]
            and self.taken < len(self.unused)
        ):
            self._take(lane, np.array([self.unused.argmax()]))
        if boundary < len(hits) or complete:
            self.seeds[lane] = self.last[lane]

    def _crossing(self, lane: int, documents: np.ndarray) -> int:
        """Count the ``documents`` that fit in the lane's window before the one that reaches its boundary."""
        return (
            self.lengths[documents]
            .cumsum()
            .searchsorted(self.window - self.filled[lane] % self.window)
        )

    def _reach(self, lane: int, hits: np.ndarray, complete: bool) -> int:
        """Count the ``hits`` scanned to fill the window, or return ``HITS_PER_STEP`` if truncated hits run out."""
        (unused_positions,) = self.unused[hits].nonzero()
        boundary = self._crossing(lane, hits[unused_positions])
        if boundary < len(unused_positions):
            return int(unused_positions[boundary]) + 1
        return len(hits) if complete else HITS_PER_STEP

    def _take(self, lane: int, documents: np.ndarray) -> None:
        self.unused[documents], self.lane_of[documents] = False, lane
        self.turn_of[documents] = self.taken + np.arange(len(documents))
        self.taken += len(documents)
        self.filled[lane] += self.lengths[documents].sum()
        self.last[lane] = documents[-1]


def store_index(index: object, folder_uri: str) -> str:
    """Write a shard's index to a new file. Tasks read these directly, keeping one shard in memory at a time."""
    return _write(zstandard.compress(cloudpickle.dumps(index), 1), folder_uri)


def _load_index(file: str):
    return pickle.loads(zstandard.decompress(_read(file)))


def _write(content: bytes, folder_uri: str) -> str:
    file = f"{folder_uri}/{uuid4().hex}"
    filesystem, path = FileSystem.from_uri(file)
    with filesystem.open_output_stream(path) as stream:
        stream.write(content)
    return file


def _read(file: str) -> bytes:
    filesystem, path = FileSystem.from_uri(file)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def assign_lanes(
    spark: SparkSession,
    build: Callable[[str], DataFrame],
    window: int,
    arrange: Callable,
    combine: Callable,
) -> pa.Table:
    """Return ``(id, lane, turn)`` for each document, where ``turn`` is the assignment order.

    ``build(folder_uri)`` writes the shard indexes and returns a manifest with ``SHARD_SCHEMA``.
    ``arrange(vocabulary, codes, sizes)`` prepares a step's queries for the indexes, once per task.
    ``combine(parts)`` merges ``(index, kept)`` pairs into one index of the documents selected by the ``kept`` masks.
    The driver stores about 40 bytes per document, and collects the seeds' hits but no text or terms.
    """
    with temporary_tables(spark):
        index = _StoredIndex(spark, build, arrange, combine)
        ids = index.ids
        lengths = index.lengths
        num_shards = len(index.files)
        release_memory()
        target_lanes = max(
            lengths.sum() / window / WINDOWS_PER_LANE, len(ids) / DOCUMENTS_PER_LANE
        )
        state, hits_needed = (
            LaneState(
                lengths,
                min(len(ids), math.ceil(target_lanes / num_shards) * num_shards),
                window,
            ),
            0,
        )
        while state.taken < len(ids):
            index.shrink_to(state.needed())
            hits_needed = state.step(
                index.search,
                min(max(HITS_MARGIN * hits_needed, FEWEST_HITS), HITS_PER_STEP),
            )
    release_memory()
    return pa.table({"id": ids, "lane": state.lane_of, "turn": state.turn_of})


class _StoredIndex:
    """A sharded index stored as ``files`` in its own folder. ``held`` lists the indexed document numbers in order."""

    def __init__(
        self,
        spark: SparkSession,
        build: Callable[[str], DataFrame],
        arrange: Callable,
        combine: Callable,
    ):
        self.spark = spark
        self.arrange = arrange
        self.combine = combine
        self.folder = _make_empty_folder(spark)
        self.files, self.ids, self.lengths = _unpack_shard_manifest(
            build(self.folder.uri)
        )
        self.held, self.tokens = (
            downcast_unsigned(np.arange(len(self.ids))),
            self.lengths.sum(),
        )
        self.shard_tokens = self._by_shard(self.lengths).max()

    def search(
        self, seeds: np.ndarray, unused: np.ndarray, page: int
    ) -> list[tuple[np.ndarray, bool]]:
        shards = _numbers(self.spark, len(self.files))
        positions = self.held.searchsorted(seeds.astype(self.held.dtype))
        results = _search(
            shards, self.files, positions, unused[self.held], self.arrange, page
        )
        return [(self.held.take(hits), complete) for hits, complete in results]

    def shrink_to(self, needed_mask: np.ndarray) -> None:
        """Compact the index to the documents in ``needed_mask``, if that drops enough tokens to justify a rewrite."""
        tokens = self.lengths.sum(where=needed_mask)
        if len(self.files) == 1 or tokens >= REWRITE_SHARE * self.tokens:
            return
        kept, old_folder, self.folder = (
            needed_mask[self.held],
            self.folder,
            _make_empty_folder(self.spark),
        )
        groups = self._groups(kept)
        packed = self.spark.sparkContext.broadcast(np.packbits(kept))
        try:
            compact = partial(
                _compact_shards, groups, packed, self.combine, self.folder.uri
            )
            rows = (
                _numbers(self.spark, len(groups))
                .mapInArrow(compact, "id long, file string, size long")
                .collect()
            )
        finally:
            packed.destroy()
        _, files, sizes = zip(*sorted(rows))
        self.files, self.held, self.tokens = (
            list(zip(files, accumulate(sizes, initial=0))),
            self.held[kept],
            tokens,
        )
        old_folder.remove()

    def _groups(self, kept: np.ndarray) -> list[list[tuple[str, int]]]:
        """Group consecutive files whose ``kept`` documents fit in a shard no larger than the largest initial one."""
        shard_sizes = zip(
            self._by_shard(self.lengths[self.held] * kept), self._by_shard(kept)
        )
        groups, remaining_capacity = [], np.zeros(2)
        for file, shard_size in zip(self.files, shard_sizes):
            if any(shard_size):
                if any(remaining_capacity < shard_size):
                    groups.append([])
                    remaining_capacity = np.array(
                        [self.shard_tokens, DOCUMENTS_PER_JOIN]
                    )
                groups[-1].append(file)
                remaining_capacity -= shard_size
        return groups

    def _by_shard(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, [offset for _, offset in self.files], dtype=np.int64
        )


def _make_empty_folder(spark: SparkSession) -> Path:
    folder = new_temp_table_path(spark)
    folder.make_folder()
    return folder


def _numbers(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    )


def _collect_and_clean_shuffle(rows: DataFrame) -> list[Row]:
    """Collect ``rows`` and delete their shuffle files, which would otherwise remain until garbage collection."""
    rdd = rows.rdd
    collected = rdd.collect()
    if (
        rows.sparkSession.sparkContext.getConf()
        .get("spark.cleaner.referenceTracking", "true")
        .lower()
        == "true"
    ):
        rdd.cleanShuffleDependencies(blocking=True)
    return collected


def _unpack_shard_manifest(
    shards: DataFrame,
) -> tuple[list[tuple[str, int]], np.ndarray, np.ndarray]:
    """Return each shard's file and document offset, and the ids and lengths of all documents."""
    rows = sorted(_collect_and_clean_shuffle(shards))
    ids, lengths = (
        [np.frombuffer(row[name], np.int64) for row in rows]
        for name in ("ids", "lengths")
    )
    offsets = accumulate(map(len, ids), initial=0)
    return (
        [(row.file, offset) for row, offset in zip(rows, offsets)],
        np.concatenate(ids),
        np.concatenate(lengths),
    )


def _search(
    shards: DataFrame,
    files: list[tuple[str, int]],
    seeds: np.ndarray,
    unused: np.ndarray,
    arrange: Callable,
    page: int,
) -> list[tuple[np.ndarray, bool]]:
    """Return each seed's top ``unused`` documents across shards, up to ``page``, and whether the list is complete."""
    spark = shards.sparkSession
    number_type = np.min_scalar_type(len(unused))
    with temporary_tables(spark):
        folder = _make_empty_folder(spark)
        file_rows = shards.mapInArrow(
            partial(_store_seed_terms, files, seeds, folder.uri), "file string"
        ).collect()
        request_broadcast = spark.sparkContext.broadcast(
            ([row.file for row in file_rows], np.packbits(unused))
        )
        try:
            depth = math.ceil(2 * page / len(files)) + 2
            hits = shards.mapInArrow(
                partial(_search_shards, files, request_broadcast, arrange, depth),
                HITS_SCHEMA,
            )
            num_tasks = math.ceil(
                len(seeds)
                / SEEDS_PER_MERGE
                * min(1, depth * len(files) / HITS_PER_STEP)
            )
            merge = partial(_merge_hits, page, number_type)
            rankings = _collect_and_clean_shuffle(
                apply_to_blocks(hits, ["block"], merge, RANKING_SCHEMA, num_tasks)
            )
        finally:
            request_broadcast.destroy()
    return [
        (np.frombuffer(documents, number_type), complete)
        for _, documents, complete in sorted(rankings)
    ]


def _load_seed_queries(
    term_files: list[str],
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the seeds' combined vocabulary, their concatenated term codes, and the term count of each seed."""
    parts = [pickle.loads(_read(file)) for file in term_files]
    vocabulary = sorted_distinct(
        np.concatenate([part_vocabulary for part_vocabulary, *_ in parts])
    )
    queries = {}
    while parts:
        part_vocabulary, codes, seeds, sizes = parts.pop()
        codes = np.searchsorted(vocabulary, part_vocabulary).astype(np.int32)[codes]
        queries.update(zip(seeds, np.split(codes, np.cumsum(sizes)[:-1])))
    ordered_queries = [queries[seed] for seed in range(len(queries))]
    return vocabulary, np.concatenate(ordered_queries), list(map(len, ordered_queries))


def _iter_shard_indexes(
    files: list[tuple[str, int]], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the document offset and loaded index for each shard id in ``batches``."""
    for file, offset in (
        files[shard_id] for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        yield offset, _load_index(file)


def _compact_shards(
    groups: list[list],
    packed: Broadcast,
    combine: Callable,
    folder_uri: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one merged index per group id in ``batches``, keeping the documents set in the ``packed`` bitmask."""
    keep_mask = np.unpackbits(packed.value).view(bool)
    for group_id in (i for batch in batches for i in batch["id"].to_pylist()):
        parts = ((_load_index(file), offset) for file, offset in groups[group_id])
        merged = combine(
            (index, keep_mask[offset : offset + index.size]) for index, offset in parts
        )
        yield pa.record_batch(
            {
                "id": [group_id],
                "file": [store_index(merged, folder_uri)],
                "size": [merged.size],
            }
        )
    release_memory()


def _store_seed_terms(
    files: list[tuple[str, int]],
    seeds: np.ndarray,
    folder_uri: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write the vocabulary, term codes, seed numbers and term counts of the seeds in these shards to one file."""
    terms = {
        int(seed): index.terms_of(seeds[seed] - offset)
        for offset, index in _iter_shard_indexes(files, batches)
        for seed in np.flatnonzero((seeds >= offset) & (seeds < offset + index.size))
    }
    if terms:
        vocabulary, codes = np.unique(
            np.concatenate(list(terms.values())), return_inverse=True
        )
        part = (
            vocabulary,
            codes.astype(np.int32),
            list(terms),
            list(map(len, terms.values())),
        )
        yield pa.record_batch({"file": [_write(pickle.dumps(part), folder_uri)]})


def _search_shards(
    files: list[tuple[str, int]],
    asked: Broadcast,
    arrange: Callable,
    depth: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    term_files, unused_bitmask = asked.value
    queries = arrange(*_load_seed_queries(term_files))
    all_unused = np.unpackbits(unused_bitmask).view(bool)
    for offset, index in _iter_shard_indexes(files, batches):
        unused = all_unused[offset : offset + index.size]
        if unused.any():
            yield from _top_hit_batches(
                index.block_scores(queries, unused),
                offset,
                np.flatnonzero(unused),
                depth,
            )


def _top_hit_batches(
    scores: np.ndarray, first: int, documents: np.ndarray, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's top-scoring ``documents`` for each block of seeds."""
    for start in range(0, len(scores), SEEDS_PER_MERGE):
        block = scores[start : start + SEEDS_PER_MERGE]
        columns = _top_k_candidates(block, depth + 1)
        top_scores, positions, cutoffs = _top_k(
            np.take_along_axis(block, columns, 1), depth
        )
        yield _serialize_hits(
            start,
            first,
            top_scores,
            documents.astype(np.int32)[np.take_along_axis(columns, positions, 1)],
            cutoffs,
        )


def _top_k_candidates(scores: np.ndarray, count: int) -> np.ndarray:
    """Return sorted column indices covering each row's top ``count`` scores, pruning chunks by their maximum."""
    (num_rows, num_cols), num_chunks = scores.shape, scores.shape[1] // SCORES_PER_RUN
    if num_chunks <= count:
        return np.tile(np.arange(num_cols), (num_rows, 1))
    chunk_maxima = (
        scores.T[: num_chunks * SCORES_PER_RUN]
        .reshape(num_chunks, SCORES_PER_RUN, num_rows)
        .max(axis=1)
        .T
    )
    top_chunks = np.sort(np.argpartition(chunk_maxima, -count, axis=1)[:, -count:])
    columns = (
        top_chunks[:, :, None] * SCORES_PER_RUN + np.arange(SCORES_PER_RUN)
    ).reshape(num_rows, -1)
    return np.hstack(
        [
            columns,
            np.tile(np.arange(num_chunks * SCORES_PER_RUN, num_cols), (num_rows, 1)),
        ]
    )


def _merge_hits(depth: int, number_type: np.dtype, hits: pa.Table) -> pa.Table:
    """Rank each seed's hits, keeping those no truncated hit outscores. Scores are omitted, as lanes don't use them."""
    scores, documents, cutoffs = map(
        np.hstack, zip(*map(_deserialize_hits, hits.sort_by("first").to_pylist()))
    )
    scores, positions, merge_cutoffs = _top_k(scores, depth)
    documents = np.take_along_axis(documents, positions, 1).astype(number_type)
    cutoffs = np.maximum(cutoffs.max(axis=1), merge_cutoffs)
    valid_mask = (scores > 0) & (scores >= cutoffs[:, None])
    rankings = [row[row_mask].tobytes() for row, row_mask in zip(documents, valid_mask)]
    seeds = hits["block"][0].as_py() + np.arange(len(rankings))
    return pa.table({"seed": seeds, "documents": rankings, "complete": cutoffs == 0})


def _top_k(scores: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top ``depth`` scores in order, their column indices, and the highest excluded score, or 0."""
    positions = np.sort(
        np.argpartition(-scores, min(depth, scores.shape[1] - 1), axis=1)[
            :, : depth + 1
        ]
    )
    positions = np.take_along_axis(
        positions,
        np.argsort(-np.take_along_axis(scores, positions, 1), kind="stable"),
        1,
    )
    top_scores = np.take_along_axis(scores, positions, 1)
    return (
        top_scores[:, :depth],
        positions[:, :depth],
        top_scores[:, depth:].max(axis=1, initial=0),
    )


def _serialize_hits(block: int, first: int, *arrays: np.ndarray) -> pa.RecordBatch:
    key_columns = [pa.array([value], pa.int64()) for value in (block, first)]
    binary_columns = [pa.array([array.tobytes()], pa.binary()) for array in arrays]
    return pa.record_batch(
        key_columns + binary_columns,
        ["block", "first", "scores", "documents", "held_back"],
    )


def _deserialize_hits(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cutoffs = np.frombuffer(row["held_back"], np.float32)[:, None]
    scores = np.frombuffer(row["scores"], np.float32)
    documents = row["first"] + np.frombuffer(row["documents"], np.int32).astype(
        np.int64
    )
    return (
        scores.reshape(len(cutoffs), -1),
        documents.reshape(len(cutoffs), -1),
        cutoffs,
    )
