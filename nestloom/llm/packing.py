"""Pack documents into training sequences, using BM25 retrieval to place related documents in the same context window.

Based on Zhao et al., "Analysing The Impact of Sequence Composition on Language Model
Pre-Training" (2024). In this implementation the index is sharded, and each seed document queries all shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.frames import repartition_small_file
from nestloom.llm.batches import (
    ROW_BYTES,
    aggregate_text_counts,
    hash_words,
    downcast_unsigned,
    concat_ranges,
    release_memory,
    small_batches,
    sorted_distinct,
    chunk_texts,
)
from nestloom.llm.grouping import apply_to_blocks
from nestloom.llm.lanes import SHARD_SCHEMA, assign_lanes, store_index
from nestloom.llm.rows import BROADCAST_IDS, deduplicate_by_key
from nestloom.llm.token_ids import release_encoder, worker_encoder
from nestloom.workspace import new_temp_table_path

TERM_BUCKETS = 1 << 20
# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Terms in at least DENSE_SHARE of the queries are faster to score by matrix multiplication, up to DENSE_TERMS terms.
DENSE_SHARE, DENSE_TERMS = 0.1, 1024
SHARDS_PER_TASK = 8
WEIGHTS_PER_SUM = 1 << 15
# Fetching this many of a term's query indices at once costs about the same as fetching one.
ASKERS_PER_ROW = 4
# Sized so that a tile of scores stays in the CPU cache during the scatter-add of sparse term weights.
SCORES_PER_TILE = 1 << 16
PLACES_PER_WRITE = 250_000
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics: document frequency per hashed term, and total document, word and byte counts."""

    document_frequencies: np.ndarray
    documents: int
    words: int
    text_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "CorpusStatistics":
        frequencies, totals = np.split(
            aggregate_text_counts(texts, TERM_BUCKETS + 3, _count_slice), [TERM_BUCKETS]
        )
        return cls(frequencies.astype(np.float32), *map(int, totals))


class QueryBlock:
    """Queries indexed by term, reused across shards. Query i has the next ``sizes[i]`` terms of ``vocabulary[codes]``.

    ``asks`` is a binary matrix of ``common`` terms by queries. ``askers`` lists each term's query indices in ``rows``
    consecutive rows. A term's last row is padded with a dummy query, index ``size``, whose scores are discarded.
    """

    def __init__(self, vocabulary: np.ndarray, codes: np.ndarray, sizes: Sequence[int]):
        self.vocabulary = vocabulary
        self.size = len(sizes)
        counts = np.bincount(codes, minlength=len(vocabulary)).astype(np.int32)
        self.rows = -(-counts // ASKERS_PER_ROW)
        self.starts = np.cumsum(self.rows) - self.rows
        index_dtype = np.min_scalar_type(max(self.size, SCORES_PER_TILE - 1))
        query_ids = np.full(self.rows.sum() * ASKERS_PER_ROW, self.size, index_dtype)
        next_slot = self.starts * ASKERS_PER_ROW
        for query_id, (start, stop) in enumerate(
            pairwise(accumulate(sizes, initial=0))
        ):
            terms = codes[start:stop].astype(np.intp)
            slots = next_slot.take(terms)
            query_ids[slots], next_slot[terms] = query_id, slots + 1
        self.askers = query_ids.reshape(-1, ASKERS_PER_ROW)

        common = np.flatnonzero(counts >= DENSE_SHARE * self.size)
        self.common = common[np.argsort(-counts[common], kind="stable")[:DENSE_TERMS]]
        self.column_of = np.full(len(vocabulary), -1, np.int32)
        self.column_of[self.common] = np.arange(len(self.common))
        self.asks, rows = (
            np.zeros((len(self.common), self.size + 1), np.float32),
            self.rows[self.common],
        )
        self.asks[
            np.arange(len(rows)).repeat(rows)[:, None],
            self.askers[concat_ranges(self.starts[self.common], rows)],
        ] = 1

    def sums(
        self, codes: np.ndarray, documents: np.ndarray, weights: np.ndarray, width: int
    ) -> np.ndarray:
        """For each query and document, sum the ``weights`` of the postings whose term ``codes`` are in the query."""
        columns = self.column_of.take(codes)
        dense_weights = np.zeros((len(self.common), width), np.float32)
        dense = np.flatnonzero(columns >= 0)
        sparse = np.flatnonzero(columns < 0)
        dense_weights[columns.take(dense), documents.take(dense)] = weights.take(dense)
        scores = dense_weights.T @ self.asks

        docs_per_tile = max(1, SCORES_PER_TILE // (self.size + 1))
        tile_ids = downcast_unsigned(np.arange(width) // docs_per_tile).take(
            documents.take(sparse)
        )
        offsets = (np.arange(width) % docs_per_tile * (self.size + 1)).astype(
            self.askers.dtype
        )
        by_tile = np.split(
            sparse.take(np.argsort(tile_ids, kind="stable")),
            np.cumsum(np.bincount(tile_ids))[:-1],
        )
        for start, postings in zip(range(0, width, docs_per_tile), by_tile):
            tile = scores[start : start + docs_per_tile].ravel()
            self._scatter(
                tile,
                codes.take(postings),
                offsets.take(documents.take(postings)),
                weights.take(postings),
            )
        return scores.T[: self.size]

    def _scatter(
        self,
        scores: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add each weight, in order, to ``scores[offset + query]`` for every query containing its term."""
        rows = self.rows.take(codes).astype(np.int64)
        ends = np.cumsum(rows)
        counts = rows * ASKERS_PER_ROW
        shifts = self.starts.take(codes) - ends + rows
        batch_starts = sorted_distinct(
            np.searchsorted(
                ends, range(0, rows.sum(), WEIGHTS_PER_SUM // ASKERS_PER_ROW)
            )
        )
        for batch in starmap(slice, pairwise([*batch_starts, len(codes)])):
            row_indices = shifts[batch].repeat(rows[batch])
            row_indices += np.arange(
                ends[batch.stop - 1] - len(row_indices), ends[batch.stop - 1]
            )
            score_indices = offsets[batch].repeat(counts[batch])
            score_indices += self.askers.take(row_indices, axis=0).ravel()
            np.add.at(
                scores,
                score_indices.astype(np.intp),
                weights[batch].repeat(counts[batch]),
            )


class Bm25Index:
    """An inverted index of one shard, weighted using corpus-wide statistics."""

    def __init__(self, texts: pa.Array, corpus: CorpusStatistics):
        chunk_terms = (_shared_terms(chunk, corpus) for chunk in chunk_texts(texts))
        hashes, counts, sizes, lengths = map(np.concatenate, zip(*chunk_terms))
        self.size = len(texts)
        self._invert(
            hashes,
            np.repeat(np.arange(self.size, dtype=np.min_scalar_type(self.size)), sizes),
            counts,
        )

        doc_frequencies = corpus.document_frequencies[self._keys % TERM_BUCKETS]
        self._rarity = np.log1p(
            (corpus.documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
        )
        self._damping = K1 * (
            1 - B + B * lengths * (corpus.documents / max(1, corpus.words))
        )

    @classmethod
    def combined(cls, parts: Iterable[tuple["Bm25Index", np.ndarray]]) -> "Bm25Index":
        """Merge the documents selected by each ``(index, mask)`` pair into one index, preserving order and weights."""
        merged, columns = cls.__new__(cls), []
        merged.size = 0
        for index, mask in parts:
            postings = np.flatnonzero(mask.take(index._documents))
            terms = index._terms.take(postings)
            counts = index._counts.take(postings)
            norms = index._damping[mask]
            documents = downcast_unsigned(merged.size + np.cumsum(mask) - mask).take(
                index._documents.take(postings)
            )
            columns.append(
                (
                    index._keys.take(terms),
                    documents,
                    counts,
                    index._rarity.take(terms),
                    norms,
                )
            )
            merged.size += int(mask.sum())
        hashes, documents, counts, idf, merged._damping = map(
            np.concatenate, zip(*columns)
        )
        columns.clear()
        merged._rarity = idf.take(
            merged._invert(
                hashes, documents.astype(np.min_scalar_type(merged.size)), counts
            )
        )
        return merged

    def _invert(
        self, hashes: np.ndarray, documents: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Store the postings sorted by term and return the input position of each term's first posting."""
        term_order = np.argsort(hashes, kind="stable")
        self._keys, posting_counts = np.unique(hashes, return_counts=True)
        # Small counts compress far better than the offsets and weights derived from them.
        self._lengths = posting_counts.astype(documents.dtype)
        self._documents, self._counts = documents.take(term_order), counts.take(
            term_order
        )
        return term_order.take(np.cumsum(posting_counts) - posting_counts)

    @cached_property
    def _terms(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._keys)), self._lengths)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self._lengths, dtype=np.int64) - self._lengths

    def _weights(
        self, postings: np.ndarray, terms: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        numerators = self._counts.take(postings).astype(float)
        denominators = self._damping.take(documents)
        denominators += numerators
        numerators *= self._rarity.take(terms)
        numerators *= K1 + 1
        return np.divide(numerators, denominators, out=numerators).astype(np.float32)

    def terms_of(self, document: int) -> np.ndarray:
        """Return a document's sorted term hashes, which can be used to query any shard."""
        return self._keys[
            np.searchsorted(
                self._starts, np.flatnonzero(self._documents == int(document)), "right"
            )
            - 1
        ]

    def scores(
        self,
        vocabulary: np.ndarray,
        codes: np.ndarray,
        sizes: Sequence[int],
        unused: np.ndarray,
    ) -> np.ndarray:
        """Score ``unused`` documents per query. Query i has the next ``sizes[i]`` terms of ``vocabulary[codes]``."""
        return self.block_scores(QueryBlock(vocabulary, codes, sizes), unused)

    def block_scores(self, queries: QueryBlock, unused: np.ndarray) -> np.ndarray:
        """Compute :meth:`scores` for a prebuilt query block that is reused across shards."""
        codes = np.searchsorted(queries.vocabulary, self._keys)
        is_query_term = codes < len(queries.vocabulary)
        if is_query_term.any():
            is_query_term = queries.vocabulary.take(codes, mode="clip") == self._keys
        postings = np.flatnonzero(
            unused.take(self._documents) & is_query_term.take(self._terms)
        )
        terms = self._terms.take(postings)
        documents = self._documents.take(postings)
        weights = self._weights(postings, terms, documents)
        codes = codes.take(terms)
        del postings, terms
        return queries.sums(
            codes, (np.cumsum(unused) - 1).take(documents), weights, int(unused.sum())
        )

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """Yield ``unused`` documents matching any of the seed's terms, by descending BM25 score and then by index."""
        terms = self._terms[self._documents == int(seed)]
        postings = concat_ranges(
            self._starts[terms], self._lengths[terms].astype(np.int64)
        )
        postings = postings[unused.take(self._documents.take(postings))]
        documents = self._documents.take(postings)
        scores = np.bincount(
            documents,
            self._weights(postings, self._terms.take(postings), documents),
            self.size,
        )
        while scores[best := scores.argmax()] > 0:
            scores[best] = 0
            yield best


def _shared_terms(texts: pa.Array, corpus: CorpusStatistics) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shared terms and their frequencies, flattened, plus per-text term and word counts."""
    hashes, lengths = hash_words(texts)
    # A term that occurs in only one document of the corpus cannot match any other document.
    is_shared = corpus.document_frequencies[hashes % TERM_BUCKETS] > 1
    keys, terms = np.unique(hashes[is_shared], return_inverse=True)
    doc_indices = np.repeat(np.arange(len(texts)), lengths)[is_shared]
    pairs, counts = np.unique(doc_indices * len(keys) + terms, return_counts=True)
    doc_indices, terms = np.divmod(pairs, len(keys))
    return (
        keys[terms],
        downcast_unsigned(counts),
        np.bincount(doc_indices, minlength=len(texts)),
        lengths,
    )


def greedy_order(
    lengths: Sequence[int],
    neighbours: Callable[[int, np.ndarray], Iterable[int]],
    window: int,
) -> list[int]:
    """Return the order in which documents are greedily packed into consecutive windows.

    Each window is filled with its seed's unused neighbours, highest score first. The document that reaches the end of
    the window seeds the next one. If a seed has no unused neighbours, fall back to the first unused document.
    """
    unused = np.ones(len(lengths), bool)
    order, packed_tokens = [], 0
    while len(order) < len(lengths):
        window_end = (packed_tokens // window + 1) * window
        candidates = iter(neighbours(order[-1], unused) if order else [])
        for document in chain([next(candidates, unused.argmax())], candidates):
            unused[document] = False
            order.append(int(document))
            packed_tokens += lengths[document]
            if packed_tokens >= window_end:
                break
    return order


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, returning one ``PIECE_SCHEMA`` row per document piece.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``. A piece holds ``length``
    tokens from position ``start``, as little-endian 32-bit ``token_ids``, at ``offset`` in its sequence. All sequences
    are full except for each shard's remainder, which is split into power-of-two lengths, so no padding is needed.

    The index is split into shards of about ``shard_bytes`` of text. Each seed document queries every shard with all
    its words and retrieves the top unused documents in the corpus; see :mod:`nestloom.llm.lanes`. The cost is therefore
    O(seeds * documents). A single shard is packed by one task. The result is independent of the input partitioning.
    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as needed. Rows with a null
    id are dropped, rows are deduplicated by id keeping the smallest text, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    texts = repartition_small_file(deduplicate_by_key(texts, "id", "text"))
    with small_batches(documents.sparkSession):
        corpus = CorpusStatistics.of(texts)
    num_shards = max(1, math.ceil(corpus.text_bytes / shard_bytes))

    sharded_df = texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_shards, 2 * num_cores), math.ceil(num_shards / SHARDS_PER_TASK)
    )
    packer = _ShardPacker(tokenizer_json, corpus, window, end_id)
    if num_shards == 1:
        return apply_to_blocks(
            sharded_df, ["shard"], packer.pack_corpus, PIECE_SCHEMA, num_tasks
        )
    assignments_df = _compute_lane_assignments(sharded_df, packer, num_tasks)
    assigned_df = texts.join(assignments_df, "id").withColumn(
        "shard", F.col("lane") % num_shards
    )
    return apply_to_blocks(
        assigned_df, ["shard"], packer.pack_lanes, PIECE_SCHEMA, num_tasks
    )


def _compute_lane_assignments(
    sharded_df: DataFrame, packer: "_ShardPacker", num_tasks: int
) -> DataFrame:
    """Return each document's ``lane`` and position in it (``turn``). The index is retained only during the search."""
    spark = sharded_df.sparkSession
    output_path = str(new_temp_table_path(sharded_df.sparkSession))

    def build_indexes(folder_uri: str) -> DataFrame:
        return apply_to_blocks(
            sharded_df,
            ["shard"],
            partial(packer.index, folder_uri),
            SHARD_SCHEMA,
            num_tasks,
        )

    assignments = assign_lanes(
        spark, build_indexes, packer.window, _build_query_block, Bm25Index.combined
    )
    for start in range(0, len(assignments), PLACES_PER_WRITE):
        spark.createDataFrame(assignments.slice(start, PLACES_PER_WRITE)).write.parquet(
            output_path, mode="append"
        )
    assignments_df = spark.read.parquet(output_path)
    return (
        F.broadcast(assignments_df)
        if len(assignments) <= BROADCAST_IDS
        else assignments_df
    )


def _build_query_block(*queries) -> QueryBlock:
    release_encoder()
    return QueryBlock(*queries)


@dataclass(frozen=True)
class _ShardPacker:
    definition: str
    corpus: CorpusStatistics
    window: int
    end_id: int

    def index(self, folder_uri: str, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        texts = shard["text"].combine_chunks()
        ids = shard["id"].to_numpy().tobytes()
        lengths = self._encode(texts)[1].astype(np.int64).tobytes()
        index_file = store_index(Bm25Index(texts, self.corpus), folder_uri)
        release_memory()
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "ids": [ids],
                "lengths": [lengths],
                "file": [index_file],
            }
        )

    def pack_corpus(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        texts = shard["text"].combine_chunks()
        ids, lengths = self._encode(texts)
        order = np.array(
            greedy_order(
                lengths.tolist(), Bm25Index(texts, self.corpus).neighbours, self.window
            )
        )
        return self._pieces(shard, ids, lengths, np.cumsum(lengths) - lengths, order)

    def pack_lanes(self, shard: pa.Table) -> pa.Table:
        """Pack the full windows of every lane first, followed by the concatenated lane remainders."""
        shard = shard.sort_by([("lane", "ascending"), ("turn", "ascending")])
        ids, lengths = self._encode(shard["text"].combine_chunks())
        document_starts = np.cumsum(lengths) - lengths
        lane_starts = document_starts[
            np.unique(shard["lane"].to_numpy(), return_index=True)[1]
        ]
        remainder_starts = (
            lane_starts
            + np.diff(lane_starts, append=len(ids)) // self.window * self.window
        )
        split_points = sorted_distinct(
            np.concatenate(
                [document_starts, remainder_starts[remainder_starts < len(ids)]]
            )
        )
        is_remainder = (
            split_points
            >= remainder_starts[np.searchsorted(lane_starts, split_points, "right") - 1]
        )
        return self._pieces(
            shard, ids, lengths, split_points, np.argsort(is_remainder, kind="stable")
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        release_memory()
        ids, lengths = [], []
        for token_ids, token_counts in map(
            worker_encoder(self.definition).encode, chunk_texts(texts)
        ):
            ids.append(
                downcast_unsigned(
                    np.insert(token_ids, np.cumsum(token_counts), self.end_id)
                )
            )
            lengths.append(token_counts + 1)
        release_memory()
        return np.concatenate(ids), np.concatenate(lengths)

    def _pieces(
        self,
        shard: pa.Table,
        ids: np.ndarray,
        lengths: np.ndarray,
        split_points: np.ndarray,
        order: np.ndarray,
    ) -> pa.Table:
        """Split ``ids`` at ``split_points`` and pack the parts into sequences in ``order``. No part spans documents."""
        parts = np.split(ids, split_points[1:])
        sizes = np.diff(split_points, append=len(ids))[order]
        stream = np.concatenate([parts[part_idx] for part_idx in order], dtype="<u4")
        part_starts = np.cumsum(sizes) - sizes
        document_starts = np.cumsum(lengths) - lengths
        sequence_starts = _sequence_starts(len(stream), self.window)
        starts = sorted_distinct(np.concatenate([part_starts, sequence_starts]))
        bounds = np.append(starts, len(stream))
        part_idx = np.searchsorted(part_starts, starts, "right") - 1
        source_offsets = split_points[order[part_idx]] + starts - part_starts[part_idx]
        doc_idx = np.searchsorted(document_starts, source_offsets, "right") - 1
        sequence_idx = np.searchsorted(sequence_starts, starts, "right") - 1
        buffers = [None, pa.py_buffer(bounds * stream.itemsize), pa.py_buffer(stream)]
        return pa.table(
            {
                "doc_id": shard["id"].take(doc_idx),
                "start": source_offsets - document_starts[doc_idx],
                "length": np.diff(bounds),
                "doc_tokens": lengths[doc_idx],
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx,
                "offset": starts - sequence_starts[sequence_idx],
                "token_ids": pa.Array.from_buffers(
                    pa.large_binary(), len(starts), buffers
                ).cast(pa.binary()),
            }
        )


def _sequence_starts(num_tokens: int, window: int) -> np.ndarray:
    num_full, remainder = divmod(num_tokens, window)
    lengths = np.array(
        [window] * num_full
        + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
    )
    return np.cumsum(lengths) - lengths


def _count_slice(counters: np.ndarray, texts: pa.Array) -> None:
    frequencies, totals = np.split(counters, [TERM_BUCKETS])
    hashes, counts = hash_words(texts)
    doc_offsets = np.repeat(np.arange(len(texts)) * TERM_BUCKETS, counts)
    doc_term_keys = sorted_distinct(
        doc_offsets + (hashes.view(np.int64) & (TERM_BUCKETS - 1))
    )
    np.add.at(frequencies, doc_term_keys & (TERM_BUCKETS - 1), 1)
    totals += [
        len(texts),
        len(hashes),
        pc.binary_length(texts).fill_null(0).to_numpy().sum() + ROW_BYTES * len(texts),
    ]
