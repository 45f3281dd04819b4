"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
SLICE_BYTES = 2 << 20
PART_BYTES = 512 << 10
ROW_BYTES = 256
COUNTERS_PER_BLOCK = 8192
MATRIX_CELLS = 1 << 22


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about ``BATCH_BYTES``, keeping any lower existing limit.

    Each task holds several off-heap copies of its batch in the executor, plus one in its Python worker.
    """
    spark.conf.set(
        BATCH_SETTING,
        min(
            BATCH_BYTES,
            spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch(),
        ),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_batch_size` within the context and restore the previous setting on exit."""
    previous_limit = spark.conf.get(BATCH_SETTING)
    limit_batch_size(spark)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, previous_limit)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text`` to bound memory usage."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Split at text boundaries into one or more chunks of about ``PART_BYTES``, for memory-intensive steps."""
    return [
        chunk["text"]
        for chunk in slice_text_batches([pa.record_batch({"text": texts})], PART_BYTES)
    ] or [texts]


def release_memory() -> None:
    """Return unused memory held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. ``codes`` is a flat array of ``vocabulary`` indices; text i has ``counts[i]`` words."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return [
            values[start:stop] for start, stop in pairwise([0, *np.cumsum(self.counts)])
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_word], counts, encoded.dictionary
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count per text, tokenizing as in :func:`split_words`.

    Words are hashed directly from the buffer, eight bytes at a time, which is much cheaper than building a vocabulary.
    """
    data, offsets = utf8_bytes(texts)
    in_word = np.pad((data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.view(np.uint64)
        return splitmix64(
            splitmix64(uint64_view[positions] << 8 * (8 - np.minimum(bytes_left, 8)))
            + bytes_left
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, ending with the total length. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 generator's constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices), dtype=np.min_scalar_type(-len(indices)))
    return indices


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right set pair by multiplying bounded-size indicator matrices."""
    sets = [*left, *right]
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present_on_side = np.zeros((2, len(distinct)), bool)
    present_on_side[(set_indices >= len(left)).astype(int), codes] = True
    is_shared = present_on_side.all(axis=0)
    set_indices = set_indices[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    sizes = np.zeros((len(left), len(right)), np.int64)
    num_shared = int(is_shared.sum())
    step = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, num_shared, step):
        in_chunk = (columns >= start) & (columns < start + step)
        indicators = np.zeros((len(sets), min(step, num_shared - start)), np.float32)
        indicators[set_indices[in_chunk], columns[in_chunk] - start] = 1
        sizes += (indicators[: len(left)] @ indicators[len(left) :].T).astype(np.int64)
    return sizes


def aggregate_text_counts(
    texts: DataFrame, size: int, update_fn: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Aggregate the ``text`` column into ``size`` counters, calling ``update_fn(counters, texts)`` on each slice.

    Each task computes partial counts, which are summed block by block through a shuffle,
    so the driver receives ``size`` values regardless of the number of rows or tasks.
    """

    def compress_blocks(counters: np.ndarray) -> pa.RecordBatch:
        starts = [
            start
            for start in range(0, size, COUNTERS_PER_BLOCK)
            if counters[start : start + COUNTERS_PER_BLOCK].any()
        ]
        compressed = [
            zstandard.compress(
                counters[start : start + COUNTERS_PER_BLOCK].tobytes(), 1
            )
            for start in starts
        ]
        return pa.record_batch(
            {
                "start": pa.array(starts, pa.int64()),
                "counts": pa.array(compressed, pa.binary()),
            }
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(size, np.int64)
        for batch in slice_text_batches(batches):
            update_fn(counters, batch["text"])
        return counters

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            for start, compressed in zip(batch["start"].to_pylist(), batch["counts"]):
                block = np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.int64
                )
                counters[start : start + len(block)] += block
        return counters

    schema = "start long, counts binary"
    partial_counts = texts.select("text").mapInArrow(
        lambda batches: iter([compress_blocks(count_partition(batches))]), schema
    )
    total_counts = partial_counts.repartition("start").mapInArrow(
        lambda batches: iter([compress_blocks(merge_counts(batches))]), schema
    )
    return merge_counts(total_counts.toArrow().to_batches())
