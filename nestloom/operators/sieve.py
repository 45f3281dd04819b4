"""Prefilter rows map-side against a key set that is too large to broadcast.

The keys are aggregated into a Bloom filter, a table of at most ``WORDS`` longs, which is broadcast instead. There are
no false negatives. The false positive rate is about 1 in 30 at three million keys and grows with the key count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.frames import broadcast_limit, estimate_size_bytes, make_unique_name

WORDS = 1 << 19
# A key set larger than this would saturate the filter.
MAX_KEY_BYTES = 1 << 30
# Types for which equal values are guaranteed to have equal hashes.
HASHED_TYPES = {"string", "int", "bigint", "date", "timestamp"}


def fits_bloom_filter(keys: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``keys`` is small enough for a Bloom filter to be selective."""
    return broadcast_limit(keys) >= 0 and estimate_size_bytes(keys) <= MAX_KEY_BYTES


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all ``rows`` that match ``keys`` on its columns, plus any false positives. Matching is null-safe."""
    return (
        _join_bloom_filter(rows, keys, "left_semi")
        if _are_hash_compatible(rows, keys)
        else rows
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the exact complement of :func:`bloom_semi_join`. None of the returned rows match ``keys``."""
    return (
        _join_bloom_filter(rows, keys, "left_anti")
        if _are_hash_compatible(rows, keys)
        else rows.limit(0)
    )


def split_by_bloom_filter(
    rows: DataFrame, kept: DataFrame, dropped: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return exactly the rows whose keys are in ``kept``, as two DataFrames. All other keys must be in ``dropped``.

    The first holds rows that are definitely not in ``dropped`` and needs no shuffle. The second, usually small,
    holds the remaining matches, verified by an exact join.
    """
    aliases = [
        make_unique_name(f"kept_{i}", rows.columns) for i in range(len(kept.columns))
    ]
    condition = [
        F.col(name).eqNullSafe(F.col(alias))
        for name, alias in zip(kept.columns, aliases)
    ]
    candidates = bloom_semi_join(bloom_semi_join(rows, dropped), kept)
    return bloom_anti_join(rows, dropped), candidates.join(
        bloom_semi_join(kept, dropped).toDF(*aliases), condition, "left_semi"
    )


def _are_hash_compatible(rows: DataFrame, keys: DataFrame) -> bool:
    row_dtypes = dict(rows.dtypes)
    return all(
        dtype in HASHED_TYPES and row_dtypes.get(name) == dtype
        for name, dtype in keys.dtypes
    )


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    mask = F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )
    word_idx = F.shiftright(key_hash, 12).bitwiseAND(WORDS - 1)
    idx_col, bits_col = (
        make_unique_name(name, rows.columns) for name in ("sieve_word", "sieve_bits")
    )
    bloom = keys.groupBy(word_idx.alias(idx_col)).agg(F.bit_or(mask).alias(bits_col))
    return rows.join(
        F.broadcast(bloom),
        (word_idx == F.col(idx_col)) & (F.col(bits_col).bitwiseAND(mask) == mask),
        how,
    )
