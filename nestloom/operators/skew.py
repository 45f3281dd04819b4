"""Joins on skewed keys, such as a placeholder person that accounts for a large share of the credits.

Adaptive query execution splits a join partition only if its compressed size is an outlier, which is
often not the case for a hot key, and only for certain plan shapes. Salting has neither limitation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import (
    fits_broadcast,
    has_deterministic_order,
    plan_hash,
    get_shuffle_partitions,
)
from nestloom.workspace import compute_once_per_job

SALTS_PER_PARTITION = 4
TRACKED_PER_SALT = 25
# Maximum number of items that Spark's frequent-items sketch can track.
MAX_TRACKED = 1_000_000
BROADCAST_KEYS = 250_000


def most_frequent(column: str, count: int, tracked: int) -> Column:
    """Return an approximate top-k aggregate of ``(item, count)`` pairs, using a sketch of up to ``tracked`` items."""
    return F.call_function("approx_top_k", F.col(column), F.lit(count), F.lit(tracked))


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` that would each fill at least a quarter of a shuffle partition. May include null.

    There are at most as many hot keys as salt buckets. Each column is sketched only once per job.
    """
    keys = rows.select(key)
    num_salts = _num_salt_buckets(rows)

    def compute_hot_keys() -> list:
        sketch_size = min(max(10_000, TRACKED_PER_SALT * num_salts), MAX_TRACKED)
        top_keys, total_rows = keys.agg(
            most_frequent(key, num_salts, sketch_size), F.count("*")
        ).first()
        return [value for value, count in top_keys if count * num_salts >= total_rows]

    return compute_once_per_job(
        ("hot keys", plan_hash(keys.toDF("hot_key")), num_salts), compute_hot_keys
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has few rows per key. Supports inner, left, semi and anti joins.

    Uses a regular join if either side can be broadcast. Otherwise, one pass detects hot keys in the
    first join column, using ``rows`` or, if given, ``like``: a cheaper table with the same skew. Rows
    with hot keys are salted across all partitions, and their lookup rows are replicated for every salt.
    """
    on = [on] if isinstance(on, str) else list(on)
    like = rows if like is None else like
    if (
        fits_broadcast(lookup)
        or fits_broadcast(rows)
        or not (hot_values := hot_keys(like, on[0]))
    ):
        return rows.join(lookup, on, how)
    join_key = F.col(on[0])
    num_salts = _num_salt_buckets(rows)
    is_hot = join_key.isin([value for value in hot_values if value is not None])
    # The salt must be deterministic across task retries, so it is a hash of the row. Duplicate rows are
    # distinguished by their input position, or only by partition id when the row order is nondeterministic.
    position = (
        F.monotonically_increasing_id()
        if has_deterministic_order(rows)
        else F.spark_partition_id()
    )
    salt = F.when(
        is_hot | join_key.isNull(),
        F.pmod(F.hash(*rows.columns, position), F.lit(num_salts)),
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("_salt", exploded_salts)
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def join_by_frequency(
    rows: DataFrame, lookup: DataFrame, key: str, freq_col: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a narrow ``lookup`` with unique keys, where ``freq_col`` is each key's count in ``rows``.

    Up to ``BROADCAST_KEYS`` of the most frequent keys are broadcast, and only rows with other keys are shuffled.
    For Zipf-distributed keys such as words, that is a small share of the rows.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    # The histogram is small: there are fewer than 2 * sqrt(row count) distinct frequencies.
    histogram = lookup.groupBy(F.col(freq_col).alias("level")).count()
    cumulative_counts = histogram.withColumn(
        "keys", F.sum("count").over(Window.orderBy(F.desc("level")))
    )
    (max_rare_freq,) = (
        cumulative_counts.filter(F.col("keys") > BROADCAST_KEYS)
        .agg(F.max("level"))
        .first()
    )
    if max_rare_freq is None:
        return rows.join(F.broadcast(lookup), key, how)
    frequent = lookup.filter(F.col(freq_col) > max_rare_freq)
    rare = lookup.filter(F.col(freq_col) <= max_rare_freq)
    remaining_rows = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(
        salted_join(remaining_rows, rare, key, how)
    )


def _num_salt_buckets(rows: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(rows)
