"""Deduplicate, filter and sample rows by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import make_unique_name
from nestloom.operators.ordering import top_n_per_group

BROADCAST_IDS = 1_000_000


def deduplicate_by_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Deduplicate on ``key``, keeping the row with the smallest ``value``. Rows with a null key are dropped.

    Null values sort last. Keys are checked first, so full rows are shuffled only if there are duplicates.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if (
        rows.groupBy(F.col(key).alias("id"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return rows
    rank_col = make_unique_name("place", rows.columns)
    order = [F.asc_nulls_last(value), F.xxhash64(F.to_json(F.struct("*")))]
    return top_n_per_group(rows, [key], order, 1, rank_col).drop(rank_col)


def filter_by_ids(
    rows: DataFrame, key: str, ids: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep or drop the rows whose ``key`` is in ``ids``, a single-column DataFrame that must be cheap to count.

    Up to ``BROADCAST_IDS`` ids are broadcast to avoid shuffling wide rows. Larger id sets use a shuffle join.
    """
    id_col = make_unique_name("listed_id", rows.columns)
    ids_df = ids.toDF(id_col)
    if ids_df.count() <= BROADCAST_IDS:
        ids_df = F.broadcast(ids_df)
    return rows.join(
        ids_df, F.col(key) == F.col(id_col), "left_semi" if keep else "left_anti"
    )


def uniform(key: str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, key: str, size: int, total: int, seed: int
) -> DataFrame:
    """Sample ``size`` of ``total`` rows by smallest pseudorandom value. A prefilter reduces each task's sort input."""
    random_value = uniform(key, seed)
    return (
        rows.filter(random_value * total < 2 * size + 100)
        .orderBy(random_value, key)
        .limit(size)
    )
