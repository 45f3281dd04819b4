"""Grouped operations for skewed data, where a single group may hold a large share of the table."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestloom.frames import get_shuffle_partitions
from nestloom.operators.ordering import RunningAggregate
from nestloom.operators.skew import SALTS_PER_PARTITION


def with_salted_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: Mapping[str, Column],
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by their ``salt_by`` columns. Each group's salts are collected during aggregation,
    and its aggregates are replicated only to those salts. ``transform_groups`` may add columns to the
    aggregated table or filter out groups, which also drops their rows. ``keys`` must not be null.
    """
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(num_salts)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = transform_groups(
        salted.groupBy(*keys).agg(F.collect_set("_salt").alias("_salt"), *agg_exprs)
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    output_col: str,
    agg: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate in two levels: within each block of a group, and across the block totals.

    ``block`` must be non-decreasing in ``order_by``. A task then holds one block, or one row per block of a group.
    """
    blocked = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    totals = blocked.groupBy(*block_keys).agg(agg.of(agg.value).alias("_total"))
    block_offset = agg.of(F.col("_total")).over(agg.window(keys, ["_block"]))
    within_block = agg.of(agg.value).over(agg.window(block_keys, order_by))
    joined = blocked.join(
        totals.select(*block_keys, block_offset.alias("_carried")), block_keys
    )
    return joined.withColumn(
        output_col, agg.combine(within_block, F.col("_carried"))
    ).drop("_block", "_carried")


def block_count(load: Column) -> Column:
    """Return an aggregate for the number of blocks a group needs, if each row fills the fraction ``load`` of a block."""
    # Integer sums are order-independent, so task retries split the group deterministically.
    scale = 1 << 20
    return F.ceil(F.sum(F.ceil(F.least(load, F.lit(1.0)) * scale)) / scale)


def assign_tiles(members: DataFrame) -> DataFrame:
    """Partition the pairwise comparisons within each group into tiles of bounded size.

    ``members`` has ``group``, ``id``, ``load`` and ``settled``. Pairs of ``settled`` members need no comparison.
    Rows are replicated to each ``tile`` they belong to and flagged ``left``, ``right`` or both. Every member that
    is not ``settled`` is paired, as the left side, with every member of its group in exactly one tile.
    """
    needs_comparison = ~F.col("settled")
    load = F.col("load")
    grid = {
        "_height": block_count(F.when(needs_comparison, load).otherwise(0.0)),
        "_width": block_count(load),
    }
    height = F.col("_height")
    width = F.col("_width")
    tile = F.col("tile")
    with_grid = with_salted_group_aggregates(
        members, ["group"], ["id"], grid, lambda groups: groups.filter(height > 0)
    )

    row_start = F.pmod(F.xxhash64("id"), height) * width
    col_idx = F.pmod(F.xxhash64("id"), width)
    row_tiles = F.sequence(row_start, row_start + width - 1)
    col_tiles = F.sequence(col_idx, height * width - 1, width)
    tiled = with_grid.withColumn(
        "tile",
        F.explode(
            F.when(needs_comparison, F.array_union(row_tiles, col_tiles)).otherwise(
                col_tiles
            )
        ),
    )
    sides = {
        "left": needs_comparison & tile.between(row_start, row_start + width - 1),
        "right": tile % width == col_idx,
    }
    return tiled.withColumns(sides).drop(*grid)


def apply_to_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to groups of bounded size. The partition count is fixed, as small inputs can be CPU-intensive."""
    blocks = df.repartition(
        num_partitions or get_shuffle_partitions(df), *keys
    ).groupBy(*keys)
    return blocks.applyInArrow(lambda block: func(block), schema)
