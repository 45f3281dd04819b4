"""Row numbering and running aggregates that avoid processing a whole group in one task.

A standard window sends each group to a single task. Here the rows are first range-partitioned
evenly, so a large group spans many partitions. Each partition is processed independently and then
adjusted using a summary with at most two rows per partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nestloom.workspace import materialize


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number. The ``order_by`` columns must uniquely identify each row."""
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    last_row_no = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (last_row_no - F.col("last_place")).alias("_shift")
    )
    with_offsets = sorted_rows.join(F.broadcast(offsets), "_slice")
    return with_offsets.select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def page_number(row_no: Column, page_size: int) -> Column:
    """Return the 1-based page number for a 1-based row number."""
    return F.call_function("div", row_no - 1, F.lit(page_size)) + 1


def top_n_rows(rows: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``row_no``. Each task keeps its local top N, avoiding a full sort."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based rank.

    For ``n`` up to 1000, Spark applies the group limit map-side, so skewed groups shrink before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def last_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by``."""
    return top_n_per_group(
        rows, group_by, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, the following rows or all rows of a group.

    Nulls are ignored, and the result is null if there are no values to aggregate.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    over: Literal["before", "after", "all"]

    def of(self, value: Column) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.aggregate](value)

    def window(self, group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        group_window = Window.partitionBy(*group_by)
        if self.over == "all":
            return group_window
        # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so "after" reverses the sort order instead.
        direction = F.asc if self.over == "before" else F.desc
        return group_window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def combine(self, local_value: Column, carry_over: Column) -> Column:
        if self.over == "all":
            return F.coalesce(carry_over, local_value)
        if self.aggregate == "sum":
            return F.coalesce(local_value + carry_over, local_value, carry_over)
        return (F.least if self.aggregate == "min" else F.greatest)(
            local_value, carry_over
        )


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. ``group_by`` must be non-null, and ``order_by`` unique within each group."""
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_keys = [*group_by, "_slice"]

    partials = partitioned.groupBy(*local_keys).agg(
        *(agg.of(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_overs = partials.select(
        *local_keys,
        F.count("*").over(Window.partitionBy(*group_by)).alias("_slices"),
        *(
            agg.of(F.col(name))
            .over(agg.window(group_by, ["_slice"]))
            .alias(f"_carried_{name}")
            for name, agg in columns.items()
        ),
    )
    # Only a partition's first and last groups can span other partitions, which bounds the broadcast size.
    spanning_groups = F.broadcast(carry_overs.filter(F.col("_slices") > 1))

    with_local_aggs = partitioned.withColumns(
        {
            name: agg.of(agg.value).over(agg.window(local_keys, order_by))
            for name, agg in columns.items()
        }
    )
    return with_local_aggs.join(spanning_groups, local_keys, "left").select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, agg in columns.items()
        ),
    )
