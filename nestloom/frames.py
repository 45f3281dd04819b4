"""Utilities for building, combining and inspecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestloom.functions.timestamps import timestamp_literal
from nestloom.paths import Path

MIN_TASK_BYTES = 128 << 10
ROW_GROUP_BYTES = 128 << 20
ORDER_PRESERVING_OPERATORS = {
    "FileSourceScan",
    "Range",
    "Filter",
    "Project",
    "Generate",
    "Union",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(tag_col: str, dfs_by_tag: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a tag column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal expressions, so evaluating it does not start a Python worker."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields

    def to_struct(row: Sequence):
        literals = (
            timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)
            for value in row
        )
        return F.struct(
            *(
                value.cast(f.dataType).alias(f.name)
                for value, f in zip(literals, fields, strict=True)
            )
        )

    structs = [to_struct(row) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*(structs or [to_struct([None] * len(fields))])))
    )
    return df if structs else df.limit(0)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column for use in a filter or join, blocking predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    re-evaluate it for each reference. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a single small file to parallelize expensive per-row work. Return other inputs unchanged."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) != 1:
        return df
    size_bytes = Path(spark, unquote(files[0])).size()
    num_partitions = min(parallelism, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * ROW_GROUP_BYTES
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate (file size for a scan) is within the broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df)


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, which is negative when disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce to one partition to avoid shuffles if the DataFrame is too small to benefit from a second task."""
    return (
        df.coalesce(1)
        if estimate_size_bytes(df) < 2 * MIN_TASK_BYTES and fits_broadcast(df)
        else df
    )


def has_deterministic_order(df: DataFrame) -> bool:
    """Return whether row order within each partition is deterministic: file scans with no shuffle or database read."""
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        if (
            node.getClass().getSimpleName().removesuffix("Exec")
            not in ORDER_PRESERVING_OPERATORS
        ):
            return False
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return True


def plan_hash(df: DataFrame) -> int:
    """Return the semantic hash of the optimized plan. Identical plans hash equally, however they were built."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it no longer collides with ``existing_names`` (case-insensitive)."""
    existing_names = {existing.lower() for existing in existing_names}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
