"""Detect modified source rows and find the documents they affect.

*Changes* map each source table name to the ``(id, modified)`` of its modified rows.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from nestloom.frames import create_literal_df, union_all, union_tagged
from nestloom.functions.timestamps import from_utc_ntz, timestamp_literal, to_utc_ntz
from nestloom.model import Collection, LinkTable, Source, TrackedTable
from nestloom.operators.nesting import count_links
from nestloom.operators.selection import (
    read_with_pushdown,
    only_ids,
    filter_links_by_ids,
    read_links,
)
from nestloom.operators.skew import salted_join
from nestloom.workspace import materialize

Changes = Mapping[str, DataFrame]


def filter_modified_between(
    df: DataFrame, time_col: str, after: datetime, until: datetime | None = None
) -> DataFrame:
    """Return rows with ``after < time_col <= until``. The bounds are literals, which allows predicate pushdown.

    A timestamp column without a time zone is treated as UTC.
    """

    def to_bound_literal(timestamp: datetime) -> Column:
        return (
            to_utc_ntz(timestamp_literal(timestamp))
            if _is_timestamp_ntz(df, time_col)
            else timestamp_literal(timestamp)
        )

    filtered = df.filter(F.col(time_col) > to_bound_literal(after))
    return (
        filtered
        if until is None
        else filtered.filter(F.col(time_col) <= to_bound_literal(until))
    )


def scan_changes(
    source: Source,
    tracked_tables: Iterable[TrackedTable],
    watermarks: Mapping[str, datetime],
    lookback: timedelta = timedelta(0),
    until: datetime | None = None,
) -> dict[str, DataFrame]:
    """Return the changes after each table's watermark. ``lookback`` rereads an overlap to catch late commits."""
    return {
        tracked.table: select_modified_times(
            filter_modified_between(
                source[tracked.table],
                tracked.time,
                watermarks[tracked.table] - lookback,
                until,
            ),
            tracked,
        )
        for tracked in tracked_tables
    }


def select_modified_times(df: DataFrame, tracked: TrackedTable) -> DataFrame:
    """Select ``(id, modified)`` from the rows of a tracked table."""
    modified = (
        from_utc_ntz(tracked.time)
        if _is_timestamp_ntz(df, tracked.time)
        else tracked.time
    )
    return df.select(tracked.key, modified).toDF("id", "modified")


def get_max_modified_times(
    source: Source, tracked_tables: Iterable[TrackedTable]
) -> DataFrame:
    """Return ``(source_table, last_modified)``: each table's latest modification time, or null if it has none."""
    max_modified = F.max("modified").alias("last_modified")
    max_by_table = {
        tracked.table: select_modified_times(source[tracked.table], tracked).agg(
            max_modified
        )
        for tracked in tracked_tables
    }
    return union_tagged("source_table", max_by_table)


def _is_timestamp_ntz(df: DataFrame, time_col: str) -> bool:
    return isinstance(df.schema[time_col].dataType, TimestampNTZType)


def get_linked_ids(source: Source, link: LinkTable, entities: DataFrame) -> DataFrame:
    """Return the document ``id`` of each link to one of ``entities``, including duplicates."""
    links = read_with_pushdown(source, link.table, link.entity_key, entities).select(
        link.entity_key, link.document_key
    )
    return (
        filter_links_by_ids(links, link.entity_key, entities)
        .select(link.document_key)
        .toDF("id")
    )


def get_affected_ids(
    source: Source, collection: Collection, changes: Changes
) -> dict[str, DataFrame]:
    """Map each changed table that feeds the collection to the document ids it affects, including duplicates."""
    return {
        table: (
            df.select("id")
            if table == collection.root
            else get_linked_ids(source, collection.links[table], df)
        )
        for table, df in changes.items()
        if table == collection.root or table in collection.links
    }


def dirty_ids(source: Source, collection: Collection, changes: Changes) -> DataFrame:
    """Return the distinct ids to rebuild. These may include ids of deleted rows, for which a builder returns nothing."""
    return union_all(get_affected_ids(source, collection, changes).values()).distinct()


def get_dirty_ids_for_full_load(
    source: Source, collection: Collection, changes: Changes
) -> DataFrame:
    """Compute :func:`dirty_ids` when nearly all root rows have changed, reading links only for the unchanged ones."""
    changed_root_ids = changes[collection.root].select("id")
    linked_changes = {
        table: df for table, df in changes.items() if table in collection.links
    }
    if not linked_changes:
        return changed_root_ids
    unchanged_root_ids = materialize(
        collection.root_ids(source).join(changed_root_ids, "id", "left_anti")
    )
    unchanged_root_links = {
        link.table: read_links(source, link, unchanged_root_ids)
        for link in collection.links.values()
    }
    return changed_root_ids.union(
        dirty_ids(unchanged_root_links, collection, linked_changes)
    )


def get_dirty_flags(
    source: Source, collection: Collection, changes: Changes
) -> DataFrame:
    """Return the ``id`` of each existing document to rebuild, with one boolean column per table.

    Each column is named after its table and indicates whether that table's changes affect the document.
    """
    affected_ids = get_affected_ids(source, collection, changes)
    flags = (
        F.bool_or(F.col("source_table") == table).alias(table) for table in affected_ids
    )
    return only_ids(
        union_tagged("source_table", affected_ids).groupBy("id").agg(*flags),
        "id",
        collection.root_ids(source),
    )


def get_linked_changes(
    source: Source, collection: Collection, changes: Changes
) -> DataFrame:
    """Return each changed row of a linked table once per linked document ``id``, with the row's own id as ``cause``."""
    linked_changes = {}
    for table, link in collection.links.items():
        links = (
            source[link.table]
            .select(link.document_key, link.entity_key)
            .toDF("id", "cause")
        )
        linked_changes[table] = salted_join(
            links, changes[table].withColumnRenamed("id", "cause"), "cause"
        )
    return union_tagged("source_table", linked_changes).distinct()


def compute_cycle_counts(
    source: Source, collection: Collection, changes: Changes
) -> DataFrame:
    """Count the changed rows (``scanned``) and affected documents (``reached``) per table.

    ``kept`` counts only the documents that no earlier table affected.
    """
    flags = get_dirty_flags(source, collection, changes)
    tables = flags.columns[1:]
    first_table = F.coalesce(*(F.when(F.col(table), table) for table in tables))
    affected_counts = (
        flags.groupBy(*tables)
        .agg(F.count("*").alias("reached"))
        .withColumn("first", first_table)
        .unpivot(["reached", "first"], tables, "source_table", "reaches")
        .filter("reaches")
        .select(
            "source_table",
            "reached",
            F.when(F.col("source_table") == F.col("first"), F.col("reached")),
        )
        .toDF("source_table", "reached", "kept")
    )
    scanned = union_tagged("source_table", changes).select(
        "source_table", F.lit(1).alias("scanned")
    )
    all_tables = create_literal_df(
        flags.sparkSession, [(table,) for table in changes], "source_table string"
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("scanned", "reached", "kept")
    )
    return (
        union_all([all_tables, scanned, affected_counts])
        .groupBy("source_table")
        .agg(*sum_exprs)
    )


def fanout(source: Source, collection: Collection) -> DataFrame:
    """Compute the cost of updating each linked row: the ``documents`` to rebuild and the ``link_rows`` read for them."""
    all_links = union_all(
        source[link.table].select(link.document_key).toDF("id")
        for link in collection.links.values()
    )
    link_counts = materialize(
        only_ids(count_links(all_links, "id"), "id", collection.root_ids(source))
    )

    def compute_table_fanout(table: str, link: LinkTable) -> DataFrame:
        links = (
            source[link.table]
            .select(link.entity_key, link.document_key)
            .toDF("entity", "id")
        )
        costs = (
            salted_join(links.distinct(), link_counts, "id", like=links)
            .groupBy(F.col("entity").alias("id"))
            .agg(F.count("*").alias("documents"), F.sum("links").alias("link_rows"))
        )
        return source[table].select("id").join(costs, "id", "left").fillna(0)

    return union_tagged(
        "source_table",
        {
            table: compute_table_fanout(table, link)
            for table, link in collection.links.items()
        },
    )
