"""Incrementally maintain tables from a stream of change notifications.

These jobs use no watermark, so late notifications are never dropped. Each starts with a
streaming aggregation, which pre-aggregates hot keys before the shuffle and emits only the
groups updated by the current batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestloom.frames import union_all
from nestloom.functions.timestamps import time_bucket_start
from nestloom.model import Collection, Source, Table
from nestloom.operators.changes import get_linked_changes
from nestloom.operators.feed import ROW_KEY, VERSION_KEY, merge_sessions
from nestloom.operators.selection import only_ids
from nestloom.schema import LONG, STRING, TIMESTAMP, build_schema
from nestloom.sinks.store import TableStore, Transaction
from nestloom.streaming.runner import (
    merge_increments,
    is_new,
    start_streaming_query,
    with_batch_time,
)
from nestloom.workspace import materialize

VERSIONS = Table(
    "versions_seen", build_schema(source_table=STRING, id=STRING, modified=TIMESTAMP)
)
LATEST_VERSIONS = Table(
    "latest_versions",
    build_schema(*VERSIONS.schema, change_id=LONG, received_at=TIMESTAMP),
    tuple(ROW_KEY),
)
CHANGE_RATES = Table(
    "change_rates",
    build_schema(
        source_table=STRING,
        window_start=TIMESTAMP,
        deliveries=LONG,
        versions=LONG,
        ids=LONG,
    ),
    ("source_table", "window_start"),
    by_day="window_start",
)
REBUILD_QUEUE = Table(
    "rebuild_queue",
    build_schema(
        id=STRING, causes=LONG, dirty_since=TIMESTAMP, latest_change=TIMESTAMP
    ),
    ("id",),
)
EDIT_BURSTS = Table(
    "edit_bursts",
    build_schema(
        source_table=STRING,
        id=STRING,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        versions=LONG,
    ),
    tuple(ROW_KEY),
)


def deduplicate_versions(notices: DataFrame) -> DataFrame:
    """Emit each row version once, in the micro-batch where it first arrives."""
    return (
        with_batch_time(notices)
        .groupBy(*VERSION_KEY)
        .agg(is_new())
        .filter("is_new")
        .drop("is_new")
    )


def forward_new_versions(
    notices: DataFrame, target: TableStore, interval: timedelta | None = None
) -> StreamingQuery:
    """Append each version to ``VERSIONS`` exactly once, regardless of duplicate or late deliveries."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(VERSIONS, batch_df.select(*VERSION_KEY))

    return start_streaming_query(
        deduplicate_versions(notices), target, VERSIONS.name, process_batch, interval
    )


def track_latest_versions(
    notices: DataFrame, target: TableStore, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_VERSIONS`` with the earliest notification for each row's latest version."""
    sort_key = F.struct(
        F.col("modified").isNull(),
        -F.unix_micros("modified"),
        "received_at",
        "change_id",
    )
    latest_version = F.min_by(
        F.struct("modified", "change_id", "received_at"), sort_key
    )
    latest_df = (
        notices.groupBy(*ROW_KEY)
        .agg(latest_version.alias("winner"))
        .select(*ROW_KEY, "winner.*")
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(LATEST_VERSIONS, batch_df)

    return start_streaming_query(
        latest_df, target, LATEST_VERSIONS.name, process_batch, interval
    )


def track_change_rates(
    notices: DataFrame,
    target: TableStore,
    width: timedelta,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``CHANGE_RATES`` with exact delivery, version and id counts per table and event-time window.

    Streaming does not support exact distinct counts, and a set per window would grow unbounded. Instead,
    each notification is exploded into three groups with small state: its window, its id within that
    window and its version. Each new id or version group increments the window's distinct count.
    """
    level = F.col("level")
    groups_df = (
        with_batch_time(notices.filter(F.col("modified").isNotNull()))
        .withColumn("level", F.explode(F.lit(["window", "id", "version"])))
        .groupBy(
            "source_table",
            time_bucket_start("modified", width).alias("window_start"),
            "level",
            F.when(level != "window", F.col("id")).alias("id"),
            F.when(level == "version", F.col("modified")).alias("modified"),
        )
        .agg(F.count("*").alias("deliveries"), is_new())
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        increments_df = batch_df.groupBy(*CHANGE_RATES.key).agg(
            F.max("deliveries").alias("deliveries"),
            F.count_if(F.col("is_new") & (level == "version")).alias("versions"),
            F.count_if(F.col("is_new") & (level == "id")).alias("ids"),
        )
        sum_aggs = (F.sum(name).alias(name) for name in ("versions", "ids"))
        merge_increments(
            txn,
            CHANGE_RATES,
            materialize(increments_df),
            F.max("deliveries").alias("deliveries"),
            *sum_aggs
        )

    return start_streaming_query(
        groups_df, target, CHANGE_RATES.name, process_batch, interval
    )


def track_rebuild_queue(
    notices: DataFrame,
    source: Source,
    target: TableStore,
    collection: Collection,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``REBUILD_QUEUE`` with existing documents affected by changes, directly or through links."""
    time_aggs = (
        F.min("dirty_since").alias("dirty_since"),
        F.max("latest_change").alias("latest_change"),
    )
    changes_df = (
        with_batch_time(
            notices.filter(
                F.col("source_table").isin(collection.root, *collection.links)
            )
        )
        .withColumnsRenamed({"received_at": "dirty_since", "modified": "latest_change"})
        .groupBy(*ROW_KEY)
        .agg(*time_aggs, is_new())
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(batch_df)
        changes_by_table = {
            table: batch_df.filter(F.col("source_table") == table).drop("source_table")
            for table in (collection.root, *collection.links)
        }
        affected_df = union_all(
            [
                changes_by_table[collection.root],
                get_linked_changes(source, collection, changes_by_table),
            ]
        )
        increments_df = affected_df.groupBy("id").agg(
            F.count_if("is_new").alias("causes"), *time_aggs
        )
        existing_df = materialize(
            only_ids(increments_df, "id", collection.root_ids(source))
        )
        merge_increments(
            txn, REBUILD_QUEUE, existing_df, F.sum("causes").alias("causes"), *time_aggs
        )

    return start_streaming_query(
        changes_df, target, REBUILD_QUEUE.name, process_batch, interval
    )


def track_edit_bursts(
    notices: DataFrame,
    target: TableStore,
    gap: timedelta,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Sessionize each row's versions at most ``gap`` apart into ``EDIT_BURSTS``. Late data may merge sessions."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        events_df = batch_df.select(*VERSION_KEY, "modified", F.lit(1)).toDF(
            *EDIT_BURSTS.schema.names
        )
        sessions_df = materialize(merge_sessions(events_df, gap))
        txn.upsert(
            EDIT_BURSTS,
            merge_sessions(
                txn.look_up(EDIT_BURSTS, sessions_df).unionByName(sessions_df), gap
            ),
        )

    timestamped_df = notices.filter(F.col("modified").isNotNull())
    return start_streaming_query(
        deduplicate_versions(timestamped_df),
        target,
        EDIT_BURSTS.name,
        process_batch,
        interval,
    )
