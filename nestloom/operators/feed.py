"""Batch analysis of the change feed and the downstream write log.

A *change event* is ``(change_id, source_table, id, modified, received_at)``. Events are delivered at
least once and in any order. A *version* is one ``(source_table, id, modified)``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestloom.frames import union_all
from nestloom.functions.timestamps import micros_between, shift, time_bucket_start
from nestloom.model import Collection
from nestloom.operators.bulk_items import filter_routable_items
from nestloom.operators.ordering import RunningAggregate, with_running_aggregates
from nestloom.operators.skew import salted_join
from nestloom.workspace import materialize

ROW_KEY = ["source_table", "id"]
VERSION_KEY = [*ROW_KEY, "modified"]


def find_unseen_versions(events: DataFrame, is_seen: Column) -> DataFrame:
    """Return the distinct versions with no event matching ``is_seen``, including new versions of previously seen ids."""
    return (
        events.groupBy(*VERSION_KEY)
        .agg(F.bool_or(is_seen).alias("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )


def find_late_versions(events: DataFrame, poll_interval: timedelta) -> DataFrame:
    """Find late-arriving versions that a poller would miss.

    A version is late if the watermark (``mark``) was already at or past its ``modified`` when it arrived.
    """
    versions = (
        events.filter(F.col("modified").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg(F.min("received_at").alias("first_received"))
        .withColumn(
            "poll", F.unix_seconds(time_bucket_start("first_received", poll_interval))
        )
    )
    # Each window partition has one row per poll, regardless of the table's event count.
    earlier_polls_window = (
        Window.partitionBy("source_table")
        .orderBy("poll")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    polls = versions.groupBy("source_table", "poll").agg(
        F.max("modified").alias("newest")
    )
    watermarks = materialize(
        polls.select(
            "source_table",
            "poll",
            F.max("newest").over(earlier_polls_window).alias("mark"),
        )
    )
    arrivals = events.select(
        F.unix_seconds(time_bucket_start("received_at", poll_interval)).alias("poll")
    )
    return (
        salted_join(versions, watermarks, ["poll", "source_table"], like=arrivals)
        .filter(F.col("modified") <= F.col("mark"))
        .select(
            *VERSION_KEY,
            "first_received",
            "mark",
            micros_between("modified", "mark").alias("behind_micros")
        )
    )


def to_write_events(items: DataFrame, collections: Sequence[Collection]) -> DataFrame:
    """Convert routable bulk items to ``(source_table, id, sent_at)`` write events, keyed by the document's source row."""
    root_by_index = F.create_map(
        *(
            F.lit(name)
            for collection in collections
            for name in (collection.name, collection.root)
        )
    )
    return (
        filter_routable_items(items, collections)
        .select(root_by_index[F.col("index_name")], "raw_id", "sent_at")
        .toDF(*ROW_KEY, "sent_at")
    )


def filter_document_events(
    events: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return the change events for the collections' root tables."""
    return events.filter(
        F.col("source_table").isin([collection.root for collection in collections])
    )


def compute_delivery_lags(events: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute each version's lag with an as-of join to its row's first ``sent_at`` at or after ``modified``, if any.

    Versions and writes are merged in time order, which avoids a many-to-many join on frequently updated rows.
    """
    change_events = events.filter(F.col("modified").isNotNull()).select(
        *VERSION_KEY, F.lit(False).alias("is_write")
    )
    write_events = writes.select(
        *ROW_KEY, F.col("sent_at").alias("modified"), F.lit(True).alias("is_write")
    )
    next_write = RunningAggregate(
        "min", F.when(F.col("is_write"), F.col("modified")), "after"
    )
    all_events = union_all([change_events, write_events]).distinct()
    merged = with_running_aggregates(
        all_events, ["id", "source_table"], ["modified", "is_write"], sent_at=next_write
    )
    lag = micros_between("modified", "sent_at").alias("lag_micros")
    return merged.filter(~F.col("is_write")).select(*VERSION_KEY, "sent_at", lag)


def build_version_history(
    items: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of identical writes to a document, with its validity period.

    Contents are compared by their SHA-256 digests, so the documents themselves are never shuffled.
    """
    key_cols = ["id", "index_name"]
    order_cols = ["sent_at", "item_id"]
    writes = (
        filter_routable_items(
            items.filter(F.col("source_line").isNotNull()), collections
        )
        .select(
            "index_name",
            F.col("raw_id").alias("id"),
            *order_cols,
            F.unhex(F.sha2("source_line", 256)).alias("digest")
        )
        .distinct()
    )
    writes_with_previous = with_running_aggregates(
        writes,
        key_cols,
        order_cols,
        previous=RunningAggregate("max", F.struct(*order_cols, "digest"), "before"),
        later_writes=RunningAggregate("sum", F.lit(1), "after"),
    )
    version_starts = writes_with_previous.filter(
        ~F.col("digest").eqNullSafe(F.col("previous.digest"))
    ).select(
        *key_cols,
        *order_cols,
        (F.zeroifnull("later_writes") + 1).alias("writes_to_end")
    )
    versions = with_running_aggregates(
        version_starts,
        key_cols,
        order_cols,
        earlier_versions=RunningAggregate("sum", F.lit(1), "before"),
        next=RunningAggregate("min", F.struct(*order_cols, "writes_to_end"), "after"),
    )
    return versions.select(
        "index_name",
        "id",
        (F.zeroifnull("earlier_versions") + 1).alias("version_no"),
        "item_id",
        (F.col("writes_to_end") - F.zeroifnull("next.writes_to_end")).alias("writes"),
        F.col("sent_at").alias("valid_from"),
        F.col("next.sent_at").alias("valid_to"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each source row's ``(burst_start, burst_end, versions)`` sessions that are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated.
    Each window partition then has at most one entry per bucket, however often the row was updated.
    """
    session_aggs = (
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("versions").alias("versions"),
    )
    buckets = sessions.groupBy(
        *ROW_KEY, time_bucket_start("burst_start", gap).alias("slot")
    ).agg(*session_aggs)
    window = Window.partitionBy(*ROW_KEY).orderBy("slot")
    merge_cutoff = shift(
        F.max("burst_end").over(window.rowsBetween(Window.unboundedPreceding, -1)), gap
    )
    numbered = buckets.withColumn(
        "apart", F.col("burst_start") > merge_cutoff
    ).withColumn("burst_no", F.count_if("apart").over(window))
    return numbered.groupBy(*ROW_KEY, "burst_no").agg(*session_aggs).drop("burst_no")


def write_slots(writes: DataFrame, deadline: timedelta) -> DataFrame:
    """Assign each source row's writes to time buckets of width ``deadline`` for :func:`is_written_within`.

    Each write is emitted as a ``last_write`` candidate for its own bucket and a ``next_write`` candidate for the previous one.
    """
    bucket = time_bucket_start("sent_at", deadline)
    sent_at = F.col("sent_at")
    null_timestamp = F.lit(None).cast("timestamp")
    entries = (
        F.struct(
            start.alias("slot"),
            last_write.alias("last_write"),
            next_write.alias("next_write"),
        )
        for start, last_write, next_write in (
            (bucket, sent_at, null_timestamp),
            (shift(bucket, -deadline), null_timestamp, sent_at),
        )
    )
    return writes.select(*ROW_KEY, F.inline(F.array(*entries)))


def is_written_within(deadline: timedelta) -> Column:
    """Check whether a write occurred between ``received_at`` and ``received_at + deadline``, inclusive.

    Expects change events already joined to their time buckets.
    """
    within_deadline = (F.col("last_write") >= F.col("received_at")) | (
        F.col("next_write") <= shift("received_at", deadline)
    )
    return F.coalesce(within_deadline, F.lit(False))
