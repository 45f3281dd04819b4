"""Alert on changes that are not followed by a collection write within a deadline.

A stream-stream outer join would require watermarks, which drop late rows and delay the final
alerts, and it would pair every notification for a hot key with every write. Instead, writes are
aggregated to two timestamps per row key and time slot, and an alert is closed if its write arrives late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestloom.frames import union_all
from nestloom.functions.timestamps import time_bucket_start
from nestloom.model import Collection, Table
from nestloom.operators.feed import (
    ROW_KEY,
    filter_document_events,
    is_written_within,
    to_write_events,
    write_slots,
)
from nestloom.schema import BOOLEAN, LONG, STRING, TIMESTAMP, build_schema
from nestloom.sinks.store import TableStore, Transaction
from nestloom.streaming.runner import merge_increments, start_streaming_query
from nestloom.workspace import materialize

SLOT_KEY = [*ROW_KEY, "slot"]
NOTIFICATION_COLUMNS = ["change_id", *ROW_KEY, "received_at"]

WRITE_SLOTS = Table(
    "write_slots",
    build_schema(
        source_table=STRING,
        id=STRING,
        slot=TIMESTAMP,
        last_write=TIMESTAMP,
        next_write=TIMESTAMP,
    ),
    tuple(SLOT_KEY),
    by_day="slot",
)
ALERTS = Table(
    "alerts",
    build_schema(
        change_id=LONG,
        source_table=STRING,
        id=STRING,
        received_at=TIMESTAMP,
        slot=TIMESTAMP,
        closed=BOOLEAN,
    ),
    ("change_id",),
    by_day="slot",
)


def watch_unserved(
    notices: DataFrame,
    items: DataFrame,
    target: TableStore,
    collections: Sequence[Collection],
    deadline: timedelta,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Track in ``ALERTS`` the notifications with no known bulk item sent within ``deadline`` of their arrival."""
    events_df = union_all(
        [
            filter_document_events(notices, collections).select(*NOTIFICATION_COLUMNS),
            write_slots(to_write_events(items, collections), deadline),
        ]
    )
    write_aggs = (
        F.max("last_write").alias("last_write"),
        F.min("next_write").alias("next_write"),
    )
    slot = time_bucket_start("received_at", deadline)
    deadline_met = is_written_within(deadline)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(
            batch_df.groupBy(*NOTIFICATION_COLUMNS, "slot").agg(*write_aggs)
        )
        changes_df = batch_df.filter(batch_df.change_id.isNotNull()).select(
            *NOTIFICATION_COLUMNS, slot.alias("slot")
        )
        writes_df = batch_df.filter(batch_df.change_id.isNull()).select(
            *WRITE_SLOTS.schema.names
        )
        updated_slots_df = merge_increments(txn, WRITE_SLOTS, writes_df, *write_aggs)

        opened_df = changes_df.join(
            materialize(txn.look_up(WRITE_SLOTS, changes_df)), SLOT_KEY, "left"
        ).filter(~deadline_met)
        pending_df = (
            txn.read_days(ALERTS, updated_slots_df)
            .filter(~F.col("closed"))
            .drop("closed")
        )
        closed_df = pending_df.join(updated_slots_df, SLOT_KEY).filter(deadline_met)
        txn.upsert(
            ALERTS,
            opened_df.unionByName(closed_df).select(
                *NOTIFICATION_COLUMNS, "slot", deadline_met.alias("closed")
            ),
        )

    return start_streaming_query(
        events_df, target, ALERTS.name, process_batch, interval
    )


def get_open_alerts(target: TableStore) -> DataFrame:
    """Return notifications with no on-time write, based on the data processed so far from both streams."""
    return target.read(ALERTS).filter(~F.col("closed")).select(*NOTIFICATION_COLUMNS)
