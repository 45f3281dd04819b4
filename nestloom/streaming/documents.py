"""Keep document collections up to date from a stream of change notifications or raw bulk items."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nestloom.catalogue import CATALOGUE
from nestloom.model import Collection, SyncModel, Source
from nestloom.operators.bulk_items import classify_items
from nestloom.operators.selection import read_by_ids
from nestloom.plans.ingest import apply_classified_items
from nestloom.plans.sync import refresh_documents
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import WriteResult
from nestloom.sinks.store import TableStore, Transaction
from nestloom.streaming.runner import start_streaming_query
from nestloom.workspace import materialize, map_concurrently


def sync_from_notices(
    notices: DataFrame,
    source: Source,
    target: TableStore,
    model: SyncModel = CATALOGUE,
    interval: timedelta | None = None,
    delivery: DocumentPublisher = DocumentPublisher(),
    on_batch: Callable[[dict[Collection, WriteResult]], object] | None = None,
) -> StreamingQuery:
    """Rebuild and publish the documents affected by each batch of notifications, then call ``on_batch``.

    A notification only identifies the changed row. Documents are built from the current source data,
    so duplicate, late and out-of-order notifications are harmless and the stream is stateless.
    """
    key_columns = {tracked.table: tracked.key for tracked in model.tracked}

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        changes_df = materialize(batch_df.select("source_table", "id").distinct())

        def get_existing_ids(table: str) -> DataFrame:
            df = read_by_ids(
                source,
                table,
                key_columns[table],
                changes_df.filter(F.col("source_table") == table),
            )
            return materialize(df.select(key_columns[table]).toDF("id"))

        write_results = refresh_documents(
            source,
            txn,
            model.collections,
            map_concurrently(target.spark, get_existing_ids, key_columns),
        )
        delivery.deliver(write_results, txn)
        if on_batch:
            on_batch(write_results)

    return start_streaming_query(notices, target, "sync", process_batch, interval)


def ingest_items(
    items: DataFrame,
    target: TableStore,
    collections: Sequence[Collection],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Validate each batch of raw bulk items, upsert accepted items and write the rest to the failed items table."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        apply_classified_items(batch_df, txn, collections)

    return start_streaming_query(
        classify_items(items, collections), target, "ingest", process_batch, interval
    )
