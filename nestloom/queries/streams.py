"""Streaming jobs, each replaying a full table in several micro-batches with restarts in between."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nestloom.catalogue import COLLECTIONS, MOVIES
from nestloom.frames import repartition_small_file, union_all
from nestloom.plans.ingest import APPLIED_ITEMS, DOCUMENT_KEY
from nestloom.plans.service import POLL_INTERVAL
from nestloom.queries.sandbox import Sandbox
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.sinks.documents import with_collection_outcome
from nestloom.streaming import alerts, documents, feed
from nestloom.streaming.replay import replay

BURST_GAP = timedelta(minutes=5)
WRITE_DEADLINE = timedelta(minutes=5)


def _get_change_feed(sandbox: Sandbox) -> tuple[DataFrame, str]:
    return sandbox.source["change_feed"], "received_at"


def _items(sandbox: Sandbox) -> tuple[DataFrame, str]:
    return sandbox.source["bulk_items"], "sent_at"


def streaming_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored collections from the change feed, and label every document 'inserted', 'replaced' or 'kept'."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS)
    before_dfs, batches = sandbox.collections(), []
    job = partial(
        documents.sync_from_notices,
        source=sandbox.source,
        target=sandbox.target,
        on_batch=batches.append,
    )
    replay(job, [_get_change_feed(sandbox)])
    labelled_dfs = {}
    for collection, after_df in sandbox.collections().items():
        written_df = union_all(
            [after_df.limit(0), *(batch[collection].documents for batch in batches)]
        )
        labelled_dfs[collection] = with_collection_outcome(
            after_df, written_df.select("id").distinct(), before_dfs[collection]
        )
    return serialize_collections(labelled_dfs, "outcome")


def streaming_bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw bulk items into empty collections, and return each document with the item that wrote it."""
    sandbox = Sandbox(spark, data_dir)
    items_df, arrival_col = _items(sandbox)
    replay(
        partial(documents.ingest_items, target=sandbox.target, collections=COLLECTIONS),
        [(repartition_small_file(items_df), arrival_col)],
    )
    stored_df = serialize_collections(sandbox.collections())
    return sandbox.target.read(APPLIED_ITEMS).join(stored_df, DOCUMENT_KEY)


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed, emitting each row version once."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        partial(feed.forward_new_versions, target=sandbox.target),
        [_get_change_feed(sandbox)],
    )
    return sandbox.target.read(feed.VERSIONS)


def streaming_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change feed to the latest known version of each row."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        partial(feed.track_latest_versions, target=sandbox.target),
        [_get_change_feed(sandbox)],
    )
    return sandbox.target.read(feed.LATEST_VERSIONS)


def streaming_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's changes in tumbling windows of ``POLL_INTERVAL``."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        partial(feed.track_change_rates, target=sandbox.target, width=POLL_INTERVAL),
        [_get_change_feed(sandbox)],
    )
    return sandbox.target.read(feed.CHANGE_RATES)


def streaming_dirty_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rebuild queue of films affected by change events."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        partial(
            feed.track_rebuild_queue,
            source=sandbox.source,
            target=sandbox.target,
            collection=MOVIES,
        ),
        [_get_change_feed(sandbox)],
    )
    return sandbox.target.read(feed.REBUILD_QUEUE)


def streaming_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each row's edits into bursts in which consecutive edits are at most ``BURST_GAP`` apart."""
    sandbox = Sandbox(spark, data_dir)
    replay(
        partial(feed.track_edit_bursts, target=sandbox.target, gap=BURST_GAP),
        [_get_change_feed(sandbox)],
    )
    return sandbox.target.read(feed.EDIT_BURSTS)


def streaming_unserved_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events not followed by a matching document write within ``WRITE_DEADLINE``."""
    sandbox = Sandbox(spark, data_dir)
    items_df, arrival_col = _items(sandbox)
    job = partial(
        alerts.watch_unserved,
        target=sandbox.target,
        collections=COLLECTIONS,
        deadline=WRITE_DEADLINE,
    )
    replay(
        job, [_get_change_feed(sandbox), (items_df.drop("source_line"), arrival_col)]
    )
    return alerts.get_open_alerts(sandbox.target)
