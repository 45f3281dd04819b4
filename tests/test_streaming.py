"""Arrival order, batch boundaries, restarts and replayed batches must not change a stream's final output."""

import random
import re
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nestloom.catalogue import COLLECTIONS, MOVIES, TABLE_SCHEMAS
from nestloom.plans.ingest import APPLIED_ITEMS, DOCUMENT_KEY, FAILED_ITEMS
from nestloom.queries import bulk_sql, streams_sql
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.sinks.store import Transaction
from nestloom.streaming import alerts, documents, feed
from nestloom.streaming.runner import read_parquet_stream
from nestloom.workspace import materialize
from tests.odd_catalogue import f1, g1, p1, p3, make_person_bulk_item
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_executed_plan,
    june,
    collect_rows,
    run_sql,
)

FIVE_MINUTES = timedelta(minutes=5)
NUM_BATCHES = 3


@pytest.fixture
def busy_source(source):
    """The edge-case catalogue with synthetic events for a few rows, minute-aligned so many gaps are exactly five minutes."""
    rng = random.Random(9)
    row_keys = [("person", p1), ("person", p3), ("film_work", f1), ("genre", g1)]
    timestamps = [june(25, minute) for minute in range(120)]
    source.put(
        "change_feed",
        *(
            (n, *rng.choice(row_keys), *rng.choices(timestamps, k=2))
            for n in range(100, 190)
        ),
    )
    names = ["A", "B", None]
    bulk_items = (
        make_person_bulk_item(n, *map(rng.choice, (range(120), [p1, p3], names)))
        for n in range(100, 130)
    )
    source.put("bulk_items", *bulk_items)
    return source


def run_out_of_order_with_restarts(
    spark, source, tmp_path, start_query, *tables: str
) -> None:
    """Deliver the rows in random order, restart after each batch, and make Spark replay the second one."""
    input_dirs = {table: tmp_path / f"{table}_inbox" for table in tables}
    for batch_no in range(NUM_BATCHES):
        for table, input_dir in input_dirs.items():
            rows = random.Random(10).sample(source.rows[table], len(source.rows[table]))
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows[batch_no::NUM_BATCHES], TABLE_SCHEMAS[table]),
                input_dir / f"{batch_no}.parquet",
            )
        start_query(
            *(
                read_parquet_stream(spark, input_dir, TABLE_SCHEMAS[table])
                for table, input_dir in input_dirs.items()
            )
        ).awaitTermination()
        if batch_no == 1:
            [commits_dir] = tmp_path.glob("target/streams/*/commits")
            for name in ("1", ".1.crc"):
                (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (feed.forward_new_versions, feed.VERSIONS, streams_sql.STREAMING_DEDUP_SQL),
        (
            feed.track_latest_versions,
            feed.LATEST_VERSIONS,
            streams_sql.STREAMING_LATEST_VERSIONS_SQL,
        ),
        (
            partial(feed.track_change_rates, width=FIVE_MINUTES),
            feed.CHANGE_RATES,
            streams_sql.STREAMING_CHANGE_RATES_SQL,
        ),
        (
            partial(feed.track_edit_bursts, gap=FIVE_MINUTES),
            feed.EDIT_BURSTS,
            streams_sql.STREAMING_EDIT_BURSTS_SQL,
        ),
    ],
    ids=["versions", "latest", "rates", "bursts"],
)
def test_change_feed_tables_match_reference_sql(
    spark, busy_source, target, tmp_path, job, table, sql
):
    run_out_of_order_with_restarts(
        spark, busy_source, tmp_path, partial(job, target=target), "change_feed"
    )
    assert_same_rows(target.read(table), run_sql(busy_source.folder, sql))


def test_rebuild_queue_matches_reference_sql(spark, busy_source, target, tmp_path):
    job = partial(
        feed.track_rebuild_queue, source=busy_source, target=target, collection=MOVIES
    )
    run_out_of_order_with_restarts(spark, busy_source, tmp_path, job, "change_feed")
    expected = run_sql(busy_source.folder, streams_sql.STREAMING_DIRTY_FILMS_SQL)
    assert_same_rows(target.read(feed.REBUILD_QUEUE), expected)


def test_alerts_match_reference_sql(spark, busy_source, target, tmp_path):
    job = partial(
        alerts.watch_unserved,
        target=target,
        collections=COLLECTIONS,
        deadline=FIVE_MINUTES,
    )
    run_out_of_order_with_restarts(
        spark, busy_source, tmp_path, job, "change_feed", "bulk_items"
    )
    expected = run_sql(busy_source.folder, streams_sql.STREAMING_UNSERVED_CHANGES_SQL)
    assert_same_rows(alerts.get_open_alerts(target), expected)
    assert target.read(alerts.ALERTS).filter("closed").count() > 0


def test_ingest_matches_reference_sql(spark, busy_source, target, tmp_path):
    job = partial(documents.ingest_items, target=target, collections=COLLECTIONS)
    run_out_of_order_with_restarts(spark, busy_source, tmp_path, job, "bulk_items")
    stored_df = serialize_collections(
        {collection: target.read(collection.table) for collection in COLLECTIONS}
    )
    applied_df = target.read(APPLIED_ITEMS).join(stored_df, DOCUMENT_KEY)
    assert_same_rows(
        applied_df, run_sql(busy_source.folder, streams_sql.STREAMING_BULK_INGEST_SQL)
    )
    failed_df = target.read(FAILED_ITEMS).select("item_id", "request_id", "reason")
    assert_same_rows(failed_df, run_sql(busy_source.folder, bulk_sql.SINK_ERRORS_SQL))


def test_sync_matches_reference_sql(spark, busy_source, target, tmp_path):
    job = partial(documents.sync_from_notices, source=busy_source, target=target)
    run_out_of_order_with_restarts(spark, busy_source, tmp_path, job, "change_feed")
    expected_sql = f"SELECT index_name, id, document FROM ({streams_sql.STREAMING_SYNC_SQL}) WHERE outcome <> 'kept'"
    stored_df = serialize_collections(
        {collection: target.read(collection.table) for collection in COLLECTIONS}
    )
    assert_same_rows(stored_df, run_sql(busy_source.folder, expected_sql))


def test_batch_that_fails_before_commit_is_reprocessed(
    spark, source, target, tmp_path, monkeypatch
):
    source["change_feed"].write.parquet(str(tmp_path / "inbox"))
    change_stream = read_parquet_stream(
        spark, tmp_path / "inbox", TABLE_SCHEMAS["change_feed"]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", lambda _: 1 / 0)
        feed.forward_new_versions(change_stream, target).awaitTermination()
    assert collect_rows(target.read(feed.VERSIONS)) == []
    feed.forward_new_versions(change_stream, target).awaitTermination()
    assert_same_rows(
        target.read(feed.VERSIONS),
        run_sql(source.folder, streams_sql.STREAMING_DEDUP_SQL),
    )


@pytest.mark.parametrize(
    "table",
    [feed.CHANGE_RATES, alerts.WRITE_SLOTS, alerts.ALERTS],
    ids=lambda table: table.name,
)
def test_batch_reads_prune_day_partitions(spark, target, table):
    days_df = spark.range(1, 6).select(
        "id", F.timestamp_seconds(F.col("id") * 86_400).alias("time")
    )
    columns = (
        F.col("time" if field.name == table.by_day else "id").cast(field.dataType)
        for field in table.schema
    )
    history_df = target.upsert(
        table, days_df.select(*columns).toDF(*table.schema.names)
    )
    batch_df = materialize(history_df.orderBy(table.by_day).limit(1))
    with target.update() as txn:
        for result_df in (txn.look_up(table, batch_df), txn.read_days(table, batch_df)):
            assert re.search(
                r"PartitionFilters: \[[^\]]*utc_day", get_executed_plan(result_df)
            )
            assert collect_rows(result_df) == collect_rows(batch_df)
