"""Queries for change detection, change propagation and change feed latency."""

from collections import defaultdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE, COLLECTIONS, MOVIES, open_catalogue
from nestloom.frames import union_tagged
from nestloom.functions.timestamps import timestamp_literal, utc
from nestloom.model import INITIAL_WATERMARK, Source
from nestloom.operators import changes, feed, paging
from nestloom.operators.selection import only_ids
from nestloom.plans.monitoring import export_next_marks, record_metrics
from nestloom.plans.service import POLL_INTERVAL
from nestloom.queries.sandbox import Sandbox, read_stored_watermarks
from nestloom.workspace import map_concurrently

LOOKBACK = timedelta(hours=24)
CURSOR_ID = "80000000-0000-0000-0000-000000000000"
PROCESSED_BEFORE = utc(2024, 6, 24)


def _scan_pending_changes(source: Source) -> dict[str, DataFrame]:
    return changes.scan_changes(
        source, CATALOGUE.tracked, read_stored_watermarks(source)
    )


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows modified after each watermark minus ``LOOKBACK``. ``is_new`` flags rows after the watermark."""
    source = open_catalogue(spark, data_dir)
    watermarks = read_stored_watermarks(source)
    changes_by_table = changes.scan_changes(
        source, CATALOGUE.tracked, watermarks, LOOKBACK
    )
    flagged_by_table = {
        table: df.withColumn(
            "is_new", df.modified > timestamp_literal(watermarks[table])
        )
        for table, df in changes_by_table.items()
    }
    return union_tagged("source_table", flagged_by_table)


def propagate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films linked to changed persons or genres, with the change count and latest change time per table."""
    source = open_catalogue(spark, data_dir)
    films_df = (
        source["film_work"].select("id", "modified").toDF("film_id", "film_modified")
    )
    return (
        changes.get_linked_changes(source, MOVIES, _scan_pending_changes(source))
        .groupBy("source_table", F.col("id").alias("film_id"))
        .agg(F.count("*").alias("causes"), F.max("modified").alias("latest_cause"))
        .join(films_df, "film_id")
        .select("source_table", "film_id", "film_modified", "causes", "latest_cause")
    )


def dirty_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film that the next sync cycle rebuilds, flagging the tables that triggered the rebuild."""
    source = open_catalogue(spark, data_dir)
    flags_df = changes.get_dirty_flags(source, MOVIES, _scan_pending_changes(source))
    return flags_df.select("id", "film_work", "genre", "person").toDF(
        "id", "changed_itself", "via_genre", "via_person"
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each table's next watermark as state text, and return the old and new watermarks."""
    sandbox = Sandbox(spark, data_dir)
    return export_next_marks(
        sandbox.source,
        read_stored_watermarks(sandbox.source),
        sandbox.folder / "state_text",
    )


def sync_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record per-table metrics for the next cycle: rows scanned, and films affected, dropped as duplicates and kept."""
    sandbox = Sandbox(spark, data_dir)
    return record_metrics(
        sandbox.source, read_stored_watermarks(sandbox.source), sandbox.target
    ).drop("recorded_at")


def oldest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of each table's changes after the keyset cursor (watermark, ``CURSOR_ID``)."""
    source = open_catalogue(spark, data_dir)
    watermarks = read_stored_watermarks(source)
    pages = {
        tracked.table: paging.get_page_after_cursor(
            changes.select_modified_times(source[tracked.table], tracked),
            watermarks[tracked.table],
            CURSOR_ID,
        )
        for tracked in CATALOGUE.tracked
    }
    return union_tagged("source_table", pages)


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of affected films after ``CURSOR_ID``, separately for person and genre changes."""
    source = open_catalogue(spark, data_dir)
    pending_changes = _scan_pending_changes(source)
    films_df = source["film_work"].select("id", "modified")
    pages = {
        table: paging.get_page_after_id(
            only_ids(
                films_df,
                "id",
                changes.get_linked_ids(source, link, pending_changes[table]).distinct(),
            ),
            CURSOR_ID,
        )
        for table, link in MOVIES.links.items()
    }
    return union_tagged("source_table", pages)


def change_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every backfill page for each table, with its start and end cursors."""
    changes_by_table = changes.scan_changes(
        open_catalogue(spark, data_dir),
        CATALOGUE.tracked,
        defaultdict(lambda: INITIAL_WATERMARK),
    )
    return union_tagged(
        "source_table",
        map_concurrently(
            spark,
            lambda table: paging.plan_pages(changes_by_table[table]),
            changes_by_table,
        ),
    )


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person and genre, count the films that one change would rebuild and the link rows read for them."""
    return changes.fanout(open_catalogue(spark, data_dir), MOVIES).withColumnRenamed(
        "documents", "films"
    )


def except_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row versions in the change feed that were not received before ``PROCESSED_BEFORE``."""
    events_df = open_catalogue(spark, data_dir)["change_feed"]
    return feed.find_unseen_versions(
        events_df, events_df.received_at < timestamp_literal(PROCESSED_BEFORE)
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving row versions and how far each was behind the poller's watermark."""
    return feed.find_late_versions(
        open_catalogue(spark, data_dir)["change_feed"], POLL_INTERVAL
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each row version and the next write of its document to a collection."""
    source = open_catalogue(spark, data_dir)
    events_df = feed.filter_document_events(source["change_feed"], COLLECTIONS)
    return feed.compute_delivery_lags(
        events_df, feed.to_write_events(source["bulk_items"], COLLECTIONS)
    )
