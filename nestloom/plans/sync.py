"""Incremental sync cycle: scan for changes, rebuild and upsert the affected documents, and advance the watermarks.

Watermarks are saved last. A cycle that fails before then is simply rerun, and since every write
is an upsert by id, the rerun creates no duplicates.
"""

import logging
from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE, open_catalogue
from nestloom.frames import fits_broadcast
from nestloom.functions.timestamps import from_micros
from nestloom.model import INITIAL_WATERMARK, Collection, SyncModel, Source
from nestloom.operators.changes import (
    Changes,
    dirty_ids,
    get_dirty_ids_for_full_load,
    scan_changes,
)
from nestloom.operators.selection import only_ids
from nestloom.operators.validation import build_checked
from nestloom.paths import Path
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import WriteResult, get_written_documents, write_documents
from nestloom.sinks.lease import lease
from nestloom.sinks.marks import WatermarkStore
from nestloom.sinks.store import RUNS_BEFORE_COMPACTION, TableStore, Transaction
from nestloom.workspace import materialize, map_concurrently, temporary_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScanResult:
    """The row count and the old and new watermarks from one table's change scan."""

    mark_before: datetime
    rows: int
    mark_after: datetime


@dataclass(frozen=True)
class CycleResult:
    """A completed cycle's scan results by table name and write results by collection."""

    scans: dict[str, ScanResult]
    written: dict[Collection, WriteResult]


def sync(
    spark: SparkSession, source: str, target: str | Path, state: str | Path, **options
) -> CycleResult:
    """Run one sync cycle for the film catalogue. ``source`` is a Parquet folder or a JDBC URL.

    Missing collections are created and missing state means no watermarks, so this also handles the initial load.
    ``options`` are passed to :func:`run_cycle`.
    """
    return run_cycle(
        open_catalogue(spark, source),
        TableStore(spark, target),
        WatermarkStore(spark, state),
        **options
    )


def run_cycle(
    source: Source,
    target: TableStore,
    marks: WatermarkStore,
    model: SyncModel = CATALOGUE,
    lookback: timedelta = timedelta(0),
    until: datetime | None = None,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> CycleResult:
    """Incrementally sync the collections of ``model`` with the source.

    ``lookback`` rescans changes that far before the watermarks. Changes after ``until`` are deferred to a later cycle.
    ``delivery`` publishes the written documents before the watermarks advance.
    """
    with lease(marks.folder) as active_lease, temporary_tables(target.spark):
        changes, scans = capture_changes(source, marks, model, lookback, until)
        nonempty_changes = {
            table: df for table, df in changes.items() if scans[table].rows
        }
        full_load_tables = {
            table
            for table, scan in scans.items()
            if scan.mark_before == INITIAL_WATERMARK
        }
        with target.update() as txn:
            results = refresh_documents(
                source, txn, model.collections, nonempty_changes, full_load_tables
            )
        if txn.changed:
            delivery.deliver(get_written_documents(results), target)
        active_lease.confirm()
        marks.save({table: scan.mark_after for table, scan in scans.items()})
        target.fold(model.tables, RUNS_BEFORE_COMPACTION)
    return CycleResult(scans, results)


def capture_changes(
    source: Source,
    marks: WatermarkStore,
    model: SyncModel,
    lookback: timedelta = timedelta(0),
    until: datetime | None = None,
) -> tuple[Changes, dict[str, ScanResult]]:
    """Read each table's changes exactly once, so that its next watermark covers only the changes that are processed."""
    watermarks = marks.load()
    pending = scan_changes(source, model.tracked, watermarks, lookback, until)
    changes = map_concurrently(
        marks.spark, lambda table: materialize(pending[table]), pending
    )

    def summarize_scan(table: str) -> ScanResult:
        watermark = watermarks[table]
        row_count, max_modified_micros = (
            changes[table].agg(F.count("*"), F.unix_micros(F.max("modified"))).first()
        )
        log.info("%s: %d rows edited after %s", table, row_count, watermark - lookback)
        return ScanResult(
            watermark,
            row_count,
            max(watermark, from_micros(max_modified_micros) or watermark),
        )

    return changes, map_concurrently(marks.spark, summarize_scan, changes)


def refresh_documents(
    source: Source,
    txn: Transaction,
    collections: Iterable[Collection],
    changes: Changes,
    full_load_tables: Container[str] = (),
) -> dict[Collection, WriteResult]:
    """Rebuild and upsert each document affected by the materialized ``changes`` once.

    The ids are materialized first to get accurate size statistics, so a small batch filters the source
    without shuffling it. Tables in ``full_load_tables`` have no watermark and nearly all their rows count as
    changed, so for a large root table all documents are built and then filtered by id.
    """

    def rebuild_documents(collection: Collection) -> DataFrame | None:
        root_changes = changes.get(collection.root)
        if (
            root_changes is not None
            and collection.root in full_load_tables
            and not fits_broadcast(root_changes)
        ):
            return only_ids(
                build_checked(source, collection),
                "id",
                get_dirty_ids_for_full_load(source, collection, changes),
            )
        if changes.keys() & collection.links:
            return build_checked(
                source, collection, materialize(dirty_ids(source, collection, changes))
            )
        return (
            None
            if root_changes is None
            else build_checked(source, collection, root_changes)
        )

    return map_concurrently(
        txn.store.spark,
        lambda collection: write_documents(
            txn, collection, rebuild_documents(collection)
        ),
        collections,
    )
