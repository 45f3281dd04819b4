"""A sync cycle that never advances a watermark past an invalid document.

A regular cycle quarantines invalid documents and continues. A strict cycle stops each table at the
first change that would rebuild one until the source is corrected, so that no change is skipped.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE
from nestloom.frames import union_all
from nestloom.functions.timestamps import from_micros, timestamp_literal
from nestloom.model import Collection, SyncModel, Source
from nestloom.operators.changes import dirty_ids
from nestloom.operators.selection import only_ids, read_links, thin_out
from nestloom.operators.validation import build_checked, is_valid
from nestloom.plans.sync import capture_changes
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import WriteResult, get_written_documents, write_documents
from nestloom.sinks.lease import lease
from nestloom.sinks.marks import WatermarkStore
from nestloom.sinks.store import TableStore
from nestloom.workspace import materialize, map_concurrently, temporary_tables


@dataclass(frozen=True)
class TableProgress:
    """Sync progress for one table. Rows with the same timestamp as the first blocking row are deferred with it."""

    blocking_rows: int
    first_blocker_id: str | None
    rows_done: int
    safe_mark: datetime


def run_strict_cycle(
    source: Source,
    target: TableStore,
    marks: WatermarkStore,
    model: SyncModel = CATALOGUE,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> dict[str, TableProgress]:
    """Upsert and publish documents for the changes before each table's first blocking row, and return per-table progress."""
    spark = target.spark
    with lease(marks.folder) as active_lease, temporary_tables(spark):
        changes, scans = capture_changes(source, marks, model)

        def build_documents(collection: Collection) -> DataFrame:
            return materialize(
                build_checked(
                    source,
                    collection,
                    materialize(dirty_ids(source, collection, changes)),
                )
            )

        def compute_progress(table: str) -> TableProgress:
            return _compute_table_progress(
                changes[table],
                _find_blocked_ids(source, table, built_documents),
                scans[table].mark_before,
            )

        def upsert_documents(collection: Collection) -> WriteResult:
            documents = built_documents[collection]
            if any(
                progress[table].blocking_rows
                for table in progress.keys() & {collection.root, *collection.links}
            ):
                ids = materialize(dirty_ids(source, collection, safe_changes))
                documents = only_ids(thin_out(documents, "id", ids), "id", ids)
            return write_documents(txn, collection, documents)

        built_documents = map_concurrently(
            spark, build_documents, model.watching(*changes).collections
        )
        progress = map_concurrently(spark, compute_progress, changes)
        safe_changes = {
            table: df.filter(
                df.modified <= timestamp_literal(progress[table].safe_mark)
            )
            for table, df in changes.items()
        }
        with target.update() as txn:
            results = map_concurrently(spark, upsert_documents, built_documents)
        delivery.deliver(get_written_documents(results), target)
        active_lease.confirm()
        marks.save(
            {
                table: table_progress.safe_mark
                for table, table_progress in progress.items()
            }
        )
    return progress


def _find_blocked_ids(
    source: Source, table: str, built_documents: Mapping[Collection, DataFrame]
) -> DataFrame:
    """Return the ids in ``table`` whose own document, or a linked document, is invalid."""
    blocked_id_dfs = []
    for collection, documents in built_documents.items():
        invalid_ids = documents.filter(~is_valid(collection.faults)).select("id")
        if table == collection.root:
            blocked_id_dfs.append(invalid_ids)
        elif link := collection.links.get(table):
            links = read_links(source, link, materialize(invalid_ids))
            blocked_id_dfs.append(links.select(link.entity_key).toDF("id"))
    return union_all(blocked_id_dfs).distinct()


def _compute_table_progress(
    changed: DataFrame, blocked_ids: DataFrame, watermark: datetime
) -> TableProgress:
    earliest_change = F.min(F.struct(F.unix_micros("modified").alias("time"), "id"))
    blocking_count, first_blocker = (
        only_ids(changed, "id", blocked_ids).agg(F.count("*"), earliest_change).first()
    )
    safe_changes = (
        changed.filter(
            changed.modified < timestamp_literal(from_micros(first_blocker.time))
        )
        if first_blocker
        else changed
    )
    row_count, max_modified_micros = safe_changes.agg(
        F.count("*"), F.unix_micros(F.max("modified"))
    ).first()
    return TableProgress(
        blocking_count,
        first_blocker.id if first_blocker else None,
        row_count,
        from_micros(max_modified_micros) or watermark,
    )
