"""Jobs that build documents on demand, regardless of their modification times."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE
from nestloom.functions.json_text import document_to_json
from nestloom.model import Collection, SyncModel, Source
from nestloom.operators.changes import get_max_modified_times
from nestloom.operators.selection import only_ids
from nestloom.operators.validation import build_checked, is_valid
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import WriteResult, get_written_documents, write_documents
from nestloom.sinks.lease import lease
from nestloom.sinks.marks import WatermarkStore, collect_watermarks
from nestloom.sinks.store import TableStore
from nestloom.workspace import map_concurrently, temporary_tables


def build_collection(
    source: Source,
    target: TableStore,
    collection: Collection,
    ids: DataFrame | None = None,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> WriteResult:
    """Build, validate, upsert and publish all documents of a collection, or only those with the given ids."""
    with temporary_tables(target.spark), target.update() as txn:
        result = write_documents(
            txn, collection, build_checked(source, collection, ids)
        )
        delivery.deliver({collection: result.documents}, txn)
    return result


def retry_rejects(
    source: Source,
    target: TableStore,
    collection: Collection,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> WriteResult:
    """Rebuild the rejected documents. Only those that are still invalid stay in the reject table."""
    with temporary_tables(target.spark), target.update() as txn:
        ids = txn.read(collection.rejects).select("id")
        txn.clear(collection.rejects)
        result = write_documents(
            txn, collection, build_checked(source, collection, ids)
        )
        delivery.deliver({collection: result.documents}, txn)
    return result


def rebuild_all(
    source: Source,
    target: TableStore,
    marks: WatermarkStore,
    model: SyncModel = CATALOGUE,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> dict[Collection, WriteResult]:
    """Run a full refresh of all collections in one transaction, which also picks up deletes and link-only changes.

    Watermarks are captured before the build and saved after it, so the next cycle detects any change made in between.
    """
    with lease(marks.folder) as active_lease:
        max_modified = collect_watermarks(get_max_modified_times(source, model.tracked))
        results = replace_collections(source, target, model.collections, delivery)
        active_lease.confirm()
        marks.save(
            {tracked.table: max_modified[tracked.table] for tracked in model.tracked}
        )
    return results


def replace_collections(
    source: Source,
    target: TableStore,
    collections: Iterable[Collection],
    delivery: DocumentPublisher = DocumentPublisher(),
) -> dict[Collection, WriteResult]:
    """Stage replacements for the target's collections, and commit once all are built and published."""
    with temporary_tables(target.spark), target.update() as txn:

        def replace_collection(collection: Collection) -> WriteResult:
            return write_documents(
                txn, collection, build_checked(source, collection), replace=True
            )

        results = map_concurrently(target.spark, replace_collection, collections)
        delivery.deliver(get_written_documents(results), txn)
        removed = {
            collection: result.before.join(result.documents, "id", "left_anti")
            for collection, result in results.items()
        }
        delivery.withdraw(removed, txn)
    return results


def import_collections(
    target: TableStore, documents: Mapping[Collection, DataFrame]
) -> None:
    """Import existing documents, overwriting the corresponding collections in the target."""
    with target.update() as txn:
        map_concurrently(
            target.spark,
            lambda collection: txn.replace(collection.table, documents[collection]),
            documents,
        )


def explain_ids(source: Source, collection: Collection, ids: DataFrame) -> DataFrame:
    """Return ``(id, status, document)`` for distinct ``ids``, with the JSON document or the reason it cannot be built.

    The status is 'missing' (no source row), 'unlinked' (the source row is unreferenced), 'invalid' or 'built'.
    """
    valid_condition = is_valid(collection.faults)
    documents = build_checked(source, collection, ids).select(
        "id",
        valid_condition.alias("valid"),
        F.when(valid_condition, document_to_json(collection.schema)).alias("document"),
    )
    existing_ids = only_ids(collection.root_ids(source), "id", ids).withColumn(
        "found", F.lit(True)
    )
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("valid").isNull(), "unlinked")
        .when(F.col("valid"), "built")
        .otherwise("invalid")
    )
    return (
        ids.join(existing_ids, "id", "left")
        .join(documents, "id", "left")
        .select("id", status.alias("status"), "document")
    )
