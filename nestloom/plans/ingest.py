"""Bulk load ingestion: validate raw items, store the valid ones and quarantine the failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nestloom.catalogue import TABLE_SCHEMAS
from nestloom.functions.ids import canonical_uuid
from nestloom.model import Collection, Source, Table
from nestloom.operators.bulk_items import (
    filter_routable_items,
    classify_items,
    validate_items,
)
from nestloom.operators.ordering import last_per_group
from nestloom.operators.validation import build_checked, is_valid
from nestloom.schema import LONG, STRING, TIMESTAMP, build_schema
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import write_documents
from nestloom.sinks.store import TableStore, Transaction
from nestloom.workspace import (
    materialize,
    run_concurrently,
    map_concurrently,
    temporary_tables,
)

ITEM_SCHEMA = TABLE_SCHEMAS["bulk_items"]
DOCUMENT_KEY = ["index_name", "id"]
SEND_ORDER = ["sent_at", "item_id"]

FAILED_ITEMS = Table(
    "failed_items", build_schema(*ITEM_SCHEMA, reason=STRING), ("item_id",)
)
ACCEPTED_ITEMS = Table(
    "accepted_items",
    build_schema(*ITEM_SCHEMA, index_name=STRING, id=STRING),
    ("item_id",),
)
INVALID_ITEMS = Table(
    "invalid_items",
    build_schema(*ITEM_SCHEMA, index_name=STRING, faults=ArrayType(STRING)),
    ("item_id",),
)
APPLIED_ITEMS = Table(
    "applied_items",
    build_schema(index_name=STRING, id=STRING, item_id=LONG, sent_at=TIMESTAMP),
    tuple(DOCUMENT_KEY),
)
UNRESOLVED_FAILURES = Table(
    "unrepaired",
    build_schema(index_name=STRING, id=STRING, item_id=LONG, reason=STRING),
    tuple(DOCUMENT_KEY),
)


def typed_items(collection: Collection) -> Table:
    return Table(
        f"{collection.name}_items",
        build_schema(*collection.schema, item_id=LONG),
        ("item_id",),
    )


def split_by_validity(
    items: DataFrame, target: TableStore, collections: Sequence[Collection]
) -> DataFrame:
    """Write valid documents to a typed table per collection and the rest to ``INVALID_ITEMS``, which is returned."""
    validated = (
        validate_items(items.dropDuplicates(["item_id"]), collections)
        .select("*", "document.*")
        .drop("document")
    )
    destination = F.when(is_valid(), F.concat("index_name", F.lit("_items"))).otherwise(
        INVALID_ITEMS.name
    )
    with target.update() as txn:
        tables = [INVALID_ITEMS, *map(typed_items, collections)]
        return txn.route(
            _clear_unneeded_lines(validated, ~is_valid()), destination, tables
        )[0]


def split_by_acceptance(
    items: DataFrame, target: TableStore, collections: Sequence[Collection]
) -> DataFrame:
    """Write each item to ``ACCEPTED_ITEMS`` or, with its failure reason, to ``FAILED_ITEMS``, which is returned."""
    classified = classify_items(items.dropDuplicates(["item_id"]), collections).drop(
        "document"
    )
    destination = F.when(F.col("reason").isNull(), ACCEPTED_ITEMS.name).otherwise(
        FAILED_ITEMS.name
    )
    with target.update() as txn:
        return txn.route(classified, destination, [FAILED_ITEMS, ACCEPTED_ITEMS])[0]


def apply_items(
    items: DataFrame, target: TableStore, collections: Sequence[Collection]
) -> None:
    """Validate raw items and apply them to the collections in one transaction; see :func:`apply_classified_items`."""
    with temporary_tables(target.spark), target.update() as txn:
        apply_classified_items(classify_items(items, collections), txn, collections)


def apply_classified_items(
    classified: DataFrame, txn: Transaction, collections: Sequence[Collection]
) -> None:
    """Upsert the latest accepted item for each document, and write the failed items to ``FAILED_ITEMS``.

    ``APPLIED_ITEMS`` records which item each document came from, so that an older item arriving in
    a later batch does not overwrite it.
    """
    classified = materialize(
        _clear_unneeded_lines(classified, F.col("reason").isNotNull())
    )
    accepted = classified.filter(F.col("reason").isNull()).select(
        *DOCUMENT_KEY, *SEND_ORDER, "document"
    )
    applied = txn.look_up(APPLIED_ITEMS, accepted).select(
        *DOCUMENT_KEY, F.struct(*SEND_ORDER).alias("applied")
    )
    upserts = (
        last_per_group(accepted, DOCUMENT_KEY, SEND_ORDER)
        .join(applied, DOCUMENT_KEY, "left")
        .filter(F.col("applied").isNull() | (F.col("applied") < F.struct(*SEND_ORDER)))
        .select("index_name", *SEND_ORDER, "document.*")
    )
    failed = (
        classified.filter(F.col("reason").isNotNull())
        .select(*FAILED_ITEMS.schema.names)
        .distinct()
    )
    run_concurrently(
        txn.store.spark,
        lambda: txn.route(
            upserts,
            F.col("index_name"),
            [collection.table for collection in collections],
            also=APPLIED_ITEMS,
        ),
        lambda: txn.upsert(FAILED_ITEMS, failed),
    )


def replay_failures(
    items: DataFrame,
    source: Source,
    target: TableStore,
    collections: Sequence[Collection],
    delivery: DocumentPublisher = DocumentPublisher(),
) -> DataFrame:
    """Rebuild from the source, and publish, each document whose latest item failed.

    Returns ``(index_name, id, item_id, reason, repaired, document)``. Documents that cannot be rebuilt
    from the source are recorded in ``UNRESOLVED_FAILURES``.
    """
    routable = filter_routable_items(items, collections).withColumn(
        "id", canonical_uuid(F.col("raw_id"))
    )
    latest_items = last_per_group(
        routable.filter(F.col("id").isNotNull()), DOCUMENT_KEY, SEND_ORDER
    )
    classified = classify_items(latest_items.select(*items.columns), collections)
    failures = materialize(
        classified.filter(F.col("reason").isNotNull()).select(
            *UNRESOLVED_FAILURES.schema.names
        )
    )
    with target.update() as txn:

        def rebuild_failed_documents(collection: Collection) -> DataFrame:
            ids = failures.filter(F.col("index_name") == collection.name)
            return write_documents(
                txn, collection, build_checked(source, collection, ids)
            ).documents

        documents = map_concurrently(
            target.spark, rebuild_failed_documents, collections
        )
        delivery.deliver(documents, txn)
        repaired = serialize_collections(documents)
        txn.replace(
            UNRESOLVED_FAILURES, failures.join(repaired, DOCUMENT_KEY, "left_anti")
        )
    report = failures.join(repaired, DOCUMENT_KEY, "left")
    return report.select(
        *failures.columns, F.col("document").isNotNull().alias("repaired"), "document"
    )


def _clear_unneeded_lines(items: DataFrame, keep_condition: Column) -> DataFrame:
    """Set the raw lines to null unless ``keep_condition`` is true, to avoid writing a document twice."""
    return items.withColumns(
        {
            name: F.when(keep_condition, F.col(name))
            for name in ("action_line", "source_line")
        }
    )
