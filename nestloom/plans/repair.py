"""Targeted repairs of stored collections, for changes that a sync cycle does not detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nestloom.catalogue import COLLECTIONS, GENRES, MOVIES
from nestloom.frames import union_tagged
from nestloom.model import Collection, Source
from nestloom.operators.drift import (
    find_membership_changes,
    find_obsolete_ids,
    patch_embedded_names,
    recount_genres,
)
from nestloom.operators.nesting import select_distinct_ids
from nestloom.paths import Path
from nestloom.plans.rebuild import build_collection, retry_rejects
from nestloom.sinks.bulk_files import delete_action, write_bulk_files
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import WriteResult
from nestloom.sinks.store import TableStore
from nestloom.workspace import materialize, map_concurrently, temporary_tables


def purge_obsolete_documents(
    source: Source,
    target: TableStore,
    collections: Sequence[Collection],
    bulk_dir: str | Path | None = None,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> DataFrame:
    """Remove the documents of deleted or unreferenced source rows, and write their delete actions to ``bulk_dir``, if set.

    Returns ``(index_name, id, reason)``. The actions are published before the commit, so none is lost if the job fails.
    """
    with target.update() as txn:

        def purge_collection(collection: Collection) -> DataFrame:
            obsolete_ids = materialize(
                find_obsolete_ids(source, collection, txn.read(collection.table))
            )
            txn.remove(collection.table, obsolete_ids)
            return obsolete_ids

        purged_ids = map_concurrently(target.spark, purge_collection, collections)
        removed = union_tagged(
            "index_name",
            {collection.name: ids for collection, ids in purged_ids.items()},
        )
        if bulk_dir:
            write_bulk_files(removed, delete_action(), bulk_dir)
        delivery.withdraw(purged_ids, txn)
    return removed


def sync_link_changes(
    source: Source,
    target: TableStore,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> WriteResult:
    """Rebuild the stored movies with added or removed credits or genres. Links have no modification time to scan."""
    link_changes = find_membership_changes(source, target.read(MOVIES.table))
    return build_collection(
        source,
        target,
        MOVIES,
        materialize(select_distinct_ids(link_changes, "film_id")),
        delivery,
    )


def refresh_embedded_names(
    source: Source,
    target: TableStore,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> DataFrame:
    """Update stale person and genre names embedded in movies, and return the upserted movies."""
    with target.update() as txn:
        patched = txn.upsert(
            MOVIES.table, patch_embedded_names(source, txn.read(MOVIES.table))
        )
        delivery.deliver({MOVIES: patched}, txn)
    return patched


def refresh_genre_counts(
    source: Source,
    target: TableStore,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> DataFrame:
    """Recount the links of every stored genre, leaving other fields unchanged, and return the old and new counts."""
    with target.update() as txn:
        recounted = materialize(recount_genres(source, txn.read(GENRES.table)))
        delivery.deliver(
            {GENRES: txn.replace(GENRES.table, recounted.select(*GENRES.schema.names))},
            txn,
        )
    return recounted.select("id", "stored_count", "films_count", "distinct_films")


def repair_all(
    source: Source,
    target: TableStore,
    bulk_dir: str | Path | None = None,
    delivery: DocumentPublisher = DocumentPublisher(),
) -> None:
    """Retry rejects, rebuild movies whose links changed, refresh genre counts, and run :func:`purge_obsolete_documents`."""
    with temporary_tables(target.spark):
        for collection in COLLECTIONS:
            retry_rejects(source, target, collection, delivery)
        sync_link_changes(source, target, delivery)
        refresh_genre_counts(source, target, delivery)
        purge_obsolete_documents(source, target, COLLECTIONS, bulk_dir, delivery)
