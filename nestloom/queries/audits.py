"""Source data quality audits, collection drift detection, and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import COLLECTIONS, GENRES, MOVIES, open_catalogue
from nestloom.frames import union_tagged
from nestloom.functions.timestamps import utc
from nestloom.operators import drift, source_audit
from nestloom.operators.validation import build_checked, filter_valid_documents
from nestloom.plans import repair
from nestloom.queries.sandbox import Sandbox, read_stored_collections
from nestloom.sinks.bulk_files import delete_action
from nestloom.workspace import write_table

FEED_START = utc(2024, 6, 17)


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per invalid field of each document built from the source."""
    sandbox = Sandbox(spark, data_dir)
    invalid_field = F.explode("faults").alias("field")
    rejects = {
        collection.name: build_checked(sandbox.source, collection).select(
            "id", invalid_field
        )
        for collection in COLLECTIONS
    }
    return write_table(union_tagged("index_name", rejects), sandbox.folder / "rejects")


def reject_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source errors that block movies, with how many each blocks and how many fixing it alone would unblock."""
    return source_audit.rank_causes(
        source_audit.find_blocking_causes(open_catalogue(spark, data_dir))
    )


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links that are null, dangling, duplicated or omitted from documents, and return their counts by problem."""
    sandbox = Sandbox(spark, data_dir)
    invalid_links = write_table(
        source_audit.faulty_links(sandbox.source), sandbox.folder / "faulty_links"
    )
    return source_audit.count_link_problems(invalid_links)


def unsynced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that change scans cannot detect, and the changes since ``FEED_START`` missing from the change feed."""
    source = open_catalogue(spark, data_dir)
    return source_audit.find_untracked_rows(source, source["change_feed"], FEED_START)


def collection_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that are missing, extra or stale compared with a fresh build, and the fields that differ."""
    source = open_catalogue(spark, data_dir)
    differences = {
        collection.name: drift.compare_documents(
            collection,
            filter_valid_documents(build_checked(source, collection)),
            stored,
        )
        for collection, stored in read_stored_collections(source).items()
    }
    return union_tagged("index_name", differences)


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits and genre links added or removed since each movie was stored."""
    source = open_catalogue(spark, data_dir)
    return drift.find_membership_changes(source, source["stored_movies"])


def link_change_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored movies with link changes, which change scans cannot detect, and return the valid ones."""
    sandbox = Sandbox(spark, data_dir, MOVIES)
    return repair.sync_link_changes(sandbox.source, sandbox.target).documents


def cross_collection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons and genres embedded in movies that are missing or named differently in their own collections."""
    source = open_catalogue(spark, data_dir)
    return drift.find_embedded_mismatches(
        source["stored_movies"], source["stored_genres"], source["stored_persons"]
    )


def purge_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the documents of deleted and unreferenced rows, and return each with its reason and delete action."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS)
    removed = repair.purge_obsolete_documents(
        sandbox.source, sandbox.target, COLLECTIONS, sandbox.folder / "deletes"
    )
    return removed.withColumn("action_line", delete_action())


def embedded_name_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the names embedded in stored movies, and return the array columns of the movies that changed."""
    sandbox = Sandbox(spark, data_dir, MOVIES)
    return repair.refresh_embedded_names(sandbox.source, sandbox.target).drop(
        "imdb_rating", "length", "title", "description"
    )


def genre_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the film count of every stored genre, and return the old and new counts."""
    sandbox = Sandbox(spark, data_dir, GENRES)
    return repair.refresh_genre_counts(sandbox.source, sandbox.target)
