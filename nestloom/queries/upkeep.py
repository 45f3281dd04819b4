"""Maintenance jobs on whole collections: replication, schema migration, and source extraction and recovery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import COLLECTIONS, PERSON_LINKS, MOVIE_SCHEMA, MOVIES
from nestloom.frames import union_tagged
from nestloom.model import Source
from nestloom.operators.nesting import collect_object_lists
from nestloom.operators.selection import read_with_pushdown, join_entities
from nestloom.plans.ingest import DOCUMENT_KEY, replay_failures
from nestloom.plans.landing import land_cycle
from nestloom.plans.migration import migrate_collection
from nestloom.plans.rebuild import rebuild_all
from nestloom.plans.replica import (
    list_completed_deliveries,
    verify_replica,
    read_actions,
    replay_outbox,
)
from nestloom.plans.restore import restore_source
from nestloom.plans.sync import run_cycle
from nestloom.queries.sandbox import (
    Sandbox,
    read_stored_collections,
    read_stored_watermarks,
)
from nestloom.schema import nested, build_schema, text, text_array_field, uuid
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.sinks.delivery import DocumentPublisher

RENAMED_FIELDS = {"director": "directors_names"}
SCHEMA_WITH_PRODUCERS = build_schema(
    *(
        (
            text_array_field(RENAMED_FIELDS[field.name])
            if field.name in RENAMED_FIELDS
            else field
        )
        for field in MOVIE_SCHEMA
    ),
    nested("producers", uuid("id"), text("name")),
)


def outbox_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sync, failure replay and rebuild with a shared outbox, then replay it into a copy of the stored collections.

    Returns each document in the outbox with the runs that published it, its last action and its JSON in the replica.
    """
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    outbox = sandbox.folder / "outbox"
    jobs = (
        partial(run_cycle, sandbox.source, sandbox.target, sandbox.marks),
        partial(
            replay_failures,
            sandbox.source["bulk_items"],
            sandbox.source,
            sandbox.target,
            COLLECTIONS,
        ),
        partial(rebuild_all, sandbox.source, sandbox.target, sandbox.marks),
    )
    run_by_delivery = {}
    for run_no, job in enumerate(jobs, start=1):
        job(delivery=DocumentPublisher(outbox=str(outbox)))
        run_by_delivery = (
            dict.fromkeys(map(str, list_completed_deliveries(outbox)), run_no)
            | run_by_delivery
        )

    replica = Sandbox(spark, data_dir, *COLLECTIONS)
    replay_outbox(outbox, replica.target, COLLECTIONS)
    verify_replica(sandbox.target, replica.target, COLLECTIONS)
    history_aggs = (
        F.sort_array(F.collect_list("place")).alias("runs"),
        F.max_by("verb", "place").alias("last_action"),
    )
    history_df = (
        read_actions(spark, run_by_delivery).groupBy(*DOCUMENT_KEY).agg(*history_aggs)
    )
    return history_df.join(
        serialize_collections(replica.collections()), DOCUMENT_KEY, "left"
    )


def schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored movies to ``SCHEMA_WITH_PRODUCERS`` without a rebuild, and return them."""
    sandbox = Sandbox(spark, data_dir, MOVIES)
    return migrate_collection(
        sandbox.target,
        MOVIES,
        SCHEMA_WITH_PRODUCERS,
        RENAMED_FIELDS,
        partial(_collect_producers, sandbox.source),
    )


def source_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land only the source rows that the next sync cycle needs, and return them tagged with their table name."""
    sandbox = Sandbox(spark, data_dir)
    landed_tables = land_cycle(
        sandbox.source,
        read_stored_watermarks(sandbox.source),
        sandbox.folder / "landed",
    )
    return _union_source_tables(landed_tables).select(
        "source_table", "id", "name", "film_work_id", "role", "modified"
    )


def source_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the five source tables from the stored collections, and return their rows tagged by table name."""
    sandbox = Sandbox(spark, data_dir)
    restored_df = _union_source_tables(
        restore_source(
            read_stored_collections(sandbox.source), sandbox.folder / "restored"
        )
    )
    return restored_df.select(
        "source_table",
        "id",
        "name",
        "description",
        "rating",
        "length",
        "film_work_id",
        "role",
    )


def _collect_producers(source: Source, ids: DataFrame) -> DataFrame:
    """Collect each film's producers. Missing persons and null names are excluded, as they would invalidate the movie."""
    credits_df = read_with_pushdown(
        source, PERSON_LINKS.table, PERSON_LINKS.document_key, ids
    ).filter(F.col("role") == "producer")
    members_df = credits_df.select(
        "film_work_id", F.lit("producers"), "person_id"
    ).toDF("id", "list_name", "child_id")
    producers_df = join_entities(
        members_df, source, PERSON_LINKS, "person", "full_name", ids
    ).filter(F.col("child_name").isNotNull())
    return producers_df.groupBy("id").agg(*collect_object_lists(["producers"]))


def _union_source_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the source tables. For link tables, ``id`` is the person or genre id."""
    column_renames = {
        "title": "name",
        "full_name": "name",
        "person_id": "id",
        "genre_id": "id",
    }
    return union_tagged(
        "source_table",
        {name: df.withColumnsRenamed(column_renames) for name, df in tables.items()},
    )
