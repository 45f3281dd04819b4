"""Sync cycle queries: all tables, single table, polling, crash recovery and fail-fast."""

from contextlib import suppress
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE, COLLECTIONS, GENRES, MOVIES, PERSONS
from nestloom.frames import create_literal_df, union_all
from nestloom.functions.timestamps import utc
from nestloom.model import Collection
from nestloom.plans.rebuild import rebuild_all
from nestloom.plans.service import poll
from nestloom.plans.strict_sync import run_strict_cycle
from nestloom.plans.sync import run_cycle, sync
from nestloom.queries.sandbox import Sandbox
from nestloom.sinks.bulk_files import serialize_collections, serialize_documents
from nestloom.sinks.marks import WatermarkStore

POLL_CUTOFFS = (utc(2024, 6, 26), utc(2024, 6, 28), None)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle on the stored collections, and label every document 'inserted', 'replaced' or 'kept'."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    cycle = sync(spark, data_dir, sandbox.target.folder, sandbox.marks.folder)
    return serialize_collections(
        {collection: result.labelled() for collection, result in cycle.written.items()},
        "outcome",
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first cycle, with no watermarks and an empty target, and return the documents that it writes."""
    sandbox = Sandbox(spark, data_dir)
    sync(spark, data_dir, sandbox.target.folder, sandbox.marks.folder)
    return serialize_collections(sandbox.collections())


def genre_change_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only modified genres, and return the upserted genre and movie documents."""
    return _sync_with_linked_movies(spark, data_dir, GENRES)


def person_change_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only modified persons, and return the upserted person and movie documents."""
    return _sync_with_linked_movies(spark, data_dir, PERSONS)


def _sync_with_linked_movies(
    spark: SparkSession, data_dir: str, tracked_collection: Collection
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir, tracked_collection, MOVIES, copy_marks=True)
    cycle = run_cycle(
        sandbox.source,
        sandbox.target,
        sandbox.marks,
        CATALOGUE.watching(tracked_collection.root),
    )
    return serialize_collections(
        {collection: result.outcomes() for collection, result in cycle.written.items()},
        "outcome",
    )


def film_change_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only modified films, and return the upserted movie documents."""
    sandbox = Sandbox(spark, data_dir, MOVIES, copy_marks=True)
    cycle = run_cycle(
        sandbox.source, sandbox.target, sandbox.marks, CATALOGUE.watching(MOVIES.root)
    )
    return cycle.written[MOVIES].outcomes()


def polling_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three polling cycles with advancing cutoffs, and return the write outcomes of each cycle."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    cycles = poll(
        sandbox.source,
        sandbox.target,
        sandbox.marks,
        interval=timedelta(0),
        cutoffs=POLL_CUTOFFS,
    )
    columns = ("cycle_no", "index_name", "id", "outcome")
    return union_all(
        result.outcomes()
        .select(F.lit(cycle_no), F.lit(collection.name), "id", "outcome")
        .toDF(*columns)
        for cycle_no, cycle in enumerate(cycles, start=1)
        for collection, result in cycle.written.items()
    )


class _SimulatedCrash(Exception):
    pass


class _CrashBeforeSave(WatermarkStore):
    def save(self, watermarks) -> None:
        raise _SimulatedCrash


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writing documents and saving watermarks, then run and report two more cycles."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    state_dir = sandbox.marks.folder
    with suppress(_SimulatedCrash):
        run_cycle(sandbox.source, sandbox.target, _CrashBeforeSave(spark, state_dir))

    scan_stats, count_dfs = [], []
    for run_no in (2, 3):
        cycle = sync(spark, data_dir, sandbox.target.folder, state_dir)
        watermarks = sandbox.marks.load()
        scan_stats += [
            (run_no, table, scan.mark_before, scan.rows, watermarks[table])
            for table, scan in cycle.scans.items()
        ]
        count_dfs += [
            sandbox.target.read(collection.table).agg(
                F.lit(run_no).alias("run_no"),
                F.lit(collection.root).alias("source_table"),
                F.count("*").alias("documents"),
            )
            for collection in COLLECTIONS
        ]
    schema = "run_no int, source_table string, mark_before timestamp, rows_scanned long, mark_after timestamp"
    return create_literal_df(spark, scan_stats, schema).join(
        union_all(count_dfs), ["run_no", "source_table"]
    )


def sync_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict cycle, and report each table's blocking rows and how far its watermark could safely advance."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS, copy_marks=True)
    results = run_strict_cycle(sandbox.source, sandbox.target, sandbox.marks)
    schema = "source_table string, blocking_rows long, first_blocker_id string, rows_done long, safe_mark timestamp"
    return create_literal_df(
        spark, [(table, *astuple(result)) for table, result in results.items()], schema
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and overwrite the stored collections, and label each id 'added', 'rebuilt' or 'removed'."""
    sandbox = Sandbox(spark, data_dir, *COLLECTIONS)
    outcome = (
        F.when(F.col("document").isNull(), "removed")
        .when(F.col("was_stored"), "rebuilt")
        .otherwise("added")
    )
    return union_all(
        serialize_documents(collection, result.documents)
        .join(result.before.select("id", F.lit(True).alias("was_stored")), "id", "full")
        .select(
            F.lit(collection.name).alias("index_name"),
            "id",
            outcome.alias("outcome"),
            "document",
        )
        for collection, result in rebuild_all(
            sandbox.source, sandbox.target, sandbox.marks
        ).items()
    )
