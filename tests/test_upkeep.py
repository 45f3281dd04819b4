import pytest
from pyspark.sql import functions as F

from nestloom.catalogue import CATALOGUE, COLLECTIONS, MOVIES, PERSONS, open_catalogue
from nestloom.model import Table
from nestloom.paths import Path
from nestloom.plans import rebuild, repair
from nestloom.plans.landing import land_cycle
from nestloom.plans.migration import MigrationValidationError, migrate_collection
from nestloom.plans.replica import verify_replica, replay_outbox
from nestloom.plans.restore import restore_source
from nestloom.plans.strict_sync import run_strict_cycle
from nestloom.plans.sync import run_cycle
from nestloom.schema import SchemaMismatchError, build_schema, text, uuid
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.documents import get_written_documents
from nestloom.sinks.marks import WatermarkStore
from nestloom.sinks.store import TableStore
from tests.odd_catalogue import HIGH_UUID, f2, f5, g2, p1, p3
from tests.support import frame, collect_ids, june, collect_rows


def documents(store: TableStore) -> list[list[tuple]]:
    return [collect_rows(store.read(collection.table)) for collection in COLLECTIONS]


def test_outbox_replay_reproduces_target_after_each_run_type(
    spark, source, target, marks, tmp_path
):
    outbox = Path(spark, tmp_path / "outbox")
    replica = TableStore(spark, tmp_path / "replica")
    publisher = DocumentPublisher(outbox=str(outbox))
    snapshots = []

    def replay_and_assert_in_sync() -> None:
        replay_outbox(outbox, replica, COLLECTIONS)
        snapshots.append(documents(target))
        assert documents(replica) == snapshots[-1] not in snapshots[:-1]

    run_cycle(source, target, marks, delivery=publisher)
    source.put("film_work", (f2, "Edited", "", 1.0, 1, june(28)))
    run_strict_cycle(source, target, marks, CATALOGUE.watching("film_work"), publisher)
    replay_and_assert_in_sync()

    source.delete("film_work", f5)
    source.put("genre_film_work", (f2, g2))
    repair.repair_all(source, target, delivery=publisher)
    replay_and_assert_in_sync()

    source.delete("film_work", HIGH_UUID)
    source.put("person", (p3, "Renamed", june(30)))
    rebuild.rebuild_all(source, target, marks, delivery=publisher)
    with pytest.raises(ValueError, match="does not hold"):
        verify_replica(target, replica, COLLECTIONS)
    replay_and_assert_in_sync()
    assert not {f5, HIGH_UUID} & set(collect_ids(replica.read(MOVIES.table)))


def test_rebuild_commits_nothing_when_delivery_fails(
    source, target, marks, monkeypatch
):
    monkeypatch.setattr(DocumentPublisher, "withdraw", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        rebuild.rebuild_all(source, target, marks)
    assert (target.last_run().folders, marks.load()) == ({}, {})


def test_cycle_on_landed_rows_matches_full_source(spark, source, tmp_path):
    initial_watermarks = {"film_work": june(26), "person": june(27), "genre": june(23)}
    landed_tables = land_cycle(source, initial_watermarks, tmp_path / "landed")
    assert landed_tables["film_work"].count() < len(source.rows["film_work"])
    results = []
    for name, tables in (
        ("whole", source),
        ("part", open_catalogue(spark, str(tmp_path / "landed"))),
    ):
        target = TableStore(spark, tmp_path / name)
        watermark_store = WatermarkStore(spark, tmp_path / f"{name}_state")
        watermark_store.save(initial_watermarks)
        run_cycle(tables, target, watermark_store)
        results.append((documents(target), watermark_store.load()))
    assert results[0] == results[1]


def test_restored_tables_rebuild_the_same_movies(spark, source, target, tmp_path):
    built_docs = get_written_documents(
        rebuild.replace_collections(source, target, COLLECTIONS)
    )
    restored_source = restore_source(built_docs, Path(spark, tmp_path / "restored"))
    assert collect_rows(
        rebuild.build_collection(restored_source, target, MOVIES).documents
    ) == collect_rows(built_docs[MOVIES])
    with pytest.raises(ValueError, match="repeated in person"):
        restore_source(
            built_docs | {PERSONS: built_docs[PERSONS].union(built_docs[PERSONS])},
            Path(spark, tmp_path / "doubled"),
        )


def test_migration_commits_only_complete_and_valid_collection(spark, target):
    target.upsert(
        PERSONS.table, frame(spark, [(p1, "Ann"), (p3, "Cy")], PERSONS.schema)
    )
    schema = build_schema(uuid("id"), text("full_name"), text("note"))
    renames = {"name": "full_name"}

    def backfill_notes(ids):
        return ids.withColumn("note", F.lit("new"))

    for invalid_backfill in (
        lambda ids: backfill_notes(ids).filter(F.col("id") == p1),
        lambda ids: backfill_notes(ids.union(ids)),
    ):
        with pytest.raises(MigrationValidationError):
            migrate_collection(target, PERSONS, schema, renames, invalid_backfill)
        assert collect_rows(target.read(PERSONS.table)) == [(p1, "Ann"), (p3, "Cy")]
    migrate_collection(target, PERSONS, schema, renames, backfill_notes)
    assert collect_rows(target.read(Table(PERSONS.name, schema))) == [
        (p1, "Ann", "new"),
        (p3, "Cy", "new"),
    ]
    with pytest.raises(SchemaMismatchError):
        target.upsert(PERSONS.table, frame(spark, [(p1, "Old Shape")], PERSONS.schema))
