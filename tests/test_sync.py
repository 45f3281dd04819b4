import dataclasses
import random
import time
from datetime import datetime, timedelta

import pytest

from nestloom.catalogue import CATALOGUE, COLLECTIONS, GENRES, MOVIES, PERSONS
from nestloom.functions.timestamps import utc
from nestloom.model import SyncModel
from nestloom.operators.validation import build_checked
from nestloom.plans import rebuild, repair, sync
from nestloom.plans.monitoring import METRICS, record_metrics
from nestloom.plans.service import poll
from nestloom.plans.strict_sync import TableProgress, run_strict_cycle
from nestloom.plans.sync import run_cycle
from nestloom.queries.custom import ORDER_LISTS, SALES
from nestloom.sinks.bulk_files import read_bulk_files
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.lease import AlreadyRunningError, LeaseLostError, lease
from nestloom.sinks.marks import WatermarkStore
from nestloom.sinks.store import TableStore
from nestloom.workspace import get_shared_folder
from tests.odd_catalogue import (
    HIGH_UUID,
    NIL_UUID,
    f1,
    f2,
    f3,
    f4,
    f5,
    f7,
    g1,
    g2,
    g4,
    p1,
    p2,
    p3,
    p4,
    p5,
    p6,
)
from tests.support import frame, collect_ids, june, collect_rows, uid


def documents(target) -> list[list[tuple]]:
    return [collect_rows(target.read(collection.table)) for collection in COLLECTIONS]


def collect_written_ids(cycle) -> list[str]:
    return sorted(
        doc_id
        for result in cycle.written.values()
        for doc_id in collect_ids(result.documents)
    )


@pytest.fixture
def loaded(source, target, marks):
    return run_cycle(source, target, marks)


def test_initial_load_writes_documents_rejects_and_watermarks(loaded, target, marks):
    assert collect_ids(target.read(MOVIES.table)) == [NIL_UUID, f1, f2, f5, HIGH_UUID]
    assert collect_rows(target.read(GENRES.table)) == [
        (g1, "Drama", "Serious", 4),
        (g2, "Sci-Fi", "", 2),
    ]
    assert collect_ids(target.read(PERSONS.table)) == [p1, p3, p5]
    assert [
        collect_ids(target.read(collection.rejects)) for collection in COLLECTIONS
    ] == [[f3, f4, f7], [g4], [p6]]
    assert marks.load() == {
        "film_work": june(27),
        "person": june(29),
        "genre": june(30),
    }


def test_large_table_plans_produce_same_documents(
    loaded, spark, source, target, tmp_path, many_partitions
):
    other_target = TableStore(spark, str(tmp_path / "other"))
    run_cycle(
        source, other_target, WatermarkStore(spark, str(tmp_path / "other_state"))
    )
    assert documents(other_target) == documents(target)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_initial_load_ignores_rows_inserted_after_scan(
    source, target, marks, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tables = {name: source[name] for name in source.rows}
    new_film_df = frame(
        source.spark,
        [(uid("f8"), "Too New", "", 1.0, 1, june(30))],
        source.schemas["film_work"],
    )

    def build_after_concurrent_insert(*args):
        tables["film_work"] = source["film_work"].union(new_film_df)
        return build_checked(*args)

    monkeypatch.setattr(sync, "build_checked", build_after_concurrent_insert)
    assert collect_written_ids(
        run_cycle(tables, target, marks, CATALOGUE.watching("film_work"))
    ) == [NIL_UUID, f1, f2, HIGH_UUID]


@pytest.mark.parametrize("job", [run_cycle, run_strict_cycle])
def test_corrected_film_is_removed_from_rejects(loaded, source, target, marks, job):
    source.put("film_work", (f3, "No Text", "Now it has one", 5.0, 90, june(28)))
    job(source, target, marks)
    assert f3 in collect_ids(target.read(MOVIES.table))
    assert collect_ids(target.read(MOVIES.rejects)) == [f4, f7]


@pytest.mark.parametrize("job", [run_cycle, run_strict_cycle, rebuild.rebuild_all])
def test_watermarks_are_not_saved_after_lease_loss(
    source, target, marks, monkeypatch, job
):
    monkeypatch.setattr(
        DocumentPublisher,
        "deliver",
        lambda *_: (marks.folder / "leases/0000000002").write_text(""),
    )
    with pytest.raises(LeaseLostError):
        job(source, target, marks, SyncModel((GENRES,), CATALOGUE.tracked[:1]))
    assert marks.load() == {}


def test_idle_cycle_writes_nothing_and_leaves_no_temp_data(
    loaded, spark, source, target, marks
):
    before = target.last_run(), marks.store.last_run(), get_shared_folder(spark).size()
    cycle = run_cycle(source, target, marks)
    assert collect_written_ids(cycle) == []
    assert (
        target.last_run(),
        marks.store.last_run(),
        get_shared_folder(spark).size(),
    ) == before


def test_person_rename_rebuilds_only_affected_documents(loaded, source, target, marks):
    source.put("person", (p3, "New Name", june(30)))
    assert collect_written_ids(run_cycle(source, target, marks)) == [NIL_UUID, f1, p3]
    assert (f1, ("New Name",)) in collect_rows(
        target.read(MOVIES.table).select("id", "director")
    )
    assert marks.load() == {
        "film_work": june(27),
        "person": june(30),
        "genre": june(30),
    }


def test_watermark_advances_when_no_documents_are_written(
    loaded, source, target, marks
):
    source.put("person", (p4, "Still No Credits", june(30)))
    assert collect_written_ids(run_cycle(source, target, marks)) == []
    assert marks.load()["person"] == june(30)


def test_late_commit_requires_lookback(loaded, source, target, marks):
    source.put("film_work", (uid("f8"), "Late", "", 1.0, 1, june(26, 1)))
    assert collect_written_ids(run_cycle(source, target, marks)) == []
    assert uid("f8") in collect_written_ids(
        run_cycle(source, target, marks, lookback=timedelta(days=1))
    )
    assert marks.load()["film_work"] == june(27)


def test_single_table_sync_advances_only_its_watermark(source, target, marks):
    marks.save({"person": june(2)})
    run_cycle(source, target, marks, CATALOGUE.watching("genre"))
    assert marks.load() == {"person": june(2), "genre": june(30)}


def test_rerun_is_idempotent_after_watermark_save_failure(
    source, target, marks, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marks, "save", lambda _: 1 / 0)
        run_cycle(source, target, marks)
    after_failure = documents(target)
    assert marks.load() == {}
    run_cycle(source, target, marks)
    assert documents(target) == after_failure
    assert collect_ids(target.read(MOVIES.rejects)) == [f3, f4, f7]


def test_failed_build_commits_no_collections(source, target, marks):
    failing_collection = dataclasses.replace(PERSONS, build=lambda *_: 1 / 0)
    for job in (run_cycle, rebuild.rebuild_all):
        with pytest.raises(ZeroDivisionError):
            job(
                source,
                target,
                marks,
                SyncModel((GENRES, failing_collection), CATALOGUE.tracked),
            )
        assert (target.last_run().folders, marks.load()) == ({}, {})


def test_incremental_cycles_match_full_rebuild(
    loaded, spark, source, target, marks, tmp_path
):
    rng = random.Random(4)
    # Incremental sync cannot detect these two rows until they have a change timestamp.
    source.put("person", (p2, "Ann Lee", june(30)))
    source.put("film_work", (uid("f6"), "Now Reachable", "", None, None, june(30)))
    for minute in range(1, 4):
        modified_at = june(30, minute)
        source.put("person", (rng.choice([p1, p2, p6]), f"Name {minute}", modified_at))
        source.put(
            "genre", (rng.choice([g1, g2, g4]), f"Genre {minute}", "", modified_at)
        )
        source.put(
            "film_work",
            (
                rng.choice([f1, f3, uid(f"f{10 + minute}")]),
                "Title",
                "",
                1.0,
                minute,
                modified_at,
            ),
        )
        run_cycle(source, target, marks)
    rebuilt_target = TableStore(spark, str(tmp_path / "fresh"))
    rebuild.replace_collections(source, rebuilt_target, COLLECTIONS)
    assert documents(target) == documents(rebuilt_target)


def test_deletes_and_link_changes_require_repair(
    loaded, source, target, marks, tmp_path
):
    source.delete("film_work", f5)
    source.put("genre_film_work", (f2, g2))
    assert collect_written_ids(run_cycle(source, target, marks)) == []

    assert collect_ids(repair.sync_link_changes(source, target).documents) == [f2]
    repair.refresh_genre_counts(source, target)
    assert (g2, "Sci-Fi", "", 3) in collect_rows(target.read(GENRES.table))
    assert collect_rows(
        repair.purge_obsolete_documents(source, target, COLLECTIONS, tmp_path / "first")
    ) == [("movies", f5, "deleted")]
    lines = "".join(file.read_text() for file in (tmp_path / "first").rglob("part-*"))
    assert lines == f'{{"delete":{{"_index":"movies","_id":"{f5}"}}}}\n'
    assert (
        collect_rows(
            repair.purge_obsolete_documents(
                source, target, COLLECTIONS, tmp_path / "second"
            )
        )
        == []
    )


def test_embedded_names_are_patched_once(loaded, source, target):
    source.put("person", (p1, "ann lee", june(1)))
    before = collect_rows(target.read(MOVIES.table).drop("actors", "actors_names"))
    assert collect_rows(
        repair.refresh_embedded_names(source, target).select("actors_names")
    ) == [(("Ann Lee", "ann lee"),)]
    assert (
        collect_rows(target.read(MOVIES.table).drop("actors", "actors_names")) == before
    )
    assert collect_ids(repair.refresh_embedded_names(source, target)) == []


def test_retry_clears_fixed_rejects(loaded, source, target):
    source.delete("person_film_work", f4)
    assert collect_ids(rebuild.retry_rejects(source, target, MOVIES).documents) == [f4]
    assert collect_ids(target.read(MOVIES.rejects)) == [f3, f7]


def test_strict_cycle_stops_at_blocking_row(source, target, marks):
    film_model = CATALOGUE.watching("film_work")
    marks.save({"film_work": june(24)})
    for rows_processed in (2, 0):
        assert run_strict_cycle(source, target, marks, film_model) == {
            "film_work": TableProgress(2, f3, rows_processed, june(25))
        }
        assert collect_ids(target.read(MOVIES.table)) == [f1, f2]
    source.delete("film_work", f3, f4)
    assert run_strict_cycle(source, target, marks, film_model) == {
        "film_work": TableProgress(0, None, 1, june(27))
    }
    assert collect_ids(target.read(MOVIES.table)) == [f1, f2, HIGH_UUID]


def test_outbox_has_one_folder_per_non_empty_cycle(
    spark, source, target, marks, tmp_path
):
    outbox = tmp_path / "outbox"
    film_model = CATALOGUE.watching("film_work")
    for until in (june(25), june(25), None):
        run_cycle(
            source,
            target,
            marks,
            film_model,
            until=until,
            delivery=DocumentPublisher(outbox=str(outbox)),
        )
    assert [
        collect_ids(read_bulk_files(spark, folder))
        for folder in sorted(outbox.iterdir())
    ] == [[NIL_UUID, f1, f2], [HIGH_UUID]]


def test_poll_respects_interval_and_continues_after_failure(target, marks):
    start = time.monotonic()
    cycles = poll(
        {},
        target,
        marks,
        interval=timedelta(seconds=0.5),
        cutoffs=[None] * 3,
        keep_going=True,
    )
    assert list(cycles) == []
    assert time.monotonic() - start >= 1
    assert sorted(target.last_run().folders) == ["genres", "movies", "persons"]


def test_concurrent_cycle_is_rejected(source, target, marks):
    with lease(marks.folder), pytest.raises(AlreadyRunningError):
        run_cycle(source, target, marks)


def test_sync_supports_custom_model(source, target, marks):
    rebuild.rebuild_all(source, target, marks, SALES)
    assert marks.load() == {"orders": utc(2001, 7, 2)}
    source.put("orders", (16, 3, "O", 1.0, datetime(2001, 7, 2, 0, 0, 0, 1)))
    assert collect_written_ids(run_cycle(source, target, marks, SALES)) == [3]
    assert collect_rows(target.read(ORDER_LISTS.table)) == [
        (1, "A", (11, 12)),
        (2, "", ()),
        (3, "", (16,)),
        (4, "D", (13,)),
    ]
    assert marks.load() == {"orders": utc(2001, 7, 2, 0, 0, 0, 1)}


def test_metrics_are_appended(source, target, marks):
    for _ in range(2):
        record_metrics(source, marks.load(), target)
    assert target.read(METRICS).count() == 6
