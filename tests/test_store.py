import os
import time
from contextlib import nullcontext
from datetime import timedelta
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestloom.model import Table
from nestloom.paths import Path
from nestloom.schema import INT, LONG, STRING, SchemaMismatchError, build_schema
from nestloom.sinks.lease import AlreadyRunningError, LeaseLostError, lease
from nestloom.sinks.store import TableStore
from tests.support import get_executed_plan, frame, collect_rows, get_shuffle_bytes

ITEMS = Table("items", build_schema(id=INT, value=STRING), ("id",))


def items(spark, rows):
    return frame(spark, rows, ITEMS.schema)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 5), st.sampled_from("abc")),
        min_size=4,
        max_size=7,
    )
)
def test_upserts_deletes_and_compaction_match_dict_semantics(
    spark, tmp_path_factory, batches
):
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    expected = {}
    for batch_no, batch in enumerate(batches):
        store.upsert(ITEMS, items(spark, batch.items()))
        expected |= batch
        if batch_no == 1:
            with store.update() as txn:
                txn.remove(ITEMS, items(spark, [(0, "any")]))
            expected.pop(0, None)
    assert collect_rows(store.read(ITEMS)) == sorted(expected.items())
    store.fold([ITEMS])
    assert collect_rows(store.read(ITEMS)) == sorted(expected.items())
    assert len(store.last_run().folders[ITEMS.name]) == 1


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, target):
    target.upsert(
        ITEMS,
        spark.range(50_000).selectExpr("int(id) AS id", "md5(string(id)) AS value"),
    )
    base_folder = target.last_run().folders[ITEMS.name][0]
    for item_id in range(4):
        target.upsert(ITEMS, items(spark, [(item_id, "new")]))
    target.fold([ITEMS], min_runs=5)
    assert target.last_run().folders[ITEMS.name][0] == base_folder
    assert collect_rows(
        target.read(ITEMS).groupBy(F.col("value") == "new").count()
    ) == [(False, 49_996), (True, 4)]
    plan = get_executed_plan(target.read(ITEMS))
    assert (
        plan.count("Join")
        == plan.count("BroadcastHashJoin")
        == plan.count("Exchange hashpartitioning")
        == 1
    )


def test_merging_large_runs_shuffles_only_keys(spark, target, configure):
    for run, start_id in enumerate((0, 500, 1000)):
        value_expr = f"array_join(transform(sequence(1, 30), part -> md5(concat(id, '/', part, '/{run}'))), '') AS value"
        key_expr = "CASE WHEN id = 1 THEN NULL WHEN id IN (3, 601) THEN int(id - 1) ELSE int(id) END AS id"
        target.upsert(
            ITEMS,
            spark.range(start_id, start_id + 1000).selectExpr(key_expr, value_expr),
        )
    expected = collect_rows(target.read(ITEMS))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    merged_df = target.read(ITEMS)
    assert len(merged_df.collect()) == 2000 and get_shuffle_bytes(merged_df) < 300_000
    assert collect_rows(merged_df) == expected


def test_readers_have_snapshot_isolation(spark, target):
    assert collect_rows(target.read(ITEMS)) == []
    target.upsert(ITEMS, items(spark, [(1, "a"), (2, "a")]))
    snapshot_df = target.read(ITEMS)
    with target.update() as txn:
        txn.upsert(ITEMS, items(spark, [(2, "b")]))
        assert collect_rows(target.read(ITEMS)) == [(1, "a"), (2, "a")]
    target.fold([ITEMS])
    assert collect_rows(snapshot_df) == [(1, "a"), (2, "a")]
    assert collect_rows(target.read(ITEMS)) == [(1, "a"), (2, "b")]
    assert sorted(
        str(folder) in snapshot_df.inputFiles()[0] for folder in target.unused_folders()
    ) == [False, True]


def test_upsert_rejects_schema_mismatch(spark, target):
    target.upsert(ITEMS, items(spark, [(1, "a")]))
    widened_table = Table(ITEMS.name, build_schema(id=LONG, value=STRING), ITEMS.key)
    for table in (ITEMS, widened_table):
        with pytest.raises(SchemaMismatchError):
            target.upsert(table, frame(spark, [(1, "b")], widened_table.schema))
        with pytest.raises(SchemaMismatchError):
            TableStore(spark, target.folder).upsert(
                table, frame(spark, [(1, "b")], widened_table.schema)
            )
    assert collect_rows(target.read(ITEMS)) == [(1, "a")]


def test_concurrent_writer_is_rejected(spark, target):
    with target.update() as txn:
        txn.upsert(ITEMS, items(spark, [(1, "first")]))
        with pytest.raises(AlreadyRunningError):
            target.upsert(ITEMS, items(spark, [(1, "second")]))
    assert collect_rows(target.read(ITEMS)) == [(1, "first")]


def test_store_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./mounted", tmp_path.as_uri()
    )
    store = TableStore(spark, "viewfs://tests/mounted/target")
    for value in "ab":
        store.upsert(ITEMS, items(spark, [(1, value)]))
    assert collect_rows(store.read(ITEMS)) == [(1, "b")]


def test_lease_is_renewed_and_released(spark, tmp_path):
    folder = Path(spark, str(tmp_path))
    ttl = timedelta(seconds=1)
    with lease(folder, ttl):
        time.sleep(1.5)
        with pytest.raises(AlreadyRunningError), lease(folder, ttl):
            pass
    with lease(folder, ttl):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    stale_lease_file = tmp_path / "leases" / "0000000001"
    stale_lease_file.parent.mkdir()
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, 0))
    with lease(Path(spark, str(tmp_path))):
        assert (tmp_path / "leases" / "0000000002").exists()
    assert stale_lease_file.exists()


@pytest.mark.parametrize(
    ("failures", "outcome"), [(1, nullcontext()), (100, pytest.raises(LeaseLostError))]
)
def test_lease_tolerates_renewal_failures_until_expiry(
    spark, tmp_path, monkeypatch, failures, outcome
):
    original_write = Path.write_text
    attempts = count()

    def flaky_write(*args, **kwargs):
        if next(attempts) < failures:
            raise OSError("made-up outage")
        original_write(*args, **kwargs)

    with lease(Path(spark, str(tmp_path)), timedelta(seconds=2)) as acquired_lease:
        monkeypatch.setattr(Path, "write_text", flaky_write)
        time.sleep(2.2)
        with outcome:
            acquired_lease.confirm()
