import json
from datetime import timedelta

import pytest

from nestloom.catalogue import GENRES, MOVIES, PERSONS
from nestloom.cli import duration, run_command
from nestloom.sinks.bulk_files import read_bulk_files
from nestloom.sinks.index_definitions import build_index_definition
from nestloom.sinks.lease import lease
from nestloom.sinks.store import TableStore
from tests.odd_catalogue import f1, f2, p1
from tests.support import collect_ids, june, collect_rows


def test_duration_parsing():
    assert [duration(text) for text in ("90", "1.5m", "1d")] == [
        timedelta(seconds=90)
    ] * 2 + [timedelta(days=1)]
    with pytest.raises(ValueError):
        duration("soon")


def test_end_to_end_from_state_import_to_export(spark, source, target, marks, tmp_path):
    paths = {"source": source.folder, "target": target.folder, "state": marks.folder}

    def run_cli(command: str, *path_options: str, **extra_options) -> int:
        options = {name: paths[name] for name in path_options} | extra_options
        return run_command(
            [command, *(f"--{name}={value}" for name, value in options.items())]
        )

    (tmp_path / "state.json").write_text(
        json.dumps({"film_work_last_modified": "2024-06-24 02:00:00+02:00"})
    )
    assert run_cli("import-state", "state", input=tmp_path / "state.json") == 0
    assert marks.load() == {"film_work": june(24)}
    assert run_cli("strict-sync", *paths) == 1
    with lease(marks.folder):
        assert run_cli("sync", *paths) == 2
    assert run_cli("sync", *paths) == 0
    assert marks.load()["film_work"] == june(27)

    source.delete("film_work", f2)
    assert (
        run_cli(
            "repair",
            "source",
            "target",
            deletes=tmp_path / "deletes",
            outbox=tmp_path / "outbox",
        )
        == 0
    )
    assert (
        run_cli("replay", target=tmp_path / "replica", input=tmp_path / "outbox") == 0
    )
    assert collect_ids(
        TableStore(spark, tmp_path / "replica").read(GENRES.table)
    ) == collect_ids(target.read(GENRES.table))
    assert run_cli("apply", "target", input=f"{source.folder}/bulk_items.parquet") == 0
    assert (p1, "Second") in collect_rows(target.read(PERSONS.table))
    source["change_feed"].write.parquet(str(tmp_path / "inbox"))
    assert (
        run_cli("stream", "source", "target", input=tmp_path / "inbox", interval=0) == 0
    )
    assert (p1, "Ann Lee") in collect_rows(target.read(PERSONS.table))

    assert run_cli("fold", "target") == 0
    assert len(target.last_run().folders[PERSONS.name]) == 1
    assert run_cli("restore", "target", output=tmp_path / "restored") == 0
    assert (
        run_cli("extract", "source", "state", output=tmp_path / "needed", connections=2)
        == 0
    )
    assert [
        len(list((tmp_path / name).iterdir())) for name in ("restored", "needed")
    ] == [5, 5]

    assert run_cli("export", "target", output=tmp_path / "bulk") == 0
    exported_ids = collect_ids(read_bulk_files(spark, tmp_path / "bulk"))
    assert f1 in exported_ids and f2 not in exported_ids
    assert json.loads(
        (tmp_path / "bulk" / "_movies.json").read_text()
    ) == build_index_definition(MOVIES)
