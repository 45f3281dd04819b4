"""Data written in text formats must round-trip exactly."""

import json
import random
import re
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark.sql import DataFrameReader

from nestloom.catalogue import MOVIES, PERSONS, SOURCE_SCHEMAS, open_catalogue
from nestloom.frames import union_all
from nestloom.functions.json_text import document_to_json
from nestloom.functions.timestamps import utc
from nestloom.model import INITIAL_WATERMARK, TrackedTable
from nestloom.operators.validation import build_checked
from nestloom.paths import Path
from nestloom.plans.export import build_and_export
from nestloom.plans.landing import land_table
from nestloom.schema import (
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    SchemaMismatchError,
    build_schema,
)
from nestloom.sinks.bulk_files import (
    serialize_documents,
    build_bulk_requests,
    dump_json_lines,
    index_action,
    read_bulk_files,
    read_json_lines,
    write_bulk_files,
)
from nestloom.sinks.index_definitions import build_index_definition
from nestloom.sinks.marks import (
    WATERMARKS,
    collect_watermarks,
    export_state,
    import_state,
)
from nestloom.sources.dump import load_dump, corrupt_records_table, write_dump
from nestloom.sources.tables import FileSource
from tests.odd_catalogue import SPECIAL_CHARS_TEXT, HIGH_UUID, f1, p1, p2, p3, p5, p6
from tests.support import frame, collect_ids, collect_rows, uid

# Timestamps around the test session's DST transitions, plus one that predates standard time zones.
EDGE_CASE_TIMESTAMPS = [
    utc(2024, 3, 10, 2, 30),
    utc(2024, 11, 3, 5, 30, 0, 250_000),
    utc(2024, 11, 3, 6, 30, 0, 1),
    utc(1800, 1, 1),
]


def generate_texts(count: int) -> list[str]:
    rng = random.Random(5)
    fragments = [
        *"\"\\,#' \t\r\n\x00\x7fa/ж🎬",
        "\r\n",
        "\\N",
        "null",
        "\N{LINE SEPARATOR}",
        '\n{"index":{"_index":',
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(count)]


def test_dump_round_trips_edge_case_strings_and_timestamps(spark, target, tmp_path):
    rng = random.Random(6)
    texts = [*generate_texts(500), SPECIAL_CHARS_TEXT, "x" * 100_000] + [None] * 100
    schemas = {
        "notes": build_schema(first=STRING, time=TIMESTAMP, number=DOUBLE, last=STRING)
    }
    rows = [
        (
            text,
            *map(
                rng.choice, ([*EDGE_CASE_TIMESTAMPS, None], [-0.0, 1e-9, None], texts)
            ),
        )
        for text in texts
    ]
    source = {
        "notes": frame(spark, [*rows, (None,) * 4, (None,) * 4], schemas["notes"])
    }
    write_dump(spark, source, schemas, tmp_path / "dump")
    loaded = load_dump(tmp_path / "dump", schemas, target)
    assert collect_rows(loaded["notes"]) == collect_rows(source["notes"])


def test_quarantines_corrupt_records(target, tmp_path):
    # Synthetic dump with a non-numeric value in an integer column and a record with too many fields.
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "part.csv").write_text('id,note\n1,""\n2,\nthree,x\n4,x,y\n')
    loaded = load_dump(tmp_path, {"notes": build_schema(id=INT, note=STRING)}, target)
    assert collect_rows(loaded["notes"]) == [(1, ""), (2, None)]
    assert collect_rows(target.read(corrupt_records_table("notes"))) == [
        ("4,x,y",),
        ("three,x",),
    ]


def test_json_serialization(spark):
    numbers = {
        7.0: "7.0",
        8.6: "8.6",
        -0.0: "-0.0",
        1e-4: "0.0001",
        -1.25e-7: "-0.000000125",
        1e7: "10000000.0",
    }
    numbers |= {12345678.9: "12345678.9", 1.25e20: "125000000000000000000.0"}
    schema = build_schema(note=STRING, score=DOUBLE)
    df = frame(spark, [('"score":1.0E-4/ж\n', number) for number in numbers], schema)
    expected = sorted(
        (f'{{"note":"\\"score\\":1.0E-4/ж\\n","score":{text}}}',)
        for text in numbers.values()
    )
    assert sorted(collect_rows(df.select(document_to_json(schema)))) == expected


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(7)
    numbers = [
        1e23,
        2e23,
        2.0**-44,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        2.82879384806159e17,
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(2000)]
    schema = build_schema(score=DOUBLE)
    documents = dict(
        collect_rows(
            frame(spark, zip(numbers), schema).select("score", document_to_json(schema))
        )
    )
    for number, document in documents.items():
        literal = document.removeprefix('{"score":').removesuffix("}")
        assert re.fullmatch(r"-?\d+\.\d+", literal) and float(literal) == number
        assert len(Decimal(literal).normalize().as_tuple()[1]) == len(
            Decimal(repr(number)).normalize().as_tuple()[1]
        )
    assert documents[1e23] == '{"score":100000000000000000000000.0}' and documents[
        2.0**-44
    ].endswith("5684341886080802}")


def test_export_quarantines_invalid_documents(spark, source, tmp_path):
    bulk_path = build_and_export(source, [PERSONS], Path(spark, tmp_path / "export"))
    assert collect_ids(read_bulk_files(spark, bulk_path)) == [p1, p2, p3, p5]
    rejects_df = spark.read.json(str(tmp_path / "export" / "kind=rejects"))
    assert collect_rows(rejects_df.select("index_name", "id", "faults")) == [
        ("persons", p6, ("name",))
    ]


@pytest.fixture
def persons(spark):
    return frame(
        spark,
        [(uid(f"p{n}"), text) for n, text in enumerate(generate_texts(250))],
        PERSONS.schema,
    )


def test_json_lines_round_trip(spark, persons, tmp_path):
    dump_json_lines(PERSONS, persons, tmp_path / "lines")
    assert collect_rows(
        read_json_lines(spark, PERSONS, tmp_path / "lines")
    ) == collect_rows(persons)


def test_bulk_files_keep_action_and_source_lines_together(
    spark, persons, tmp_path, configure
):
    write_bulk_files(
        serialize_documents(PERSONS, persons).coalesce(1),
        index_action(),
        tmp_path / "bulk",
        per_file=100,
    )
    files = sorted((tmp_path / "bulk" / "index_name=persons").glob("part-*"))
    lines_per_file = [file.read_bytes().split(b"\n") for file in files]
    assert [(len(lines), lines[-1]) for lines in lines_per_file] == [
        (201, b""),
        (201, b""),
        (101, b""),
    ]

    configure({"spark.sql.files.maxPartitionBytes": "777"})
    actual = collect_rows(
        read_bulk_files(spark, tmp_path / "bulk").select(
            "index_name", "id", "source_line"
        )
    )
    assert actual == collect_rows(serialize_documents(PERSONS, persons))


def test_bulk_requests_contain_all_documents_in_order(persons, many_partitions):
    requests = sorted(
        collect_rows(
            build_bulk_requests(PERSONS, persons).select(
                "request_no", "documents", "payload"
            )
        )
    )
    assert [request[:2] for request in requests] == [(1, 100), (2, 100), (3, 50)]
    lines = "".join(request[2] for request in requests).split("\n")
    assert [tuple(json.loads(line).values()) for line in lines[1::2]] == collect_rows(
        persons
    )


def test_watermark_state_round_trip(spark, tmp_path):
    watermarks = {
        f"table_{number}": time for number, time in enumerate(EDGE_CASE_TIMESTAMPS)
    }
    export_state(
        frame(spark, watermarks.items(), WATERMARKS.schema), tmp_path / "state"
    )
    [file] = (tmp_path / "state").glob("part-*")
    assert json.loads(file.read_text()) == {
        f"{table}_last_modified": str(time) for table, time in watermarks.items()
    }
    assert collect_watermarks(import_state(spark, file)) == watermarks


def test_index_definition():
    definition = build_index_definition(MOVIES)
    text_mapping = {"type": "text", "analyzer": "ru_en"}
    fields = definition["mappings"]["properties"]
    assert definition["mappings"]["dynamic"] == "strict"
    assert list(fields) == MOVIES.schema.names
    assert (fields["imdb_rating"], fields["director"]) == (
        {"type": "float"},
        text_mapping,
    )
    assert fields["title"] == text_mapping | {"fields": {"raw": {"type": "keyword"}}}
    nested_fields = {"id": {"type": "keyword"}, "name": text_mapping}
    assert fields["actors"] == {
        "type": "nested",
        "dynamic": "strict",
        "properties": nested_fields,
    }


def test_rejects_source_with_schema_mismatch(spark, source, tmp_path):
    for mismatched_fields in ({"year": INT}, {"length": STRING}):
        file_source = FileSource(
            spark,
            source.folder,
            {
                "film_work": build_schema(
                    id=STRING, modified=TIMESTAMP, **mismatched_fields
                )
            },
        )
        with pytest.raises(SchemaMismatchError):
            land_table(
                file_source,
                TrackedTable("film_work"),
                INITIAL_WATERMARK,
                None,
                tmp_path / "landed",
            )


@pytest.fixture
def database(spark, source, monkeypatch):
    """Return a file-backed mock JDBC source that runs one read per predicate, like a partitioned JDBC read."""

    def fake_jdbc(_, url, table, predicates, properties):
        df = source[table.removeprefix("content.")]
        return union_all(df.filter(predicate) for predicate in predicates)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return open_catalogue(spark, "jdbc:made-up-for-this-test", partitions=3)


def test_key_range_partitions_read_every_row_once(database, source):
    # IDs span the whole key range; two fall exactly on the boundaries between the three partitions.
    source.put(
        "genre_film_work",
        *((str(UUID(digit * 32)), None) for digit in "0123456789abcdef"),
    )
    for table in SOURCE_SCHEMAS:
        database.check(table)
        assert collect_rows(database[table]) == collect_rows(source[table])


def test_lookup_returns_only_matching_rows_for_any_id_count(spark, database, source):
    source.put(
        "person",
        *((uid(f"p{n}"), "", None) for n in range(100, 15_000)),
        ("it's \\", "odd id", None),
    )
    expected = [*(uid(f"p{n}") for n in range(100, 10_100)), "it's \\"]
    ids_df = frame(
        spark,
        [(key,) for key in [*expected, *expected[:5], None, "') OR ('1' = '1"]],
        "id string",
    )
    assert sorted(collect_ids(database.look_up("person", "id", ids_df))) == expected
    assert database.look_up("person", "id", ids_df.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_builds_documents_from_jdbc_source(
    spark, database, source, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ids_df = frame(spark, [(f1,), (HIGH_UUID,)], "id string")
    movies_df = build_checked(database, MOVIES, ids_df)
    assert collect_rows(movies_df) == collect_rows(
        build_checked(source, MOVIES, ids_df)
    )
    assert not any("film_work" in file for file in movies_df.inputFiles())
