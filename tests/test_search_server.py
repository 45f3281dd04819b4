"""Test the search server sink with stub transports; no network requests are made."""

import json
from datetime import timedelta
from uuid import uuid4

import pytest

from nestloom.catalogue import COLLECTIONS, GENRES, PERSONS
from nestloom.plans.sync import run_cycle
from nestloom.sinks.bulk_files import serialize_collections
from nestloom.sinks.delivery import DocumentPublisher
from nestloom.sinks.index_definitions import build_index_definition
from nestloom.sinks.search_server import SERVER_REJECTS, SearchServer
from tests.odd_catalogue import f1, p1, p2, p3
from tests.support import frame, collect_ids, collect_rows

FAST_RETRY_OPTIONS = {
    "first_pause": timedelta(milliseconds=1),
    "patience": timedelta(seconds=0.2),
}


def test_sync_cycle_sends_all_documents_despite_transient_errors(
    source, target, marks, tmp_path
):
    received_dir, calls = tmp_path / "received", []
    received_dir.mkdir()

    def flaky_transport(request):
        if request.method == "PUT":
            return 400, b'{"error":{"type":"resource_already_exists_exception"}}'
        calls.append(request)
        if len(calls) == 1:
            raise ConnectionRefusedError
        if len(calls) == 2:
            return 503, b""
        items = []
        for line in request.data.decode().split("\n")[1::2]:
            status = (
                429 if len(calls) == 3 else 400 if json.loads(line)["id"] == f1 else 201
            )
            items.append(
                {
                    "index": {"status": status}
                    | ({"error": {"type": "no"}} if status >= 400 else {})
                }
            )
            if status == 201:
                (received_dir / uuid4().hex).write_text(line)
        assert len(items) <= 2
        return 200, json.dumps({"items": items}).encode()

    server = SearchServer(
        "http://search.invalid",
        2,
        2,
        timedelta(milliseconds=1),
        transport=flaky_transport,
    )
    run_cycle(source, target, marks, delivery=DocumentPublisher(server))
    stored = collect_rows(
        serialize_collections(
            {collection: target.read(collection.table) for collection in COLLECTIONS}
        )
    )
    assert sorted(file.read_text() for file in received_dir.iterdir()) == sorted(
        row[2] for row in stored if row[1] != f1
    )
    assert collect_rows(target.read(SERVER_REJECTS)) == [
        ("movies", f1, '{"type": "no"}')
    ]


def test_reject_record_is_cleared_when_document_is_indexed_or_deleted(spark, target):
    def accepting_transport(request):
        actions = [
            action
            for line in request.data.splitlines()
            for action in json.loads(line)
            if action in ("index", "delete")
        ]
        return 200, json.dumps(
            {
                "items": [
                    {action: {"status": 404 if action == "delete" else 200}}
                    for action in actions
                ]
            }
        )

    target.upsert(
        SERVER_REJECTS,
        frame(
            spark,
            [("persons", person_id, "no") for person_id in (p1, p2, p3)],
            SERVER_REJECTS.schema,
        ),
    )
    publisher = DocumentPublisher(
        SearchServer(
            "http://search.invalid", connections=1, transport=accepting_transport
        )
    )
    publisher.deliver({PERSONS: frame(spark, [(p1, "Ann")], PERSONS.schema)}, target)
    publisher.withdraw({PERSONS: frame(spark, [(p2,)], "id string")}, target)
    assert collect_ids(target.read(SERVER_REJECTS)) == [p3]


def test_watermarks_do_not_advance_when_server_is_unreachable(source, target, marks):
    def failing_transport(_):
        raise ConnectionRefusedError

    server = SearchServer(
        "http://search.invalid", transport=failing_transport, **FAST_RETRY_OPTIONS
    )
    with pytest.raises(TimeoutError):
        run_cycle(source, target, marks, delivery=DocumentPublisher(server))
    assert marks.load() == {}


def test_creates_indexes_from_schemas():
    requests = []
    responses = iter([(200, b"{}"), (400, b"bad mapping")])

    def recording_transport(request):
        requests.append((request.method, request.full_url, json.loads(request.data)))
        return next(responses)

    with pytest.raises(ConnectionError, match="bad mapping"):
        SearchServer(
            "http://search.invalid/", transport=recording_transport
        ).create_indexes([GENRES, PERSONS])
    assert requests[0] == (
        "PUT",
        "http://search.invalid/genres",
        build_index_definition(GENRES),
    )
