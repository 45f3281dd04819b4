"""Test queries on a small synthetic dataset against manually calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from math import log

import pytest

from nestloom.model import INITIAL_WATERMARK
from nestloom.queries import (
    audits,
    bulk,
    changes,
    documents,
    search,
    stages,
    streams,
    text,
)
from tests.odd_catalogue import (
    MICROSECOND_IN_MINUTES,
    action,
    f1,
    f2,
    f3,
    f4,
    f9,
    g1,
    g2,
    g9,
    p1,
    p2,
    p3,
    p9,
    make_person_bulk_item,
)
from tests.support import june, collect_rows, write_tables

# Minute offsets within one day. The third update to p1 is five minutes and one microsecond after the second.
T0, T5, T10, T11, T15, T20 = (june(25, minutes) for minutes in (0, 5, 10, 11, 15, 20))
JUST_AFTER_T10 = june(25, 10 + MICROSECOND_IN_MINUTES)
DRAMA = [{"id": g1, "name": "Drama"}]
ZED = [{"id": p1, "name": "Zed"}]
BOB = [{"id": p2, "name": "Bob"}]

TABLES = {
    # f1, p1 and g1 were modified after their watermarks; f2 and p2 were modified exactly at theirs.
    "sync_marks": [(table, june(24)) for table in ("film_work", "person", "genre")],
    "film_work": [
        (f1, "Dark River", "river", 7.0, 90, june(25)),
        (f2, "Dogs", None, None, None, june(24)),
        (f3, "Sea", "", 5.0, 60, None),
        (f4, None, "", 1.0, 1, INITIAL_WATERMARK),
    ],
    "person": [(p1, "Ann", june(26)), (p2, "Bob", june(24)), (p3, "Cy", None)],
    "genre": [(g1, "Drama", "", june(25)), (g2, "Noir", "", june(1))],
    "person_film_work": [
        *[(f1, p1, "actor")] * 2,
        (f3, p1, None),
        (f3, p2, "director"),
        (f2, p9, "actor"),
        (f9, p1, "actor"),
        (None, None, "writer"),
    ],
    "genre_film_work": [(f1, g1), (f2, g1), (f3, g9)],
    "stored_movies": [
        (
            f1,
            7.0,
            90,
            DRAMA,
            "Dark River",
            "the river rivers",
            [],
            ["Zed"],
            [],
            ZED,
            [],
            [],
        ),
        (f2, 7.9, 0, DRAMA, "Dark River", "the", [], [], [], [], [], []),
        (f9, 0.0, 0, [], "dogs", "sea", ["Bob"], [], [], [], [], BOB),
    ],
    "stored_genres": [(g1, "Drama", "", 2)],
    "stored_persons": [(p1, "Ann")],
    "stop_words": [("the", "english")],
    "film_blurbs": [
        (1, f1, "ja", "東京タワー 1,000.5 🎬"),
        (2, None, None, None),
        (3, f1, "en", "?! " + "A" * 256),
    ],
    "change_feed": [
        *[(1, "person", p1, T0, T0)] * 2,
        (2, "person", p1, T5, T5),
        (3, "person", p1, JUST_AFTER_T10, T11),
        (4, "person", p2, T5, T10),
        (5, "film_work", f3, None, june(23)),
        (6, "film_work", f3, None, june(26)),
        (7, "film_work", f2, june(24), june(24)),
        (8, "genre", g2, june(1), T0),
        (9, "Person", p3, T0, T0),
        (10, "film_work", f9, june(23), june(27)),
    ],
    "bulk_items": [
        *[make_person_bulk_item(1, 5, p1, "A")] * 2,
        make_person_bulk_item(2, 16 + MICROSECOND_IN_MINUTES, p1, "A"),
        make_person_bulk_item(4, 20, p1, "A"),
        make_person_bulk_item(3, 20, p1, "B"),
        make_person_bulk_item(5, 15, p2, "C", age=None),
        (
            6,
            0,
            june(24),
            action("movies", f1),
            json.dumps({"Title": 1, "actors": [{"role": None}, {"role": "x"}]}),
        ),
    ],
}

SEA_DOCUMENT_JSON = (
    f'{{"id":"{f3}","imdb_rating":5.0,"length":60,"genre":[],"title":"Sea","description":"","director":["Bob"],'
    f'"actors_names":[],"writers_names":[],"actors":[],"writers":[],"directors":[{{"id":"{p2}","name":"Bob"}}]}}'
)
SINGLE_VERSIONS = [
    ("person", p2, T5),
    ("film_work", f2, june(24)),
    ("film_work", f9, june(23)),
    ("genre", g2, june(1)),
    ("Person", p3, T0),
]
TIMED_VERSIONS = [
    ("person", p1, T0),
    ("person", p1, T5),
    ("person", p1, JUST_AFTER_T10),
    *SINGLE_VERSIONS,
]
# Fields that contain a single term in a single document.
SINGLETON_TERMS = [
    ("movies", "actors_names", "zed", f1),
    ("movies", "actors.name", "zed", f1),
    ("movies", "director", "bob", f9),
    ("movies", "directors.name", "bob", f9),
    ("genres", "name", "drama", g1),
    ("persons", "name", "ann", p1),
]
# BM25: two of the three titles contain "dark" and "river" once each. Their length is 2 terms; the average is 5/3.
DARK_RIVER_TITLE_SCORE = (
    2 * log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (5 / 3)))
)

EXPECTED = {
    changes.dirty_films: [
        (f1, True, True, True),
        (f2, False, True, False),
        (f3, False, False, True),
    ],
    changes.propagate_changes: [
        ("person", f1, june(25), 1, june(26)),
        ("person", f3, None, 1, june(26)),
        ("genre", f1, june(25), 1, june(25)),
        ("genre", f2, june(24), 1, june(25)),
    ],
    changes.change_fanout: [
        ("person", p1, 2, 6),
        ("person", p2, 1, 3),
        ("person", p3, 0, 0),
        ("genre", g1, 2, 5),
        ("genre", g2, 0, 0),
    ],
    changes.sync_metrics: [
        ("genre", 1, 2, 0, 2),
        ("person", 1, 2, 1, 1),
        ("film_work", 1, 1, 1, 0),
    ],
    changes.except_seen: TIMED_VERSIONS,
    changes.late_changes: [
        ("person", p2, T5, T10, T5, 0),
        ("film_work", f9, june(23), june(27), june(24), 86_400_000_000),
    ],
    documents.film_credits: [
        *[(f1, "Dark River", p1, "actor", "Ann")] * 2,
        (f2, "Dogs", p9, "actor", None),
        (f3, "Sea", p1, None, "Ann"),
        (f3, "Sea", p2, "director", "Bob"),
        (f4, None, None, None, None),
    ],
    stages.join_film_genres: [
        (f1, "Dark River", g1, "Drama"),
        (f2, "Dogs", g1, "Drama"),
        (f3, "Sea", g9, None),
        (f4, None, None, None),
    ],
    documents.extract_by_ids: [
        ("persons", p1, "built", f'{{"id":"{p1}","name":"Ann"}}'),
        ("persons", p2, "built", f'{{"id":"{p2}","name":"Bob"}}'),
        ("movies", f3, "built", SEA_DOCUMENT_JSON),
        ("movies", f2, "invalid", None),
        ("movies", f9, "missing", None),
        ("genres", g2, "unlinked", None),
    ],
    audits.link_integrity: [
        *(
            ("person_film_work", problem, 1, 0)
            for problem in ("null_film", "null_target")
        ),
        *(
            ("person_film_work", problem, 1, 1)
            for problem in ("unknown_film", "unknown_target")
        ),
        *(
            ("person_film_work", problem, 1, 1)
            for problem in ("other_role", "repeated")
        ),
        ("genre_film_work", "unknown_target", 1, 1),
    ],
    audits.reject_root_causes: [
        ("film_work", f2, "null_description", 1, 0),
        ("person", p9, "missing", 1, 0),
        ("film_work", f4, "null_title", 1, 1),
    ],
    audits.unsynced_rows: [
        *(
            (*row, "not_announced")
            for row in [
                ("film_work", f1),
                ("person", p1),
                ("person", p2),
                ("genre", g1),
            ]
        ),
        ("film_work", f3, "only_through_links"),
        ("film_work", f4, "never_scanned"),
        ("person", p3, "never_scanned"),
    ],
    audits.collection_drift: [
        ("movies", f1, "stale", ("actors", "actors_names", "description")),
        ("movies", f2, "extra", ()),
        ("movies", f9, "extra", ()),
        ("movies", f3, "missing", ()),
        ("persons", p2, "missing", ()),
    ],
    audits.cross_collection_check: [
        ("persons", p1, "name_differs", 1, f1),
        ("persons", p2, "missing", 1, f9),
    ],
    bulk.strict_mapping: [
        (5, "persons", "age"),
        (6, "movies", "Title"),
        (6, "movies", "actors.role"),
    ],
    bulk.mapping_drift_profile: [
        ("persons", "id", "string", 5, T5, T20, True),
        ("persons", "name", "string", 5, T5, T20, True),
        ("persons", "age", "null", 1, T15, T15, False),
        ("movies", "Title", "number", 1, june(24), june(24), False),
        ("movies", "actors", "array", 1, june(24), june(24), True),
    ],
    bulk.document_history: [
        ("persons", p1, 1, 1, 2, T5, T20),
        ("persons", p1, 2, 3, 1, T20, T20),
        ("persons", p1, 3, 4, 1, T20, None),
        ("persons", p2, 1, 5, 1, T15, None),
        ("movies", f1, 1, 6, 1, june(24), None),
    ],
    text.keyword_fields: [
        *(("movies", film_id, "id", film_id) for film_id in (f1, f2, f9)),
        *(("movies", film_id, "title.raw", "Dark River") for film_id in (f1, f2)),
        *(("movies", film_id, "genre.id", g1) for film_id in (f1, f2)),
        ("movies", f9, "title.raw", "dogs"),
        ("movies", f1, "actors.id", p1),
        ("movies", f9, "directors.id", p2),
        ("genres", g1, "id", g1),
        ("genres", g1, "name.raw", "Drama"),
        ("persons", p1, "id", p1),
        ("persons", p1, "name.raw", "Ann"),
    ],
    text.nested_documents: [
        (f1, "genre", 0, g1, "Drama"),
        (f2, "genre", 0, g1, "Drama"),
        (f1, "actors", 0, p1, "Zed"),
        (f9, "directors", 0, p2, "Bob"),
    ],
    text.inverted_index: [
        *((*posting, 1, ((0, 0),)) for posting in SINGLETON_TERMS),
        *(
            ("movies", "genre.name", "drama", film_id, 1, ((0, 0),))
            for film_id in (f1, f2)
        ),
        *(("movies", "title", "dark", film_id, 1, ((0, 0),)) for film_id in (f1, f2)),
        *(("movies", "title", "river", film_id, 1, ((0, 1),)) for film_id in (f1, f2)),
        ("movies", "title", "dog", f9, 1, ((0, 0),)),
        ("movies", "description", "sea", f9, 1, ((0, 0),)),
        ("movies", "description", "river", f1, 2, ((0, 1), (0, 2))),
    ],
    text.term_statistics: [
        *((*posting[:3], 1, 1, log(1 + 0.5 / 1.5)) for posting in SINGLETON_TERMS),
        ("movies", "genre.name", "drama", 2, 2, log(1 + 0.5 / 2.5)),
        ("movies", "title", "dark", 2, 2, log(1 + 1.5 / 2.5)),
        ("movies", "title", "river", 2, 2, log(1 + 1.5 / 2.5)),
        ("movies", "title", "dog", 1, 1, log(1 + 2.5 / 1.5)),
        ("movies", "description", "river", 1, 2, log(2)),
        ("movies", "description", "sea", 1, 1, log(2)),
    ],
    text.term_index_update: [
        ("movies", "description", "river", f1, 2, 1),
        *(
            ("movies", field, "zed", f1, 1, 0)
            for field in ("actors_names", "actors.name")
        ),
        *(
            ("movies", field, "ann", f1, 0, 1)
            for field in ("actors_names", "actors.name")
        ),
        *(
            ("movies", field, "bob", f3, 0, 1)
            for field in ("director", "directors.name")
        ),
        ("movies", "title", "sea", f3, 0, 1),
    ],
    text.word_boundary_tokens: [
        (index_name, document_id, field, 0, pos, token, "alphanum")
        for index_name, field, field_text, document_id in [
            *SINGLETON_TERMS,
            *(("movies", "genre.name", "drama", film_id) for film_id in (f1, f2)),
            *(("movies", "title", "dark river", film_id) for film_id in (f1, f2)),
            ("movies", "title", "dogs", f9),
            ("movies", "description", "the river rivers", f1),
            ("movies", "description", "the", f2),
            ("movies", "description", "sea", f9),
        ]
        for pos, token in enumerate(field_text.split())
    ],
    text.blurb_tokens: [
        (1, 0, "東", "ideographic"),
        (1, 1, "京", "ideographic"),
        (1, 2, "タワー", "katakana"),
        (1, 3, "1,000.5", "num"),
        (1, 4, "🎬", "emoji"),
        (3, 0, "a" * 255, "alphanum"),
        (3, 1, "a", "alphanum"),
    ],
    search.ranked_search: [
        (
            "running dogs",
            f9,
            1,
            log(1 + 2.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 1 / (5 / 3))),
        ),
        (
            "the dark river",
            f1,
            1,
            DARK_RIVER_TITLE_SCORE
            + log(2) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 2 / 1.5)),
        ),
        ("the dark river", f2, 2, DARK_RIVER_TITLE_SCORE),
    ],
    search.genre_facets: [(g1, 7, 2, 90.0), ("", 0, 1, None)],
    search.title_listing: [
        (f1, "Dark River", 1, 1, 2),
        (f2, "Dark River", 2, 1, 2),
        (f9, "dogs", 3, 1, 1),
    ],
    streams.streaming_dedup: [*TIMED_VERSIONS, ("film_work", f3, None)],
    streams.streaming_latest_versions: [
        ("person", p1, JUST_AFTER_T10, 3, T11),
        ("person", p2, T5, 4, T10),
        ("film_work", f3, None, 5, june(23)),
        ("film_work", f2, june(24), 7, june(24)),
        ("genre", g2, june(1), 8, T0),
        ("Person", p3, T0, 9, T0),
        ("film_work", f9, june(23), 10, june(27)),
    ],
    streams.streaming_change_rates: [
        ("person", T0, 2, 1, 1),
        ("person", T5, 2, 2, 2),
        ("person", T10, 1, 1, 1),
        *((table, modified, 1, 1, 1) for table, _, modified in SINGLE_VERSIONS[1:]),
    ],
    streams.streaming_dirty_films: [
        (f1, 1, T0, JUST_AFTER_T10),
        (f2, 1, june(24), june(24)),
        (f3, 3, june(23), JUST_AFTER_T10),
    ],
    streams.streaming_edit_bursts: [
        ("person", p1, T0, T5, 2),
        ("person", p1, JUST_AFTER_T10, JUST_AFTER_T10, 1),
        *(
            (table, row_id, modified, modified, 1)
            for table, row_id, modified in SINGLE_VERSIONS
        ),
    ],
    # Bulk item 1 matches change event 1 after exactly five minutes and event 2 immediately.
    # Bulk item 2 misses the join window for event 3 by one microsecond.
    streams.streaming_unserved_changes: [
        (3, "person", p1, T11),
        (5, "film_work", f3, june(23)),
        (6, "film_work", f3, june(26)),
        (7, "film_work", f2, june(24)),
        (8, "genre", g2, T0),
        (10, "film_work", f9, june(27)),
    ],
    streams.streaming_bulk_ingest: [
        ("persons", p1, 4, T20, f'{{"id":"{p1}","name":"A"}}')
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(
            lambda query_fn: collect_rows(query_fn(spark, folder)), query
        )
        for query in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    expected = sorted(EXPECTED[query], key=repr)
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert results[query].result() == approx_rows


def test_streaming_sync_rebuilds_affected_documents_regardless_of_event_time(
    spark, folder
):
    actual_by_id = {
        row[1]: row[2:] for row in collect_rows(streams.streaming_sync(spark, folder))
    }
    expected_outcomes = {
        f1: "replaced",
        f2: "kept",
        f3: "inserted",
        f9: "kept",
        g1: "kept",
        p1: "replaced",
        p2: "inserted",
    }
    assert {
        document_id: outcome for document_id, (_, outcome) in actual_by_id.items()
    } == expected_outcomes
    assert actual_by_id[f3][0] == SEA_DOCUMENT_JSON
