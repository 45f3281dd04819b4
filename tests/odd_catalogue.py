"""A small synthetic test catalogue in which nearly every row is an edge case.

Person ``p9``, genre ``g9`` and film ``f9`` are intentionally missing to create dangling references.
"""

import json
from datetime import datetime

from nestloom.model import INITIAL_WATERMARK
from tests.support import june, uid

NIL_UUID = "00000000-0000-0000-0000-000000000000"
HIGH_UUID = "ffffffff-0000-4000-8000-000000000001"
SPECIAL_CHARS_TEXT = ' "Quoted", back\\slash\ttab\r\nline/\x1f Тайны старого города 🎬 cafe\N{COMBINING ACUTE ACCENT} '
MICROSECOND_IN_MINUTES = 1 / 60_000_000

f1, f2, f3, f4, f5, f6, f7, f9 = map(uid, "f1 f2 f3 f4 f5 f6 f7 f9".split())
p1, p2, p3, p4, p5, p6, p9 = map(uid, "p1 p2 p3 p4 p5 p6 p9".split())
g1, g2, g3, g4, g5, g9 = map(uid, "g1 g2 g3 g4 g5 g9".split())


def build_source_tables() -> dict[str, list[tuple]]:
    return {
        "film_work": [
            (
                f1,
                "Star Road",
                "The running dogs. Secrets in an island, the dark dark river",
                8.6,
                120,
                june(25),
            ),
            (f2, "No Links", "", None, None, june(25)),
            (f3, "No Text", None, 5.0, 90, june(27)),
            (f4, "Lost Actor", "Director's cut", 6.0, 80, june(27)),
            (f5, "Lost Genre", SPECIAL_CHARS_TEXT, 7.0, 70, None),
            (f6, "Unreachable", "x", 1.0, 60, INITIAL_WATERMARK),
            (f7, None, None, 0.0, 0, june(24)),
            (NIL_UUID, "", "it’s", 0.0001, -1, june(1)),
            (HIGH_UUID, "Star Road", "the and", 10.0, 1, june(27)),
        ],
        "person": [
            (p1, "Ann Lee", june(1)),
            (p2, "Ann Lee", None),
            (p3, "Вельмар Дражмолов", june(26)),
            (p4, "No Credits", june(29)),
            (p5, "", june(28)),
            (p6, None, june(1)),
        ],
        "genre": [
            (g1, "Drama", "Serious", june(1)),
            (g2, "Sci-Fi", "", june(23)),
            (g3, "Unused", "x", june(2)),
            (g4, "Noir", None, june(30)),
            (g5, None, "x", None),
        ],
        "person_film_work": [
            (f1, p1, "actor"),
            (f1, p1, "actor"),
            (f1, p2, "actor"),
            (f1, p3, "director"),
            (f1, p3, "writer"),
            (f1, p9, "Actor"),
            (f3, p1, "actor"),
            (f4, p9, "actor"),
            (f5, p5, "producer"),
            (f7, p6, "director"),
            (f7, None, "writer"),
            (f9, p1, "actor"),
            (NIL_UUID, p3, None),
            (HIGH_UUID, p5, "writer"),
            (None, None, None),
            (None, None, None),
        ],
        "genre_film_work": [
            (f1, g1),
            (f1, g1),
            (f1, g2),
            (f3, g1),
            (f3, g4),
            (f5, g9),
            (f7, g5),
            (f9, g2),
            (None, g1),
            (None, None),
        ],
    }


def action(index: str, document_id: str | None, op_type: str = "index") -> str:
    return json.dumps({op_type: {"_index": index, "_id": document_id}})


def make_person_bulk_item(
    item_id: int, minutes: float, person_id: str, name, **extra_fields
) -> tuple:
    document = json.dumps({"id": person_id, "name": name, **extra_fields})
    return (
        item_id,
        item_id // 10,
        june(25, minutes),
        action("persons", person_id),
        document,
    )


def build_all_tables() -> dict[str, list[tuple]]:
    def make_nested_docs(*pairs: tuple[str, str]) -> list[dict]:
        return [{"id": child_id, "name": name} for child_id, name in pairs]

    actors = make_nested_docs(
        (p2, "Tolina Lee"), (p1, "Ann Lee"), (p9, "Unknown Person")
    )
    actor_names = [actor["name"] for actor in actors]
    movie = {
        "id": f1.upper(),
        "imdb_rating": " 7.5 ",
        "length": 95.7,
        "title": 1984,
        "description": SPECIAL_CHARS_TEXT,
    }
    movie |= {"director": [], "actors_names": actor_names, "writers_names": []}
    movie |= {"genre": [], "actors": actors, "writers": [], "directors": []}
    invalid_movie = movie | {
        "length": "7.9",
        "actors": [None, "x", {"id": "nope"}],
        "director": "x",
    }
    movie_with_extra_field = movie | {
        "genre": [{"id": g1, "name": "Drama", "ID": None}]
    }
    return build_source_tables() | {
        "sync_marks": [("film_work", june(24)), ("genre", None)],
        "stop_words": [
            ("the", "english"),
            ("and", "english"),
            ("of", "english"),
            ("in", "english"),
            ("и", "russian"),
        ],
        "stored_movies": [
            (
                f1,
                -0.0,
                0,
                make_nested_docs((g9, "Gone"), (g1, "drama")),
                "Dark River",
                SPECIAL_CHARS_TEXT,
                [],
                actor_names,
                [],
                actors,
                [],
                [],
            ),
            (
                f3,
                5.0,
                90,
                [],
                "Dark River",
                "Secret by my island",
                ["A. Lee"],
                [],
                [],
                [],
                [],
                make_nested_docs((p1, "A. Lee")),
            ),
            (f2, 0.0, 0, [], "No Links", "", [], [], [], [], [], []),
            (
                f9,
                9.9,
                7,
                [],
                "",
                "the dark dark river, running dogs",
                [],
                [],
                [],
                [],
                [],
                [],
            ),
        ],
        "stored_genres": [
            (g1, "Drama", "Serious", 1),
            (g3, "Unused", "x", 4),
            (g9, "Gone", "", 0),
        ],
        "stored_persons": [
            (p1, "Ann Lee"),
            (p4, "No Credits"),
            (p6, "Once Named"),
            (p9, "Unknown Person"),
        ],
        "change_feed": [
            (5, "person", p1, june(25), june(25)),
            (5, "person", p1, june(25), june(25)),
            (4, "person", p1, june(25), june(30)),
            (3, "person", p1, june(25, 10), june(25, 11)),
            (9, "person", p1, june(25, 5), june(29)),
            (
                8,
                "person",
                p1,
                june(25, 15 + MICROSECOND_IN_MINUTES),
                june(25, 20 + MICROSECOND_IN_MINUTES),
            ),
            (10, "person", p9, None, june(20)),
            (11, "person", p9, None, june(26)),
            (12, "person", p4, june(29), june(28)),
            (13, "Person", p3, june(26), june(26)),
            (14, "genre", g4, june(30), june(30)),
            (15, "film_work", f9, june(18), june(18)),
            (16, "film_work", f2, None, june(24)),
        ],
        "bulk_items": [
            make_person_bulk_item(1, 5, p1, "First"),
            make_person_bulk_item(1, 5, p1, "First"),
            make_person_bulk_item(3, 20, p1, "Second"),
            make_person_bulk_item(2, 20, p1, "First"),
            make_person_bulk_item(4, 30, p1, None),
            make_person_bulk_item(5, 1, p4, "Extra", age=None),
            make_person_bulk_item(6, 2, f"urn:uuid:{p3}", "Имя"),
            (10, 1, june(25), action("movies", f"{{{f1}}}"), json.dumps(movie)),
            (11, 1, june(26), action("movies", f3), json.dumps(movie)),
            (12, 1, june(24), action("movies", f1), json.dumps(invalid_movie)),
            (13, 1, june(24), action("movies", f1), json.dumps(movie_with_extra_field)),
            (14, 1, june(24), action("movies", f2), '{"id": "cut'),
            (15, 1, june(24), action("genres", g1), "[]"),
            (16, 1, june(24), action("genres", g1), None),
            (17, 1, june(24), action("Genres", g1), "{}"),
            (18, 1, june(24), action("genres", None), "{}"),
            (19, 1, june(24), action("genres", g1, "delete"), "{}"),
            (20, 2, june(24), None, "{}"),
        ],
        "customer": [(1, "A", None), (2, None, 1.5), (3, "", 2.0), (4, "D", 0.5)],
        "orders": [
            (12, 1, "O", 9.5, datetime(2001, 7, 1)),
            (11, 1, "F", 1.0, None),
            (13, 4, None, 1.0, datetime(2001, 7, 1, 1)),
            (14, None, "O", 1.0, datetime(2001, 7, 2)),
            (15, 9, "O", None, datetime(2001, 7, 2)),
        ],
    }
