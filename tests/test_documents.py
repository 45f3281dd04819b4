from nestloom.catalogue import MOVIES
from nestloom.model import Collection
from nestloom.operators.validation import build_checked
from nestloom.plans.rebuild import build_collection
from nestloom.schema import (
    DOUBLE,
    INT,
    nested,
    number,
    build_schema,
    text,
    text_array_field,
    uuid,
)
from tests.odd_catalogue import f1, f2, g1, g2, p1, p2, p3
from tests.support import frame, collect_rows


def test_builds_movie_with_duplicate_names_and_links(spark, source):
    movies_df = build_checked(source, MOVIES, frame(spark, [(f1,), (f2,)], "id string"))
    name = "Вельмар Дражмолов"
    assert collect_rows(movies_df.drop("title", "description")) == [
        (
            *(f1, 8.6, 120, ((g1, "Drama"), (g2, "Sci-Fi"))),
            *((name,), ("Ann Lee",), (name,)),
            *(((p1, "Ann Lee"), (p2, "Ann Lee")), ((p3, name),), ((p3, name),)),
            (),
        ),
        (f2, 0.0, 0, *[()] * 8),
    ]


def test_coerces_raw_rows_to_schema(spark):
    schema = build_schema(
        uuid("id"),
        number("score", DOUBLE, default=0),
        nested("parts", number("size", INT, default=1), text("name")),
    )
    rows = [
        (1, "7.5", [{"name": "a", "extra": 1, "size": None}], f1),
        (2, "", [], f2),
        (3, "abc", [None], "nope"),
    ]
    raw_schema = "extra int, score string, parts array<struct<name string, extra int, size long>>, id string"
    raw_df = frame(spark, rows, raw_schema)
    validated_df = build_checked(
        {}, Collection("things", schema, lambda *_: raw_df, "things")
    )
    assert validated_df.drop("faults").schema.simpleString() == schema.simpleString()
    assert collect_rows(validated_df) == [
        (f1, 7.5, ((1, "a"),), ()),
        (f2, 0.0, (), ()),
        ("nope", None, (None,), ("id", "score", "parts")),
    ]


def test_missing_column_fails_validation_unless_it_has_a_default(spark):
    schema = build_schema(
        uuid("id"),
        number("score", DOUBLE, default=0),
        text("name"),
        text_array_field("tags"),
    )
    collection = Collection(
        "things", schema, lambda *_: frame(spark, [(f1,)], "id string"), "things"
    )
    assert collect_rows(build_checked({}, collection)) == [
        (f1, 0.0, None, None, ("name", "tags"))
    ]


def test_normalizes_valid_uuids_and_rejects_malformed_ones(spark):
    schema = build_schema(uuid("id"), nested("parts", uuid("id")))
    rows = [
        (f1.upper(), [{"id": f"urn:uuid:{p1}"}, {"id": p2.replace("-", "")}]),
        (f"{{{f2}}}", [{"id": p1[:-1]}]),
    ]
    collection = Collection(
        "things", schema, lambda *_: frame(spark, rows, schema), "things"
    )
    assert collect_rows(build_checked({}, collection)) == [
        (f1, ((p1,), (p2,)), ()),
        (f2, ((p1[:-1],),), ("parts",)),
    ]


def test_field_names_do_not_collide_with_helper_columns(spark, target):
    schema = build_schema(
        uuid("id"), *map(text, ("table", "faults", "_faults", "age", "key_0"))
    )
    for value in ("elm", "ash", "oak"):
        rows = [(f1, *[value] * 5), (f2, value, None, value, value, value)]
        collection = Collection(
            "things", schema, lambda *_, rows=rows: frame(spark, rows, schema), "things"
        )
        build_collection({}, target, collection)
    assert collect_rows(target.read(collection.table)) == rows[:1]
    assert collect_rows(target.read(collection.rejects)) == [(*rows[1], ("faults",))]
