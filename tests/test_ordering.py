"""Compare operators that split skewed groups across partitions with naive reference implementations."""

import operator
import random

import pytest
from pyspark.sql import functions as F

from nestloom.model import INITIAL_WATERMARK
from nestloom.operators import feed, paging
from nestloom.operators.browsing import build_filmographies
from nestloom.operators.ordering import (
    RunningAggregate,
    add_row_numbers,
    with_running_aggregates,
)
from tests.odd_catalogue import NIL_UUID, f1, p4
from tests.support import frame, collect_ids, june, collect_rows, uid

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed ``(key, place, value)`` rows, where one key has half of the rows and some values are null."""
    rng = random.Random(7)
    keys = rng.choices(["hot", *"abxyz"], [5, 1, 1, 1, 1, 1], k=600) + ["single"]
    return [
        (key, position, rng.choice([None, rng.randint(-50, 50)]))
        for position, key in enumerate(keys)
    ]


def test_row_numbers(spark, events):
    numbered_df = add_row_numbers(
        frame(spark, events, "key string, place int, value int"), ["key", "place"]
    )
    assert sorted(collect_rows(numbered_df)) == [
        (*row, number) for number, row in enumerate(sorted(events), start=1)
    ]


def test_running_aggregates(spark, events):
    functions = {"sum": sum, "min": min, "max": max}
    window_frames = {
        "before": operator.lt,
        "after": operator.gt,
        "all": lambda *_: True,
    }
    aggregates = {
        f"{name}_{over}": RunningAggregate(name, F.col("value"), over)
        for name in functions
        for over in window_frames
    }

    def compute_expected(key: str, position: int, agg: RunningAggregate) -> int | None:
        values = [
            v
            for k, p, v in events
            if k == key and v is not None and window_frames[agg.over](p, position)
        ]
        return functions[agg.aggregate](values) if values else None

    result_df = with_running_aggregates(
        frame(spark, events, "key string, place int, value int"),
        ["key"],
        ["place"],
        **aggregates,
    )
    assert set(collect_rows(result_df)) == {
        (*row, *(compute_expected(*row[:2], agg) for agg in aggregates.values()))
        for row in events
    }


def test_cursor_pagination_keeps_rows_with_tied_timestamps(spark):
    rows = sorted((june(1 + n // 7), uid(f"f{n}")) for n in range(10))
    changes_df = frame(spark, rows, "modified timestamp, id string")
    seen, cursor = [], (INITIAL_WATERMARK, "")
    while page := sorted(
        collect_rows(
            paging.get_page_after_cursor(changes_df, *cursor, page_size=3).drop(
                "row_no"
            )
        )
    ):
        seen, cursor = seen + page, page[-1]
    assert seen == rows
    pages_df = paging.plan_pages(changes_df, page_size=3).select(
        "page_no", "page_rows", "splits_tie"
    )
    assert collect_rows(pages_df) == [
        (1, 3, True),
        (2, 3, True),
        (3, 3, True),
        (4, 1, False),
    ]


def test_first_id_page_includes_nil_uuid(source):
    assert collect_ids(
        paging.get_page_after_id(source["film_work"], None, page_size=2)
    ) == [NIL_UUID, f1]


def test_delivery_lags_use_next_write_with_skewed_keys(spark, events):
    changes = [
        ("t", key, june(1, position // 3))
        for key, position, value in events
        if value is None or value < 40
    ]
    writes = [
        ("t", key, june(1, position // 3))
        for key, position, value in events
        if value and value >= 40
    ]
    schema_template = "source_table string, id string, {} timestamp"
    changes_df = frame(spark, changes, schema_template.format("modified"))
    writes_df = frame(spark, writes, schema_template.format("sent_at"))
    lags_df = feed.compute_delivery_lags(changes_df, writes_df)
    expected = {
        (
            table,
            key,
            modified,
            min(
                (
                    sent_at
                    for _, row_id, sent_at in writes
                    if row_id == key and sent_at >= modified
                ),
                default=None,
            ),
        )
        for table, key, modified in changes
    }
    assert collect_rows(lags_df.drop("lag_micros")) == sorted(expected, key=repr)


def test_paginates_large_filmography(source):
    films = [uid(f"f{n}") for n in range(100, 125)]
    source.put("film_work", *((film, None, None, None, None, None) for film in films))
    source.put(
        "person_film_work",
        *((film, p4, role) for film in films for role in ("writer", "actor")),
    )
    pages_df = (
        build_filmographies(source, page_size=10)
        .filter(F.col("id") == p4)
        .select("page_no", "films_count", "films")
    )
    entries = [(film, "", ("actor", "writer")) for film in films]
    assert collect_rows(pages_df) == [
        (page + 1, 25, tuple(entries[page * 10 :][:10])) for page in range(3)
    ]
