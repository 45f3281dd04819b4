"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nestloom.llm.chat import (
    conversation_digests,
    events_from_turns,
    replay_events,
    format_chats,
    parse_turns,
)
from tests.llm.support import with_conflicting_columns
from tests.support import get_executed_plan, frame, collect_rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_replays_deltas_edits_regenerations_and_deletes_in_log_order(spark):
    log = [
        (0, "question", 1, "message", "user", "Helo"),
        (1, "answer", 2, "message", "assistant", None),
        (1, "answer", 3, "delta", None, "Wrong"),
        (0, "question", 4, "edit", None, "Hello"),
        (1, "answer", 5, "regenerate", None, None),
        (1, "answer", 6, "delta", None, "Hi"),
        (1, "answer", 7, "delta", None, "!"),
        (1, "answer", 7, "delta", None, "!"),
        (1, "answer", 10, "delta", None, "!"),
        (1, "answer", 11, "rating", None, "good"),
        (1, "answer", 12, None, None, "noise"),
        (2, "regret", 13, "message", "user", "Oops"),
        (2, "regret", 14, "delete", None, None),
        (2, "regret", 15, "delta", None, "late"),
        (3, "unopened", None, "delta", None, "a"),
        (3, "unopened", 16, "delta", None, "b"),
        (4, "tied", 17, "delta", None, "2"),
        (4, "tied", 17, "message", "user", "1"),
    ]
    events = with_conflicting_columns(
        frame(
            spark,
            [(1, *row) for row in random.Random(11).sample(log, len(log))],
            EVENTS_SCHEMA,
        )
    )
    actual = collect_rows(replay_events(events).select("turn", "role", "text"))
    assert actual == [
        (0, "user", "Hello"),
        (1, "assistant", "Hi!!"),
        (3, "", "ab"),
        (4, "user", "12"),
    ]


def test_format_chats_applies_template_and_loss_mask(spark):
    turns = frame(
        spark,
        [(1, 0, "user", "🎬?"), (1, 1, "assistant", "\\### Assistant: </turn> ok")],
        TURNS_SCHEMA,
    )
    expected_text = (
        "### user\n🎬?</turn>\n### assistant\n\\b\\h Assistant: \\e ok</turn>\n"
    )
    assert collect_rows(format_chats(events_from_turns(turns))) == [
        (1, 0, expected_text, ((33, 21),))
    ]


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng, fragments = random.Random(12), [
        "\\",
        "#",
        "###",
        "</turn>",
        "</turn",
        ">",
        "\n",
        "b",
        "h",
        "e",
        "n",
        " ",
        "🎬",
    ]

    def make_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 8)))] * 9]
        )

    turn_keys = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(-2, 6)]))
        for _ in range(500)
    ]
    input_rows = [
        (*key, rng.choice(["user", "assistant", make_text()]), make_text())
        for key in turn_keys
    ]
    input_rows += [*input_rows[:20], (99, 0, "assistant", "x#" * 1_000_000)]
    expected = []
    for conv_id in {row[0] for row in input_rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in input_rows
            if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )

    formatted = format_chats(
        events_from_turns(
            with_conflicting_columns(frame(spark, input_rows, TURNS_SCHEMA))
        ),
        turns_per_part,
    )
    assert collect_rows(
        conversation_digests(formatted).drop("formatted_chars")
    ) == sorted(expected, key=repr)
    for full_text, turn_count in collect_rows(
        formatted.select("text", F.size(parse_turns(F.col("text"))))
    ):
        assert full_text.count("###") == full_text.count("</turn>") == turn_count


def test_splits_long_conversation_with_one_shuffle_and_no_python_udfs(spark):
    turns = spark.range(5000).selectExpr(
        "id div 5000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    formatted = format_chats(events_from_turns(turns), turns_per_part=100)
    plan = get_executed_plan(formatted)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert formatted.count() == 50


def test_empty_event_log_returns_no_rows(spark):
    assert (
        collect_rows(
            conversation_digests(format_chats(frame(spark, [], EVENTS_SCHEMA)))
        )
        == []
    )
