r"""Chat logs as training text: fold events into messages, and render those with a loss mask. Built-in functions only.

An event has ``conv_id``, ``turn`` (its message's place in the conversation, counting up from 0 or 1), ``message_id``,
``seq`` (its own place in the log), ``kind``, ``role`` and ``text``. The kinds are:

- ``message`` opens a message with its text so far, and ``delta`` appends streamed text to it;
- ``edit`` replaces the text, and ``regenerate`` discards it and opens another attempt;
- ``delete`` withdraws the message, until a later ``message``, ``edit`` or ``regenerate``.

A turn is rendered as ``### role``, a line break, the text, ``</turn>`` and a line break. Inside roles and texts, the
backslash, ``###`` and ``</turn>`` are written ``\b``, ``\h`` and ``\e``, so no text can pose as a turn.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_TYPES = ("message", "delta", "edit", "regenerate", "delete")
TURN_START = "### "
TURN_END = "</turn>\n"
# Applied in this order and undone in the opposite one. Every backslash of an escaped text then opens one code.
TEXT_ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
ROLE_ESCAPES = {**TEXT_ESCAPES, "\n": "\\n"}


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Finished ``(conv_id, turn, role, text)`` rows as a log. Each row, even a repeated one, is its own message."""
    identity = [
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).cast("long").alias("seq"),
    ]
    return turns.select(
        "conv_id", "turn", *identity, F.lit("message").alias("kind"), "role", "text"
    )


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay a log into its final messages: ``(conv_id, part, turn, role, text)``.

    The log is partitioned by conversation, and a long conversation further into parts of ``turns_per_part``
    turn numbers. A redelivered event counts once. Events tied on ``seq`` apply in the order of ``KINDS``, then of
    role and text; a null ``seq`` comes first. Events of an unknown or null kind are ignored. A message has the last
    role that was given for it. Null texts and roles are empty, null ids are ids like any other, messages without
    a turn form a last part with a null number, and other columns are ignored.
    """
    turn = F.col("turn").cast("long")
    event = F.struct(
        "seq",
        F.array_position(F.lit(list(EVENT_TYPES)), F.col("kind").cast("string")).alias(
            "precedence"
        ),
        *(F.col(name).cast("string").alias(name) for name in ("kind", "role", "text")),
    )
    log = events.filter(F.col("kind").isin(*EVENT_TYPES)).select(
        "conv_id",
        F.floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        "message_id",
        event.alias("event"),
    )
    by_message = log.repartition("conv_id", "part").groupBy(
        "conv_id", "part", "turn", "message_id"
    )
    histories = by_message.agg(F.sort_array(F.collect_set("event")).alias("history"))

    history = F.col("history")
    restart = F.col("restart")
    restarts = F.transform(
        history, lambda each, place: F.when(each.kind == "delta", 0).otherwise(place)
    )
    standing = histories.withColumn("restart", F.array_max(restarts)).filter(
        history[restart].kind != "delete"
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact(history.role), F.lit(-1)), F.lit("")
    )
    text = F.array_join(F.slice(history.text, restart + 1, F.size(history)), "")
    return standing.select(
        "conv_id", "part", "turn", role.alias("role"), text.alias("text")
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render folded messages as ``(conv_id, part, text, loss_spans)``, with no further shuffle.

    Messages tied on their turn are ordered by role, then text. Each span has a ``start``, from 0, and a ``length``
    in code points, and covers the escaped text of one message of ``trained_role``, however long or empty it is.
    """
    head = F.concat(F.lit(TURN_START), escape(F.col("role"), ROLE_ESCAPES), F.lit("\n"))
    turns = messages.withColumns({"head": head, "body": escape(F.col("text"))})
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    size = F.length("head") + F.length("body") + len(TURN_END)
    body_end = F.sum(size).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) - len(
        TURN_END
    )
    piece = F.struct(
        (body_end - F.length("body")).alias("start"),
        F.length("body").cast("long").alias("length"),
        (F.col("role") == trained_role).alias("trained"),
        F.concat("head", "body", F.lit(TURN_END)).alias("text"),
    )
    placed = turns.select("conv_id", "part", piece.alias("piece"))
    parts = placed.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    spans = F.transform(
        F.filter("pieces", lambda each: each.trained),
        lambda each: each.dropFields("trained", "text"),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("text"),
        spans.alias("loss_spans"),
    )


def format_chats(
    events: DataFrame, turns_per_part: int = 256, trained_role: str = "assistant"
) -> DataFrame:
    """:func:`fold_events`, then :func:`render`. A conversation's parts, joined in order, are its whole text."""
    return render_messages(replay_events(events, turns_per_part), trained_role)


def escape(text: Column, codes: Mapping[str, str] = TEXT_ESCAPES) -> Column:
    for plain, code in codes.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes: Mapping[str, str] = TEXT_ESCAPES) -> Column:
    return escape(text, {code: plain for plain, code in reversed(codes.items())})


def parse_turns(text: Column) -> Column:
    """The ``(role, text)`` of each turn of a rendered text."""

    def parsed(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.substr(head, F.lit(len(TURN_START) + 1))
        body = F.substr(turn, F.length(head) + 2)
        return F.struct(
            unescape(role, ROLE_ESCAPES).alias("role"), unescape(body).alias("text")
        )

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parsed)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """What a model is trained to say: the spans of a rendered text, unescaped and joined."""
    return unescape(
        F.array_join(
            F.transform(
                spans, lambda span: F.substr(text, span.start + 1, span.length)
            ),
            "",
        )
    )


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read rendered parts back into one row of counts and digests per conversation, to audit an export.

    SHA-256 cannot be computed in pieces, so unlike the formatting, this step holds a conversation in one row.
    """
    turns = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    loss = extract_loss_text(F.col("text"), F.col("loss_spans"))
    part = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        turns.alias("turns"),
        loss.alias("loss"),
    )
    parts = rendered.select(
        "conv_id", part.alias("part"), F.length("text").alias("chars")
    )
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    all_turns = F.flatten("parts.turns")
    all_loss = F.array_join("parts.loss", "")
    return whole.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(all_loss).cast("long").alias("loss_chars"),
        F.sha2(all_loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
