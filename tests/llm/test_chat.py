"""Tests for chat event replay and formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.rows import collect_by_id, physical_plan, table
from tripmart.llm import chat

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)


def format_and_parse(events):
    formatted = F.col("formatted")
    rendered = chat.format_conversations(events).select(
        "*",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
    )
    assert not any(
        operator in physical_plan(rendered)
        for operator in ("Python", "Arrow", "Pandas")
    )
    return collect_by_id(rendered, "conv_id")


def test_replays_deltas_edits_and_regenerations_into_final_messages(spark):
    event_rows = [
        (1, 0, "q", "message", "user", "Helo"),
        (1, 1, "a", "message", "assistant", None),
        (1, 2, "a", "delta", None, "Wrong"),
        (1, 3, "x", "message", "user", "Never mind"),
        (1, 4, "q", "edit", None, "Hello"),
        (1, 5, "a", "regenerate", None, "Hi"),
        (1, 6, "a", "delta", None, " thé"),
        (1, 6, "a", "delta", None, " thé"),
        (1, 900, "a", "delta", None, "re"),
        (1, 901, "x", "delete", None, None),
        (1, 902, "a", "rating", None, "good"),
        (2, 0, "q", "delete", "user", "gone"),
    ]
    random.Random(12).shuffle(event_rows)
    (row,) = format_and_parse(table(spark, event_rows, EVENT_SCHEMA)).values()
    assert (
        row.formatted
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi thére</turn>\n"
    )
    assert [row.formatted.encode()[slice(*s)].decode() for s in row.loss_spans] == [
        "Hi thére"
    ]


def test_round_trips_special_characters_and_long_conversations(spark):
    rng = random.Random(13)
    fragments = [
        "\\",
        "<",
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\turn>",
        "turn>",
        "\n",
        "é🙂",
        "$1",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 2, 7, 3000])
    }
    conversations[1].append(("assistant", "long " * 200_000))
    event_rows = [
        (c, n, str(n), None, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    events = table(spark, event_rows, EVENT_SCHEMA)
    for conv_id, row in format_and_parse(events).items():
        assert row.turns == conversations[conv_id]
        assert row.trained == "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )
    assert (
        chat.render_pages(chat.replay_events(events)).where("conv_id = 3").count() == 12
    )


def test_handles_nulls_ties_column_collisions_and_empty_input(spark):
    event_rows = [
        (None, None, "c", None, "assistant", "last"),
        (None, 1, "b", None, "user", "tie"),
        (None, 1, "a", None, None, None),
        (None, -300, None, "delta", "assistant", "first"),
    ]
    events = table(spark, event_rows, EVENT_SCHEMA).withColumns(
        {"history": F.lit(1), "formatted": F.lit(2)}
    )
    expected_turns = [
        ("assistant", "first"),
        ("", ""),
        ("user", "tie"),
        ("assistant", "last"),
    ]
    assert format_and_parse(events)[None].turns == expected_turns
    assert format_and_parse(events.limit(0)) == {}
