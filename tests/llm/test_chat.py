"""Tests for chat event replay and template rendering. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from keytrail.llm import chat
from keytrail.llm.queries import transcript_digests
from tests.llm.corpus import as_multiset, get_executed_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_replay_builds_final_messages_from_out_of_order_events(spark):
    events_by_turn = {
        0: [(1, "message", "user", "Helo"), (9, "edit", None, "Hello")],
        1: [
            (2, "message", "assistant", None),
            (3, "delta", None, "Go away"),
            (10, "regenerate", None, None),
        ]
        + [
            (11, "delta", None, "ha"),
            (11, "delta", None, "ha"),
            (12, "delta", None, "ha"),
            (13, "typing", None, "?"),
        ],
        2: [
            (14, "message", "user", "Oops"),
            (15, "delete", None, None),
            (16, "delta", None, "late"),
        ],
        3: [
            (5, "message", "user", "a"),
            (6, "delete", None, None),
            (7, "edit", None, "b"),
            (7, "delta", None, "c"),
        ],
        4: [
            (20, "delta", None, "y"),
            (20, "delta", None, "x"),
            (None, "delta", None, "w"),
            (21, None, None, "z"),
        ],
    }
    events = [
        (7, turn, 1, *event)
        for turn, turn_events in events_by_turn.items()
        for event in turn_events
    ]
    random.Random(0).shuffle(events)
    event_log = spark.createDataFrame(events, chat.EVENT_SCHEMA).withColumns(
        {"part": F.lit("x"), "order": F.lit("x")}
    )
    assert as_multiset(
        chat.replay_events(event_log).select("turn", "role", "text")
    ) == as_multiset(
        [
            (0, "user", "Hello"),
            (1, "assistant", "haha"),
            (3, "user", "bc"),
            (4, "", "wxy"),
        ]
    )
    assert (
        get_executed_plan(chat.render(chat.replay_events(event_log))).count("Exchange")
        == 1
    )


def test_render_applies_chat_template_and_loss_mask(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "🙂<|im_end|>"), (1, 0, "user", "é?")], TURNS_SCHEMA
    )
    part = chat.render(chat.replay_events(chat.events_from_turns(turns))).first()
    assert (
        part.text
        == "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\n🙂<\\|im_end|><|im_end|>\n"
    )
    assert [part.text[start : start + length] for start, length in part.loss_spans] == [
        "🙂<\\|im_end|>"
    ]


def test_render_prevents_turn_injection_and_splits_long_conversations(spark):
    rng = random.Random(0)
    fragments = [*"<|\\\n +%>", "<|im_start|>", "<|im_end|>\n", "assistant", "🙂"]
    messages = [
        (
            "".join(rng.choices(fragments, k=2)),
            "".join(rng.choices(fragments, k=n % 12)),
        )
        for n in range(500)
    ]
    turns = spark.createDataFrame(
        [(1, turn, *message) for turn, message in enumerate(messages)], TURNS_SCHEMA
    )
    parts = (
        chat.render(
            chat.replay_events(chat.events_from_turns(turns), turns_per_part=100)
        )
        .orderBy("part")
        .collect()
    )
    assert [part.n_turns for part in parts] == [100] * 5
    assert chat.parse("".join(part.text for part in parts)) == messages


def test_digests_handle_edge_cases_and_long_conversations(spark):
    conversations = {
        1: [
            (0, None, "a"),
            (0, "user", None),
            (1, "assistant", "<|b"),
            (1, "assistant", "<|b"),
            (None, "user", "c"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}<")
            for turn in range(-300, 700)
        ],
        3: [(5, "assistant", "long " * 200_000), (6, "assistant", None)],
        None: [(0, "system", "")],
    }
    turns = spark.createDataFrame(
        [
            (conv_id, *turn)
            for conv_id, messages in conversations.items()
            for turn in messages[::-1]
        ],
        TURNS_SCHEMA,
    )
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        assistant_text = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert as_multiset(
        transcript_digests(chat.events_from_turns(turns)).drop("formatted_chars")
    ) == as_multiset(expected)


def test_rendering_completed_turns_uses_one_shuffle(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "a")], "conv_id int, turn int, role string, text string"
    )
    assert (
        get_executed_plan(
            chat.render(chat.replay_events(chat.events_from_turns(turns)))
        ).count("Exchange")
        == 1
    )


def test_conversation_is_long_only_with_turns_outside_first_part(spark):
    short_rows = [(1, 0), (1, chat.TURNS_PER_PART - 1), (1, 0)]
    long_rows = [
        (2, 0),
        (2, chat.TURNS_PER_PART),
        (3, 1),
        (3, None),
        (None, 0),
        (None, -1000),
    ]
    events = spark.createDataFrame(
        short_rows + long_rows, "conv_id long, turn long"
    ).withColumn("part", F.lit("x"))
    short_df, long_df = chat.split_by_length(events)
    assert short_df.columns == long_df.columns == events.columns
    assert (as_multiset(short_df.drop("part")), as_multiset(long_df.drop("part"))) == (
        as_multiset(short_rows),
        as_multiset(long_rows),
    )


def test_empty_event_log_produces_no_digests(spark):
    assert (
        transcript_digests(spark.createDataFrame([], chat.EVENT_SCHEMA)).collect() == []
    )
