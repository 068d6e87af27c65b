"""All chat turns in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from bootroom.llm.chat import (
    TURNS_PER_PART,
    audit_chats,
    escape,
    resolve_messages,
    format_chats,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import make_df, get_executed_plan, collect_sorted_rows

EVENTS_SCHEMA = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "/",
    "s",
    "[",
    "INST]",
    "</s>",
    "<|user|>\n",
    "<s>",
    "\n",
    "😀",
    "$0",
    "<<SYS>>",
]


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    rng = random.Random(0)
    texts_df = make_df(
        spark,
        "text STRING",
        [(random_adversarial_text(rng),) for _ in range(5000)]
        + [("a < b [1] c|d \\ >",)],
    )
    escaped_df = texts_df.withColumn("escaped", escape(col("text"))).withColumn(
        "back", unescape(col("escaped"))
    )
    for text, escaped, unescaped in escaped_df.collect():
        assert unescaped == text and not re.search(
            r"</?s>|<\||\|>|\[/?INST\]|<<SYS>>", escaped
        )
    assert escaped == text


def test_formats_and_audits_example_conversation(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", "Wr"),
        (1, 1, 0, 3, "delta", None, "ong"),
        (1, 0, 0, 4, "edit", None, "Hello 😀"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hi <"),
        (1, 1, 0, 6, "delta", None, "Hi <"),
        (1, 1, 0, 7, "delta", None, "/s>"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
        (1, 2, 0, 10, "typing", None, "ignored"),
    ]
    formatted = format_chats(
        with_clashing_columns(
            make_df(spark, EVENTS_SCHEMA, events[::-1]), "part", "offset", "stands"
        )
    )
    plan = get_executed_plan(formatted)
    assert len(re.findall(r"\bExchange\b", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
    text = "<|user|>\nHello 😀</s>\n<|assistant|>\nHi <\\/s></s>\n"
    assert collect_sorted_rows(formatted) == [
        (1, 0, text, [{"start": 35, "length": 8}])
    ]
    transcript = "user\nHello 😀\nassistant\nHi </s>\n"
    assert collect_sorted_rows(audit_chats(formatted)) == [
        (1, 2, digest(transcript), 7, digest("Hi </s>"), len(text))
    ]


def test_resolve_messages_matches_sequential_event_replay(spark):
    rng = random.Random(0)
    kinds = ["message", "delta", "delta", "delta", "edit", "regenerate", "delete"]
    events = [
        (
            rng.randrange(40),
            rng.randrange(6),
            0,
            seq,
            rng.choice(kinds),
            "user",
            random_adversarial_text(rng),
        )
        for seq in range(1500)
    ]
    state = {}
    for conv_id, turn, _, _, kind, _, text in events:
        if kind != "delta":
            state[conv_id, turn] = None if kind == "delete" else text
        elif state.setdefault((conv_id, turn), "") is not None:
            state[conv_id, turn] += text
    delivered_events = rng.sample(events + events[:300], len(events) + 300)
    resolved = collect_sorted_rows(
        resolve_messages(make_df(spark, EVENTS_SCHEMA, delivered_events)),
        "conv_id",
        "turn",
        "text",
    )
    assert resolved == sorted(
        (*key, text) for key, text in state.items() if text is not None
    )


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    rng = random.Random(0)
    texts = [
        *(random_adversarial_text(rng) for _ in range(3 * TURNS_PER_PART)),
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
    ]
    turns = [
        (rng.choice(["user", "assistant", random_adversarial_text(rng), None]), text)
        for text in texts
    ]
    turn_indices = [*range(len(turns) - 2), None, None]
    events = [
        (None, turn_index, message_id, None, "message", *turn)
        for message_id, (turn_index, turn) in enumerate(zip(turn_indices, turns))
    ]
    formatted = format_chats(make_df(spark, EVENTS_SCHEMA, events))
    assert collect_sorted_rows(formatted, "part") == [(None,), (0,), (1,), (2,), (3,)]
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    formatted_length = sum(
        len(text) for text, in collect_sorted_rows(formatted, "text")
    )
    assert collect_sorted_rows(audit_chats(formatted)) == [
        (
            None,
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
            formatted_length,
        )
    ]


def test_handles_tied_sequence_numbers_and_empty_input(spark):
    events = [("delta", "user", "c"), ("delta", "user", "b"), ("edit", "user", "z")]
    tied_events = make_df(
        spark, EVENTS_SCHEMA, [(1, 0, 0, 5, *event) for event in events]
    )
    assert collect_sorted_rows(resolve_messages(tied_events), "text") == [("zbc",)]
    assert audit_chats(format_chats(tied_events.limit(0))).isEmpty()
