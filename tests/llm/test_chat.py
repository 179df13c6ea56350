"""Tests for conversation formatting and round trips. All turns and attachments are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, run_reference_sql
from tests.support import assert_same_rows, get_query_plan, rows
from wikilake.llm import chat
from wikilake.llm.tables import TABLES, read_table
from wikilake.session import create_local_df

TYPED_TURNS_SCHEMA = (
    f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<{chat.PART_SCHEMA}>"
)


def make_text_turns(spark, turns):
    records = (dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns)
    return create_local_df(spark, records, TABLES["conversations"])


def formatted(turns, **options):
    typed_turns = turns.withColumn("parts", chat.text_parts(col("text")))
    return chat.format_conversations(typed_turns, **options)


def assert_round_trip(turns, **options):
    audit = chat.audit_conversations(formatted(turns, **options))
    assert_same_rows(
        audit.toArrow(), run_reference_sql("conversation_audit", conversations=turns)
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "😀 <image>?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    assistant_parts.append({"text": "p. 1"})
    turns = [
        {"conv_id": 1, "turn": 1, "role": "assistant", "parts": assistant_parts},
        {"conv_id": 1, "turn": 0, "role": "user", "parts": user_parts},
    ]
    (row,) = chat.format_conversations(
        create_local_df(spark, turns, TYPED_TURNS_SCHEMA)
    ).collect()
    assert row.text == (
        "<turn>user<body><image>\n😀 <\\image>?\n<audio></turn>\n"
        "<turn>assistant<body>See\n<document>\np. 1</turn>\n"
    )
    assert [(item.type, item.uri, item.n_tokens) for item in row.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
    ]
    assert all(
        row.text.startswith(f"<{item.type}>", item.start) for item in row.attachments
    )
    assert [row.text[start : start + size] for start, size in row.loss_spans] == [
        "See",
        "p. 1",
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 553)


def test_null_unknown_and_invalid_parts_use_defaults(spark):
    parts = [
        None,
        {"type": "image", "width": -4},
        {"type": "audio", "seconds": float("nan")},
    ]
    parts.append({"type": "video"})
    turns = [{"turn": 0, "parts": parts}, {"turn": 1}, {"turn": 2, "parts": []}]
    (row,) = chat.format_conversations(
        create_local_df(spark, turns, TYPED_TURNS_SCHEMA)
    ).collect()
    assert row.text.startswith("<turn><body>\n<image>\n<audio>\n<document></turn>\n")
    assert ([item.n_tokens for item in row.attachments], row.n_turns) == (
        [1, 25, 256],
        3,
    )


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = Random(1)
    fragments = ["<turn>", "</turn>\n", "<body>", "<", "\\", "/turn>", "audio>", "$1"]

    def generate_injection():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    roles = ["assistant", "assistant", "user"]
    turns = [
        (n // 4, n, rng.choice([*roles, generate_injection()]), generate_injection())
        for n in range(800)
    ]
    assert_round_trip(make_text_turns(spark, turns))


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    turns = [
        (1, i % 3, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    turns += [
        (1, None, None, "first"),
        (None, 0, "user", "a"),
        (None, 0, "assistant", "b"),
    ]
    colliding_columns = {
        name: lit("x") for name in ("start", "segment", "tie", "loss_spans")
    }
    assert_round_trip(make_text_turns(spark, turns).withColumns(colliding_columns))


def test_large_conversation_is_formatted_in_bounded_segments(strained):
    turns = make_text_turns(
        strained, [(1, n, "assistant", f"turn {n}") for n in range(300)]
    )
    segments = rows(formatted(turns, segment_chars=400), "segment", "text")
    assert len(segments) > 20 and all(len(text) < 450 for _, text in segments)
    assert_round_trip(turns, segment_chars=400)


def test_long_conversations_are_streamed_and_match_reference_digests(spark):
    lengths = {1: 400, None: 300, 2: 3}
    roles = ("user", "assistant")
    records = (
        (conv_id, turn, roles[turn % 2], f"é😀 </turn> {conv_id} {turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    )
    turns = make_text_turns(spark, records)
    audit = chat.audit_conversations(formatted(turns, segment_chars=100))
    assert "MapInArrow" in get_query_plan(audit)
    assert_same_rows(
        audit.toArrow(), run_reference_sql("conversation_audit", conversations=turns)
    )


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample):
    turns = read_table(spark, sample, "conversations")
    assert_round_trip(turns)
    plan = get_query_plan(chat.audit_conversations(formatted(turns)), "simple")
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
