"""Tests for chat formatting and round-trip parsing. All conversations are synthetic test data."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table, with_conflicting_columns
from tests.support import get_physical_plan, collect_rows
from vetload.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    parse_chat,
)

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = "<s> </s> [INST] [/INST] [MORE] [ROLE] [TEXT] [REPLY] [ < & # &# &#91; &#38; 60; INST] s> 😀 \n".split(
    " "
)


def test_merges_consecutive_same_role_messages_and_limits_loss_spans_to_replies(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi 😀"),
        ("user", "[INST]?"),
        ("assistant", "Yes"),
        ("assistant", None),
    ]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate(
            [*messages, ("tool", "42"), ("assistant", "</s>")]
        )
    ]
    chats_df = format_chats(
        with_conflicting_columns(
            table(spark, SCHEMA, reversed(rows)), "message", "stretch", "loss_spans"
        )
    )
    (chat,) = chats_df.collect()
    assert chat.text == (
        "<s>[SYS]Be brief[/SYS][INST]Hi 😀[MORE]&#91;INST]?[/INST][REPLY]Yes[MORE]</s>"
        "[ROLE]tool[TEXT]42[/ROLE][REPLY]&#60;/s></s>"
    )
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == [
        "Yes",
        "",
        "&#60;/s>",
    ]
    assert "Python" not in get_physical_plan(chats_df)


@pytest.mark.parametrize("segment_rows", [1024, 4])
def test_adversarial_conversations_round_trip(spark, segment_rows):
    rng = random.Random(9)
    roles = ["user", "assistant", "assistant", "system", None, "", "[TEXT]&#60;"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))))
            for _ in range(length)
        ]
        for conv_id, length in [
            (None, 3),
            (-2, 300),
            *enumerate(rng.choices(range(1, 9), k=80)),
        ]
    }
    chats[0] = [("assistant", "long & " * 200_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in chats.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)

    expected = []
    for conv_id, messages in chats.items():
        transcript = "".join(
            f"{role or ''}\n{text}\n" for role, text in messages
        ).encode()
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    digests_df = compute_chat_digests(
        with_conflicting_columns(table(spark, SCHEMA, rows), "lines", "_group_0"),
        segment_rows=segment_rows,
    )
    assert collect_rows(digests_df.drop("formatted_chars")) == expected


def test_order_is_deterministic_for_ties_duplicates_and_null_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
        (1, 2, "user", None),
        (1, -1, "user", "y"),
    ]
    (messages,) = (
        format_chats(table(spark, SCHEMA, rows))
        .select(parse_chat(F.col("text")))
        .first()
    )
    assert [message.text for message in messages] == ["y", "", "b", "b", "z"]


def test_segments_respect_row_limit_with_duplicate_turn_numbers(spark):
    rows = [(1, turn, "user", "x") for turn in [*range(50), *[7] * 45]]
    segments_df = format_chats(table(spark, SCHEMA, rows), segment_rows=10).orderBy(
        "segment"
    )
    sizes_df = segments_df.select(F.size(parse_chat(F.col("text"))))
    assert [size for (size,) in sizes_df.collect()] == [10] * 9 + [5]


@pytest.mark.parametrize("segment_rows", [1, 7])
def test_concatenated_segments_match_unsegmented_text_for_any_turn_numbering(
    spark, configure, segment_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(10)
    messages = [
        (rng.choice(["user", "assistant", "assistant", None]), rng.choice(FRAGMENTS))
        for _ in range(70)
    ]
    rows = [
        (conv_id, turn * (conv_id or 0), *message)
        for conv_id in (None, 1, 5000)
        for turn, message in enumerate(messages)
    ]
    rows = table(spark, SCHEMA, rows)

    def concat_segments(**options: int) -> dict:
        chats = {}
        for row in sorted(
            format_chats(rows, **options).collect(), key=lambda row: row.segment
        ):
            text, spans = chats.get(row.conv_id, ("", []))
            spans += [
                (len(text) + start, len(text) + end) for start, end in row.loss_spans
            ]
            chats[row.conv_id] = text + row.text, spans
        return chats

    assert concat_segments(segment_rows=segment_rows) == concat_segments()
    assert collect_rows(
        compute_chat_digests(rows, segment_rows=segment_rows)
    ) == collect_rows(compute_chat_digests(rows))


def test_short_conversation_with_sparse_turn_numbers_is_one_segment(spark):
    rows = [
        (1, -5000, "user", "a"),
        (1, 1023, "user", "b"),
        (1, 1024, "assistant", "c"),
        (1, 2**62, "assistant", "d"),
    ]
    chats_df = format_chats(table(spark, SCHEMA, [*rows, (1, None, "user", "e")]))
    assert collect_rows(chats_df, "text") == [
        ("<s>[INST]a[MORE]b[/INST][REPLY]c[MORE]d</s>[INST]e[/INST]",)
    ]


def test_null_turns_sort_last_in_segmented_conversation(spark):
    rows = [(1, turn, "user", str(turn)) for turn in [None, *range(5)]]
    segments_df = format_chats(table(spark, SCHEMA, rows), segment_rows=3).orderBy(
        "segment"
    )
    segment_texts = [
        texts
        for (texts,) in segments_df.select(parse_chat(F.col("text"))["text"]).collect()
    ]
    assert segment_texts == [["0", "1", "2"], ["3", "4", "None"]]


def test_empty_input_returns_no_chats(spark):
    assert compute_chat_digests(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("joint", ["\n", "[INST]", "<<MORE>>"])
def test_rejects_template_that_cannot_round_trip(joint):
    with pytest.raises(ValueError):
        ChatTemplate(joint=joint)
