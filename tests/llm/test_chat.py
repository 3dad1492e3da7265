"""Round-trip tests for chat formatting. All chat turns here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from queuelens.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)
from tests.llm.corpora import index_by, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_turns_with_same_role(session):
    turns = [
        (1, 2, "assistant", "b😀"),
        (1, 0, "user", "</turn>"),
        (1, 3, "assistant", "c\\"),
    ]
    row = format_conversations(make_df(session, turns, TURNS_SCHEMA)).first()
    assert row.text == (
        "<turn>user<body><\\/turn></turn>\n<turn>assistant<body>b😀<more>c\\\\</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["b😀", "c\\\\"]


def test_adversarial_and_long_texts_round_trip(session):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<body>",
        "<more>",
        "\\",
        "<",
        "turn>",
        "\n",
        "\r",
        "😀",
        "$1",
        "a",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + conv_id % 12)
        ]
        for conv_id in range(150)
    }
    conversations[999] = [("assistant", "long \\ " * 100_000), ("user", "")]
    turns = [
        (conv_id, i, *turn)
        for conv_id, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(turns)
    formatted = format_conversations(
        make_df(session, turns, TURNS_SCHEMA), turns_per_part=5
    )
    digests = index_by("conv_id", compute_conversation_digests(formatted))
    assert digests.keys() == conversations.keys()
    for conv_id, conv in conversations.items():
        loss_text = "".join(text for role, text in conv if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv)
        assert digests[conv_id][1:5] == (
            len(conv),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_handles_nulls_ties_and_duplicate_rows(session):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, -3, None, None),
    ]
    parts = format_conversations(make_df(session, turns, TURNS_SCHEMA)).orderBy("part")
    parsed_turns = [
        tuple(turn)
        for row in parts.select(parse_turns(F.col("text"))).collect()
        for turn in row[0]
    ]
    assert parsed_turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_splits_long_conversation_into_parts(session):
    turns = [(1, i, "user", "hi") for i in range(2500)]
    parts = index_by(
        "part", format_conversations(make_df(session, turns, TURNS_SCHEMA))
    )
    assert {part: row.text.count("hi") for part, row in parts.items()} == {
        0: 1000,
        1: 1000,
        2: 500,
    }


def test_empty_input(session):
    assert (
        compute_conversation_digests(
            format_conversations(make_df(session, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ChatTemplate(more="<turn>")
    with pytest.raises(ValueError):
        ChatTemplate(begin="###")
