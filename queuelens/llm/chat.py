"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.llm.expressions import extract_span_texts, cumulative_sum, span

MAX_TURN_INDEX = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Control tags for rendering each message as a `<turn>role<body>text<more>text</turn>` line."""

    begin: str = "<turn>"
    body: str = "<body>"
    more: str = "<more>"
    end: str = "</turn>"

    def __post_init__(self):
        # Tags of this form can't overlap, so concatenating text and a tag never creates another.
        tags = {tag for tag in astuple(self) if re.fullmatch(r"<[^<>\\]+>", tag)}
        if len(tags) != 4:
            raise ValueError("Control strings must be four different tags like <name>.")

    def escape(self, text: Column) -> Column:
        """Double every backslash, and insert one after the `<` of every control tag."""
        tag_pattern = "|".join(re.escape(tag[1:]) for tag in astuple(self))
        return F.regexp_replace(text, rf"\\|<(?={tag_pattern})", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training text.

    Returns `conv_id`, `part`, `text` and `loss_spans`, the code point ranges of the text from
    `trained_roles`. Consecutive turns with the same role are merged into one message. Each part
    covers `turns_per_part` turn numbers, so a very long conversation is distributed across rows and
    tasks; each part is a self-contained training text.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN_INDEX))
    turn = F.struct(
        turn_number.alias("number"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = (
        turns.select(
            "conv_id",
            F.floor(turn_number / turns_per_part).alias("part"),
            turn.alias("turn"),
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    messages = _merge_consecutive_roles(F.col("turns"))
    segments = F.flatten(
        F.transform(messages, lambda m: _build_segments(m, template, trained_roles))
    )
    segmented = parts.select("conv_id", "part", segments.alias("pieces"))
    return segmented.select(
        "conv_id",
        "part",
        F.array_join(F.transform("pieces", _render_segment), "").alias("text"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as structs of `role` and `text`."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, template.body, 1)
        role = template.unescape(F.substring_index(header, template.begin, -1))
        texts = F.split(
            F.substring_index(message, template.body, -1), re.escape(template.more)
        )
        return F.transform(
            texts,
            lambda escaped: F.struct(
                role.alias("role"), template.unescape(escaped).alias("text")
            ),
        )

    messages = F.array_remove(F.split(text, re.escape(template.end) + r"\n"), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(
        extract_span_texts(text, loss_spans),
        lambda escaped: ChatTemplate.unescape(escaped),
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts and hash each conversation's turns and loss text.

    A SHA-256 digest can't be combined from partial digests, so unlike formatting, this audit
    requires each conversation to fit in one row.
    """

    def concat_parts(field: str) -> Column:
        return F.array_join(F.col("parts")[field], "")

    parts = formatted.select(
        "conv_id",
        "part",
        parse_turns(F.col("text"), template).alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    part = F.struct("part", F.array_join(lines, "").alias("lines"), "loss")
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("lines"), 256).alias("turns_sha256"),
        F.length(concat_parts("loss")).cast("long").alias("loss_chars"),
        F.sha2(concat_parts("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_consecutive_roles(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages of `role` and `texts`."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"] == turn["role"]
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        new_texts = F.array(turn["text"])
        texts = F.when(
            is_same_role, F.concat(last_message["texts"], new_texts)
        ).otherwise(new_texts)
        message = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(preceding, F.array(message))

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, append_turn)


def _build_segments(
    message: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Build one segment per text in a message: the escaped text and its surrounding tags."""
    header = F.concat(
        F.lit(template.begin), template.escape(message["role"]), F.lit(template.body)
    )
    last_index = F.size(message["texts"]) - 1
    return F.transform(
        message["texts"],
        lambda text, i: F.struct(
            F.when(i == 0, header).otherwise(template.more).alias("before"),
            template.escape(text).alias("text"),
            F.when(i == last_index, template.end + "\n").otherwise("").alias("after"),
            message["role"].isin(*trained_roles).alias("trained"),
        ),
    )


def _render_segment(piece: Column) -> Column:
    return F.concat(piece["before"], piece["text"], piece["after"])


def _compute_loss_spans(segments: Column) -> Column:
    def to_loss_span(piece: Column, end_offset: Column) -> Column:
        text_end = end_offset - F.length(piece["after"])
        return F.when(
            piece["trained"], span(text_end - F.length(piece["text"]), text_end)
        )

    end_offsets = cumulative_sum(
        F.transform(segments, lambda piece: F.length(_render_segment(piece)))
    )
    return F.filter(
        F.zip_with(segments, end_offsets, to_loss_span), lambda s: s.isNotNull()
    )
