"""Convert multi-party dialogues into chat training examples from each participant's perspective.

Uses only built-in Spark functions. A typical dialogue needs one shuffle. Dialogues too long for a
single row are numbered using range partitioning, split into parts and joined to their participants.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equirank.llm.columns import sanitize_utf8
from equirank.operators.joins import apply_by_group_size, salted_join
from equirank.operators.ordering import with_position
from equirank.sources.workspace import checkpoint

SYSTEM_ROLE = "system"

_MESSAGE_FIELDS = ["unnumbered", "turn", "speaker", "content"]
_RENDERED_PARTS_PER_TASK = 2_000


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers. A message renders as `start`, role, newline, content, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers by inserting a space, so the text cannot open or close a message."""
        for marker in (self.start, self.end):
            pattern = f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            text = F.regexp_replace(text, pattern, " ")
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render each dialogue once per participant as the assistant, with the others as named users.

    `turns` must have `conv_id`, `turn`, `text` and `speaker_col`; other columns are ignored. The
    result has one row per `conv_id`, `perspective` and `part`. Dialogues are split into consecutive
    parts of `n_turns` turns, at most `turns_per_part`. `text` is the rendered part. `loss_spans` is
    its loss mask, covering the assistant's message contents and end markers as end-exclusive code
    point offsets. `turn_mask` is the equivalent per-message mask.

    The `system` speaker keeps that role and a null speaker becomes the user `unknown`; neither
    gets a perspective. Null text is treated as empty. Null turn numbers sort last, and ties are
    broken by speaker and text. Rows are deduplicated, and those with a null `conv_id` are dropped.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    messages = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_utf8(speaker_col).alias("speaker"),
        F.coalesce(sanitize_utf8("text"), F.lit("")).alias("content"),
    )
    perspectives = apply_by_group_size(
        messages,
        ["conv_id"],
        turns_per_part,
        small=_expand_short_dialogues,
        large=lambda df: _expand_long_dialogues(df, turns_per_part),
    )
    return _render(perspectives, template)


def _collect_sorted_messages() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_MESSAGE_FIELDS))).alias("messages")


def _expand_short_dialogues(messages: DataFrame) -> DataFrame:
    participants = F.filter(
        F.array_distinct("messages.speaker"), lambda name: name != SYSTEM_ROLE
    )
    dialogues = messages.groupBy("conv_id").agg(
        F.lit(0).cast("long").alias("part"), _collect_sorted_messages()
    )
    return dialogues.withColumn("perspective", F.explode(participants))


def _expand_long_dialogues(messages: DataFrame, turns_per_part: int) -> DataFrame:
    numbered = with_position(
        messages.distinct(), ["conv_id"], _MESSAGE_FIELDS, "position"
    )
    part = F.expr(f"position DIV {turns_per_part} AS part")
    parts = checkpoint(
        numbered.groupBy("conv_id", part).agg(_collect_sorted_messages())
    )
    speakers = numbered.filter(F.col("speaker") != SYSTEM_ROLE)
    participants = checkpoint(
        speakers.selectExpr("conv_id", "speaker AS perspective").distinct()
    )
    return salted_join(
        parts, participants, ["conv_id"], ["part"], _RENDERED_PARTS_PER_TASK
    )


def _render(perspectives: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_segment(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker.eqNullSafe(F.col("perspective"))
        name = F.regexp_replace(
            template.defused(F.nvl(speaker, F.lit("unknown"))), r"(?U)\s", "_"
        )
        role = F.when(is_assistant, "assistant").when(
            speaker == SYSTEM_ROLE, SYSTEM_ROLE
        )
        role = role.otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("header"),
            F.concat(template.defused(message["content"]), F.lit(template.end)).alias(
                "body"
            ),
            is_assistant.alias("own"),
        )

    def extend_mask(mask: Column, segment: Column) -> Column:
        start = mask["length"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        extended = F.array_append(
            mask["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["own"], extended).otherwise(mask["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    empty_mask = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    lines = F.transform(
        "segments", lambda s: F.concat(s["header"], s["body"], F.lit("\n"))
    )
    return perspectives.withColumn(
        "segments", F.transform("messages", build_segment)
    ).select(
        "conv_id",
        "perspective",
        "part",
        F.size("segments").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        F.aggregate("segments", empty_mask, extend_mask)["spans"].alias("loss_spans"),
        F.col("segments.own").alias("turn_mask"),
    )
