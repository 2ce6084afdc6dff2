"""Chat formatting: one training example per assistant turn, with everything before it as context.

A formatted turn is ``[INST] role [/INST]text</s>``. Texts cannot forge a marker: a
backslash in them becomes ``\\-`` and the three control strings become ``\\s``, ``\\i`` and
``\\j``, which ``unescape`` turns back exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "[INST] ", " [/INST]", "</s>"

# The backslash comes first: after it, every other backslash starts a replaced control string.
_ESCAPES = (("\\", "\\-"), ("</s>", "\\s"), ("[INST]", "\\i"), ("[/INST]", "\\j"))


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), _ESCAPES, F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    """The text that was given to ``escape``."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(_ESCAPES), text)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    parts = F.split(formatted, TURN_END)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ROLE_END, 1)
        return F.struct(
            unescape(F.substring(role, F.lit(len(ROLE_START) + 1), F.char_length(role))).alias("role"),
            unescape(F.substring_index(part, ROLE_END.strip(), -1)).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def trained_text(formatted: Column, loss_start: Column, loss_end: Column) -> Column:
    """What the loss mask covers, as it was before formatting."""
    return unescape(F.substring(formatted, loss_start + 1, loss_end - loss_start))


def expand_replies(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", reply_role: str = "assistant"
) -> DataFrame:
    """One row per assistant turn: (conversation, example, turns, formatted, loss_start, loss_end, last).

    ``formatted`` holds all turns up to that reply, and only the characters from
    ``loss_start`` up to ``loss_end`` are to be trained on. A conversation that does not end
    with a reply gets one more example with an empty mask, so that no turn is lost.
    ``example`` counts from 0, and ``last`` marks a conversation's longest example.

    Turns are ordered by number, null first; equal numbers by role and text, and repeated
    rows stay. Null roles and texts are empty. Rows without a conversation id
    and other columns are left out.
    """
    ordered = (
        turns.where(F.col(conversation).isNotNull())
        .select(
            F.col(conversation).alias("conversation"),
            F.struct(
                F.col(turn).alias("turn"),
                F.coalesce(F.col(role), F.lit("")).alias("role"),
                F.coalesce(F.col(text), F.lit("")).alias("text"),
            ).alias("row"),
        )
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    segments = F.transform("rows", lambda r: F.concat(F.lit(ROLE_START), escape(r.role), F.lit(ROLE_END), escape(r.text), F.lit(TURN_END)))
    count = F.size("rows")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (F.element_at("rows", i).role == reply_role) | (i == count))
    expanded = ordered.select("conversation", "rows", segments.alias("segments"), F.posexplode(ends).alias("example", "turns"))
    formatted = expanded.select(
        "conversation",
        "example",
        "turns",
        F.array_join(F.slice("segments", F.lit(1), F.col("turns")), "").alias("formatted"),
        (F.element_at("rows", F.col("turns")).role == reply_role).alias("reply"),
        F.char_length(escape(F.element_at("rows", F.col("turns")).text)).alias("length"),
        (F.col("turns") == count).alias("last"),
    )
    loss_end = F.char_length("formatted") - len(TURN_END)
    return formatted.select(
        F.col("conversation").alias(conversation),
        "example",
        "turns",
        "formatted",
        F.when(F.col("reply"), loss_end - F.col("length")).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        "last",
    )
