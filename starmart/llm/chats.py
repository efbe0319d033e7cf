"""Chat training texts from an event log: streamed deltas, edits and regenerations folded into final messages.

The log has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``. A ``delta`` appends to its
turn's message, an ``edit`` replaces the text so far, a ``regenerate`` discards it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>\n"
#: Characters that begin control strings of this and other chat templates, with their escapes.
ESCAPES = {r"<(?=\||/?s>|</?SYS>>)": ("<", "&lt;"), r"\[(?=/?INST\])": ("[", "&lbr;")}
LINE_END = ("\n", "&nl;")


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back exactly."""
    text = F.regexp_replace(text, r"&(?=(amp|lt|lbr|nl);)", "&amp;")
    for pattern, (_, escape) in ESCAPES.items():
        text = F.regexp_replace(text, pattern, escape)
    return text


def unescaped(text: Column) -> Column:
    for char, escape in [*ESCAPES.values(), LINE_END, ("&", "&amp;")]:
        text = F.replace(text, F.lit(escape), F.lit(char))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of each ``turn`` of each conversation.

    Turns fold independently, so a conversation that holds much of the log is spread over tasks. A
    null text counts as empty, a turn without any role has an empty one; the last role given counts.
    Events of equal ``seq`` apply in the order edit, delta, then by text. Rows with a null
    ``conv_id`` or ``turn`` form a conversation or turn of their own.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", (F.col("kind") != "edit").alias("later"), F.coalesce("text", F.lit("")).alias("text"), "kind")
    turns = events.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        F.max(F.when(resets, F.col("seq"))).alias("reset"),
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
    )
    current = F.filter("events", lambda e: (F.col("reset").isNull() | (e["seq"] >= F.col("reset"))) & (e["kind"] != "regenerate"))
    return turns.select("conv_id", "turn", "role", F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"))


def format_chats(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One ``formatted`` text per conversation, and ``loss``: where in it the texts to learn stand.

    Turns are marked and in order. Control strings inside texts are escaped reversibly. ``loss`` has
    the start (from 0) and length in characters of every ``learn_role`` text, in order.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_END[1])), F.lit("\n"))
    parts = messages.select("conv_id", "turn", (F.col("role") == learn_role).alias("learn"), head.alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("whole", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head")
    span = F.struct(start.alias("start"), F.length("body").alias("length"))
    parts = parts.select("conv_id", "turn", "whole", F.when(F.col("learn"), span).alias("span"))
    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "whole", "span"))).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join("turns.whole", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``, unescaped."""
    turns = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.replace(turn, F.lit(START), F.lit("")), "\n", 1)
        text = F.substr(turn, F.length(role) + F.lit(len(START) + 2))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, parse)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, one after another."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")
