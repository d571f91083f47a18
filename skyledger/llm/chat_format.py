"""Conversations rendered as training text with a loss mask, in Spark expressions.

The rows of a conversation are collected as structs and sorted by turn; adjacent
turns of one role are merged into one block, and the blocks are concatenated:

    <|=role|>text<|turn|>text of the same role<|end|>

Texts and roles are escaped so that none of these marks can be forged: ``~``
becomes ``~0``, ``<`` becomes ``~1`` and ``>`` becomes ``~2``, so every ``<`` of the
output belongs to a mark.  Unescaping restores the text exactly.  The loss mask
lists the spans (1-based start, length; in characters of the output) of assistant
texts.

Nulls: a null text is empty, a null role is the role ``""``, and null turns come
first.  Turns with equal numbers are ordered by role, then text; repeated rows all
stay.  A conversation is one output string, so it must fit one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import chunks, let, totals_before

END, NEXT = "<|end|>", "<|turn|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1")), F.lit(">"), F.lit("~2"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("~2"), F.lit(">")), F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def _lead(turns: Column, turn: Column, i: Column) -> Column:
    """The marks before a turn's text: a turn of the role before it continues that block,
    any other one closes it and opens its own."""
    opened = F.concat(F.lit("<|="), turn["role"], F.lit("|>"))
    return F.when(i == 0, opened).when(_continues(turns, turn, i), F.lit(NEXT)).otherwise(F.concat(F.lit(END), opened))


def _continues(turns: Column, turn: Column, i: Column) -> Column:
    return F.coalesce(F.get(turns, i - 1)["role"] == turn["role"], F.lit(False))


def _spans(turns: Column, role: str) -> Column:
    """(start, length) in the output of each text of ``role``."""
    leads = F.transform(turns, lambda t, i: F.length(_lead(turns, t, i)))

    def placed(x: Column) -> Column:
        span = lambda t, i: F.when(t["role"] == escape(F.lit(role)), F.struct(
            (F.get(x["before"], i) + F.get(x["leads"], i) + 1).alias("start"), F.length(t["text"]).alias("length")))
        return F.filter(F.transform(turns, span), lambda s: s.isNotNull())

    sizes = F.transform(turns, lambda t, i: F.length(_lead(turns, t, i)) + F.length(t["text"]))
    return let(F.struct(leads.alias("leads"), totals_before(sizes).alias("before")), placed)


def format_conversations(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (the texts of ``role``),
    n_blocks.  ``turns`` has conv_id, turn, role and text; other columns are ignored."""
    turn = F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    parts = F.transform("turns", lambda t, i: F.concat(_lead(F.col("turns"), t, i), t["text"]))
    blocks = F.filter("turns", lambda t, i: ~_continues(F.col("turns"), t, i))
    return (
        turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.concat(F.array_join(parts, ""), F.lit(END)).alias("formatted"), _spans(F.col("turns"), role).alias("loss_spans"), F.size(blocks).alias("n_blocks"))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns held by formatted text: conv_id, turns (array of role, text), and
    loss_text, all text under the loss mask, unescaped and concatenated."""
    blocks = F.filter(F.split("formatted", F.lit(r"<\|end\|>")), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, 4, 1 << 30), "|>", 1)
        body = block.substr(F.length(role) + 6, F.length(block))
        return F.transform(F.split(body, r"<\|turn\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    def cut(spans: Column) -> Column:
        """The texts of neighbouring spans, cut from the stretch that holds them all."""
        first, last = spans[0]["start"], F.element_at(spans, -1)
        stretch = F.col("formatted").substr(first, last["start"] + last["length"] - first)
        return let(F.struct(stretch.alias("text"), first.alias("first")), lambda x: F.concat_ws("", F.transform(
            spans, lambda s: unescape(x["text"].substr(s["start"] - x["first"] + 1, s["length"])))))

    loss = F.transform(chunks(F.col("loss_spans")), cut)
    return formatted.select(
        "*", F.flatten(F.transform(blocks, turns)).alias("turns"), F.concat_ws("", loss).alias("loss_text")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from it: conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars, n_blocks."""
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), F.col("n_blocks").cast("long"),
    )
