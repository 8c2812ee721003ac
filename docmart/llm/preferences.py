"""Training pairs from a preferred and a rejected conversation.

The turns that both begin with are rendered once, as the prompt. What each goes on with is its completion, in
segments that say whether a model should learn them: the assistant's words and the mark that ends its turn are
learnt, everything else is masked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``start``, its role, ``header_end``, its text, ``end``."""

    start: str = "<|im_start|>"
    header_end: str = "\n"
    end: str = "<|im_end|>\n"

    def segments(self, turns: Column, learnt_role: str) -> Column:
        """The turns as ``(text, learn)`` segments, a header and a body for each."""
        def one(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(""))
            head = F.concat(F.lit(self.start), role, F.lit(self.header_end))
            body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(self.end))
            return F.array(F.struct(head.alias("text"), F.lit(False).alias("learn")),
                           F.struct(body.alias("text"), (role == learnt_role).alias("learn")))

        return F.flatten(F.transform(turns, one))


def conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, turns)``: the turns of each conversation in order of ``turn``, repeated rows once.

    A turn without a number comes first; turns with the same number are ordered by role and text.
    """
    listed = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(id_col).agg(
        F.transform(listed, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with alike; a NULL role or text equals another NULL."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def format_pairs(pairs: DataFrame, *, template: ChatTemplate = ChatTemplate(), learnt_role: str = "assistant",
                 id_col: str = "conv_id") -> DataFrame:
    """Each pair's id, ``shared_turns``, ``prompt``, ``chosen`` and ``rejected`` segments, and ``usable``.

    ``pairs`` has columns ``chosen`` and ``rejected``, both lists of turns ``(role, text)``. Prompt and segments
    joined give back each whole conversation. A pair is usable if both completions hold something to learn, so not
    if one conversation is NULL, empty, or the beginning of the other. Repeated rows and NULL ids stay; other
    columns are not read.
    """
    empty = F.array().cast(TURNS)
    sides = pairs.select(id_col, F.coalesce(F.col("chosen").cast(TURNS), empty).alias("a"), F.coalesce(F.col("rejected").cast(TURNS), empty).alias("b"))
    shared = sides.withColumn("shared_turns", common_turns(F.col("a"), F.col("b")))
    rest = lambda turns: F.filter(turns, lambda _, i: i >= F.col("shared_turns"))
    first = F.filter("a", lambda _, i: i < F.col("shared_turns"))
    written = shared.select(
        id_col, "shared_turns",
        F.array_join(F.transform(template.segments(first, learnt_role), lambda s: s["text"]), "").alias("prompt"),
        template.segments(rest("a"), learnt_role).alias("chosen"), template.segments(rest("b"), learnt_role).alias("rejected"))
    learns = lambda side: F.exists(side, lambda s: s["learn"])
    return written.withColumn("usable", learns("chosen") & learns("rejected"))
