"""Format pairs of chosen and rejected conversations for preference training.

Both conversations usually open with the same turns.  Their longest common run of
opening turns is rendered once, as the prompt; what is left of each is rendered as a
completion, with the spans that a loss may count: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "<|{}|>\n", "<|end|>\n"
ANSWERS = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, an array of (turn, role, text) in order.

    Turns without a number come first; repeated turns stay, in the order of role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def common_turns(a: Column, b: Column) -> Column:
    """How many opening turns two conversations share, by role and text."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(
        F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: (x["role"] == y["role"]) & (x["text"] == y["text"])
    )
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit(END))


def render(turns: Column) -> Column:
    """The text of some turns, each as ``<|role|>``, its text and ``<|end|>``."""
    return F.array_join(F.transform(turns, _rendered), "")


def answer_spans(turns: Column) -> Column:
    """Where the assistant's texts and end marks lie in the rendered turns, in code points."""
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        start = state["at"] + F.length(turn["role"]) + len(HEAD.format(""))
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        spans = F.when(turn["role"] == ANSWERS, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations, given as the arrays ``chosen`` and ``rejected``.

    Returns ``conv_id``, ``prompt_turns``, ``prompt``, and for both sides the completion and
    its ``_mask``, the spans that count for the loss.  Where one conversation
    only goes on from the other, the shorter side's completion is empty; of two equal
    ones both are, so that a reader can tell them by their empty masks.
    """
    shared = pairs.select("conv_id", "chosen", "rejected", common_turns(F.col("chosen"), F.col("rejected")).alias("prompt_turns"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return shared.select(
        "conv_id",
        "prompt_turns",
        render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *(column for side in ("chosen", "rejected") for column in (render(rest(side)).alias(side), answer_spans(rest(side)).alias(f"{side}_mask"))),
    )
