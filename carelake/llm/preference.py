"""Preference pairs for training from human or model feedback.

Two versions of a conversation, one chosen and one rejected, usually share
their first turns. The longest common run of turns is rendered once as the
prompt; what follows in each version is rendered as a completion, with the
character spans that a trainer should learn from (the assistant's words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, FOOTER = "<|{role}|>\n", "<|end|>\n"
_SPANS = "struct<at:int,spans:array<struct<start:int,length:int>>>"


def _turns(side: str) -> Column:
    """The distinct turns of one version, in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(F.when(F.col("_side") == side, turn)))


def _head(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(FOOTER))), "")


def _learned_spans(turns: Column, role: str) -> Column:
    """Start and length, in characters of the rendered turns, of what ``role``
    says, end marker included."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        length = F.length(turn["text"]) + len(FOOTER)
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length).alias("at"), spans.alias("spans")).cast(_SPANS)

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_SPANS)
    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation in either table (conv_id, turn, role, text).

    Returns conv_id, n_prompt_turns, prompt, and for each version its completion
    and the ``learned_role`` spans in it. Repeated rows count once; several rows
    for one turn follow each other by role and text; null roles and texts count
    as empty and null turns come first. Equal versions give two empty
    completions, and a version that is missing gives an empty one. Rows without
    conv_id belong to no conversation and are left out; other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    sides = [df.select(*columns).withColumn("_side", F.lit(side))
             for df, side in ((chosen, "chosen"), (rejected, "rejected"))]
    both = (sides[0].unionByName(sides[1]).where(F.col("conv_id").isNotNull())
            .groupBy("conv_id").agg(_turns("chosen").alias("_chosen"), _turns("rejected").alias("_rejected")))
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    split = both.withColumn("n_prompt_turns", F.when(differs == 0, F.size("_chosen")).otherwise(differs - 1).cast("int"))

    def rest(side: str) -> Column:
        return F.slice(F.col(side), F.col("n_prompt_turns") + 1, F.size(side))

    return split.select(
        "conv_id", "n_prompt_turns", _rendered(F.slice("_chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        _rendered(rest("_chosen")).alias("chosen"), _learned_spans(rest("_chosen"), learned_role).alias("chosen_spans"),
        _rendered(rest("_rejected")).alias("rejected"),
        _learned_spans(rest("_rejected"), learned_role).alias("rejected_spans"))
