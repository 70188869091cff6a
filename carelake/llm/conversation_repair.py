"""Conversations brought back into shape with the fewest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant having the last word. Broken ones are parsed
with a grammar that also derives faulty turns, each at a price: what to keep,
rename, delete or insert is the cheapest parse.

The grammar is in Chomsky normal form. Its nonterminals [p, q] derive every
stretch of turns that leads from place p of a conversation to place q, by the
rules [p, r] -> [p, q] [q, r]. Since these are closed under joining, the best
parse of a span is the same wherever it is split, so one split per span is
enough, and long conversations can be parsed in pieces by several tasks.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby, islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.tables import stored

# Places in a conversation: its start, after the system turn, after a user
# turn, after an assistant turn. By role initial, where each place leads.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
SOUND_NEIGHBOURS = ("su", "ua", "au")

RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

_SPACE = " \t\n\x0b\f\r"
_CELLS = "array<struct<start:int,stop:int,cost:long,audit:string>>"
_COUNTS = "blank long, duplicate long, truncated long, illegal long"

# A cell of the chart: for every nonterminal that derives the span, its
# cheapest edits, as (cost, initials of the edits); equal costs go by initials.
Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in FOLLOWS:
            if (q, r) in right:
                more, rest = right[q, r]
                best = (cost + more, audit + rest)
                if (p, r) not in out or best < out[p, r]:
                    out[p, r] = best
    return out


def _insertions() -> Cell:
    """What inserted turns alone derive, any number of them."""
    none: Cell = {(p, p): (0, "") for p in FOLLOWS}
    one = none | {(p, q): (INSERT, "I") for p, after in FOLLOWS.items()
                  for role, q in after.items() if role in ROLES}
    return reduce(_joined, [one] * len(FOLLOWS))


INSERTIONS = _insertions()


@lru_cache(maxsize=1024)
def _turn_cell(initial: str, fault: str) -> Cell:
    """What one turn derives, with insertions on both sides."""
    cell: Cell = {(p, p): (DELETE, "D") for p in FOLLOWS}
    if fault not in (BLANK, DUPLICATE):
        extra = UNFINISHED if fault == TRUNCATED else 0
        for p, after in FOLLOWS.items():
            cell |= {(p, after[role]): (RENAME + extra, "R") for role in ROLES if role in after}
            if initial in after:
                cell[p, after[initial]] = (extra, "K")
    return _joined(_joined(INSERTIONS, cell), INSERTIONS)


def _parsed(initials: str, faults: str) -> Cell:
    """The cell of a whole stretch of turns, from short spans to long ones."""
    cells = [_turn_cell(*turn) for turn in zip(initials, faults)]
    while len(cells) > 1:
        pairs = [_joined(*cells[i:i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs):]
    return cells[0]


# Most conversations are short and look alike.
_parsed_short = lru_cache(maxsize=1 << 14)(_parsed)


def _illegal(initials: str) -> int:
    return sum(initials[i:i + 2] not in SOUND_NEIGHBOURS for i in range(len(initials) - 1))


def _pieces(block: pd.DataFrame) -> pd.DataFrame:
    """Parses the turns of each conversation that stand in one block."""
    rows = []
    for conv_id, turns in groupby(block.sort_values("place").itertuples(), lambda t: t.conv_id):
        turns = list(turns)
        initials, faults = "".join(t.initial for t in turns), "".join(t.fault for t in turns)
        cell = (_parsed_short if len(turns) <= 16 else _parsed)(initials, faults)
        found = Counter(faults)
        rows.append((conv_id, turns[0].place, initials, [(*span, *best) for span, best in cell.items()],
                     found[BLANK], found[DUPLICATE], found[TRUNCATED], _illegal(initials)))
    return pd.DataFrame(rows, columns=["conv_id", "place", "initials", "cells", "blank", "duplicate",
                                       "truncated", "illegal"])


def _tables(rows: Iterable[tuple], columns: list[str], size: int = 10_000) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


class _Step(NamedTuple):
    cost: int
    audit: str
    came_from: int


def _cheapest_path(cells: list[Cell]) -> list[tuple[int, int]]:
    """The nonterminal that each piece takes in the cheapest whole parse."""
    best = [{START: _Step(0, "", START)}]
    for cell in cells:
        steps: dict[int, _Step] = {}
        for (p, q), (cost, audit) in cell.items():
            if p in best[-1]:
                step = _Step(best[-1][p].cost + cost, best[-1][p].audit + audit, p)
                if q not in steps or step < steps[q]:
                    steps[q] = step
        best.append(steps)
    at = min((p for p in COMPLETE if p in best[-1]), key=lambda p: best[-1][p])
    path = []
    for steps in reversed(best[1:]):
        path.append((steps[at].came_from, at))
        at = path[-1][0]
    return path[::-1]


def _chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Picks the edits of every piece, given each conversation's pieces in order."""
    def rows() -> Iterator[tuple]:
        pieces = chain.from_iterable(batch.itertuples() for batch in batches)
        for conv_id, group in groupby(pieces, lambda p: p.conv_id):
            group = list(group)
            cells = [{(c["start"], c["stop"]): (c["cost"], c["audit"]) for c in p.cells} for p in group]
            step, before = 0, ""
            for piece, cell, span in zip(group, cells, _cheapest_path(cells)):
                cost, audit = cell[span]
                seam = _illegal(before[-1:] + piece.initials[:1])
                yield (conv_id, piece.place, piece.initials, span[0], step, cost, audit,
                       piece.blank, piece.duplicate, piece.truncated, piece.illegal + seam)
                step, before = step + len(audit), piece.initials
    return _tables(rows(), ["conv_id", "place", "initials", "start", "step", "cost", "audit", "blank",
                            "duplicate", "truncated", "illegal"])


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit: the turn it takes and the role it gives, where it does."""
    def rows() -> Iterator[tuple]:
        for piece in chain.from_iterable(batch.itertuples() for batch in batches):
            at, turn = piece.start, 0
            for step, edit in enumerate(piece.audit, piece.step):
                role = None
                if edit != "D":
                    role = piece.initials[turn] if edit == "K" else next(r for r in ROLES if r in FOLLOWS[at])
                    at = FOLLOWS[at][role]
                yield (piece.conv_id, step, edit, None if edit in "KD" else ROLES[role],
                       None if edit == "I" else piece.place + turn)
                turn += edit != "I"
    for table in _tables(rows(), ["conv_id", "step", "edit", "new_role", "place"]):
        yield table.astype({"place": "Int64"})


class Repair(NamedTuple):
    """``summary``: one row per conversation with its faults, the cost and the
    edits. ``turns``: the repaired conversations (conv_id, step, edit, role,
    text), in the order of ``step``."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(conversations: DataFrame, block_rows: int = 4096) -> Repair:
    """Finds and carries out the cheapest repair of every conversation.

    Takes conv_id, turn, role and text; other columns are ignored. Turns go by
    number, null first, then by role and text; null roles and texts count as
    empty, and rows without conv_id are left out. A turn's first fault counts:
    blank, duplicate (role and text stood earlier in the conversation) or
    truncated (doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate turns
    are deleted. Deleting costs 4, renaming to user or assistant 3, inserting an
    empty turn 3, and keeping a truncated turn 3 more. Of equally cheap repairs
    the one whose edits (``audit``: Keep, Rename, Delete, Insert by their
    initials) come first in the alphabet is taken. ``gaps`` counts the turn
    numbers missing between a conversation's first and last, and ``illegal`` the
    neighbouring turns whose roles don't follow each other in a sound conversation.

    Turns are parsed in blocks of ``block_rows``, so a conversation of any length
    is shared by several tasks; only the edits' initials of one conversation
    must fit one task.
    """
    key = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    turns = stored(
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartitionByRange(*key).sortWithinPartitions(*key)
        .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    first = (turns.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest"))
             .agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first")))
    words = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(words == "", BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.right(words, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND))
    # Turns without a role still take one character of the initials.
    initial = F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1)))
    marked = turns.join(first, "place", "left").select(
        "conv_id", "place", initial.alias("initial"), fault.alias("fault"),
        F.floor(F.col("place") / block_rows).alias("block"))

    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    pieces = marked.groupBy("block").applyInPandas(
        _pieces, f"{conv_id}, place long, initials string, cells {_CELLS}, {_COUNTS}")
    chosen = stored(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(
        _chosen, f"{conv_id}, place long, initials string, start int, step long, cost long, audit string, {_COUNTS}"),
        "chosen-edits")

    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "audit")))
    summary = numbers.join(chosen.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(in_order["audit"], "").alias("audit")), "conv_id")

    edits = (chosen.repartition("conv_id", "place")
             .mapInPandas(_edits, f"{conv_id}, step long, edit string, new_role string, place long")
             .where("edit != 'D'"))
    repaired = edits.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(summary, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines in the order of
    ``step``, as conv_id and digest. Turns are read one after the other, so no
    conversation is held in memory as a whole."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            lines = chain.from_iterable(batch.itertuples() for batch in batches)
            for conv_id, group in groupby(lines, lambda t: t.conv_id):
                digest = hashlib.sha256()
                for i, turn in enumerate(group):
                    digest.update(f"{chr(10) if i else ''}{turn.role}:{turn.text}".encode())
                yield conv_id, digest.hexdigest()
        return _tables(rows(), ["conv_id", "digest"])

    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return (turns.select("conv_id", "step", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "step").mapInPandas(digests, f"{conv_id}, digest string"))
