"""Conversation repair against a search through all edits, on chat turns made up here."""

import hashlib
import heapq
import random
import re

import pytest

from carelake.llm.conversation_repair import conversation_digests, repair_conversations

WORDS = re.compile(r"[^\x20\x09-\x0D]")


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        marks = WORDS.findall(text)
        out.append("b" if not marks else "d" if (role, text) in seen else "t" if marks[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def cheapest(turns):
    """All edits in the order of cost, then initials, until one gives a sound conversation."""
    faults, heap = faults_of(turns), [(0, "", 0, ())]
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        initials = "".join((role or "?")[0] for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out))
            if faults[i] in "t-":
                role, text = turns[i]
                extra = 3 * (faults[i] == "t")
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, (*out, (new, text))))


def conversations():
    rng = random.Random(3)
    texts = ["Hi.", "Why?", "é!", "So", " ", "", "No. \n", "\t", "Yes!", "Fine.", "Well"]
    for _ in range(150):
        turns = [(t, rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""]), rng.choice(texts))
                 for t in sorted(rng.sample(range(9), rng.randrange(1, 6)))]
        yield turns + turns[:1] * rng.randrange(2)


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_equals_a_search_through_all_edits(spark, block_rows):
    convs = {i: sorted(turns) for i, turns in enumerate(conversations())}
    convs[1000] = [(None, None, "Hi."), (None, "user", None), (4, "assistant", "Yes.")]
    rows = [(i, *turn, "x") for i, turns in convs.items() for turn in turns] + [(None, 1, "user", "lost.", "x")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, `place` string")
    repair = repair_conversations(table, block_rows)
    summary = {r.conv_id: r for r in repair.summary.collect()}
    digests = {r.conv_id: r.digest for r in conversation_digests(repair.turns).collect()}
    assert summary.keys() == convs.keys()
    for i, turns in convs.items():
        said, r = [(role or "", text or "") for _, role, text in turns], summary[i]
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [(role or "?")[0] for role, _ in said]
        cost, audit, text = cheapest(said)
        faults = faults_of(said)
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            max(numbers) - min(numbers) + 1 - len(numbers), *map(faults.count, "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), said
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversation_and_empty_table(spark):
    # Every third turn is missing, in one conversation that spans many blocks.
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000) if i % 3]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = repair_conversations(table, 100).summary.first()
    again = repair_conversations(table).summary.first()
    assert (row.gaps, row.cost, row.audit) == (999, again.cost, again.audit)
    assert len(row.audit.replace("I", "")) == 2000
    empty = repair_conversations(table.limit(0))
    assert empty.summary.count() == empty.turns.count() == 0


def test_many_conversations_lose_no_row(spark):
    # One task hands on far more rows than fit one table of its output.
    table = spark.range(11_000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'Hi.' AS text").coalesce(1)
    repair = repair_conversations(table)
    assert repair.summary.where("cost = 3 AND audit = 'KI'").count() == 11_000
    assert repair.turns.count() == 22_000
    alike = hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    assert conversation_digests(repair.turns).where(f"digest = '{alike}'").count() == 11_000
