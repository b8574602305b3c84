"""Conversation repairs against a search through all edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from corolla.llm import conversations
from corolla.llm.conversations import repair_summary, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string, edit string, fault string, cost int"
LEGAL = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = (role or "", text or "")
        body = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if said in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add(said)
    return found


def plain_repair(turns):
    """The cheapest edits of up to four turns, by trying all with at most one insertion at each place and two at the end."""
    faults = faults_of(turns)
    best = None

    def go(i, cost, edits, kept):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns):
            if LEGAL.fullmatch("".join(r[:1] or "?" for r, _ in kept)):
                best = min(best or (cost, edits, kept), (cost, edits, kept), key=lambda x: x[:2])
        else:
            _, role, text = turns[i]
            go(i + 1, cost + 2, edits + "D", kept)
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                go(i + 1, cost + more, edits + "K", kept + [(role or "", text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + more + 1, edits + "R", kept + [(new, text)])
        if len(edits) - edits.count("I") == i and edits[-1:] != "I" or i == len(turns) and edits[-2:] != "II":
            for new in ("user", "assistant"):
                go(i, cost + 5, edits + "I", kept + [(new, "")])

    go(0, 0, "", [])
    return best


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = {t[0] for t in turns if t[0] is not None}
    faults = faults_of(turns)
    cost, audit, kept = plain_repair(turns)
    initials = [(t[1] or "")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def random_conversations(n, most):
    rng = random.Random(n)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "a b. \n", " \t", "", None, "Ünd dann?", "Ok.", "So.", "One.", "Two."]
    return {i: [(rng.choice([None, 1, 2, 3, 5, 8, 9]), rng.choice(roles), rng.choice(texts))
                for _ in range(rng.randint(1, most))] for i in range(n)}


@pytest.mark.parametrize("held", [8_000_000, 200])
def test_cheapest_repair(spark, held, monkeypatch):
    monkeypatch.setattr(conversations, "HELD_BYTES", held)
    talks = random_conversations(250, 5)
    rows = [(i, *turn, "x", "y", 1) for i, turns in talks.items() for turn in turns] + [(None, 1, "user", "Hello.", "x", "y", 1)]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r[0]: tuple(r[1:]) for r in repair_summary(df).collect()}
    assert got.pop(None)[5:7] == (2, "D")
    assert got == {i: expected(turns) for i, turns in talks.items()}
    assert repair_summary(df.limit(0)).count() == 0


def test_long_conversation_in_small_parts(monkeypatch):
    monkeypatch.setattr(conversations, "HELD_BYTES", 4_000)
    turns = [(7, i, None, ("user", "assistant")[i % 2], f"Text {i}.", None) for i in range(70_001)]
    edits = "".join(t[6] for t in conversations._repair(iter(turns)))
    assert len(edits) == 70_001 and edits.count("D") == 1 and edits.count("K") + edits.count("R") == 70_000


def test_repaired_turns(spark):
    talk = [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "user", "Hi."), (1, 5, "tool", "Hello!")]
    got = repaired_turns(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.role, r.old_role, r.fault, r.edit) for r in got] == [
        (1, "system", "system", None, "K"), (2, "user", "user", None, "K"),
        (3, "user", "user", "duplicate", "D"), (5, "assistant", "tool", None, "R")]
