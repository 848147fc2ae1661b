"""Conversation repairs against a search through all edits. The chat turns are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rentlens.llm import conversations
from rentlens.llm.conversations import Repair, conversation_repairs, repair_plans, repaired_turns

GOOD = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    best = (10**9, "")

    def go(i: int, cost: int, audit: str, roles: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns):
            if GOOD.fullmatch(roles):
                best = min(best, (cost, audit))
        else:
            initial, fault = turns[i]
            go(i + 1, cost + 2, audit + "D", roles, 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go(i + 1, cost + extra, audit + "K", roles + initial, 0)
                for role in "ua":
                    go(i + 1, cost + extra + 1, audit + "R", roles + role, 0)
        if inserted < 3:
            for role in "ua":
                go(i, cost + 5, audit + "I", roles + role, inserted + 1)

    go(0, 0, "", "", 0)
    return best


@pytest.mark.parametrize("seed", range(4))
def test_repairs_are_the_cheapest_and_alphabetically_first(seed):
    rng = random.Random(seed)
    for _ in range(200):
        turns = [(rng.choice("suauax"), rng.choice(["", "", "", "", "blank", "duplicate", "truncated", "truncated"])) for _ in range(rng.randint(0, 5))]
        repair = Repair()
        for turn in turns:
            repair.turn(*turn)
        assert repair.finish() == cheapest(turns), turns


def test_backpointers_may_leave_memory(monkeypatch):
    monkeypatch.setattr(conversations, "POINTERS_IN_MEMORY", 1000)
    repair = Repair()
    for i in range(200_000):
        repair.turn("ua"[i % 2], "")
    assert repair.finish() == (0, "K" * 200_000)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"), (2, None, None, None),
    (3, 5, "assistant", "So."), (3, 5, "assistant", "So."), (3, 6, "tool", "Yes."),
    (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA + ", edit string")
    plans = repair_plans(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 0, 1, 0, 2, 4, "RDR"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = [tuple(r) for r in repaired_turns(turns, plans).where("conv_id = 3").orderBy("position").collect()]
    assert repaired == [(3, 0, 5, "user", "So.", "R"), (3, 1, 6, "assistant", "Yes.", "R")]


def test_a_conversation_streams_over_many_batches(spark):
    turns = spark.range(30_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    plan = repair_plans(turns).first()
    assert (plan["cost"], plan["audit"]) == (2, "K" * 30_000 + "D")
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(30_000))
    row = conversation_repairs(turns.where("turn < 30000"), turns).first()
    assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_conversations_without_turns_are_reported(spark):
    none = spark.createDataFrame([], SCHEMA)
    rows = conversation_repairs(none, spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")).collect()
    assert sorted(map(str, (r["conv_id"] for r in rows))) == ["1", "None"]
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
