"""Repairs the turns of conversations so that they make good training examples.

A good conversation is an optional system turn, then user and assistant turns by
turns, ended by the assistant. Turns are kept, given another role, deleted or
inserted, at the least total cost. The turns of a conversation stream through one
task in order, and only the state of a small dynamic program is carried from one
Arrow batch to the next, so a conversation may be of any length. Its backpointers
take four bytes a turn and move to the task's scratch file when they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.staging import staged

#: Prices of the edits. A truncated turn that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Backpointers of one conversation held in memory, in bytes.
POINTERS_IN_MEMORY = 32 << 20

#: What the roles so far end with: nothing, a system turn, a user turn or an
#: assistant turn. NEXT is the state after the only other role that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A state this much dearer than the best can't win any more: a system turn
#: deleted and three turns inserted turn any state's future into another's.
HOPELESS = DELETE + 3 * INSERT

FAULTS = ("", "blank", "duplicate", "truncated")
WHITE = " \t\n\x0b\x0c\r"


def _after(state: int, inserts: int) -> int:
    for _ in range(inserts):
        state = NEXT[state]
    return state


@lru_cache(maxsize=100_000)
def _step(costs: tuple, ranks: tuple, initial: str, fault: str) -> tuple[tuple, tuple, int, bytes]:
    """One turn of the dynamic program.

    ``costs`` are the cheapest edits that lead to each state (None: none do), less
    the least of them, and ``ranks`` order those edits' initials alphabetically.
    Returns both for the next turn, the least cost that was taken off, and per state
    a byte for the way that led there: the state before, the inserts and the edit."""
    best: dict[int, tuple] = {}
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        for inserts in range(3):
            at = _after(state, inserts)
            ways = [("D", at, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                ways.append(("R", NEXT[at], REROLE + extra))
                if initial == "s" and at == START:
                    ways.append(("K", SYSTEM, extra))
                elif initial == ROLES[NEXT[at]][0]:
                    ways.append(("K", NEXT[at], extra))
            for edit, to, price in ways:
                way = (cost + inserts * INSERT + price, ranks[state], "I" * inserts + edit, state)
                best[to] = min(best.get(to, way), way)
    least = min(way[0] for way in best.values())
    best = {to: way for to, way in best.items() if way[0] <= least + HOPELESS}
    order = sorted(best, key=lambda to: best[to][1:3])
    pointers = bytes(best[to][3] | (len(best[to][2]) - 1) << 2 | "DKR".index(best[to][2][-1]) << 4 if to in best else 0 for to in range(4))
    return (tuple(best[to][0] - least if to in best else None for to in range(4)),
            tuple(order.index(to) if to in best else 0 for to in range(4)), least, pointers)


class Repair:
    """The dynamic program over one conversation, fed turn after turn."""

    def __init__(self):
        self.costs, self.ranks, self.cost, self.turns = (0, None, None, None), (0, 0, 0, 0), 0, 0
        self.pointers = SpooledTemporaryFile(POINTERS_IN_MEMORY)

    def turn(self, initial: str, fault: str) -> None:
        self.costs, self.ranks, least, pointers = _step(self.costs, self.ranks, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += least
        self.turns += 1
        self.pointers.write(pointers)

    def finish(self) -> tuple[int, str]:
        """The least cost, and the initials of its edits: Keep, Rerole, Delete and
        Insert. The alphabetically first of equally cheap ones wins."""
        _, _, state = min((cost + len(ENDS[s]) * INSERT, self.ranks[s], s) for s, cost in enumerate(self.costs) if cost is not None)
        total, parts = self.cost + self.costs[state] + len(ENDS[state]) * INSERT, [ENDS[state]]
        for end in range(self.turns, 0, -(1 << 16)):  # read backwards, a piece at a time
            begin = max(0, end - (1 << 16))
            self.pointers.seek(4 * begin)
            piece, edits = self.pointers.read(4 * (end - begin)), []
            for i in range(end - begin - 1, -1, -1):
                pointer = piece[4 * i + state]
                edits.append("DKR"[pointer >> 4] + "I" * (pointer >> 2 & 3))
                state = pointer & 3
            parts.append("".join(edits))
        self.pointers.close()
        return total, "".join(parts)[::-1]


#: Spark puts nulls first.
ORDER = ["turn", "role", "text"]


def _texts() -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, their turns in order; a turn's
    ``copy`` counts earlier turns of the same role and text."""
    rows = turns.select("conv_id", "turn", *_texts())
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(same) - 1).sortWithinPartitions("conv_id", *ORDER)


def _fault() -> Column:
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    return F.when(last == "", "blank").when(F.col("copy") > 0, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")


class _Report:
    """What is known of a conversation while its turns come in."""

    def __init__(self):
        self.repair, self.counts, self.illegal = Repair(), dict.fromkeys(FAULTS, 0), 0
        self.initial = self.first = self.last = None
        self.distinct = 0

    def add(self, turn: str | None, role: str, fault: str) -> None:
        initial = role[:1]
        self.repair.turn(initial, fault)
        self.counts[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = self.first or turn, turn, self.distinct + 1

    def row(self, conv_id: str | None) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.distinct if self.first else 0
        return conv_id, gaps, self.counts["blank"], self.counts["duplicate"], self.counts["truncated"], self.illegal, *self.repair.finish()


#: Columns of the results. Ids and turn numbers travel as text, so that pandas keeps
#: nulls apart and large numbers whole.
REPORT = {"conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}
TURNS = {"conv_id": "long", "position": "long", "turn": "long", "role": "string", "text": "string", "edit": "string"}
DIGESTS = {"conv_id": "long", "repaired_sha256": "string"}
AS_TEXT = ("conv_id", "turn")


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {'string' if name in AS_TEXT else kind}" for name, kind in columns.items())


def _frame(rows: list[tuple], columns: dict[str, str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=list(columns))


def _numbered(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("long") for c in AS_TEXT if c in df.columns})


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation in ``turns (conv_id, turn, role, text)``
    and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles
    don't follow each other. A turn is ``blank`` (no text but white space), else
    ``duplicate`` (role and text seen earlier), else ``truncated`` (doesn't end in a
    full stop, exclamation or question mark). ``audit`` has an initial for each edit
    in order: Keep, Rerole, Delete, Insert. Rows without turn number come first;
    rows of the same number are ordered by role and text. Null roles and texts count
    as empty. Rows without conv_id make one conversation. An empty table gives an
    empty result."""

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, report = None, None
        for frame in frames:
            done = []
            for conv, turn, role, fault in frame.itertuples(index=False, name=None):
                if report is None or conv != current:
                    if report:
                        done.append(report.row(current))
                    current, report = conv, _Report()
                report.add(turn, role, fault)
            yield _frame(done, REPORT)
        if report:
            yield _frame([report.row(current)], REPORT)

    faults = _in_order(turns).select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), F.substring("role", 1, 1).alias("role"), _fault().alias("fault"))
    return _numbered(faults.mapInPandas(stream, _schema(REPORT)))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``turns`` after the edits that ``plans`` names in ``audit``: ``conv_id``,
    ``position`` from 0, ``turn`` (null if inserted), ``role``, ``text`` and ``edit``
    (K, R or I). Whole conversations follow each other, their turns in order."""

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, at, state, position, done = None, "", 0, START, 0, []

        def put(edit: str, turn: str | None, role: str, text: str) -> None:
            nonlocal state, position
            state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
            done.append((current, position, turn, role if edit == "K" else ROLES[state], text, edit))
            position += 1

        def inserts() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put("I", None, "", "")
                at += 1

        for frame in frames:
            for conv, plan, turn, role, text in frame.itertuples(index=False, name=None):
                inserts()
                if plan is not None:  # comes before the turns of its conversation
                    current, audit, at, state, position = conv, plan, 0, START, 0
                    continue
                if audit[at] != "D":
                    put(audit[at], turn, role, text)
                at += 1
            yield _frame(done, TURNS)
            done = []
        inserts()
        yield _frame(done, TURNS)

    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", *_texts())
    first = plans.select("conv_id", "audit", F.lit(None).cast("long"), F.lit(""), F.lit(""))
    rows = rows.union(first).repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), *ORDER)
    return _numbered(rows.select(F.col("conv_id").cast("string"), "audit", F.col("turn").cast("string"), "role", "text").mapInPandas(stream, _schema(TURNS)))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that :func:`repaired_turns` returned, as
    ``role:text`` lines: ``conv_id`` and ``repaired_sha256``."""

    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for frame in frames:
            done = []
            for conv, position, line in frame.itertuples(index=False, name=None):
                if position == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(f"\n{line}".encode() if position else line.encode())
            yield _frame(done, DIGESTS)
        if digest:
            yield _frame([(current, digest.hexdigest())], DIGESTS)

    lines = repaired.select(F.col("conv_id").cast("string"), "position", F.concat("role", F.lit(":"), "text"))
    return _numbered(lines.mapInPandas(stream, _schema(DIGESTS)))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` with the digest of each repaired conversation, for all
    of ``conversations (conv_id)``: those without turns have nothing to repair."""
    plans = staged(repair_plans(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    known = conversations.select("conv_id").distinct().unionByName(plans, True).unionByName(digests, True)
    whole = known.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in known.columns[1:]])
    return whole.fillna(0, list(REPORT)[1:-1]).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
