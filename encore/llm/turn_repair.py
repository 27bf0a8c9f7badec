"""Repair of the turn structure of conversations by a Viterbi search with coalescing survivors.

In a sound conversation user and assistant take turns, after a system message at most. The search
keeps the cheapest edits up to each state that a conversation can be in. These survivors form a tree
of back pointers with reference counts. Once all of them share an ancestor, the edits up to it are
final and leave the tree, so memory follows the open part of a conversation, not its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs: keep a turn, give it another role, delete it, insert one without text.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
#: What a truncated turn costs on top, unless it is deleted.
TRUNCATED = 3

#: The states of a conversation so far: no turn yet, or the last one by system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_ROLES = {"u": "user", "a": "assistant"}

_WHITE = " \t\n\x0b\f\r"
_OUT_ROWS, _OUT_CHARS = 10_000, 4_000_000


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class _Edit:
    """A node of the tree: one edit, the one before it, and how many nodes and survivors hold it."""

    __slots__ = ("before", "kind", "role", "turn", "depth", "holders")

    def __init__(self, before: _Edit | None = None, kind: str = "", role: str | None = None, turn: Turn | None = None):
        self.before, self.kind, self.role, self.turn, self.holders = before, kind, role, turn, 1
        self.depth = before.depth + 1 if before else 0
        if before:
            before.holders += 1


def _earlier(a: _Edit, b: _Edit, then_a: str = "", then_b: str = "") -> bool:
    """Whether the edits up to ``a`` (and then ``then_a``) come before those up to ``b`` in ASCII order.

    They are compared in full from the last edit that they share, however long ago that was.
    """
    left, right = [then_a], [then_b]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.before
        else:
            right.append(b.kind)
            b = b.before
    return "".join(reversed(left)) < "".join(reversed(right))


class Repair:
    """The cheapest edits of one conversation, whose turns are added in order.

    Of equally cheap ones, those count whose initials come first in ASCII order.
    """

    def __init__(self):
        self.root = _Edit()
        self.survivors: list[tuple[int, _Edit] | None] = [(0, self.root), None, None, None]
        self.added = self.next_look = 0

    def _drop(self, state: int) -> None:
        held, self.survivors[state] = self.survivors[state], None
        edit = held and held[1]
        while edit:
            edit.holders -= 1
            edit = None if edit.holders else edit.before

    def _insert(self) -> None:
        """Reach states by inserted turns where that is cheapest, so user and assistant always survive."""
        for state, initial in ((_START, "u"), (_SYSTEM, "u"), (_ASSISTANT, "u"), (_USER, "a")):
            if not (held := self.survivors[state]):
                continue
            cost, after = held[0] + COSTS["I"], _NEXT[state, initial]
            other = self.survivors[after]
            if not other or cost < other[0] or cost == other[0] and _earlier(held[1], other[1], "I"):
                edit = _Edit(held[1], "I", _ROLES[initial])
                self._drop(after)
                self.survivors[after] = cost, edit

    def _drop_beaten(self) -> None:
        """Drop survivors that another one beats whatever turns follow."""
        start, system, _, assistant = self.survivors
        if start and assistant[0] + COSTS["D"] < start[0]:  # only a later system message could need a deletion
            self._drop(_START)
        if system and min(assistant[0], start[0] if start else assistant[0]) < system[0]:
            self._drop(_SYSTEM)

    def add(self, turn: Turn) -> None:
        """Take the next turn. Blank and duplicate ones have to be deleted."""
        self._insert()
        self._drop_beaten()
        stays = TRUNCATED if turn.fault == "truncated" else 0
        best: list[tuple[int, _Edit, str, str | None] | None] = [None] * 4
        for state, held in enumerate(self.survivors):
            if not held:
                continue
            options = [("D", None, state, COSTS["D"])]
            if turn.fault not in ("blank", "duplicate"):
                for initial in "sua":
                    after = _NEXT.get((state, initial))
                    if after is not None and turn.role[:1] == initial:
                        options.append(("K", turn.role, after, COSTS["K"] + stays))
                    elif after is not None and initial in _ROLES:
                        options.append(("R", _ROLES[initial], after, COSTS["R"] + stays))
            for kind, role, after, cost in options:
                other = best[after]
                cost += held[0]
                if not other or cost < other[0] or cost == other[0] and _earlier(held[1], other[1], kind, other[2]):
                    best[after] = cost, held[1], kind, role
        survivors = [b and (b[0], _Edit(b[1], b[2], b[3], turn)) for b in best]
        for state in range(4):
            self._drop(state)
        self.survivors = survivors
        self.added += 1

    def _shared(self) -> Iterator[_Edit]:
        """Take the edits off the tree that all survivors have in common."""
        edit, path = next(held[1] for held in self.survivors if held), []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        while path and self.root.holders == 1:
            self.root = path.pop()
            self.root.before = None
            yield self.root

    def settled(self) -> Iterator[_Edit]:
        """The edits that are final by now, each given once.

        The tree is walked only after as many new turns as it held open at the last walk.
        """
        if self.added >= self.next_look:
            yield from self._shared()
            self.next_look = self.added + max(16, max(held[1].depth for held in self.survivors if held) - self.root.depth)

    def finish(self) -> Iterator[_Edit]:
        """All edits that are left, now that no turn follows."""
        self._insert()
        (cost, edit), start = self.survivors[_ASSISTANT], self.survivors[_START]
        deleted = start and (start[0] < cost or start[0] == cost and _earlier(start[1], edit))
        for state in range(4):
            if state != (_START if deleted else _ASSISTANT):
                self._drop(state)
        yield from self._shared()


class _Rows:
    """Rows on their way out, handed over in batches of bounded size."""

    def __init__(self, names: list[str], types: list[pa.DataType]):
        self.schema = pa.schema(list(zip(names, types)))
        self.held, self.chars = [], 0

    def add(self, row: tuple, chars: int = 0) -> None:
        self.held.append(row)
        self.chars += chars

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        if self.held and (last or len(self.held) >= _OUT_ROWS or self.chars >= _OUT_CHARS):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*self.held), self.schema.types)], schema=self.schema)
            self.held, self.chars = [], 0


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit, from turns sorted by conversation and turn."""
    out = _Rows(["conv_id", "position", "edit", "role", "text", "turn", "old_role", "fault"],
                [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()])
    now = repair = last = None
    position = 0

    def give(edits: Iterator[_Edit]) -> None:
        nonlocal position
        for edit in edits:
            turn = edit.turn or Turn(None, None, "", None)
            text = None if edit.kind == "D" else turn.text
            out.add((now, position, edit.kind, edit.role, text, turn.turn, turn.role, turn.fault), len(turn.text))
            edit.turn = None
            position += 1

    for batch in batches:
        for conv, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if repair is None or conv != now:
                if repair:
                    give(repair.finish())
                now, repair, last, position = conv, Repair(), None, 0
            turn = Turn(*row)
            if turn[:3] == last and turn.fault != "blank":
                turn = turn._replace(fault="duplicate")
            last = turn[:3]
            repair.add(turn)
            give(repair.settled())
            yield from out.batches()
    if repair:
        give(repair.finish())
    yield from out.batches(last=True)


def _faulty(messages: DataFrame) -> DataFrame:
    """The messages with nulls as a blank each, and with their ``fault``.

    Equal messages of one turn stand side by side once sorted, so only later turns are marked here.
    """
    rows = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    rows = rows.withColumns({"said": said, "place": F.struct(F.col("turn").isNotNull().alias("known"), "turn")})
    first = (rows.groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("again")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first < last").drop("last").hint("rebalance"))
    seen = rows.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("again")), "left")
    shown = F.rtrim("text", F.lit(_WHITE))
    fault = (F.when(shown == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return seen.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_turns(messages: DataFrame) -> DataFrame:
    """One row per edit that gives each conversation of ``messages`` a sound structure most cheaply.

    ``messages`` has conv_id, turn, role and text; a conversation is read by turn (nulls first),
    role and text. Its kept turns are by user and assistant alternately, beginning with the user and
    ending with the assistant, after one system message at most; or it has none. Returns conv_id,
    position (from 0), edit (K for keep, R for another role, D for delete, I for insert), the new
    role and text, and the old turn and role with their fault: ``blank`` without visible text,
    ``duplicate`` if role and text were there before, ``truncated`` if the text does not end in
    ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. A null role or text counts
    as one blank; messages without a conv_id are one conversation; an empty table gives no rows.
    Other columns are not read.

    Each conversation is read once, in order, by one task, which holds its open part only.
    """
    turns = _faulty(messages).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return turns.mapInArrow(_repair, "conv_id long, position long, edit string, role string, text string, turn long, old_role string, fault string")


class _Report:
    """What is reported of one conversation, from its edits in order."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.written = [], hashlib.sha256(), False

    def add(self, edit: str, role: str | None, text: str | None, turn: int | None, old_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
            self.written = True
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = _Rows(["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"],
                [pa.int64()] * 7 + [pa.string()] * 2)
    now = report = None
    for batch in batches:
        for conv, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "old_role", "fault"))):
            if report is None or conv != now:
                if report:
                    out.add((now, *report.row()), len(report.audit))
                    yield from out.batches()
                now, report = conv, _Report()
            report.add(*edit)
    if report:
        out.add((now, *report.row()))
    yield from out.batches(last=True)


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and how ``repair_turns`` mends it.

    Returns a row per distinct conv_id of ``conversations``, also for those without messages: gaps
    (turn numbers missing between the first and the last), blank, duplicate and truncated turns,
    illegal (neighbouring turns whose roles do not follow each other), the edits' cost, their
    initials as ``audit``, and the SHA-256 of the repaired ``role:text`` lines.
    """
    # The edits of a conversation leave their task in order, and are read in that order.
    reports = repair_turns(messages).mapInArrow(
        _reports, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(reports, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
