"""Repair of conversations whose turns don't alternate, by the cheapest edits.

A well-formed conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn. Four edits lead there: keep a turn, give
it another role, delete it, or insert an empty turn. The cheapest sequence is
found by the Viterbi algorithm: after every turn one survivor is left per state
of the grammar, the cheapest way to get there.

Survivors are the leaves of a tree of edits in which every edit counts the
edits that build on it. As soon as all survivors share an ancestor, the edits up to
it are final: they are given out and forgotten. A task so holds only the turns
that are still in doubt, however long a conversation is. Among equally cheap
ways the one whose edit initials come first in ASCII order wins. Survivors keep
their rank in that order, so two ways are compared over their complete length
by their ranks and newest edits alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
# The role that may always come next, and the state that it leads to.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Insertions that complete a conversation which ends in a state.
ENDINGS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
# BRIDGE[a][b]: what state a pays at most, beyond b, to end up as well off.
BRIDGE = {
    START: {SYSTEM: 0, USER: INSERT, ASSISTANT: 0},
    SYSTEM: {START: 2 * INSERT, USER: INSERT, ASSISTANT: 2 * INSERT},
    USER: {START: INSERT + DELETE, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {START: DELETE, SYSTEM: 0, USER: INSERT},
}
OUTPUT = "turn long, old_role string, fault string, edit string, role string, text string"


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """The cheapest ways over one turn: state before, state after, cost and initials of the edits."""
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        best[before, after] = min(best.get((before, after), (cost, letters)), (cost, letters))

    extra = UNFINISHED if fault == TRUNCATED else 0
    for before in range(4):
        state = before
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            offer(before, state, cost + DELETE, letters + "D")
            if fault not in (BLANK, DUPLICATE):
                offer(before, NEXT_STATE[state], cost + REROLE + extra, letters + "R")
                if initial == NEXT_ROLE[state][0]:
                    offer(before, NEXT_STATE[state], cost + extra, letters + "K")
                elif initial == "s" and state == START:
                    offer(before, SYSTEM, cost + extra, letters + "K")
            state = NEXT_STATE[state]
    return [(before, after, cost, letters) for (before, after), (cost, letters) in best.items()]


class _Edit:
    """The edits of one turn; ``later`` refers to those that build on them."""

    __slots__ = ("before", "later", "letters", "turn")

    def __init__(self, before: _Edit | None, letters: str, turn: tuple | None):
        self.before, self.letters, self.turn, self.later = before, letters, turn, []
        if before:
            before.later.append(self)


class Repair:
    """Edits of one conversation, given out as soon as no later turn can change them."""

    def __init__(self) -> None:
        self.settled = _Edit(None, "", None)
        self.state = START
        self.survivors = {START: (0, 0, self.settled)}

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Take the next turn (``turn``, ``role``, ``text``, ``fault``) and give out what is settled."""
        best: dict[int, tuple] = {}
        for before, after, cost, letters in _moves((turn[1] or "")[:1], turn[3]):
            if before in self.survivors:
                total, rank, edit = self.survivors[before]
                way = (total + cost, rank, letters, edit)
                if after not in best or way < best[after]:
                    best[after] = way
        costs = {state: way[0] for state, way in best.items()}
        useful = [s for s in best if all(costs[o] + BRIDGE[o][s] >= costs[s] for o in costs if o != s)]
        useful.sort(key=lambda s: best[s][1:3])
        old = [edit for _, _, edit in self.survivors.values()]
        self.survivors = {
            s: (best[s][0], rank, _Edit(best[s][3], best[s][2], turn)) for rank, s in enumerate(useful)
        }
        for edit in old:
            while not edit.later and edit is not self.settled:
                edit.before.later.remove(edit)
                edit = edit.before
        while len(self.settled.later) == 1:
            self.settled = self.settled.later[0]
            self.settled.before = None
            yield from self._rows(self.settled.letters, self.settled.turn)

    def finish(self) -> Iterator[tuple]:
        """Give out the rest of the cheapest way to a well-formed end."""
        ends = (
            (cost + INSERT * len(ENDINGS[state]), rank, ENDINGS[state], edit)
            for state, (cost, rank, edit) in self.survivors.items()
        )
        *_, ending, edit = min(ends, key=lambda end: end[:3])
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        for edit in reversed(path):
            yield from self._rows(edit.letters, edit.turn)
        yield from self._rows(ending, None)

    def _rows(self, letters: str, turn: tuple | None) -> Iterator[tuple]:
        for letter in letters:
            role = None
            if letter == "K" and turn[1][0] == "s":
                role, self.state = turn[1], SYSTEM
            elif letter != "D":
                role = turn[1] if letter == "K" else NEXT_ROLE[self.state]
                self.state = NEXT_STATE[self.state]
            if letter == "I":
                yield None, None, None, EDITS[letter], role, ""
            else:
                yield turn[0], turn[1], turn[3], EDITS[letter], role, turn[2]


def _faults(turns: DataFrame) -> DataFrame:
    """Turns in order, each conversation within one partition, with their first fault.

    The window and the sort spill to disk, so neither needs a conversation to fit in memory.
    """
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(end == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~end.isin(".", "!", "?"), TRUNCATED)
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE]
    return turns.withColumn("fault", fault).sortWithinPartitions(*order)


def _repaired(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, found = None, None, []
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault")]
            for key, *turn in zip(*columns):
                if repair is None or key != current:
                    if repair:
                        found += [(current, *row) for row in repair.finish()]
                    current, repair = key, Repair()
                found += [(key, *row) for row in repair.add(tuple(turn))]
            yield _batch(found, schema)
            found = []
        if repair:
            yield _batch([(current, *row) for row in repair.finish()], schema)

    return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _key_type(turns: DataFrame) -> tuple[str, pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    kind = turns.schema["conv_id"].dataType
    return kind.simpleString(), to_arrow_type(kind)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, in order.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, those without one first, ties by role
    and text. A role is known by its first letter. A turn is ``blank`` without
    text, a ``duplicate`` if role and text have occurred before in the
    conversation, else ``truncated`` if it doesn't end with a full stop,
    exclamation or question mark. Blank and duplicate turns must go. NULL text
    is empty, and a NULL role fits nowhere, so it is replaced.

    Returns ``conv_id`` and per edit ``turn``, ``old_role`` and ``fault`` as
    found, the ``edit`` (keep, rerole, delete or insert), the new ``role``
    (NULL if deleted) and ``text``. Rows of a conversation lie together in
    order. No turns give no rows.
    """
    kind, arrow = _key_type(turns)
    text, number = pa.string(), pa.int64()
    names = [("turn", number), ("old_role", text), ("fault", text), ("edit", text), ("role", text), ("text", text)]
    return _faults(turns).mapInArrow(_repaired(pa.schema([("conv_id", arrow), *names])), f"conv_id {kind}, {OUTPUT}")


class _Report:
    """Counts over one conversation's edits, and a running digest of what stays."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.audit, self.kept, self.digest = [], 0, hashlib.sha256()

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        self.audit.append(edit[0].upper())
        self.cost += {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
        if edit != "insert":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            initial = (old_role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            if fault:
                self.faults[fault] += 1
        if edit != "delete":
            self.cost += UNFINISHED if fault == TRUNCATED else 0
            self.digest.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reports(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report = None, None
        for batch in batches:
            done = []
            for key, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or key != current:
                    if report:
                        done.append((current, *report.row()))
                    current, report = key, _Report()
                report.add(*edit)
            yield _batch(done, schema)
        if report:
            yield _batch([(current, *report.row())], schema)

    return rows


def repair_reports(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and what its repair did.

    Takes what :func:`repair_conversations` takes. Returns one row per
    conversation with any turn: ``gaps`` (numbers missing between the first and
    the last turn), turns by fault (``blank``, ``duplicate``, ``truncated``),
    ``illegal`` (neighbours whose roles may not follow each other), the
    ``cost`` of the edits, their initials as ``audit``, and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.
    """
    kind, arrow = _key_type(turns)
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    texts = ("audit", "repaired_sha256")
    schema = pa.schema([("conv_id", arrow), *((c, pa.int64()) for c in counts), *((t, pa.string()) for t in texts)])
    types = [f"conv_id {kind}", *(f"{c} long" for c in counts), *(f"{t} string" for t in texts)]
    return repair_conversations(turns).mapInArrow(_reports(schema), ", ".join(types))
