"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has no turns, or an optional system turn and then pairs of a
user and an assistant turn. Every turn is kept, deleted or given another role, and
empty turns may be inserted; the cheapest edits win, and of equally cheap ones the
first in ASCII order.

A Viterbi search reads each conversation once, turn by turn. Its survivors (the best
edits that end in each state) are leaves of a tree of back-pointers with reference
counts. Edits that all survivors share are final: they leave the tree at once, so memory
holds only the turns whose repair is still open. Equally cheap survivors are compared by
all their open edits; their order is carried along, so that takes constant time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
#: Costs of the edits; a turn that stays although its text is cut off costs CUT_OFF more.
RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_CHANGED = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str


class Edit(NamedTuple):
    """`kind` is K (keep), R (new role), D (delete) or I (insert); `source` is the turn it applies to."""

    kind: str
    role: str
    source: Turn | None


class _Node:
    __slots__ = ("parent", "edit", "references")

    def __init__(self, parent: _Node | None, edit: Edit | None):
        self.parent, self.edit, self.references = parent, edit, 1
        if parent:
            parent.references += 1


def _release(node: _Node | None) -> None:
    while node:
        node.references -= 1
        if node.references:
            return
        node = node.parent


class Repair:
    """The search over one conversation: `add` its turns in order, then `finish`. Both return edits that became final."""

    def __init__(self):
        self.settled = _Node(None, None)
        # state: (cost, rank among the survivors' edits in ASCII order, edits since the last turn, node)
        self.survivors = {START: (0, 0, "", self.settled)}
        self.open, self.look_at = 0, 64

    @staticmethod
    def _offer(survivors: dict, state: int, cost: int, rank: int, letters: str, parent: _Node, role: str, source: Turn | None) -> None:
        best = survivors.get(state)
        if best is None or (cost, rank, letters) < best[:3]:
            survivors[state] = (cost, rank, letters, _Node(parent, Edit(letters[-1], role, source)))
            if best:
                _release(best[3])

    def _insert(self) -> None:
        for _ in range(2):
            for state, (cost, rank, letters, node) in list(self.survivors.items()):
                to = _CHANGED[state]
                self._offer(self.survivors, to, cost + INSERT, rank, letters + "I", node, _ROLES[to], None)

    def add(self, turn: Turn, must_go: bool = False, cut_off: bool = False) -> list[Edit]:
        self._insert()
        after: dict[int, tuple] = {}
        extra = CUT_OFF if cut_off else 0
        for state, (cost, rank, letters, node) in self.survivors.items():
            self._offer(after, state, cost + DELETE, rank, letters + "D", node, turn.role, turn)
            if not must_go:
                kept, changed = _KEPT.get((state, turn.role[:1])), _CHANGED[state]
                if kept is not None:
                    self._offer(after, kept, cost + extra, rank, letters + "K", node, turn.role, turn)
                self._offer(after, changed, cost + RETYPE + extra, rank, letters + "R", node, _ROLES[changed], turn)
        for survivor in self.survivors.values():
            _release(survivor[3])
        # Whatever may follow an opening may follow an answer too, at the price of deleting one system turn.
        answered = after[ASSISTANT][0]
        for state, lead in ((START, DELETE), (SYSTEM, 0)):
            if state in after and after[state][0] > answered + lead:
                _release(after.pop(state)[3])
        order = {key: i for i, key in enumerate(sorted({s[1:3] for s in after.values()}))}
        self.survivors = {state: (s[0], order[s[1:3]], "", s[3]) for state, s in after.items()}
        self.open += 1
        return self._settle() if self.open >= self.look_at else []

    def _path(self, node: _Node) -> list[_Node]:
        """Nodes from the first open edit to `node`."""
        path = []
        while node is not self.settled:
            path.append(node)
            node = node.parent
        return path[::-1]

    def _settle(self) -> list[Edit]:
        path, final = self._path(next(iter(self.survivors.values()))[3]), []
        for node in path:
            if self.settled.references > 1:
                break
            final.append(node.edit)
            node.parent, self.settled = None, node
        self.open = len(path) - len(final)
        self.look_at = 2 * self.open + 64
        return final

    def finish(self) -> tuple[int, list[Edit]]:
        """(cost of all edits, the last ones)"""
        self._insert()
        best = min((s for state, s in self.survivors.items() if state in (START, ASSISTANT)), key=lambda s: s[:3])
        return best[0], [node.edit for node in self._path(best[3])]


class Findings:
    """Counts, digest and edits of one conversation, gathered while its turns pass by."""

    def __init__(self):
        self.repair, self.digest, self.audit = Repair(), hashlib.sha256(), []
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = self.kept = 0
        self.first = self.last = self.initial = None

    def add(self, turn: Turn, repeated: bool) -> list[Edit]:
        words = turn.text.rstrip(SPACES)
        blank = not words
        duplicate = not blank and repeated
        truncated = not blank and not duplicate and words[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        initial = turn.role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn.turn is not None and turn.turn != self.last:
            self.first = turn.turn if self.first is None else self.first
            self.last, self.turns = turn.turn, self.turns + 1
        return self._note(self.repair.add(turn, blank or duplicate, truncated))

    def _note(self, edits: list[Edit]) -> list[Edit]:
        self.audit.append("".join(e.kind for e in edits))
        for edit in edits:
            if edit.kind != "D":
                line = f"{edit.role}:{edit.source.text if edit.source else ''}"
                self.digest.update(("\n" + line if self.kept else line).encode())
                self.kept += 1
        return edits

    def finish(self) -> list[Edit]:
        self.cost, edits = self.repair.finish()
        return self._note(edits)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _in_order(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns of each conversation one after another, with a mark on those whose role and text came before.

    One shuffle serves both: the mark needs whole conversations in a task, sorted by
    role and text, and the search needs them sorted by turn. Both sorts spill to disk.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    seen = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = ["id", F.col("turn").asc_nulls_first(), "role", "text", "repeated"]
    return rows.repartition("id").withColumn("repeated", F.row_number().over(seen) > 1).sortWithinPartitions(*order)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Findings, list[Edit], bool]]:
    """(id, findings, edits that became final, whether they are the last) as rows stream by."""
    current, found = None, None
    for batch in batches:
        for key, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
            if found is None or key != current:
                if found:
                    yield current, found, found.finish(), True
                current, found = key, Findings()
            if edits := found.add(Turn(turn, role, text), repeated):
                yield current, found, edits, False
    if found:
        yield current, found, found.finish(), True


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _stream(turns: DataFrame, conversation: str, fields: str, rows) -> DataFrame:
    schema = T.StructType([T.StructField(conversation, turns.schema[conversation].dataType), *T._parse_datatype_string(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        return _batches(rows(_conversations(batches)), to_arrow_schema(schema))

    return _in_order(turns, conversation).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Every repaired conversation, one row per turn that stays or is new.

    Columns: the conversation's id, `position` (from 0), `edit` (K, R or I), `turn` (null for new
    turns), `role` and `text`. Turns follow one another by `turn`, nulls first, then by role and text.
    Null roles and texts count as empty, so they are replaced or deleted. An empty table gives no rows.
    """

    def rows(stream):
        for key, found, edits, _ in stream:
            stay = [e for e in edits if e.kind != "D"]
            for position, edit in enumerate(stay, found.kept - len(stay)):
                yield key, position, edit.kind, edit.source.turn if edit.source else None, edit.role, edit.source.text if edit.source else ""

    return _stream(turns, conversation, "position long, edit string, turn long, role string, text string", rows)


def repair_reports(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation and what repairs it, one row per conversation.

    Columns: `gaps` (turn numbers missing between the first and last), the number of `blank`,
    `duplicate` (same role and text before) and `truncated` turns, each turn counting for its first
    fault only, `illegal` (neighbours whose roles may not follow one another), `cost` of the repair,
    `audit` (its edits in order) and `repaired_sha256` (digest of the repaired `role:text` lines).
    Odd rows are treated as in `repaired_turns`.
    """

    def rows(stream):
        return ((key, *found.row()) for key, found, _, last in stream if last)

    return _stream(turns, conversation, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                        "audit string, repaired_sha256 string", rows)
