"""Damaged conversations brought back into order by the cheapest edits.

A conversation in order has an optional system turn and then turns of user and assistant in
pairs, or no turn at all. Logs lose rows, deliver them twice, cut texts off and mix up roles. A
repair may keep, delete or rerole a turn or insert an empty one, each at a price. The cheapest
edits win, and of equally cheap ones those whose initials come first in the alphabet.

They are found by iterative-deepening A*. A depth-first search tries the edits in alphabetical
order and turns back where the costs so far and a lower bound on the rest exceed a limit. When
it finds nothing, the limit rises to the least total that exceeded it, so the first path that is
accepted is the answer. States that failed are kept with the cost they need at least, and are
entered again only with more than that.

Long conversations are searched in stretches of a few turns: from the last stretch to the first
for the cost of the rest after each, and then forwards for the edits. So the work grows with the
number of turns.

Conversations are split over tasks by their id and sorted there. A task reads each one twice,
first the kinds of its turns for the search and then their texts for the repaired turns. It
holds a few bytes for each turn of one conversation, and no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs, and what a turn that was cut off adds if it stays.
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5

#: Initials of the roles that may follow each; nothing comes before the first turn.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Cost behind the last turn: a conversation ends with an assistant or is empty.
_AT_END = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
_SPEAKER = {"u": "user", "a": "assistant"}
#: Turns of a stretch.
STRETCH = 16


class _Stretch:
    """Search for the cheapest edits of some turns, given the cost of the rest behind them.

    ``turns`` has two letters a turn: the initial of its role, and the one of its fault or ``-``.
    """

    def __init__(self, turns: str, rest: dict[str, int]):
        self.roles, self.faults, self.rest = turns[::2], turns[1::2], rest
        self.failed: dict[tuple[int, str], int] = {}
        self.owed = [min(rest.values())]
        for fault in reversed(self.faults):
            self.owed.append(self.owed[-1] + (0 if fault == "-" else DELETE))
        self.owed.reverse()

    def bound(self, at: int, last: str) -> int:
        """A cost that the turns from ``at`` on can't stay below."""
        return self.rest[last] if at == len(self.roles) else self.failed.get((at, last), self.owed[at])

    def edits(self, at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        """The edits that may come next in alphabetical order: initial, cost, and what follows."""
        role, fault, follow = self.roles[at], self.faults[at], _NEXT[last]
        yield "D", DELETE, at + 1, last
        yield "I", INSERT, at, follow[-1]
        if fault not in "bd":
            stays = CUT_OFF if fault == "t" else 0
            if role in follow:
                yield "K", KEEP + stays, at + 1, role
            yield "R", REROLE + stays, at + 1, follow[-1]

    def search(self, at: int, last: str, limit: int) -> tuple[str, str] | None:
        """The first edits within ``limit`` and the role they end with."""
        if at == len(self.roles):
            return "", last
        for edit, cost, then, role in self.edits(at, last):
            if cost + self.bound(then, role) <= limit and (found := self.search(then, role, limit - cost)):
                return edit + found[0], found[1]
        self.failed[at, last] = min(cost + self.bound(then, role) for _, cost, then, role in self.edits(at, last))
        return None

    def cheapest(self, last: str) -> tuple[int, str, str]:
        """Cost to the end of the conversation, edits, and the role they end with."""
        while not (found := self.search(0, last, limit := self.bound(0, last))):
            pass
        return limit, *found


def _search(turns: str) -> str:
    parts = [turns[at: at + 2 * STRETCH] for at in range(0, len(turns), 2 * STRETCH)]
    rests = [_AT_END]
    for part in reversed(parts[1:]):
        stretch = _Stretch(part, rests[-1])
        rests.append({last: stretch.cheapest(last)[0] for last in _NEXT})
    edits, last = [], ""
    for part in parts:
        _, found, last = _Stretch(part, rests.pop()).cheapest(last)
        edits.append(found)
    return "".join(edits) + "I" * (_AT_END[last] // INSERT)


_search_short = lru_cache(1 << 16)(_search)


def cheapest_edits(turns: str) -> str:
    """Initials of the edits that repair a conversation.

    ``turns`` has two letters a turn: ``s``, ``u``, ``a`` or another one for its role, and for
    its fault ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or ``-``.
    """
    return (_search_short if len(turns) <= 2 * STRETCH else _search)(turns)


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, position, fault``: the turns in order, with what is wrong.

    A text without any character but white space is ``blank``, a turn whose role and text
    came before in its conversation is a ``duplicate``, and one that doesn't end with ``.``,
    ``!`` or ``?`` is ``truncated``; the first of these counts.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    fault = (
        F.when(blank, "blank").when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("fault", fault)
    )


_EDITS = "conv_id long, turn long, fault string, old_role string, edit string, cost int, role string, text string"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _EDITS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.string()]
    conv, kinds, edits, at, last = None, [], None, 0, ""

    def inserted(conv: int | None) -> Iterator[tuple]:
        nonlocal at, last
        while at < len(edits) and edits[at] == "I":
            at, last = at + 1, _NEXT[last][-1]
            yield conv, None, None, None, "I", INSERT, _SPEAKER[last], ""

    for batch in batches:
        rows = []
        for of, again, turn, role, fault, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "again", "turn", "role", "fault", "text"))):
            if not again:
                if edits is not None:
                    rows += inserted(conv)
                    kinds, edits = [], None
                conv = of
                kinds.append((role or ".")[0] + (fault or "-")[0])
                continue
            if edits is None:
                edits, at, last = cheapest_edits("".join(kinds)), 0, ""
            rows += inserted(of)
            edit, at = edits[at], at + 1
            extra = CUT_OFF if fault == "truncated" else 0
            if edit == "D":
                rows.append((of, turn, fault, role, edit, DELETE, None, None))
            elif edit == "K":
                last = role[0]
                rows.append((of, turn, fault, role, edit, KEEP + extra, role, text))
            else:
                last = _NEXT[last][-1]
                rows.append((of, turn, fault, role, edit, REROLE + extra, _SPEAKER[last], text))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    if edits is not None and (rows := list(inserted(conv))):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that brings the conversations of ``turns`` into order.

    ``turns`` has ``conv_id bigint, turn, role, text``. Returns ``conv_id, turn, fault,
    old_role, edit, cost, role, text`` with one row for each turn and each inserted one:
    ``edit`` is D, I, K or R for delete, insert, keep or rerole, and ``role`` and ``text`` are
    those of the repaired turn, null if it was deleted. The rows of a conversation come in order,
    one after the other, in the same partition.

    Turns come in the order of ``turn``, null first, then of role and text. A null text is
    blank and a null role is none that may stay. Repeated rows are duplicates, the turns without
    a ``conv_id`` make one conversation, an empty table gives an empty result, and further
    columns are left out.
    """
    passes = F.array(F.struct(F.lit(False).alias("again"), F.lit(None).cast("string").alias("text")),
                     F.struct(F.lit(True).alias("again"), F.col("text").alias("text")))
    return (
        find_faults(turns)
        .select("conv_id", "position", F.col("turn").cast("long").alias("turn"), "role", "fault", F.inline(passes))
        .sortWithinPartitions("conv_id", "again", "position")
        .mapInArrow(_repair, _EDITS)
    )


class _Report:
    """What is reported of a conversation, from its edits in order."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns = self.illegal = self.cost = 0
        self.least = self.most = self.before = None
        self.edits, self.text, self.separator = [], hashlib.sha256(), ""

    def add(self, turn: int | None, fault: str | None, old_role: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        if role is not None:
            self.text.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"
        if edit == "I":
            return
        if turn is not None and turn != self.most:
            self.turns, self.most = self.turns + 1, turn
            self.least = turn if self.least is None else self.least
        if fault:
            self.faults[fault] += 1
        initial = (old_role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial

    def values(self) -> tuple:
        gaps = self.most - self.least + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest()


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _REPORT.split(", ")]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    conv, report = None, None
    for batch in batches:
        rows = []
        for of, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "fault", "old_role", "edit", "cost", "role", "text"))):
            if report is None or of != conv:
                if report:
                    rows.append((conv, *report.values()))
                conv, report = of, _Report()
            report.add(*edit)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((conv, *report.values()), types)], names)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and how it was repaired.

    ``conv_id, gaps`` (missing numbers between the first and the last turn), ``blank, duplicate,
    truncated`` (turns with that fault), ``illegal`` (neighbouring turns whose roles don't follow
    one another), ``cost, audit`` (initials of the edits) and ``repaired_sha256`` (of the lines
    ``role:text``). There is one row for each distinct ``conv_id`` of ``conversations``, which
    may name some that lost all their turns: those have zeros, no edits and an empty text.
    See :func:`repair_conversations` for nulls and repeated rows.
    """
    reports = repair_conversations(turns).mapInArrow(_report, _REPORT).withColumnRenamed("conv_id", "id")
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return known.join(reports, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
