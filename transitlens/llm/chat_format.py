"""Chat logs replayed into final conversations and written as training text.

A chat service logs events: pieces of a message as they stream in, edits, and requests to
write an answer anew. The log of a conversation is folded into its final messages, and these
are written with marks around each turn and a mask over the text a model should learn.

The log is split by conversation and sorted there. Going back from the last event, the
smallest message that was started anew tells which earlier events still count. The rest is
folded message by message as the rows pass by, so a task holds one message and one part of
the output at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What stands before and after the text of each role. Other roles are named in the output.
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": (" ", "</s>")}
START = "<s>"

_CONTROL = r"/?(?:s>|INST\]|SYS\]|ROLE\]|TURN\])"
_PLAIN = re.compile(rf"([<\[])(\\*{_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*{_CONTROL})")
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[SYS\] (?P<system>.*?) \[/SYS\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\]\[TURN\](?P<other>.*?)\[/TURN\]| (?P<assistant>.*?)</s>",
    re.DOTALL,
)

#: Characters after which a conversation goes on in another row of the output.
PART_CHARS = 1 << 20

FORMATTED = "part int, formatted string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """``text`` with a backslash put into each control string, and one more where some are."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn with its marks, and where the text to learn starts and ends in it."""
    text = escape(text)
    before, after = MARKS.get(role) or (f"[ROLE]{escape(role)}[/ROLE][TURN]", "[/TURN]")
    start = len(before)
    return before + text + after, start, start + len(text) if role == "assistant" else start


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, or of a part of one."""
    at = len(START) if formatted.startswith(START) else 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        role = turn.lastgroup
        yield (unescape(turn["role"]) if role == "other" else role), unescape(turn[role])
        at = turn.end()


def replay_events(events: DataFrame) -> DataFrame:
    """The events that make up the final messages, by conversation, message and sequence."""
    columns = ["conv_id", "seq", "message", "kind", "role", "text"]
    back = Window.partitionBy("conv_id").orderBy(*[F.desc(c) for c in columns[1:]])
    event, message = F.struct(*columns), F.coalesce("message", F.lit(-(1 << 63)))
    anew = F.min(F.when(F.col("kind") == "regenerate", message)).over(back.rowsBetween(Window.unboundedPreceding, -1))
    return (
        events.select(*columns).repartition("conv_id")
        .select(*columns, F.lag(event).over(back).alias("next"), anew.alias("anew"))
        .where(~event.eqNullSafe(F.col("next")) & (F.col("anew").isNull() | (F.col("anew") > message)))
        .where(~F.col("kind").eqNullSafe("regenerate"))
        .select(*columns)
        .sortWithinPartitions("conv_id", "message", "seq", "kind", "role", "text")
    )


def _final_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """Conversation, role and text of each message of sorted events."""
    last, role, pieces = None, None, []
    for batch in batches:
        for conv, message, kind, said_by, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "message", "kind", "role", "text"))):
            if last != (conv, message):
                if last:
                    yield last[0], role or "", "".join(pieces)
                last, role, pieces = (conv, message), None, []
            if kind == "edit":
                pieces = []
            pieces.append(text or "")
            role = said_by or role
    if last:
        yield last[0], role or "", "".join(pieces)


def _write_parts(part_chars: int):
    """Task that writes sorted events as formatted conversations."""
    names = ["conv_id", "part", "formatted", "loss"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, part, written, size, loss = None, -1, [], 0, []
        for of, role, text in _final_messages(batches):
            if part < 0 or of != conv or size >= part_chars:
                if part >= 0:
                    yield conv, part, "".join(written), loss
                part = part + 1 if part >= 0 and of == conv else 0
                conv, written, loss = of, [START] if part == 0 else [], []
                size = len(START) if part == 0 else 0
            turn, start, end = format_turn(role, text)
            if role == "assistant":
                loss.append({"start": size + start, "end": size + end})
            written.append(turn)
            size += len(turn)
        if part >= 0:
            yield conv, part, "".join(written), loss

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in parts(batches):
            rows.append(row)
            size += len(row[2])
            if size >= part_chars:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return write


def format_conversations(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id, part, formatted, loss``: every conversation of a log as training text.

    ``events`` has ``conv_id bigint, seq, message, kind, role, text``. Events count in the
    order of ``seq``. Kind ``delta`` (or any other, or null) adds its text to the message with
    that number, ``edit`` replaces what the message said so far, and ``regenerate`` drops the
    message and all with higher numbers, to be written anew by the events that follow. Events
    that are the same in all six columns are one that was delivered again.

    ``loss`` has the start and end of each assistant text in ``formatted``, in characters.
    A conversation goes on in another row after ``part_chars`` characters, cut between turns; the
    rows of a conversation come one after the other in the same partition.

    Null texts and roles count as empty, null numbers come before all others, and the events
    without a ``conv_id`` make one conversation. A conversation whose messages were all dropped
    has no row, nor has an empty log. Further columns are left out.
    """
    return replay_events(events).mapInArrow(_write_parts(part_chars), f"conv_id long, {FORMATTED}")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    conv, begun = None, False
    for batch in batches:
        rows = []
        for of, part, formatted, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "formatted", "loss"))):
            if part == 0:
                if begun:
                    rows.append((conv, n_turns, turns.hexdigest(), n_loss, learnt.hexdigest(), n_chars))
                conv, begun, n_turns, n_loss, n_chars = of, True, 0, 0, 0
                turns, learnt = hashlib.sha256(), hashlib.sha256()
            for role, text in read_turns(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss:
                text = unescape(formatted[span["start"]: span["end"]])
                learnt.update(text.encode())
                n_loss += len(text)
            n_chars += len(formatted)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    if begun:
        rows = [(conv, n_turns, turns.hexdigest(), n_loss, learnt.hexdigest(), n_chars)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def formatted_digests(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Digests of what is read back from the formatted conversations of a log.

    ``conv_id, n_turns, turns_sha256`` (role and text of each turn, each with a line feed),
    ``loss_chars, loss_sha256`` (all text under the mask) and ``formatted_chars``. They show
    whether two runs or two templates carry the same conversations. Nulls, repeated rows and
    empty logs are treated as in :func:`format_conversations`.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(events, part_chars).mapInArrow(_digest, schema)
