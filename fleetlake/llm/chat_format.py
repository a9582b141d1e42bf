"""Write conversations in a chat template that reads back exactly.

Each turn is rendered as

* ``[INST] text [/INST]`` for a user,
* ``text</s>`` for an assistant,
* ``<ROLE>name</ROLE>text</s>`` for any other role.

A rendered turn is parsed again at once. If the parser does not recover the
turn, because its text holds control strings or looks escaped, every such string
gets one more backslash after its first character (``[\\INST]``), which the
parser takes off again. Plain texts stay as they are.

The loss mask covers assistant texts only, as code point offsets into the
conversation. Turns are ordered by ``turn``, then role and text. Null texts and
roles count as empty; a null ``conv_id`` is a conversation of its own.

A conversation is streamed turn by turn within one task, never held whole, so a
very long one costs time but no memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import stored

USER, ASSISTANT = "user", "assistant"

_CONTROL = re.compile(r"([\[<])(\\*)(?=/?(?:INST\]|s>|ROLE>))")
FORMATTED = "conv_id bigint, seq bigint, segment string, starts_at bigint, loss_start bigint, loss_end bigint"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """Add a backslash inside every control string, escaped ones included."""
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str | None:
    """Take one backslash off every escaped control string; None if one is bare."""
    if any(not match[2] for match in _CONTROL.finditer(text)):
        return None
    return _CONTROL.sub(lambda match: match[1] + match[2][1:], text)


def _render(role: str, text: str) -> tuple[str, int]:
    """A turn's segment and where its text starts."""
    if role == USER:
        return f"[INST] {text} [/INST]", 7
    head = "" if role == ASSISTANT else f"<ROLE>{escape(role)}</ROLE>"
    return f"{head}{text}</s>", len(head)


def parse_turn(segment: str) -> tuple[str | None, str | None, int]:
    """Role, text and length of the turn at the start of ``segment``; None for what is not valid."""
    if segment.startswith("[INST] "):
        end = segment.find(" [/INST]", 7)
        return USER, unescape(segment[7:end]) if end >= 0 else None, end + 8
    role, start = ASSISTANT, 0
    if segment.startswith("<ROLE>"):
        closed = segment.find("</ROLE>")
        role, start = unescape(segment[6:closed]) if closed >= 0 else None, closed + 7
    end = segment.find("</s>", start)
    return role, unescape(segment[start:end]) if end >= 0 else None, end + 4


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A segment that parses back to the turn, and the bounds of its text."""
    for body in (text, escape(text)):
        segment, start = _render(role, body)
        if parse_turn(segment) == (role, text, len(segment)):
            return segment, start, start + len(body)
    raise ValueError(f"a turn of role {role!r} does not read back")


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    chunk: list[tuple] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)
            chunk = []
    if chunk:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of sorted ``(conv_id, turn, role, text)`` rows, with offsets in their conversation."""

    def segments() -> Iterator[tuple]:
        """One row per turn."""
        current, seq, offset = object(), 0, 0
        for conv_id, _, role, text in _rows(batches):
            if conv_id != current:
                current, seq, offset = conv_id, 0, 0
            segment, start, end = format_turn(role, text)
            mask = (offset + start, offset + end) if role == ASSISTANT else (None, None)
            yield conv_id, seq, segment, offset, *mask
            seq, offset = seq + 1, offset + len(segment)

    return _batches(segments(), _schema(FORMATTED))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn: its segment and loss mask; a conversation's text is its segments by ``seq``."""
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_format, FORMATTED)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation of sorted ``FORMATTED`` rows, from the segments alone."""

    def conversations() -> Iterator[tuple]:
        """One row per conversation."""
        current, state = None, None
        for conv_id, _, segment, offset, loss_start, loss_end in _rows(batches):
            if state is None or conv_id != current:
                if state:
                    yield current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text, length = parse_turn(segment)
            if role is None or text is None or length != len(segment):
                raise ValueError(f"conversation {conv_id} does not parse at {offset}")
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            if loss_start is not None:
                learned = unescape(segment[loss_start - offset : loss_end - offset])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(segment)
        if state:
            yield current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    return _batches(conversations(), _schema(DIGESTS))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: turns, their digest, and length and digest of the text under the loss mask."""
    ordered = formatted.select(*_schema(FORMATTED).names).repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return ordered.mapInArrow(_digest, DIGESTS)


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, store the output, and report what it reads back as."""
    return read_back(stored(format_conversations(conversations), "chat"))
