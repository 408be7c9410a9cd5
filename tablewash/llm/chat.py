"""Rebuild conversations from their event logs and render them for training.

A log holds events in sequence: whole messages, streamed pieces of a message,
edits and regenerations. Events are partitioned by conversation and sorted, and
one pass folds them into the final messages, so a task holds one conversation's
messages at a time. Each conversation is rendered with marks around its turns;
control strings inside texts are escaped, and the assistant's texts make up the
loss mask. ``parse`` reads the turns back.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks before and after a turn, by role. Other roles are named inside their mark.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
OTHER = ("[ROLE={}] ", " [/ROLE]")

# In a text, a backslash after the first bracket keeps a control string from being one.
_CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]|SYS\]|ROLE[=\]]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]|SYS\]|ROLE[=\]]))")
_OPENING = re.compile(r"\[SYS\] |\[INST\] |<s> |\[ROLE=((?:[^\]\\]|\\.)*)\] ", re.DOTALL)
_ROLES = {"[SYS] ": "system", "[INST] ": "user", "<s> ": "assistant"}

MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterable[tuple[str, str, str, int | None]]) -> list[tuple[str, str]]:
    """Final (role, text) messages from (kind, role, text, target) events in order.

    A ``message`` stands on its own. A ``delta`` continues the last message if
    that was streamed by the same role, else it starts one. An ``edit`` replaces
    the text of message number ``target`` (from 0; null: the last) and drops what
    followed, as the conversation went on from there anew. ``regenerate`` drops
    the last message if the assistant wrote it. Edits of missing messages are void.
    """
    messages: list[list] = []  # role, parts of the text, still streaming
    for kind, role, text, target in events:
        if kind == DELTA and messages and messages[-1][2] and messages[-1][0] == role:
            messages[-1][1].append(text)
        elif kind == EDIT:
            at = len(messages) - 1 if target is None else target
            if 0 <= at < len(messages):
                del messages[at + 1 :]
                messages[at][1:] = [text], False
        elif kind == REGENERATE:
            if messages and messages[-1][0] == "assistant":
                messages.pop()
        else:
            messages.append([role, [text], kind == DELTA])
    return [(role, "".join(parts)) for role, parts, _ in messages]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the character spans that count for the loss."""
    parts: list[str] = []
    spans: list[tuple[int, int]] = []
    at = 0
    for role, text in messages:
        before, after = MARKS.get(role) or (OTHER[0].format(re.sub(r"([\]\\])", r"\\\1", role)), OTHER[1])
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(body)))
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns, at = [], 0
    while at < len(formatted):
        mark = _OPENING.match(formatted, at)
        role = _ROLES.get(mark[0]) or re.sub(r"\\(.)", r"\1", mark[1], flags=re.DOTALL)
        after = MARKS.get(role, OTHER)[1] if mark[0] in _ROLES else OTHER[1]
        end = formatted.index(after, mark.end())
        turns.append((role, unescape(formatted[mark.end() : end])))
        at = end + len(after)
    return turns


def format_conversations(events: DataFrame, *, id_col: str = "conv_id", order_col: str = "seq") -> DataFrame:
    """Fold and render every conversation of an event log, one row each.

    ``events`` has ``id_col``, ``order_col``, ``kind``, ``role``, ``text`` and
    ``target``. Returns ``id_col``, ``formatted`` and ``loss_spans`` (start and end
    characters). Null roles and texts are empty; a null kind is a message. Events
    are taken in order of ``order_col`` (nulls first), equal ones by role and text,
    and repeated rows count each time. Rows without id form one conversation.
    """
    kind = events.schema[id_col].dataType.simpleString()
    empty = F.lit("")
    log = events.select(
        F.col(id_col).alias("_id"),
        F.col(order_col).alias("_order"),
        F.coalesce("kind", F.lit(MESSAGE)).alias("kind"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
        F.col("target").cast("int").alias("target"),
    )
    ordered = log.repartition("_id").sortWithinPartitions("_id", "_order", "role", "text")
    spans = "array<struct<start:bigint,end:bigint>>"
    return ordered.drop("_order").mapInArrow(_format_sorted, f"_id {kind}, formatted string, loss_spans {spans}").withColumnRenamed("_id", id_col)


def _format_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    current, events, kind = None, [], None

    def finished() -> pa.RecordBatch:
        formatted, spans = render(fold(events))
        rows = [[{"start": a, "end": b} for a, b in spans]]
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([formatted]), pa.array(rows, span)], names=["_id", "formatted", "loss_spans"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for conversation, *event in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if events and conversation != current:
                yield finished()
                events = []
            current = conversation
            events.append(event)
    if events:
        yield finished()


def digest(formatted: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """Read rendered conversations back and sum up what they hold.

    Returns ``id_col``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and
    line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text
    under the loss mask) and ``formatted_chars``.
    """
    kind = formatted.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.select(id_col, "formatted", "loss_spans").mapInArrow(_digests(id_col), schema)


def _digests(id_col: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                told = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), sha256(told.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return read
