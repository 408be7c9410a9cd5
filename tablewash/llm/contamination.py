"""Find passages of test questions and answers inside training documents.

All windows of consecutive words of the test items go into one Aho-Corasick
automaton, and each document's normalised text is scanned once. Matches are
mapped back to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrow_text import text_slices

WINDOW_WORDS = 13
ITEM_BYTES = 8 << 20  # text of test items in one automaton; more items make more automata

# Word characters are 0-9, a-z, A-Z (taken as a-z) and everything beyond ASCII.
_FOLD = bytes(b if b >= 0x80 or 0x30 <= b < 0x3A or 0x61 <= b < 0x7B else b + 32 if 0x41 <= b < 0x5B else 0x20 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _folded(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def build_automaton(items: list[tuple[int, str]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """Automaton over all ``window``-word passages of the items; an item of fewer
    words is one passage. Each passage carries its word count and its items."""
    passages: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = _folded((text or "").encode())
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            key = " " + b" ".join(words[i : i + size]).decode() + " "
            passages.setdefault(key, (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for key, (size, ids) in passages.items():
        automaton.add_word(key, (size, tuple(ids)))
    if passages:
        automaton.make_automaton()
    return automaton


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
    """Word count, merged ranges of hit words [first, last), and the items found."""
    words = _folded(text)
    if not words or not len(automaton):
        return len(words), [], set()
    found = list(automaton.iter(" " + b" ".join(words).decode("utf-8", "replace") + " "))
    if not found:
        return len(words), [], set()
    lengths = np.fromiter((len(w.decode("utf-8", "replace")) + 1 for w in words), dtype=np.int64, count=len(words))
    last = np.searchsorted(np.cumsum(lengths), [end for end, _ in found]) + 1
    ranges: list[tuple[int, int]] = []
    items: set = set()
    for first, stop in sorted((int(e) - size, int(e)) for e, (_, (size, _)) in zip(last, found, strict=True)):
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(stop, ranges[-1][1]))
        else:
            ranges.append((first, stop))
    for _, (_, ids) in found:
        items.update(ids)
    return len(words), ranges, items


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = ITEM_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Passages of ``benchmark`` in every document, one row per document row.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any passage found),
    ``spans`` (start and end characters of the hit stretches in the original
    text) and ``items`` (ids of the items found, sorted). One automaton holds
    up to ``block_bytes`` of items, so what tasks hold is bounded; a larger
    benchmark is scanned for in several passes over the same rows.

    Null or empty texts have no words; a null item id is not listed, but its
    passages count; repeated items count once; an empty benchmark hits nothing.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, _text string, n_words bigint, ranges array<struct<first:bigint,stop:bigint>>, items array<{item_type}>"
    found = docs.select(
        F.col(id_col),
        F.col(text_col).alias("_text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<first:bigint,stop:bigint>>)").alias("ranges"),
        F.expr(f"cast(array() as array<{item_type}>)").alias("items"),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    scan = None
    for block in _item_blocks(benchmark, item_col, item_text_col, block_bytes):
        if scan:
            found = found.mapInArrow(scan, schema)
        scan = _scanner(broadcast(block), window)
    locate = _located(id_col)
    return found.mapInArrow(
        lambda batches: locate(scan(batches)),
        f"`{id_col}` {id_type}, n_words bigint, n_hit bigint, spans array<struct<start:bigint,end:bigint>>, items array<{item_type}>",
    ).withColumn("items", F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))))


def _scanner(block, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(block.value, window)
        for batch in batches:
            ranges, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            counts = []
            for start, texts in text_slices(batch.column(1)):
                for i, text in enumerate(texts, start):
                    n, more, ids = _scan(automaton, text)
                    counts.append(n)
                    ranges[i] += [{"first": a, "stop": b} for a, b in more]
                    items[i] += ids
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(ranges, batch.schema.field(3).type), pa.array(items, batch.schema.field(4).type)],
                names=batch.schema.names,
            )

    return scan


def _located(id_col: str):
    """Turn ranges of words into hit counts and character spans of the original text."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, spans = [], []
            for i, ranges in enumerate(batch.column(3).to_pylist()):
                merged: list[list[int]] = []
                for first, stop in sorted((r["first"], r["stop"]) for r in ranges):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([first, stop])
                hits.append(sum(stop - first for first, stop in merged))
                words = [m.span() for m in _WORD.finditer(batch.column(1)[i].as_py())] if merged else []
                spans.append([{"start": words[a][0], "end": words[b - 1][1]} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(hits, pa.int64()), pa.array(spans, span), batch.column(4)],
                names=[id_col, "n_words", "n_hit", "spans", "items"],
            )

    return locate


def is_contaminated() -> Column:
    """Rule on the columns of ``find_passages``: at least a twentieth of the words is hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
