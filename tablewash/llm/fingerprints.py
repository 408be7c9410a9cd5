"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree.

A fingerprint has 64 bits; two documents link when theirs differ in at most
``DISTANCE``. Of ``DISTANCE + 1`` equal blocks of bits at least one then agrees, so
fingerprints are dealt into cells by each of their blocks, and every cell is a
binary trie over the bits after that block (the trie is the sorted list of
fingerprints; a node is a range of it).

A trie is joined with itself by walking down pairs of nodes together. A pair
carries the number of bits in which its two paths differ and is dropped once that
exceeds what is allowed. If a block is the first one that agrees, each earlier
block holds a difference, which leaves fewer for the bits before those blocks are
reached. A pair of nodes whose fingerprints already belong to one group is dropped
too, so a dense cluster costs no comparison of all its pairs, and a cell only
reports how its fingerprints hang together, never each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrow_text import text_slices, word_runs
from tablewash.llm.components import connected_components
from tablewash.llm.tables import written

DISTANCE = 3
SEED = 42
BLOCK_BITS = 64 // (DISTANCE + 1)
PART_PRINTS = 200_000  # fingerprints of a cell that one task takes; a larger cell is split
RUN_PRINTS = 100_000  # about how many fingerprints a task joins at once, whole cells together
LEAF_PAIRS = 128  # pairs of nodes with at most so many pairs of fingerprints are compared directly
FRONTIER = 200_000  # pairs of nodes expanded at once


# Fingerprints ----------------------------------------------------------------


def fingerprint(text: bytes, words: int = 3) -> int:
    """Bits set in over half of the hashes of a text's runs of ``words`` words, repeats
    included. A shorter text is one run; without words the fingerprint is zero."""
    votes, total, last = np.zeros(64, dtype=np.int64), 0, []
    for run in word_runs(text):
        last += run
        if len(last) < words:
            continue
        shifted = [last[k:] for k in range(words)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), SEED) for shingle in zip(*shifted, strict=False)]
        votes += _bits(hashes).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        last = last[len(last) - words + 1 :]
    if not total and last:
        votes, total = _bits([xxhash.xxh64_intdigest(b" ".join(last), SEED)])[0].astype(np.int64), 1
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def _bits(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, 64)


def document_fingerprints(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed number) of every row; a null text is empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                prints = np.array([fingerprint(text, words) for text in texts], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(prints.view(np.int64))], names=["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, f"id {kind}, print bigint")


# The join --------------------------------------------------------------------


def _allowed() -> np.ndarray:
    """Differences allowed up to the end of each block on the way down, for each first block that agrees."""
    blocks = np.arange(DISTANCE + 1)
    return np.where(blocks > 0, np.maximum(DISTANCE - blocks[:, None], blocks), 0)


def _rotated(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    left = bits.astype(np.uint64)
    return (prints << left) | (prints >> ((np.uint64(64) - left) & np.uint64(63)))


class _Groups:
    """Which of some numbered members hang together; a group goes by its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def join_tries(cells: np.ndarray, blocks: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Smallest row that each row hangs together with inside its cell.

    Rows are sorted by cell, then by fingerprint; ``prints`` start with the block that
    the cell agrees in, and ``blocks`` tells which one that is.
    """
    groups = _Groups(len(prints))
    edges = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    starts, stops = edges[:-1], edges[1:]
    several = stops - starts > 1
    tries = np.stack((starts[several], stops[several], starts[several], stops[several], np.zeros(several.sum(), dtype=np.int64)))
    ones: dict[int, np.ndarray] = {}  # for each depth, how many of the first rows have that bit set
    for most in range(1, DISTANCE + 1):  # near ones first: most pairs further apart are then in one group already
        allowed, waiting = np.minimum(_allowed(), most), [(BLOCK_BITS, tries)]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > FRONTIER:
                waiting.append((depth, pairs[:, FRONTIER:]))
                pairs = pairs[:, :FRONTIER]
            changes = np.cumsum(groups.root != np.concatenate((groups.root[:1], groups.root[:-1])))
            a, a_stop, b, b_stop, _ = pairs
            together = (changes[a] == changes[a_stop - 1]) & (changes[b] == changes[b_stop - 1]) & (groups.root[a] == groups.root[b])
            pairs = pairs[:, ~together]
            few = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
            groups.join(*_compared(pairs[:, few | (depth == 64)], prints))
            pairs = pairs[:, ~few]
            if depth == 64 or not pairs.shape[1]:
                continue
            if depth not in ones:
                bit = ((prints >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int32)
                ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int32)))
            children = _children(pairs, ones[depth])
            children = children[:, children[4] <= allowed[blocks[children[0]], depth // BLOCK_BITS]]
            if children.shape[1]:
                waiting.append((depth + 1, children))
    return groups.root


def _children(pairs: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Pairs of child nodes, one bit further down; each unordered pair once."""
    a, a_stop, b, b_stop, differ = pairs
    a_middle, b_middle = a_stop - (ones[a_stop] - ones[a]), b_stop - (ones[b_stop] - ones[b])
    same = a == b  # of a node and itself, one of the two mixed pairs is enough
    found = np.concatenate(
        (
            np.stack((a, a_middle, b, b_middle, differ)),
            np.stack((a_middle, a_stop, b_middle, b_stop, differ)),
            np.stack((a, a_middle, b_middle, b_stop, differ + 1)),
            np.stack((a_middle, a_stop, b, b_middle, differ + 1))[:, ~same],
        ),
        axis=1,
    )
    lone = (found[0] == found[2]) & (found[1] - found[0] < 2)
    return found[:, (found[0] < found[1]) & (found[2] < found[3]) & ~lone]


def _compared(pairs: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of fingerprints under ``pairs`` of nodes that differ in few enough bits."""
    a, a_stop, b, b_stop, _ = pairs
    first = _ranges(a, a_stop - a)
    width = np.repeat(b_stop - b, a_stop - a)
    left, right = np.repeat(first, width), _ranges(np.repeat(b, a_stop - a), width)
    near = np.bitwise_count(prints[left] ^ prints[right]) <= DISTANCE
    return left[near], right[near]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of ``cell``, ``block`` and ``print``, sorted by cell, to links that hold each cell's groups together."""

    def joined(cells: np.ndarray, blocks: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        turned = _rotated(prints.view(np.uint64), blocks * BLOCK_BITS)
        order = np.lexsort((turned, cells))
        root = join_tries(cells[order], blocks[order], turned[order])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[order[moved]]), pa.array(prints[order[root[moved]]])], names=["a", "b"])

    kept: list[tuple] = []
    for batch in batches:
        rows = tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        kept.append(rows)
        if sum(len(part[0]) for part in kept) < RUN_PRINTS:
            continue
        cells, blocks, prints = (np.concatenate(parts) for parts in zip(*kept, strict=True))
        last = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
        if last:
            yield joined(cells[:last], blocks[:last], prints[:last])
        kept = [(cells[last:], blocks[last:], prints[last:])]
    if kept:
        yield joined(*(np.concatenate(parts) for parts in zip(*kept, strict=True)))


def near_prints(prints: DataFrame, *, part_prints: int = PART_PRINTS) -> DataFrame:
    """Links ``a``, ``b`` that hold together all groups of the distinct fingerprints in ``print``.

    A cell of more than ``part_prints`` is dealt into parts by hash, and every two of
    its parts are joined as a cell of their own.
    """
    mask = F.lit((1 << BLOCK_BITS) - 1)
    agreeing = [F.shiftrightunsigned("print", 64 - BLOCK_BITS * (b + 1)).bitwiseAND(mask) + (b << BLOCK_BITS) for b in range(DISTANCE + 1)]
    dealt = prints.select("print", F.posexplode(F.array(*agreeing)).alias("block", "value"))
    sizes = dealt.groupBy("value").count().where(F.col("count") > part_prints)
    split = dealt.join(sizes.select("value", F.ceil(F.col("count") / part_prints).alias("parts")), "value", "left")
    split = split.withColumn("own", F.pmod(F.xxhash64("print"), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda part: part != F.col("own"))
    split = split.withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(0).cast("bigint")))))
    parts = F.coalesce(F.least("own", "other") * F.lit(1 << 23) + F.greatest("own", "other"), F.lit(0))
    cell = F.shiftleft("value", 46) + F.when(F.col("parts").isNull(), F.lit(0)).otherwise(parts)
    cells = split.select(cell.alias("cell"), F.col("block").cast("bigint").alias("block"), "print")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links, "a bigint, b bigint")


def near_documents(docs: DataFrame, *, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``DISTANCE`` bits.

    One row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable by links. Null and empty texts have the
    fingerprint zero and link like any other. A row without id belongs to the group of
    its text; a group without any id has a null ``component_id``. Other columns are
    ignored, and an empty table gives an empty result.

    Copies are one fingerprint from the start, so their number costs no comparison.
    """
    found = written(document_fingerprints(docs, words=words, id_col=id_col, text_col=text_col))
    smallest = written(found.groupBy("print").agg(F.min("id").alias("id")))
    components = connected_components(near_prints(smallest.select("print")))
    groups = smallest.join(components, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("component", "print").alias("component"))
    least = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return found.join(named, "print").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")
