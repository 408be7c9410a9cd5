"""Find documents whose word shingles are nearly the same, exactly.

The join partitions the universe of shingles. Two sets of sizes a and b reach a
Jaccard similarity only if they differ in at most d = (a + b) * (1 - t) / (1 + t)
shingles, so when a hash deals the shingles into more than d segments, some
segment is the same in both. Segments are counted by size band, and a set is
indexed by the hashes of its segments only.

* Allocation. With m segments, two similar sets share at least m - d of them, so
  each needs to index just d + 1 segments, taken in an order that depends on the
  segments' content alone. The fullest come first: they are shared by chance
  least often, and empty ones are left out.
* One-deletion neighbourhoods. In the bands of the shortest texts sets may differ
  in a single shingle; halves of so few would be weak evidence, so the whole set is
  indexed, with and without each of its shingles.

Sets that share an index entry are not paired with each other. Each is compared
exactly with one of them, the pivot. Two sets that were compared
with the same pivot and are not both linked to it can only be linked to each other
if they share a difference to it: with D(x) the shingles in which x and the pivot
differ, disjoint D(a) and D(b) would add up to more than d. The second round
therefore joins on differences, which copies with edits of their own rarely share,
and compares those pairs exactly. Equal sets are one node
throughout; nodes, like shingles, go by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.core import BROADCAST_ROWS, checkpoint_dir
from tablewash.llm.arrow_text import hash_words, mix, shingles, text_slices
from tablewash.llm.components import connected_components

BAND_WIDTH = 3  # largest over smallest set size in a band of segmented sets
PART_SETS = 1_000  # about how many sets are compared with one copy of their pivot


@dataclass(frozen=True)
class Threshold:
    """Sets link when 100 * shared >= percent * all."""

    percent: int

    def most_different(self, total):
        """Shingles in which two linked sets of ``total`` shingles together may differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent


@dataclass(frozen=True)
class Band:
    number: int
    first: int  # smallest set size
    stop: int  # first size beyond
    segments: int  # 0: the whole set and its one-deletion neighbourhood


@lru_cache(maxsize=8)
def bands(threshold: Threshold) -> list[Band]:
    """Bands from the smallest sets that can link without being equal."""
    first = max(1, -(-threshold.percent // (100 - threshold.percent)))
    found = []
    while first < 1 << 40:
        stop = first
        while not found and threshold.most_different(2 * stop) <= 1:
            stop += 1
        if stop > first:
            found.append(Band(0, first, stop, 0))
            first = stop
        stop = int(first * BAND_WIDTH) + 1
        found.append(Band(len(found), first, stop, threshold.most_different(2 * (stop - 1)) + 1))
        first = stop
    return found


def index_entries(own: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Index entries of one set (distinct hashes): for its band, and for the next if a partner can lie there."""
    size = len(own)
    entries = [
        _band_entries(own, band, threshold)
        for band in _bands_of(size, threshold)
    ]
    return np.concatenate(entries) if entries else np.zeros(0, dtype=np.uint64)


def _bands_of(size: int, threshold: Threshold) -> list[Band]:
    known = bands(threshold)
    at = int(np.searchsorted([band.first for band in known], size, side="right")) - 1
    reach = threshold.largest_partner(size)
    return [band for band in known[max(0, at) : at + 2] if band.first <= reach]


def _band_entries(own: np.ndarray, band: Band, threshold: Threshold) -> np.ndarray:
    values = mix(own + np.uint64(band.number))
    if not band.segments:
        whole = values.sum(dtype=np.uint64)
        return mix(np.concatenate(([whole], whole - values)))
    dealt = ((own >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    dealt = dealt.astype(np.int64)
    sums = np.zeros(band.segments, dtype=np.uint64)
    np.add.at(sums, dealt, values)
    sums = mix(sums + np.arange(band.segments, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    filled = np.bincount(dealt, minlength=band.segments)
    partner = min(band.stop - 1, threshold.largest_partner(len(own)))
    wanted = min(band.segments, threshold.most_different(len(own) + partner) + 1)
    return sums[np.lexsort((sums, -filled))[:wanted]]


def _sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    hashes, bounds = hash_words(texts)
    return [np.unique(shingles(hashes[a:b], words)) for a, b in zip(bounds, bounds[1:], strict=False)]


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each set; equal sets have equal ones."""
    return mix(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)).view(np.int64)


def _index(words: int, threshold: Threshold):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets that this task has indexed: copies have no entries of their own
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                sets = _sets(texts, words)
                nodes = _nodes(sets)
                named = batch.column(0).slice(start, len(texts)).is_valid().to_pylist()
                entries = []
                for own, node, has_id in zip(sets, nodes.tolist(), named, strict=True):
                    new = has_id and node not in seen
                    # 48 bits tell entries apart well enough, since sets are compared anyway, and compress better.
                    entries.append((index_entries(own, threshold) >> np.uint64(16)).view(np.int64) if new else [])
                    if new:
                        seen.add(node)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(nodes),
                        pa.array(entries, pa.list_(pa.int64())),
                    ],
                    names=["id", "size", "node", "entries"],
                )

    return index


def _compare(words: int, threshold: Threshold):
    """Exact comparison of each set with its pivot, and the shingles in which they differ.

    Rows are ``node``, ``pivot`` and ``text``; the pivot's own row comes before those
    of the sets compared with it.

    Differences are in one order for all sets of a pivot: shingles the pivot lacks
    come before its own. Linked sets with differences D(a) and D(b) share at least
    s = (|D(a)| + |D(b)| - d) / 2 of them, so the first one shared is among the first
    |D| - s + 1 of each. ``far`` is long enough for that for sets not linked to the
    pivot, and ``near`` for any set that such a one may be linked to.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = None
        for batch in batches:
            named, pivots = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, texts in text_slices(batch.column(2)):
                rows = []
                sets = _sets(texts, words)
                for at, (own, node) in enumerate(zip(sets, _nodes(sets).tolist(), strict=True), start):
                    if node != named[at]:  # another text under a repeated id
                        continue
                    if node == pivots[at]:
                        pivot = own
                        continue
                    new = np.setdiff1d(own, pivot, assume_unique=True)
                    lacking = np.setdiff1d(pivot, own, assume_unique=True)
                    differ = len(new) + len(lacking)
                    linked = differ <= threshold.most_different(len(own) + len(pivot))
                    differences = np.concatenate((new, lacking)).view(np.int64)
                    grown = -(-max(0, len(own) - len(pivot)) * (100 - threshold.percent) // (100 + threshold.percent))
                    reach = threshold.most_different(len(own) + threshold.largest_partner(len(own))) + 1
                    near = differences[: min(reach, max(0, (differ - 1 + grown) // 2 + 1))]
                    rows.append((node, pivots[at], linked, len(own), differ, near, differences[: 0 if linked else reach]))
                if rows:
                    longs = pa.list_(pa.int64())
                    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), longs, longs]
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "pivot", "linked", "size", "differ", "near", "far"])

    return compare


def similar_documents(docs: DataFrame, *, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    A document's set holds its distinct runs of ``words`` consecutive words (A-Z as
    a-z); a shorter text is one run. Two documents link when 100 times the shared
    shingles is at least ``percent`` times all. Returns one row per input row:
    ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links. Texts without words, null texts and rows without id link with nothing;
    rows that repeat an id are one document; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    threshold = Threshold(percent)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = texts.mapInArrow(_index(words, threshold), f"id {kind}, size bigint, node bigint, entries array<bigint>").checkpoint()

    filled = sets.where("size > 0 and id is not null")
    indexed = filled.select("node", F.explode("entries").alias("entry"))
    sharing = indexed.withColumn("n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1")  # one exchange of all entries
    to_pivots = _with_pivots(sharing.select("entry", "node").distinct().checkpoint()).checkpoint()

    smallest = filled.groupBy("node").agg(F.min("id").alias("id")).checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        wanted = _in_parts(pairs).join(smallest, "node").checkpoint()
        # Without a broadcast, this join moves every text.
        small = wanted.count() <= BROADCAST_ROWS
        members = texts.join(F.broadcast(wanted) if small else wanted, "id")
        ordered = members.repartition("pivot", "part").sortWithinPartitions("pivot", "part", F.col("node") != F.col("pivot"))
        schema = "node bigint, pivot bigint, linked boolean, size bigint, differ bigint, near array<bigint>, far array<bigint>"
        return ordered.select("node", "pivot", "text").mapInArrow(_compare(words, threshold), schema)

    first = compared(to_pivots).checkpoint()
    second = compared(_sharing_differences(first, threshold).checkpoint())
    links = first.where("linked").select("node", "pivot").union(second.where("linked").select("node", "pivot"))
    components = connected_components(links)

    groups = smallest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "component").select("node", "component_id")
    labelled = sets.select("id", "size", F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("node")).alias("node")).join(named, "node", "left")
    return labelled.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Each set of an index entry with the entry's pivot, from distinct rows of ``entry``
    and ``node``.

    The pivot is the set whose entries are shared most. Among copies with edits of
    their own that is the least edited one, so they nearly all meet the same pivot
    and differ from it in their own edits only.
    """
    sizes = members.groupBy("entry").agg(F.count("*").alias("n"))
    central = members.join(sizes, "entry").groupBy("node").agg(F.sum("n").alias("shared"))
    chosen = members.join(central, "node").groupBy("entry").agg(F.max(F.struct("shared", "node")).alias("top"))
    pivots = chosen.select("entry", F.col("top.node").alias("pivot"))
    return members.join(pivots, "entry").where("node <> pivot").select("node", "pivot").distinct()


def _in_parts(pairs: DataFrame) -> DataFrame:
    """Rows of ``node``, ``pivot`` and ``part``: the sets of a pivot dealt into parts of
    about PART_SETS, so no task gets a large group whole, with the pivot itself in each."""
    parts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    dealt = pairs.join(parts, "pivot").select("node", "pivot", F.pmod("node", "parts").alias("part"))
    return dealt.union(parts.select(F.col("pivot").alias("node"), "pivot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")))


def _sharing_differences(compared: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs compared with the same pivot that may be linked though not both are linked to it."""
    near = compared.select("pivot", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("differ").alias("b_differ"), F.posexplode("near").alias("b_place", "shingle"))
    far = compared.select("pivot", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("differ").alias("a_differ"), F.posexplode("far").alias("a_place", "shingle"))
    most: Column = F.floor((F.col("a_size") + F.col("b_size")) * (100 - threshold.percent) / (100 + threshold.percent))
    in_reach = (2 * F.col("a_place") <= F.col("a_differ") - F.col("b_differ") + most) & (2 * F.col("b_place") <= F.col("b_differ") - F.col("a_differ") + most)
    pairs = far.join(near, ["pivot", "shingle"]).where((F.col("a") != F.col("b")) & in_reach)
    return pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("pivot")).distinct()
