"""The best documents for each of a set of queries, by the words they share.

A document is a vector with one impact per query word that it holds: the word's
weight (rare words weigh more) times how much of the document it is. A query is a
vector of ones, so a score is their inner product, and it is at most the product of
their lengths. Documents are searched in buckets by falling length. Once ``top``
documents are known for a query, the last one's score decides:

* a bucket is skipped when even its longest vector cannot reach it;
* inside a bucket, the impacts of the query's heaviest words are added up, and the
  lengths of what is left of both vectors bound the rest;
* only documents that can still reach it are scored, exactly, in integers.

A first pass takes the longest bucket of every block of rows, which gives all tasks
of the second pass a score to beat from the start.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.arrow_text import text_slices, word_runs
from tablewash.llm.tables import written

BLOCK_BYTES = 4 << 20  # text of the queries that are searched in one go and sent to all tasks
BUCKET = 1_000  # documents in a bucket
FOCUS = 12  # heaviest words of a query whose impacts are added up before documents are scored

# Words are runs of digits, letters a-z and characters beyond ASCII; all else parts them.
_PARTING = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    return word_runs(text.translate(_PARTING))


@dataclass
class Queries:
    """Queries of one block: their ids, and their words as numbers in one vocabulary."""

    ids: list
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    words: list[np.ndarray] = field(default_factory=list)

    def add(self, text: str | None) -> None:
        found = {word for run in _words((text or "").encode()) for word in run}
        numbers = [self.vocabulary.setdefault(word, len(self.vocabulary)) for word in sorted(found)]
        self.words.append(np.array(numbers, dtype=np.int64))


def _count_words(vocabulary: dict[bytes, int]):
    """``n`` words of each text in all, and how often it holds each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                sizes, words, counts = [], [], []
                for text in texts:
                    total, held = 0, Counter()
                    for run in _words(text):
                        total += len(run)
                        held.update(run)
                    known = [(vocabulary[word], n) for word, n in held.items() if word in vocabulary]
                    sizes.append(total)
                    words.append([word for word, _ in known])
                    counts.append([n for _, n in known])
                columns = [pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], names=["id", "n", "words", "counts"])

    return count


@dataclass
class Search:
    """Impacts and scores of documents for the queries of one block."""

    words: list[np.ndarray]
    weights: np.ndarray  # of each word of the vocabulary
    documents: int  # with a word
    all_words: int  # of all documents
    top: int
    to_beat: np.ndarray  # for each query, a score that ``top`` documents are known to reach, or 1

    def __post_init__(self):
        self.words = [words[np.argsort(-self.weights[words], kind="stable")] for words in self.words]
        self.sizes = np.array([len(words) for words in self.words])

    def impacts(self, words: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Impact of each held word, given the size of its document."""
        length = 50 + (50 * sizes * self.documents) // self.all_words
        return self.weights[words] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length))

    def run(self, batches: Iterator[pa.RecordBatch], first_bucket: bool) -> Iterator[pa.RecordBatch]:
        """Up to ``top`` best documents of all batches for each query."""
        scores = [np.zeros(0, dtype=np.int64) for _ in self.words]
        ids = [np.zeros(0, dtype=np.int64) for _ in self.words]
        to_beat = self.to_beat.copy()
        for batch in batches:
            for query, found, names in self._candidates(batch, to_beat, first_bucket):
                found, names = np.concatenate((scores[query], found)), np.concatenate((ids[query], names))
                best = np.lexsort((names, -found))[: self.top]
                scores[query], ids[query] = found[best], names[best]
                if len(best) == self.top:
                    to_beat[query] = max(to_beat[query], found[best[-1]])
        numbers = np.repeat(np.arange(len(ids)), [len(i) for i in ids]).astype(np.int32)
        if len(numbers):
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], names=["query", "id", "score"])

    def _candidates(self, batch: pa.RecordBatch, to_beat: np.ndarray, first_bucket: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, scores, ids) of the documents in one batch that can reach ``to_beat``, bucket by bucket."""
        ids, sizes, words, counts = batch.columns
        held = np.diff(words.offsets.to_numpy())
        row = np.repeat(np.arange(len(batch)), held)
        words, counts = (column.flatten().to_numpy().astype(np.int64) for column in (words, counts))
        impact = self.impacts(words, counts, sizes.to_numpy()[row])
        squares = np.bincount(row, impact.astype(float) ** 2, len(batch))
        order = np.argsort(-squares, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        place = place[row]
        by_word = np.lexsort((words, place // BUCKET))
        words, impact, place = words[by_word], impact[by_word], place[by_word]
        edges = np.searchsorted(place // BUCKET, np.arange(-(-len(order) // BUCKET) + 1))
        for bucket in range(1 if first_bucket and len(order) else len(edges) - 1):
            rows = order[bucket * BUCKET : (bucket + 1) * BUCKET]
            own = slice(edges[bucket], edges[bucket + 1])
            bucket_words, bucket_impact, bucket_place = words[own], impact[own], place[own] - bucket * BUCKET
            reach = np.sqrt(self.sizes * squares[rows[0]]) * (1 + 1e-9) + 1
            if not (reach >= to_beat).any():
                return  # all later buckets are shorter still
            names = ids.take(pa.array(rows)).to_numpy()
            for query in np.flatnonzero(reach >= to_beat):
                wanted = self.words[query]
                starts, stops = np.searchsorted(bucket_words, wanted), np.searchsorted(bucket_words, wanted, side="right")
                heavy = _slices(starts[:FOCUS], stops[:FOCUS])
                added = np.bincount(bucket_place[heavy], bucket_impact[heavy], len(rows))
                left = squares[rows] - np.bincount(bucket_place[heavy], bucket_impact[heavy].astype(float) ** 2, len(rows))
                bound = added + np.sqrt(max(0, len(wanted) - FOCUS) * np.maximum(left, 0) + 1e-9 * squares[rows])
                able = bound * (1 + 1e-9) + 1 >= to_beat[query]
                held_words = _slices(starts, stops)
                held_words = held_words[able[bucket_place[held_words]]]
                total = np.zeros(len(rows), dtype=np.int64)
                np.add.at(total, bucket_place[held_words], bucket_impact[held_words])
                found = np.flatnonzero(total >= to_beat[query])
                if len(found):
                    yield int(query), total[found], names[found]


def _slices(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    lengths = stops - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def best_documents(
    docs: DataFrame, queries: DataFrame, *, top: int = 50, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The ``top`` highest-scoring documents with a score above 0 for each query.

    Rows: ``query_col``, ``rank`` (from 1; equal scores by ascending id), ``id_col``
    and ``score``. Document ids are whole numbers. A document row without id counts
    in the statistics but is not ranked; rows that repeat an id are ranked one by one.
    Query rows that share an id, or have none, are one query with all their words.
    Null and empty texts have no words. Other columns are ignored.

    Queries are searched in blocks of about ``block_bytes`` of text, which bounds what
    is sent to the tasks. Tasks return at most ``top`` documents for each query.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = queries.groupBy(F.col(query_col).alias("item")).agg(F.concat_ws(" ", F.collect_list(F.col(text_col))).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    kind = queries.schema[query_col].dataType.simpleString()
    found = spark.createDataFrame([], f"`{query_col}` {kind}, rank int, `{id_col}` bigint, score bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()  # about block_bytes
        own = Queries([row["item"] for row in rows])
        for row in rows:
            own.add(row["text"])
        if own.vocabulary:
            best = _search_block(texts, own, top)
            names = spark.createDataFrame(list(enumerate(own.ids)), f"query int, item {kind}")
            best = best.join(F.broadcast(names), "query")
            found = found.union(best.select("item", "rank", "id", "score"))
    return found


def _search_block(texts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``query`` (its place in the block), ``rank``, ``id`` and ``score``."""
    vectors = written(texts.mapInArrow(_count_words(queries.vocabulary), "id bigint, n bigint, words array<int>, counts array<int>").where("n > 0"))
    documents, all_words = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for word, count in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # at most the vocabulary
        holding[word] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    search = Search(queries.words, weights, documents, all_words or 1, top, np.ones(len(queries.ids), dtype=np.int64))
    named = vectors.where("id is not null")

    def ranked(first_bucket: bool) -> DataFrame:
        hits = named.mapInArrow(lambda batches, own=search: own.run(batches, first_bucket), "query int, id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        return hits.select("query", place.alias("rank"), "id", "score").where(F.col("rank") <= top)

    for query, score in ranked(True).where(F.col("rank") == top).select("query", "score").collect():  # one row for each query
        search.to_beat[query] = score
    return ranked(False)
