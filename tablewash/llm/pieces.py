"""Encode texts into SentencePiece ids with merge dropout, and decode them back.

Encoding follows byte-pair merging: the best-ranked adjacent pair that forms a
piece is merged, again and again. With ``dropout`` above 0, a candidate merge is
skipped when a keyed hash falls below it. The key comes from the seed, the document's
id, the word's number in the text and the merge's place in the word, so a word varies
within and between documents, and the same seed always gives the same result, on any
machine. Every segmentation decodes to the original text.

No piece of a vocabulary of this kind joins the end of a word with the space
before the next, and a line feed is never part of a longer piece, so texts are
cut there and words are merged many side by side. The merges that a word usually takes
are remembered with it: where none of them is skipped, the word has its usual
segmentation and is not merged anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.arrow_text import mix, text_slices

KEPT_WORDS = 200_000  # words that a worker process remembers, for all its tasks: about 60 MB
LONG_WORD = 256  # characters; longer runs without a space are merged one at a time, with a heap
_GROUP_CELLS = 1 << 15  # characters of words merged side by side; their arrays stay in the processor's cache
_BLOCK_WORDS = 1 << 15
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd; scatters pairs over look-up slots
_SPACE = "▁"


class PieceTable:
    """The pieces of a SentencePiece BPE model as look-up arrays."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(size)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        bytes_of = [b""] * size
        ids: dict[str, int] = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                bytes_of[i] = bytes([value])
            elif not special[i]:
                ids[piece] = i
                bytes_of[i] = piece.replace(_SPACE, " ").encode()
        self.bytes_of = pa.array(bytes_of, pa.large_binary())
        # A space is spelled U+2581 in the vocabulary; that sign itself, when in a text, is written as bytes.
        # Other characters get negative numbers, which never form a pair.
        self.chars = -2 - np.arange(0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != _SPACE:
                self.chars[ord(piece)] = i
        self.chars[ord(" ")] = ids[_SPACE]
        pairs = sorted(
            (ids[p[:k]] * size + ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.size = size
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.pair_ids = np.array([i for _, i in pairs] + [0], dtype=np.int32)
        score = np.array([processor.get_score(i) for i in range(size)])
        order = np.argsort(-score, kind="stable")
        self.rank = np.empty(size, dtype=np.int32)
        self.rank[order] = np.arange(size, dtype=np.int32)
        self.by_rank = order
        self.pair_ranks = self.rank[self.pair_ids].astype(np.int64)
        # Most pairs have a slot of their own and are found there; those that share one are searched for.
        every = np.arange(len(pairs), dtype=np.int32)
        self.shift = np.uint64(64 - (16 * len(pairs)).bit_length())
        self.slots = np.full(1 << 64 - int(self.shift), len(pairs), dtype=np.int32)
        own = self._slot(self.pair_keys[:-1])
        self.slots[own] = every
        self.slots[own[self.slots[own] != every]] = -1

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return ((pair.view(np.uint64) * _FACTOR) >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which neighbours form a piece, and their places in ``pair_keys``."""
        pair = left * self.size + right
        pair[(left | right) < 0] = -1
        at = self.slots[self._slot(pair)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.searchsorted(self.pair_keys, pair[shared])
        able = np.flatnonzero(self.pair_keys[at] == pair)
        return able, at[able]


@dataclass
class Merged:
    """Segmented words: their ids one after another, and the merges that led there."""

    flat: np.ndarray
    sizes: np.ndarray  # number of ids of each word
    word: np.ndarray  # number of the word that each merge was made in
    place: np.ndarray  # see ``_place``

    @property
    def ids(self) -> list[bytes]:
        """The ids of each word (int32, as bytes)."""
        return _cut(self.flat, self.sizes)


def _cut(flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    ends = (np.cumsum(sizes) * 4).tolist()
    joined = flat.astype(np.int32, copy=False).tobytes()
    return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _place(begin, middle, end):
    """One number for the merge of two neighbouring pieces of a word, by their characters."""
    return mix((begin << 42) + (middle << 21) + end)


def _skipped(keys, places, dropout: float):
    """Whether merges are skipped in words that go by ``keys``."""
    return mix(keys ^ places) < np.uint64(min(int(dropout * 2.0**64), (1 << 64) - 1))


def merge_words(table: PieceTable, words: list[str], keys: np.ndarray, dropout: float) -> Merged:
    """Segment words with the spaces before them; words of similar length are merged side by side."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = table.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    ordered = lengths[by_length]
    groups, start = [], 0
    while start < len(words):
        width = int(ordered[start]) + 2
        if width <= LONG_WORD:
            stop = min(int(np.searchsorted(ordered, width, side="right")), start + _GROUP_CELLS // width)
        else:
            stop = start + 1
        group = by_length[start:stop]
        merge = _merge_group if width <= LONG_WORD else _merge_long
        found = merge(table, letters[_spread(starts[group], lengths[group])], lengths[group], keys[group], dropout)
        found.word = group[found.word]
        groups.append(_with_byte_pieces(table, found))
        start = stop
    if not groups:
        return Merged(*(np.zeros(0, dtype=kind) for kind in (np.int32, np.int64, np.int64, np.uint64)))
    flat, sizes, word, place = (np.concatenate([getattr(g, name) for g in groups]) for name in ("flat", "sizes", "word", "place"))
    back = np.empty(len(words), dtype=np.int64)
    back[by_length] = np.arange(len(words))
    return Merged(flat[_spread((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back], word, place)


def _merge_long(table: PieceTable, letters: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float) -> Merged:
    """As :func:`_merge_group` for one word of any length: the best pair comes from a heap."""
    piece = letters.tolist()  # the piece that begins at a character
    end = list(range(1, len(piece) + 1))  # where it ends; 0 once it is part of the one before
    before = list(range(-1, len(piece) - 1))  # where the piece before it begins

    def pairs(begins: list[int]) -> list[tuple[int, int, int, int, int]]:
        """(rank, begin, middle, end, merged piece) of the pairs that begin there and merge."""
        begins = [i for i in begins if i >= 0 and end[i] < len(piece)]
        middles = [end[i] for i in begins]
        ends = [end[m] for m in middles]
        left, right = (np.array([piece[i] for i in at], dtype=np.int64) for at in (begins, middles))
        able, found = table.find(left, right)
        if dropout:
            places = _place(*(np.array(at, dtype=np.uint64)[able] for at in (begins, middles, ends)))
            stay = ~_skipped(keys[0], places, dropout)
            able, found = able[stay], found[stay]
        new, ranks = table.pair_ids[found].tolist(), table.pair_ranks[found].tolist()
        return [(ranks[n], begins[k], middles[k], ends[k], new[n]) for n, k in enumerate(able.tolist())]

    waiting = pairs(list(range(len(piece))))
    heapify(waiting)
    merges = []
    while waiting:
        _, begin, middle, stop, new = heappop(waiting)
        if end[begin] != middle or end[middle] != stop:  # one of the two has merged otherwise
            continue
        piece[begin], end[begin], end[middle] = new, stop, 0
        if stop < len(piece):
            before[stop] = begin
        merges.append((begin, middle, stop))
        for candidate in pairs([begin, before[begin]]):
            heappush(waiting, candidate)
    ids = np.array([p for p, e in zip(piece, end, strict=True) if e], dtype=np.int64)
    places = _place(*np.array(merges, dtype=np.uint64).reshape(-1, 3).T)
    return Merged(ids, np.array([len(ids)]), np.zeros(len(places), dtype=np.int64), places)


def _merge_group(table: PieceTable, letters: np.ndarray, lengths: np.ndarray, keys: np.ndarray, dropout: float) -> Merged:
    """Merge the best pair of every word at once, until no word has a pair left.

    Arrays have a row for each character and a column for each word, and are used flat.
    A piece stands where it begins; the row below the longest word stays empty."""
    count, width = len(lengths), int(lengths.max())
    piece = np.full((count, width + 1), -1, dtype=np.int64)
    piece[np.arange(width + 1) < lengths[:, None]] = letters
    piece = piece.T.ravel()
    after = np.repeat(np.arange(1, width + 2), count)  # where the next piece begins
    before = np.repeat(np.arange(-1, width), count)  # and the one before; -1 leads to the empty row
    none = np.iinfo(np.int64).max

    def order(word, begin, middle, end, left, right) -> np.ndarray:
        """Rank and place of pairs in one number, the best lowest; ``none`` if they do not merge."""
        able, found = table.find(left, right)
        best = table.pair_ranks[found] * LONG_WORD + begin[able]
        if dropout:
            places = _place(*(x[able].view(np.uint64) for x in (begin, middle, end)))
            best[_skipped(keys[word[able]], places, dropout)] = none
        out = np.full(len(left), none)
        out[able] = best
        return out

    first = after[: width * count]
    waiting = np.full((width + 1) * count, none)
    waiting[: width * count] = order(np.tile(np.arange(count), width), first - 1, first, first + 1, piece[:-count], piece[count:])
    merged_words, merged_places = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    while True:
        best = waiting.reshape(-1, count).min(axis=0)
        word = np.flatnonzero(best < none)
        if not len(word):
            break
        rank, begin = np.divmod(best[word], LONG_WORD)
        new = table.by_rank[rank]
        here = begin * count + word
        middle = after[here]
        absorbed = middle * count + word
        end = after[absorbed]
        follower = end * count + word
        piece[here], piece[absorbed], waiting[absorbed] = new, -1, none
        after[here], before[follower] = end, begin
        if not dropout:
            merged_words.append(word)
            merged_places.append(_place(*(x.view(np.uint64) for x in (begin, middle, end))))
        waiting[here] = order(word, begin, end, after[follower], new, piece[follower])
        ahead = before[here]
        leader = ahead * count + word
        waiting[leader] = order(word, ahead, begin, end, piece[leader], new)
    piece = piece.reshape(-1, count).T
    used = piece != -1
    return Merged(piece[used], used.sum(axis=1), np.concatenate(merged_words), np.concatenate(merged_places))


def _with_bytes(table: PieceTable, ids: np.ndarray) -> bytes:
    """Write characters outside the vocabulary as the pieces of their bytes."""
    text = (-2 - ids[ids < 0]).astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    sizes = _byte_counts(ids)
    out = np.repeat(ids, sizes).astype(np.int32)
    out[out < 0] = table.byte_ids[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    return out.tobytes()


def _byte_counts(ids: np.ndarray) -> np.ndarray:
    """How many pieces each id is written as: a character outside the vocabulary needs one for each byte."""
    return 1 + sum((ids <= -2 - first).astype(np.int64) for first in (0x80, 0x800, 0x10000))


def _with_byte_pieces(table: PieceTable, found: Merged) -> Merged:
    if len(found.flat) and found.flat.min() < 0:
        ends = np.concatenate(([0], np.cumsum(_byte_counts(found.flat))))[np.cumsum(found.sizes)]
        found.flat, found.sizes = np.frombuffer(_with_bytes(table, found.flat), dtype=np.int32), np.diff(ends, prepend=0)
    return found


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts, with a space put before each, at the first space of a run and around
    line feeds. Returns the words of all texts, and how many each has; an empty text has none."""
    joined = b"".join([b" " + text for text in texts if text])
    starts = np.cumsum([0, *(len(text) + 1 if text else 0 for text in texts)])
    data = np.frombuffer(joined, dtype=np.uint8)
    space, feed = data == ord(" "), data == ord("\n")
    cut = feed.copy()
    cut[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    cut[starts[starts < len(data)]] = True
    offsets = np.append(np.flatnonzero(cut), len(data))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return words, np.diff(np.searchsorted(offsets, starts))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordIds:
    """Encodes texts word by word, and remembers the usual segmentation of words."""

    def __init__(self, table: PieceTable, dropout: float, seed: int):
        self.table, self.dropout, self.seed = table, dropout, seed
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.words: list[str] = []
        self.ids, self.id_ends = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)  # of each word among all
        self.merges, self.merge_ends = np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        new = [word.decode("utf-8", "replace") for word in words]
        found = merge_words(self.table, new, np.zeros(len(new), dtype=np.uint64), 0.0)
        self.words += new
        self.ids = np.concatenate((self.ids, found.flat))
        self.id_ends = np.concatenate((self.id_ends, self.id_ends[-1] + np.cumsum(found.sizes)))
        self.merges = np.concatenate((self.merges, found.place[np.argsort(found.word, kind="stable")]))
        self.merge_ends = np.concatenate((self.merge_ends, self.merge_ends[-1] + np.cumsum(np.bincount(found.word, minlength=len(new)))))

    def encode(self, texts: list[bytes], keys: Iterable[int] = repeat(0)) -> list[bytes]:
        """Ids of each text; ``keys`` are hashes of the documents' ids."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        words, counts = _words(texts)
        words = words.dictionary_encode()
        known = np.array([self.number[word] for word in words.dictionary.to_numpy(zero_copy_only=False).tolist()], dtype=np.int64)
        if len(self.number) > len(self.words):
            self._learn(list(islice(self.number, len(self.words), None)))
        numbers = known[words.indices.to_numpy()]
        places = np.repeat(np.array([key & (1 << 64) - 1 for key, _ in zip(keys, texts, strict=False)], dtype=np.uint64), counts)
        places += _spread(np.zeros(len(texts), dtype=np.int64), counts).view(np.uint64)
        word_keys = mix(places + mix(np.uint64([self.seed & (1 << 64) - 1])))
        flat, sizes = [], []
        for start in range(0, len(numbers), _BLOCK_WORDS):
            block = slice(start, start + _BLOCK_WORDS)
            ids, own = self._segmented(numbers[block], word_keys[block])
            flat.append(ids)
            sizes.append(own)
        if not flat:
            return [b""] * len(texts)
        ends = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))[np.cumsum(counts)]
        return _cut(np.concatenate(flat), np.diff(ends, prepend=0))

    def _segmented(self, numbers: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has."""
        starts, sizes = self.id_ends[numbers], self.id_ends[numbers + 1] - self.id_ends[numbers]
        if not self.dropout:
            return self.ids[_spread(starts, sizes)], sizes
        # Words that skip one of their usual merges are segmented anew.
        first, merges = self.merge_ends[numbers], self.merge_ends[numbers + 1] - self.merge_ends[numbers]
        skipped = _skipped(np.repeat(keys, merges), self.merges[_spread(first, merges)], self.dropout)
        others = np.unique(np.repeat(np.arange(len(numbers)), merges)[skipped])
        anew = merge_words(self.table, [self.words[i] for i in numbers[others].tolist()], keys[others], self.dropout)
        usual = sizes.copy()
        usual[others] = 0
        sizes[others] = anew.sizes
        ids = np.empty(sizes.sum(), dtype=np.int32)
        is_new = np.zeros(len(numbers), dtype=bool)
        is_new[others] = True
        is_new = np.repeat(is_new, sizes)
        ids[is_new] = anew.flat
        ids[~is_new] = self.ids[_spread(starts, usual)]
        return ids, sizes


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


@lru_cache(maxsize=1)
def _remembered(model: bytes, dropout: float, seed: int) -> WordIds:
    """The words known to this worker process; Spark reuses its workers."""
    return WordIds(_table(model), dropout, seed)


def encoder(spark: SparkSession, model_file: str, *, dropout: float = 0.1, seed: int = 0) -> Callable[[Column, Column], Column]:
    """A column function from whole texts and their documents' ids to arrays of piece ids.

    ``dropout`` is the chance that a candidate merge is skipped; 0 gives the
    model's usual segmentation. A null or empty text has no ids. No begin or end
    ids are added; strings such as ``</s>`` inside a text are ordinary text.
    """
    shared = spark.sparkContext.broadcast(_model_bytes(model_file))

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = _remembered(shared.value, dropout, seed)
        for column, keys in columns:
            yield _id_lists([ids for start, texts in text_slices(column) for ids in words.encode(texts, keys.slice(start, len(texts)).to_pylist())])

    return lambda text, doc_id: encode(text, F.xxhash64(doc_id))


def decoder(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A column function from arrays of ids back to texts; null or no ids give an empty text."""
    shared = spark.sparkContext.broadcast(_model_bytes(model_file))

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(shared.value)
        for column in columns:
            yield pa.array([text.decode("utf-8", "replace") for text in _decoded(table, column)], pa.string())

    return decode


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def _decoded(table: PieceTable, lists: pa.Array) -> Iterator[bytes]:
    """The text of each list of ids, without the space that encoding puts before it."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
    _, offsets, data = table.bytes_of.take(lists.flatten()).buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[ends].tolist() if ends[-1] else [0] * len(ends)
    for first, stop in zip(ends, ends[1:], strict=False):
        yield data[first + 1 : stop].to_pybytes() if stop > first else b""


def encode_and_verify(docs: DataFrame, model_file: str, *, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, one row per input row: ``id_col``,
    ``ids``, ``n_ids`` and ``lossless`` (the decoded text equals the original; a
    null text counts as empty). Other columns are ignored.

    Both directions run in one pass, so a task needs one Python worker and the
    decoded texts are never sent back."""
    shared = docs.sparkSession.sparkContext.broadcast(_model_bytes(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _remembered(shared.value, dropout, seed)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids = _id_lists(words.encode(texts, batch.column(2).slice(start, len(texts)).to_pylist()))
                lossless = [text == back for text, back in zip(texts, _decoded(words.table, ids), strict=True)]
                columns = [batch.column(0).slice(start, len(texts)), ids, pc.list_value_length(ids).cast(pa.int64()), pa.array(lossless, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "ids", "n_ids", "lossless"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, ids array<int>, n_ids bigint, lossless boolean"
    return docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.xxhash64(F.col(id_col)).alias("_key")).mapInArrow(encode, schema)


def _model_bytes(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()
