"""Whole texts out of Arrow batches, in slices of bounded size, and word hashes.

Operators written in Python receive Arrow record batches of up to 10,000 rows.
One batch may hold a few megabytes or, with very long texts, hundreds, so work
that needs scratch memory takes the batch in slices of about ``SLICE_BYTES``;
a single longer text is a slice of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 18  # text whose words are hashed at once; its look-up arrays stay in memory

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (index of the first row, UTF-8 texts); a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield start, column.slice(start, stop - start).to_pylist()
        start = stop


def word_runs(text: bytes, run_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Words of one text in order, A-Z as a-z, in lists of about ``run_bytes`` of text.

    Words are parted by space, tab, line feed, vertical tab, form feed and carriage
    return, so a very long text never becomes one list.
    """
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + run_bytes)
        stop = gap.start() if gap else len(text)
        yield text[start:stop].lower().split()
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes separate words (space, tab to carriage return), and a random
    odd value for every byte, with A-Z taken as a-z."""
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return space, values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _block_hashes(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of one block (a polynomial over its bytes)."""
    space, values = _byte_tables()
    data = np.frombuffer(block, dtype=np.uint8)
    gap = np.concatenate(([True], space[data], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(2 * _BLOCK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return hashes, starts


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` and where each text's words begin.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return, compared with A-Z as a-z. The words of
    text i are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    joined = b"\n".join(texts) + b"\n"
    hashes, starts, at = [], [], 0
    while at < len(joined):
        stop = at + _BLOCK_BYTES
        if stop < len(joined):  # cut between words
            cut = max(joined.rfind(b" ", at, stop), joined.rfind(b"\n", at, stop))
            stop = cut + 1 if cut >= at else joined.find(b"\n", stop) + 1
        found, begin = _block_hashes(joined[at:stop])
        hashes.append(found)
        starts.append(begin + at)
        at = stop
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    all_starts = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    all_hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return all_hashes, np.searchsorted(all_starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter text is one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total + words[k : k + count])
    return total
