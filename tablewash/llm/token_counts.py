"""Token counts of whole texts.

Only lengths leave the tokenizer. The vocabulary files this is meant for drop
white space, so a text may be cut at every white-space character without
changing its tokens: each distinct piece is encoded once and its length kept,
and a text's count is the sum over its pieces. Batches handed to the tokenizer
are balanced by bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm.arrow_text import text_slices

ENCODE_BYTES = 1 << 18  # bytes handed to the tokenizer in one call
KEPT_PIECES = 1_000_000  # pieces whose length a worker process remembers, for all its tasks


class PieceLengths(dict):
    """Token count of each white-space separated piece, encoded when first met."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, pieces: set[bytes]) -> None:
        """Encode the unknown ``pieces`` in calls of about ENCODE_BYTES."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= ENCODE_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        texts = [piece.decode("utf-8", "replace") for piece in batch]
        for piece, found in zip(batch, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            self[piece] = len(found)

    def count(self, texts: list[bytes]) -> list[int]:
        split = [text.split() for text in texts]
        new = set().union(*split) - self.keys()
        if len(self) + len(new) > KEPT_PIECES:
            self.clear()
            new = set().union(*split)
        self.learn(new)
        return [sum(map(self.__getitem__, pieces)) for pieces in split]


@lru_cache(maxsize=1)
def _remembered(tokenizer_json: str) -> PieceLengths:
    """The lengths known to this worker process; Spark reuses its workers."""
    return PieceLengths(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_file: str, *, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text with a ``tokenizers`` file that drops white space.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row. No special tokens are
    added; their strings inside a text count as the tokenizer takes them by
    default. A null or empty text has 0 bytes and 0 tokens; null and repeated
    ids are kept as they are; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        lengths = _remembered(shared.value)
        for batch in batches:
            n_bytes: list[int] = []
            n_tokens: list[int] = []
            for _, texts in text_slices(batch.column(1)):
                n_bytes += map(len, texts)
                n_tokens += lengths.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"],
            )

    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = source.schema[id_col].dataType.simpleString()
    counted = source.mapInArrow(count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
