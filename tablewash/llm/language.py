"""Language identification with language-bitmask n-gram filters.

Training keeps, for each language, the letter n-grams typical of it. They go
into one Bloom filter whose slots hold a bit per language (the filters of all
languages, bit-sliced), so a look-up returns every language that contains an
n-gram. A text's n-grams are counted per language, the counts are corrected for
the filter's false positives, and the largest decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.arrow_text import mix, text_slices

UNKNOWN = "und"
GRAM = 4
SAMPLE_TEXTS = 4_000  # texts per language used for training, about
KEPT_GRAMS = 50_000  # most frequent n-grams kept per language
TYPICAL = 0.2  # an n-gram is typical of a language if it is this frequent there, relative to the language where it is most frequent
#: Evidence from which a text is clearly in the language found. Of labelled texts in four languages, over 99 % reach it
#: when their language was learned, and under 5 % when it was not.
CLEAR = 0.75
SLOT_BITS = 21  # the filter has 2 ** SLOT_BITS slots


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for the code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each lower-cased text with every run of other
    characters as one gap; also where each text's n-grams begin, and how many
    letters each text has. An n-gram never starts in a gap or reaches into the
    next text."""
    lowered = [text.decode("utf-8", "replace").lower() for text in texts]
    gap = "\n" * GRAM
    codes = np.frombuffer((gap.join(lowered) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([0, *(len(t) + GRAM for t in lowered)])
    letter = _letters()[codes]
    n_letters = np.concatenate(([0], np.cumsum(letter)))[ends]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first gap character after a letter stands for the whole gap
    kept = np.where(letter, codes, 32).astype(np.uint64)[keep]
    bounds = np.concatenate(([0], np.cumsum(keep)))[ends]
    count = max(0, len(kept) - GRAM + 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        hashes = hashes * np.uint64(0x110001) + kept[k : k + count]
    starts = kept[:count] != 32
    inside = np.ones(count, dtype=bool)
    for end in bounds[1:-1]:
        inside[max(0, end - GRAM + 1) : end] = False
    use = starts & inside
    return mix(hashes[use]), np.concatenate(([0], np.cumsum(use)))[np.minimum(bounds, count)], np.diff(n_letters)


@dataclass
class LanguageFilter:
    """One bit per language in every slot; a language contains an n-gram if its
    bit is set in both of the n-gram's slots. A slot has a 64-bit word for every
    64 languages; ``wrong`` is the chance, per language, that a foreign n-gram
    seems contained."""

    languages: list[str]
    slots: np.ndarray  # one row per word, one column per slot
    wrong: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], slot_bits: int = SLOT_BITS) -> LanguageFilter:
        languages = sorted(grams)
        slots = np.zeros((-(-len(languages) // 64), 1 << slot_bits), dtype=np.uint64)
        wrong = np.zeros(len(languages))
        for number, language in enumerate(languages):
            word, bit = slots[number // 64], np.uint64(1 << number % 64)
            for at in _slots_of(grams[language], slot_bits):
                word[at] |= bit
            wrong[number] = np.mean(word & bit != 0) ** 2
        return cls(languages, slots, wrong)

    def decide(self, texts: list[bytes]) -> tuple[list[str], list[float], list[float]]:
        """Most likely language of each text, its share of the corrected counts, and
        its corrected count per n-gram of the text."""
        grams, bounds, letters = letter_grams(texts)
        totals = np.diff(bounds)
        first, second = _slots_of(grams, self.slots.shape[1].bit_length() - 1)
        counts = np.zeros((len(texts), len(self.languages)))
        for number, wrong in enumerate(self.wrong):
            if number % 64 == 0:
                word = self.slots[number // 64]
                masks = word[first] & word[second]
            hits = np.concatenate(([0], np.cumsum(masks & np.uint64(1 << number % 64) != 0)))
            counts[:, number] = (np.diff(hits[bounds]) - wrong * totals) / (1 - wrong)
        counts = np.maximum(counts, 0) + 1e-9
        best = counts.argmax(axis=1)
        most = counts[np.arange(len(texts)), best]
        named = [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        return named, np.where(letters > 0, most / counts.sum(axis=1), 0.0).tolist(), np.where(letters > 0, most / np.maximum(totals, 1), 0.0).tolist()


def _slots_of(grams: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << slot_bits) - 1)
    return grams & mask, (grams >> np.uint64(32)) & mask


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), dtype=object)
        for start, texts in text_slices(batch.column(1), 2 << 20):
            own = languages[start : start + len(texts)]
            for language in sorted(set(own)):
                grams, _, _ = letter_grams([t for t, lang in zip(texts, own, strict=True) if lang == language])
                found, counts = np.unique(grams.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)], names=["lang", "gram", "n"])


def train(labelled: DataFrame, *, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> LanguageFilter | None:
    """Learn the n-grams of every language in ``labelled``.

    Uses about SAMPLE_TEXTS texts per language, picked by a hash of the id. Rows
    without language or text are ignored. Returns None when nothing is left to
    learn from.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("pick")).where("lang is not null and text is not null")
    sizes = [(r["lang"], r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    if not sizes:
        return None
    shares = labelled.sparkSession.createDataFrame([(language, min(1_000_000, 1_000_000 * SAMPLE_TEXTS // n)) for language, n in sizes], "lang string, share long")
    picked = rows.join(F.broadcast(shares), "lang").where(F.pmod("pick", F.lit(1_000_000)) < F.col("share"))
    counts = picked.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    frequent = counts.withColumn("total", F.sum("n").over(Window.partitionBy("lang"))).withColumn("place", F.row_number().over(top)).where(F.col("place") <= KEPT_GRAMS)
    compared = frequent.select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
    typical = compared.where(F.col("share") >= TYPICAL * F.col("highest")).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    grams = {language: np.zeros(0, dtype=np.uint64) for language, _ in sizes}
    for row in typical.toLocalIterator():
        grams[row["lang"]] = np.array(row["grams"], dtype=np.int64).view(np.uint64)
    return LanguageFilter.build(grams)


def identifier(spark: SparkSession, model: LanguageFilter | None) -> Callable[[Column], Column]:
    """A column function from whole texts to (``lang_pred``, ``score``, ``evidence``).

    The score (0 to 1) is the language's share of all n-gram hits, the evidence its
    hits per n-gram of the text. Texts that are null or hold no letter, and all
    texts when there is no model, get ``und``, 0 and 0.
    """
    if model is None:
        return lambda text: F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("evidence"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, evidence double")
    def decide(column: pa.Array) -> pa.Array:
        found = [shared.value.decide(texts) for _, texts in text_slices(column)]
        names, shares, evidence = ([x for part in parts for x in part] for parts in zip(*found, strict=True)) if found else ([], [], [])
        columns = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(evidence, pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "evidence"])

    # Spark would evaluate it anew in every filter and projection that uses its result.
    return decide.asNondeterministic()


def identify(docs: DataFrame, model: LanguageFilter | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every row's text: ``id_col``, ``lang_pred`` and ``score``; see ``identifier``."""
    found = docs.select(F.col(id_col), identifier(docs.sparkSession, model)(F.col(text_col)).alias("_found"))
    return found.select(F.col(id_col), "_found.lang_pred", "_found.score")


def held_out(id_column: Column) -> Column:
    """True for the third of ids that no model may learn from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))
