"""Quality scores for documents, learned from labelled ones.

Each text is summed up by a few statistics. Random Fourier features of these
approximate a Gaussian kernel, so ridge regression on them is a kernel machine
whose fit needs only sums: every partition adds up its part of the normal
equations, once per fold, and the folds' sums give both the final weights and
honest scores for rows a fold did not see. Isotonic regression on those scores
turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.core import checkpoint_dir
from tablewash.llm.arrow_text import hash_words, text_slices

FEATURES = 160  # random Fourier features
FOLDS = 4
RIDGE = 1e-3  # penalty per training row
BINS = 1_000  # score steps on which the calibration is fitted

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "marks", "symbols", "pipes", "exclamations",
    "stops", "commas", "line_breaks", "distinct_words", "distinct_pairs", "repeats",
)


def _byte_classes() -> np.ndarray:
    """One row per class of ASCII characters, as 0/1 per byte value."""
    groups = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\"'()-/:;?@[]_{}~", "#*$%&<>^=+\\", "|", "!", ".", ",", "\n"]
    return np.array([[chr(b) in group for b in range(256)] for group in groups], dtype=np.uint8)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS per text; an empty text is all zeros."""
    words, bounds = hash_words(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    classes = _byte_classes()
    for row, text in enumerate(texts):
        own = words[bounds[row] : bounds[row + 1]]
        if len(own) == 0:
            continue
        bytes_seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        upper, digits, marks, symbols, pipes, exclamations, stops, commas, breaks = classes @ bytes_seen
        pairs = own[1:] * np.uint64(3) + own[:-1]
        n, size = len(own), len(text)
        out[row] = [
            np.log1p(n), min(40.0, size / n), upper / size, digits / size, marks / size, symbols / n, pipes / n, exclamations / n,
            stops / n, commas / n, breaks / n, len(np.unique(own)) / n, len(np.unique(pairs)) / max(1, n - 1), np.mean(own[1:] == own[:-1]) if n > 1 else 0.0,
        ]
    return out


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.levels)


def fourier_features(scaled: np.ndarray) -> np.ndarray:
    """Cosines whose dot products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(7)
    width = np.sqrt(scaled.shape[1])
    directions = rng.normal(0, 1 / width, (scaled.shape[1], FEATURES))
    cosines = np.cos(np.clip(scaled, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([cosines, np.ones((len(scaled), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing steps closest to the mean labels at increasing scores (pool adjacent violators)."""
    pools: list[list[float]] = []  # sum of labels, count, first and last score
    for score, label, count in zip(scores, labels, counts, strict=True):
        pools.append([label, count, score, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            label_sum, n, _, last = pools.pop()
            pools[-1][0] += label_sum
            pools[-1][1] += n
            pools[-1][3] = last
    steps = np.array([edge for pool in pools for edge in (pool[2], pool[3])])
    return steps, np.repeat([(pool[0] + 0.5) / (pool[1] + 1) for pool in pools], 2)


def statistics_table(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and its text's ``statistics`` for every row; null texts count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))], names=[id_col, "statistics"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(measure, f"`{id_col}` {kind}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _equation_rows(mean: np.ndarray, scale: np.ndarray):
    """Per partition and fold: each row of the sums Z'Z with Z'y as its last value."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = fourier_features((_matrix(batch.column(0)) - mean) / scale)
            labels, folds = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
            for fold in range(FOLDS):
                own = features[folds == fold]
                total[fold] += own.T @ np.hstack([own, labels[folds == fold, None]])
        if total.any():
            rows = total.reshape(-1, FEATURES + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([r.tobytes() for r in rows])], names=["place", "sums"])

    return add_up


def _sum_rows(place: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(value.as_py()) for batch in rows for value in batch.column("sums"))
    yield pa.RecordBatch.from_arrays([pa.array([place[0].as_py()], pa.int32()), pa.array([total.tobytes()])], names=["place", "sums"])


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of ``statistics`` (array), ``label`` (0 to 1) and ``fold`` (0 to FOLDS - 1).

    Only sums leave the partitions. Returns None when there is no row.
    """
    k = len(STATISTICS)
    columns = [F.col("statistics")[i] for i in range(k)]
    moments = labelled.agg(F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1 : k + 1], dtype=float), np.maximum(np.array(moments[k + 1 :], dtype=float), 1e-6)
    rows = labelled.select("statistics", F.col("label").cast("double"), F.col("fold").cast("int"))
    summed = rows.mapInArrow(_equation_rows(mean, scale), "place int, sums binary").groupBy("place").applyInArrow(_sum_rows, "place int, sums binary")
    total = np.zeros((FOLDS * (FEATURES + 1), FEATURES + 2))
    for row in summed.toLocalIterator():  # FOLDS * (FEATURES + 1) rows, whatever the input
        total[row["place"]] = np.frombuffer(row["sums"])
    total = total.reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solve(sums: np.ndarray) -> np.ndarray:
        penalty = (RIDGE * sums[-1, -2] + 1e-9) * np.eye(FEATURES + 1)
        return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    everything = total.sum(axis=0)
    unseen = np.array([solve(everything - total[fold]) if (everything - total[fold]).any() else np.zeros(FEATURES + 1) for fold in range(FOLDS)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = fourier_features((_matrix(batch.column(0)) - mean) / scale)
            scores = (features * unseen[batch.column(2).to_numpy(zero_copy_only=False)]).sum(axis=1)
            bins = np.round(np.clip(scores, -0.5, 1.5) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column(1)], names=["bin", "label"])

    steps = rows.mapInArrow(place, "bin bigint, label double").groupBy("bin").agg(F.sum("label"), F.count("*")).orderBy("bin").collect()  # at most 2 * BINS + 1 rows
    scores, labels, counts = np.array(steps, dtype=float).T
    return QualityModel(mean, scale, solve(everything), *isotonic(scores / BINS, labels, counts))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Learn from the documents that ``labels`` (``id_col``, ``label_col``) marks.

    Null labels and ids are not learned from; an id labelled twice counts with its
    mean label. Only the statistics of labelled documents are kept for the fit.
    """
    return _train(statistics_table(docs, id_col=id_col, text_col=text_col), labels, id_col, label_col)


def _train(statistics: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> QualityModel | None:
    checkpoint_dir(labels.sparkSession)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label")).dropna().groupBy("_id").agg(F.avg("label").alias("label"))
    fold = F.pmod(F.xxhash64("_id"), F.lit(FOLDS)).alias("fold")
    return fit(statistics.join(known, F.col(id_col) == F.col("_id")).select("statistics", "label", fold).checkpoint())


def scorer(model: QualityModel | None) -> Callable[[Column], Column]:
    """A column function from texts to scores (0 to 1); without a model every score is 0.5."""
    if model is None:
        return lambda text: F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(text_statistics(part)) for _, part in text_slices(texts))]))

    return score


def score_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every document, learning from ``labels`` as ``train`` does.

    One row per document row: ``id_col``, ``score`` and ``predicted`` (1 from 0.5).
    Null and empty texts are scored like any other; other columns are ignored. The
    statistics are written once to the checkpoint folder, for fitting and scoring.
    """
    checkpoint_dir(docs.sparkSession)
    statistics = statistics_table(docs, id_col=id_col, text_col=text_col).checkpoint()
    model = _train(statistics, labels, id_col, label_col)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(column)) if len(column) else np.zeros(0))

    scored = statistics.select(F.col(id_col), (score("statistics") if model else F.lit(0.5)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
