"""Principal components and whitened coordinates of embeddings.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the matrix X
whose rows are the distinct vectors, less their mean. Its steps only need products
with X and with its transpose. One pass over the rows gives both, X'(X v), for a
few vectors v at once: each task multiplies its own rows and the products are added
up. Left vectors have one entry per row and are never formed: a left vector is X p
for a short p, so the driver can make new ones orthogonal to all earlier ones, on
both sides, from short vectors alone. The singular values of the small bidiagonal
matrix give the components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.tables import written

SCALE = 256  # entries are kept as whole 256ths
LARGEST = 1 << 40  # vectors with larger entries (in 256ths) do not fit exact sums and are left out
BLOCK = 8  # vectors multiplied in one pass; equal deviations are told apart up to this number
TOLERANCE = 1e-13  # relative error at which a component counts as found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scaled_vectors(table: DataFrame, *, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole 256ths rounded down, of each row whose
    vector has only finite entries and as many as most vectors have."""
    entries = F.col(vector_col).cast("array<double>")
    sound = F.coalesce(F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST / SCALE, F.lit(False))), F.lit(False))
    usable = table.where(sound & (F.size(vector_col) > 0))
    width = usable.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform(entries, lambda c: F.floor(c * SCALE).cast("bigint"))
    return usable.where(F.size(vector_col) == (width["width"] if width else 0)).select(F.col(id_col).alias("id"), x.alias("x"))


def summed(rows: DataFrame, task_sums: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``task_sums`` (an array of ``shape``) over blocks of the vectors ``x``; one array leaves each task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += task_sums(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["place", "value"])

    total = np.zeros(shape)
    for place, value in rows.select("x").mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        total.flat[place] = value
    return total


@dataclass
class Components:
    """Directions (one per column) and variances, largest first."""

    directions: np.ndarray
    variances: np.ndarray


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of a matrix X with ``width``
    columns, at least the ``wanted`` largest, from ``product(v) = X'(X v)``."""
    start = np.random.default_rng(11).normal(size=(width, min(BLOCK, width)))
    new = np.linalg.qr(start)[0]
    right = np.zeros((width, 0))
    left = np.zeros((width, 0))  # column p stands for the left vector X p
    back = np.zeros((width, 0))  # X'(X p)
    while new.shape[1]:
        image, step = product(new), new
        right = np.hstack((right, new))
        for _ in range(2):  # twice, so that rounding leaves nothing of the earlier vectors
            known = back.T @ step
            step, image = step - left @ known, image - back @ known
        gram = step.T @ image
        squares, turn = np.linalg.eigh((gram + gram.T) / 2)
        if not left.shape[1]:
            first = max(squares[-1], 0)
        sound = squares > first * 1e-14
        left = np.hstack((left, step @ turn[:, sound] / np.sqrt(squares[sound])))
        back = np.hstack((back, image @ turn[:, sound] / np.sqrt(squares[sound])))
        if not sound.any():
            break
        rest = back - right @ (right.T @ back)
        rest -= right @ (right.T @ rest)
        turned, values, across = np.linalg.svd(back.T @ right)  # the small bidiagonal matrix
        error = np.linalg.norm(rest @ turned[:, :wanted], axis=0)
        if len(values) >= wanted and (error <= TOLERANCE * values[0]).all():
            break
        directions, sizes, _ = np.linalg.svd(rest[:, -sound.sum() :], full_matrices=False)
        new = directions[:, sizes > TOLERANCE * values[0]]
        new = np.linalg.qr(new - right @ (right.T @ new))[0]
    if not left.shape[1]:
        return np.zeros((width, 0)), np.zeros(0)
    _, values, across = np.linalg.svd(back.T @ right, full_matrices=False)
    return right @ across.T, values


def whiten(table: DataFrame, *, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every usable vector, one row per vector and component.

    Rows: ``id_col``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum of (n * x - S)^2 with S the sum of the distinct vectors,
    exact), ``whitened`` (the centred vector along the component, in standard
    deviations), ``explained`` (share of the total variance) and ``identity_error`` (how
    far the covariance of the whitened distinct vectors is from the identity).

    Repeated vectors count once in the fit and each gets its rows. Rows with a null
    vector, null or non-finite entries, or another number of entries than most are left
    out. Directions without variance are no components, so a table with fewer distinct
    vectors returns fewer rows per vector, and one without variance returns none.
    """
    vectors = scaled_vectors(table, id_col=id_col, vector_col=vector_col)
    distinct = written(vectors.select("x").distinct())
    sums = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.count("*").alias("n"), F.sum("entry").alias("s")).orderBy("place").collect()
    n, total = (sums[0]["n"], np.array([row["s"] for row in sums])) if sums else (0, np.zeros(0, dtype=np.int64))
    width, mean = len(total), total / max(n, 1)

    def product(v: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)

        return summed(distinct, both, v.shape)

    directions, values = bidiagonalise(product, width, min(components, width)) if n > 1 else (np.zeros((width, 0)), np.zeros(0))
    kept = min(components, int((values > 1e-7 * (values[0] if len(values) else 0)).sum()))
    variances = values[:kept] ** 2 / max(n, 1)
    found = Components(directions[:, :kept], variances)

    def coordinates(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ found.directions) / np.sqrt(found.variances)

    def spread(x: np.ndarray) -> np.ndarray:
        own = coordinates(x)
        return np.vstack((own.T @ own, np.full(kept, ((x - mean) ** 2).sum())))

    checked = summed(distinct, spread, (kept + 1, kept)) / n if kept else np.zeros((1, 0))
    explained = variances / checked[-1]
    identity_error = float(np.abs(checked[:-1] - np.eye(kept)).max()) if kept else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not kept or not len(batch):
                continue
            x = _matrix(batch.column(1))
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    _deviations(x, n, total).take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array(coordinates(x).ravel()),
                    pa.array(np.tile(explained, rows)),
                ],
                names=["id", "component", "deviation", "whitened", "explained"],
            )

    kind = table.schema[id_col].dataType.simpleString()
    projected = vectors.mapInArrow(project, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return projected.select(F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(identity_error).alias("identity_error"))


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Exact sums of (n * x - total)^2, also beyond 64 bits."""
    kind = pa.decimal128(38, 0)
    largest = n * int(np.abs(x).max()) + int(np.abs(total).max())
    if len(total) * largest**2 < 1 << 63:
        return pa.array(((n * x - total) ** 2).sum(axis=1)).cast(kind)
    sums = total.tolist()
    return pa.array([Decimal(sum((n * own - s) ** 2 for own, s in zip(row, sums, strict=True))) for row in x.tolist()], kind)
