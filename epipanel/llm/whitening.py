"""Whitening of embeddings: Golub-Kahan-Lanczos bidiagonalisation over rows that stay in Spark.

With X the centred rows, each step sends one short vector p to the tasks, which
return |Xp|^2 and X'(Xp), summed over blocks of rows. Left vectors are never gathered:
each is X times a short vector, so its products with the others, and the full
reorthogonalisation of both sides, need short vectors only. The singular values of
the small bidiagonal matrix give the deviations, its right vectors the components.

Rows are whole numbers (:func:`on_grid`), so sums and distances from the mean are exact
whatever the order in which they are added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.tables import written

_BLOCK_ROWS = 8192
_TINY = 1e-13


def on_grid(vectors: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(``vec_id``, ``x``): each entry of ``embedding`` as a whole number of 1/``steps``, rounded down, plus ``offset``.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left
    out, and so are those of another length than most (of equally common lengths, the longest stays).
    """
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    sound = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(finite)
    lengths = sound.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return sound.filter(F.size("embedding") == (usual["length"] if usual else 0)).select(
        F.col("vec_id").cast("long"), F.transform(entries, lambda c: F.floor(c * steps) + offset).alias("x")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column as a matrix; all have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows as bytes, so that each later pass reads few large values."""
    waiting, n = [], 0

    def block() -> pa.RecordBatch:
        rows = np.concatenate(waiting)
        return pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([len(rows)])], names=["rows", "n"])

    for batch in batches:
        if len(batch):
            waiting.append(_matrix(batch.column("x")))
            n += len(batch)
        if n >= _BLOCK_ROWS:
            yield block()
            waiting, n = [], 0
    if n:
        yield block()


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part(rows)``, a short array, over all blocks of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, n in zip(batch.column("rows"), batch.column("n").to_pylist(), strict=True):
                value = part(np.frombuffer(rows.as_buffer(), np.int64).reshape(n, -1)).astype(kind)
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    of = "long" if kind is np.int64 else "double"
    sums = blocks.mapInArrow(run, f"at long, value {of}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(sums)], kind)


def bidiagonal_basis(
    products: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of X, falling, and their right vectors as columns.

    ``products(p)`` returns |Xp|^2 and X'(Xp). Steps go on until the wanted vectors no longer
    change or span all ``dims``; values that are zero but for rounding are left out.
    """
    random = np.random.default_rng(1)
    right, short, image = np.zeros((0, dims)), np.zeros((0, dims)), np.zeros((0, dims))  # v, w and X'u with u = Xw
    diagonal, above = [], []

    def fresh() -> np.ndarray:
        return _apart(random.standard_normal(dims), right)

    v, link = fresh(), 0.0
    while True:
        right = np.vstack([right, v])
        p = v - link * short[-1] if link else v
        squared, z = products(p)
        overlap = np.zeros(len(short))
        for _ in range(2):
            more = short @ z
            p, z, overlap = p - more @ short, z - more @ image, overlap + more
        size = np.sqrt(max(0.0, squared - overlap @ overlap))
        largest = max([size, *diagonal])
        gone = size <= _TINY * largest or size == 0
        diagonal.append(0.0 if gone else size)
        short = np.vstack([short, np.zeros(dims) if gone else p / size])
        image = np.vstack([image, np.zeros(dims) if gone else z / size])
        k = len(right)
        if k < dims:
            rest = image[-1] - diagonal[-1] * v
            rest -= (rest @ right.T) @ right
            rest -= (rest @ right.T) @ right
            link = float(np.linalg.norm(rest))
            if link <= _TINY * largest:  # nothing new in this direction: go on from another one
                v, link = fresh(), 0.0
            else:
                v = rest / link
        if k == dims or (k >= wanted and k % 8 == 0):
            left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
            if k == dims or np.all(np.abs(link * left[-1, :wanted]) <= _TINY * values[0]) and link:
                held = values[:wanted] > _TINY * dims * values[0]
                return values[:wanted][held], (turned[:wanted][held] @ right).T
        above.append(link)


def _apart(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``v`` without its parts along ``others``, at length one."""
    for _ in range(2):
        v = v - (v @ others.T) @ others
        v = v / np.linalg.norm(v)
    return v


@dataclass
class Whitening:
    """Means and components of a set of whole-number vectors."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # unit columns, falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of each in the total variance
    identity_error: float  # largest entry by which the whitened covariance differs from the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.count * rows - self.sums) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit on all ``vectors`` (array column ``x`` of whole numbers, all of one length).

    Components without variance are left out, so there can be fewer than asked for.
    """
    blocks = written(vectors.select("x").mapInArrow(_packed, "rows binary, n long"), "vector-blocks")
    totals = _total(blocks, lambda rows: np.append(rows.sum(axis=0), len(rows)), np.int64)
    if not len(totals):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    fitted = Whitening(int(totals[-1]), totals[:-1], np.zeros((len(totals) - 1, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, dims = fitted.count, len(fitted.sums)

    def products(p: np.ndarray) -> tuple[float, np.ndarray]:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = fitted.centred(rows)
            image = centred @ p
            return np.append(image @ centred, image @ image)

        found = _total(blocks, part, np.float64)
        return float(found[-1]), found[:-1]

    variance = _total(blocks, lambda rows: np.atleast_1d((fitted.centred(rows) ** 2).sum()), np.float64)[0] / n
    if variance == 0:
        return fitted
    values, found = bidiagonal_basis(products, dims, min(components, dims))
    variances = values**2 / n
    result = Whitening(n, fitted.sums, found, variances, variances / variance, 0.0)

    def outer(rows: np.ndarray) -> np.ndarray:
        white = result.apply(rows)
        return (white.T @ white).ravel()

    covariance = _total(blocks, outer, np.float64).reshape(len(values), -1) / n
    result.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return result


def _squares(distance: np.ndarray) -> list[int]:
    """Exact sum of squares of each row."""
    if len(distance) and int(np.abs(distance).max()) ** 2 * distance.shape[1] >= 1 << 63:
        distance = distance.astype(object)
    return (distance**2).sum(axis=1).tolist()


def whitened(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(``vec_id``, ``deviation``, ``whitened``) of each row of ``vectors``.

    ``whitened`` holds one coordinate for each component, with mean 0 and variance 1
    over the rows of the fit. ``deviation`` is the exact squared distance of count * x from the sums.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column("x"))
                white = fitted.apply(rows)
                cuts = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), pa.array(_squares(fitted.count * rows - fitted.sums), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(white.ravel())),
                ], names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")
