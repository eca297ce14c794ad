"""Whitens vectors of whole numbers: projects them on the main components, each scaled to variance one.

Sums and centred products are added up within each partition and then over partitions. The covariance that
results has one entry for each pair of dimensions, whatever the number of vectors, so the driver takes it
apart: the polar factor of the shifted matrix (QR-based dynamically weighted Halley iteration) is the sign of
each eigenvalue, which gives projectors on the subspaces above and below the shift; both are split again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoframe.llm.common import stored

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; its eigenvalues are the signs of those of ``a``."""
    x, low, one = a / np.linalg.norm(a), EPS, np.eye(len(a))
    while abs(1 - low) > 4 * EPS:
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = math.sqrt(1 + d)
        weight = root + math.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * x, one]))[0]
        x = b / c * x + (weight - b / c) / math.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        x, low = (x + x.T) / 2, min(1.0, low * (weight + b * square) / (1 + c * square))
    return x


def eigenvectors(a: np.ndarray, scale: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns."""
    size = len(a)
    scale = scale or np.linalg.norm(a)
    middle = np.trace(a) / size
    width = np.linalg.norm(a - middle * np.eye(size)) / math.sqrt(size)
    if width <= 4 * EPS * scale:
        return np.eye(size)
    rng = np.random.default_rng(size)
    # Eigenvalues lie on both sides of their mean. Where it meets one of them, the shift moves a little.
    for step in range(50):
        sign = polar_factor(a - (middle + (-1) ** step * step * width / 25) * np.eye(size))
        above = (size + np.trace(sign)) / 2
        rank = round(above)
        if 0 < rank < size and abs(above - rank) < 1e-6:
            break
    else:
        return np.eye(size)
    upper, lower = (np.eye(size) + sign) / 2, (np.eye(size) - sign) / 2
    basis = np.linalg.qr(np.hstack([upper @ rng.normal(size=(size, rank)), lower @ rng.normal(size=(size, size - rank))]))[0]
    # Once more, so that what rounding left of the other subspace goes.
    basis = np.linalg.qr(np.hstack([upper @ basis[:, :rank], lower @ basis[:, rank:]]))[0]
    parts = [basis[:, :rank], basis[:, rank:]]
    return np.hstack([part @ eigenvectors((inner + inner.T) / 2, scale) for part in parts for inner in [part.T @ a @ part]])


@dataclass
class Whitening:
    """n vectors with these sums by dimension; components are rows, with eigenvalues that fall."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the means; their whole parts go first, while numbers are exact."""
        whole = [s // self.n for s in self.sums]
        return (x - np.array(whole, np.int64)) - np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)])

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n x - sum) squared, exact."""
        most = max(map(abs, self.sums)) + self.n * int(np.abs(x).max(initial=0))
        kind = np.int64 if most < 2**62 else object
        apart = self.n * x.astype(kind) - np.array(self.sums, kind)
        if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
            apart = apart.astype(object)
        return (apart**2).sum(1).tolist()


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def products(column: str, prepare: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """One row for each entry (i, j) of the sum of the prepared vectors' outer products in a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = prepare(matrix(batch, column))
                total = total + x.T @ x
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "value"])

    return run


def covariance(rows: DataFrame, column: str, size: int, n: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of prepared vectors, which are centred; ``size`` squared entries reach the driver."""
    out = np.zeros((size, size))
    for i, j, value in rows.select(column).mapInArrow(products(column, prepare), "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = value / n
    return (out + out.T) / 2


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + matrix(batch, "vector").sum(0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total), pa.array([n] * len(total))], names=["place", "total", "n"])


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learns from all rows (vector array<long>, all of one length, without nulls)."""
    places = vectors.select("vector").mapInArrow(add_up, "place long, total long, n long").groupBy("place")
    found = sorted(places.agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect())
    fitted = Whitening(found[0][2], [int(total) for _, total, _ in found], *[np.zeros(0)] * 3)
    spread = covariance(vectors, "vector", len(found), fitted.n, fitted.centred)
    basis = eigenvectors(spread).T
    values = np.einsum("ij,jk,ik->i", basis, spread, basis)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(found) * EPS * values.max()][:components]
    fitted.components, fitted.eigenvalues, fitted.explained = basis[order], values[order], values[order] / np.trace(spread)
    return fitted


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error: a row for each vector and component.

    vectors has vec_id and vector, an array of whole numbers. Rows whose vector is null, empty or holds a
    null are left out, and so are those of another length than most have (the greater length on a tie).
    Components without variance have no rows, so equal vectors, a single one or an empty table give an empty
    result. Repeated rows and null ids count and stay; other columns are ignored. deviation is exact.
    identity_error is the largest entry of the whitened vectors' covariance less the identity.
    """
    whole = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where("size(vector) > 0 and not exists(vector, x -> x is null)")
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    names = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    fitted = usual and fit_whitening(whole.where(F.size("vector") == usual["size"]), components)
    if not fitted or not len(fitted.components):
        kinds = vectors.schema["vec_id"].dataType.simpleString(), "int", "long", "decimal(38,0)", "double", "double", "double"
        return vectors.sparkSession.createDataFrame([], ", ".join(map(" ".join, zip(names, kinds, strict=True))))
    turn = (fitted.components / np.sqrt(fitted.eigenvalues)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch, "vector")
                white = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * turn.shape[1], pa.int32()), pa.array((fitted.centred(x) @ turn).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(fitted.deviations(x), pa.decimal128(38, 0)), white], names=["vec_id", "deviation", "whitened"])

    white = stored(whole.where(F.size("vector") == usual["size"]).mapInArrow(run, schema), "whitened-vectors")
    error = float(np.abs(covariance(white, "whitened", turn.shape[1], fitted.n, lambda x: x) - np.eye(turn.shape[1])).max())
    parts = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.array(*map(F.lit, fitted.explained.tolist())), F.col("place"))
    columns = "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    return parts.select(*columns)
