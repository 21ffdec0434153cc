"""Whitening of embeddings from the singular values of their centred rows.

The covariance matrix is never formed, as that would square its condition number. Each task reduces
its centred rows to a triangle by QR, block after block, and the triangles are reduced to one R.
Householder reflections turn R into a bidiagonal matrix, whose singular values the dqds algorithm
finds to high relative accuracy. For each leading value, a twisted factorisation gives the direction.

Rows are scaled to whole numbers first, so that the mean and the distance from it are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import cut_lineage
from starforge.sources.tables import table_path

SCALE = 256
COMPONENTS = 4
EPS = float(np.finfo(float).eps)
_LIMIT = 2**62  # whole numbers below it are computed in 64 bits, others in Python's own integers

Batches = Iterator[pa.RecordBatch]


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V of a bidiagonal B with r = U B V^T, for orthogonal U and V."""
    b, n = r.copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """A unit vector u for which x - 2 u (u x) has only its first entry; zero if that holds for x."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        return u / np.linalg.norm(u) if x[1:].any() else np.zeros(len(x))

    for k in range(n - 1):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        u = reflector(b[k, k + 1:])
        b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
        v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transform of the squared bidiagonal, less ``shift``; also the d of each row, of which none may be negative."""
    d, new_q, new_e, ds = q[0] - shift, [], [], []
    for k, off in enumerate(e):
        ds.append(d)
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[k] if new_q[k] > 0 else 0.0
        new_e.append(off * ratio)
        d = (d * ratio if new_q[k] > 0 else q[k + 1]) - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds.

    Without a shift, the d of a step are the reciprocals of the diagonal of (B B^T)^-1. Their sum
    bounds the smallest value from below, which gives a shift that never goes too far.
    """
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, total = [], 0.0
    while q:
        if not e or e[-1] <= EPS**2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        q, e, ds = _dqds_step(q, e, 0.0)
        shift = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
        while shift > EPS * (total + q[-1]):
            shifted = _dqds_step(q, e, shift)
            if min(shifted[2]) >= 0:
                (q, e, _), total = shifted, total + shift
                break
            shift /= 2  # rounding can take it past the smallest value
    return np.sort(found)[::-1]


def directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector of B^T B for each of its leading eigenvalues, as columns, by twisted factorisations."""
    n, norm = len(diagonal), float(np.sqrt(values[0]))
    a = np.where(np.abs(diagonal) < EPS * norm / 8, EPS * norm / 8, diagonal)
    q, low = a * a, upper / a[:-1]
    tiny, vectors = EPS**2 * values[0], np.zeros((n, 0))
    for value in values:
        s, down = np.full(n, -value), np.zeros(n - 1)
        p, up = np.full(n, q[-1] - value), np.zeros(n - 1)
        for i in range(n - 1):
            down[i] = q[i] * low[i] / (s[i] + q[i] or tiny)
            s[i + 1] = down[i] * low[i] * s[i] - value
        for i in reversed(range(n - 1)):
            ratio = q[i] / (q[i] * low[i]**2 + p[i + 1] or tiny)
            up[i] = low[i] * ratio
            p[i] = (p[i + 1] * ratio if low[i] else q[i]) - value  # without an off-diagonal entry, a new block starts
        best, best_rest = None, 0.0
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in reversed(range(twist)):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):  # equal values share a space, in which any basis will do
                z -= vectors @ (vectors.T @ z)
            rest = float(np.linalg.norm(z))
            if rest > best_rest:
                best, best_rest = z / rest, rest
            if rest > 0.5:
                break
        vectors = np.column_stack((vectors, best))
    return vectors


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The last column's vectors, all of one length, as a matrix of whole numbers."""
    lists = batch.column(batch.num_columns - 1)
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _from_mean(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly."""
    if len(x) and n * (int(np.abs(x).max()) + 1) + max(map(abs, sums)) >= _LIMIT:
        x, total = x.astype(object), np.array(sums, object)
    else:
        total = np.array(sums, np.int64)
    return n * x - total


def _totals(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> list:
    """Sums over all batches of what ``of_batch`` makes of each; only one number per place reaches the driver."""
    exact = pa.types.is_decimal(kind)

    def add(batches: Batches) -> Batches:
        total = sum(of_batch(_rows(b)) for b in batches if b.num_rows)
        values = np.atleast_1d(total).tolist() if not isinstance(total, int) else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(map(Decimal, values) if exact else values, kind)], ["place", "value"])

    found = rows.mapInArrow(add, f"place int, value {'decimal(38,0)' if exact else 'double'}")
    return [r.value for r in found.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def _triangle(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """R of the centred rows' QR factorisation."""
    width = len(sums)

    def reduce_with(read: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[Batches], Batches]:
        def run(batches: Batches) -> Batches:
            r = np.zeros((0, width))
            for batch in batches:
                r = np.linalg.qr(np.concatenate((r, read(batch))), mode="r")
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])
        return run

    def read(r: bytes) -> np.ndarray:
        return np.frombuffer(r).reshape(-1, width)

    of_tasks = rows.mapInArrow(reduce_with(lambda b: (_from_mean(_rows(b), n, sums) / n).astype(float)), "r binary")
    merged = of_tasks.repartition(8).mapInArrow(reduce_with(lambda b: np.concatenate([read(r) for r in b.column(0).to_pylist()])), "r binary")
    r = np.linalg.qr(np.concatenate([read(row.r) for row in merged.collect()]), mode="r")  # eight small triangles
    return np.concatenate((r, np.zeros((width - len(r), width))))


def _scaled(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the leading directions, scaled to unit variance, one row per component.

    Entries are taken as floor(256 * c). The mean and the directions are those of the distinct
    vectors, so copies have no weight. ``n`` is their number, ``deviation`` n^2 times a row's squared
    distance from the mean (null beyond the range of a long), ``explained`` a component's share of
    the variance, and ``identity_error`` how far the measured covariance of all ``whitened`` is from
    the identity. Left out are null vectors, those with an entry that is null, not finite or beyond
    the range of a long, and those of another length than most. Directions without variance are
    not components, so a table of equal vectors has no result.
    """
    fits = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**55))
    rows = vectors.filter(F.col(vector_col).isNotNull() & fits).select(F.col(id_col).alias("vec_id"), _scaled(F.col(vector_col)).alias("x"))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    nothing = vectors.sparkSession.createDataFrame([], schema)
    distinct = cut_lineage(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head()
    if lengths is None or not lengths.width:
        return nothing
    n, of_width = lengths["count"], F.size("x") == lengths.width
    distinct = distinct.filter(of_width)
    sums = [int(s) for s in _totals(distinct, lambda x: x.astype(object).sum(0) if np.abs(x).max() > _LIMIT // len(x) else x.sum(0), pa.decimal128(38, 0))]
    diagonal, upper, v = bidiagonalise(_triangle(distinct, n, sums))
    values = squared_singular_values(diagonal, upper)
    explained = values / values.sum() if values[0] > 0 else values
    leading = values[:components][explained[:components] > len(values) * EPS**2 * 16]
    if not len(leading):
        return nothing
    to_unit = v @ directions(diagonal, upper, leading) * np.sqrt(n / leading)

    def project(x: np.ndarray) -> np.ndarray:
        return (_from_mean(x, n, sums) / n).astype(float) @ to_unit

    def products(x: np.ndarray) -> np.ndarray:
        w = project(x)
        return np.concatenate((w.sum(0), (w.T @ w).ravel()))

    k = len(leading)
    moments = np.array(_totals(distinct, products, pa.float64())) / n
    error = float(np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)).max())

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            x = _rows(batch)
            away = _from_mean(x, n, sums)
            if x.size and float(np.abs(away).max())**2 * x.shape[1] >= _LIMIT:
                away = away.astype(object)
            deviation = [d if d < 2**63 else None for d in (away * away).sum(1).tolist()]
            every = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(every), n)),
                pa.array(deviation, pa.int64()).take(pa.array(every)), pa.array(project(x).ravel()), pa.array(np.tile(explained[:k], len(x))),
                pa.array(np.full(len(every), error))], [c.split()[0] for c in schema.split(", ")])

    return rows.filter(of_width).select(F.col("vec_id").cast("long"), "x").mapInArrow(describe, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened coordinates of every row of the ``embeddings`` table."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
