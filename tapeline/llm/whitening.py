"""Whitening of embeddings: uncorrelated components of variance one.

The directions come from a singular value decomposition of the centred rows, not of
their covariance, which would square its condition. Each task reduces its rows to a
small triangle by blockwise QR and the triangles are reduced again, until one is left
whose size depends on the dimension alone. Householder reflections make it
bidiagonal; the differential qd algorithm with shifts finds its singular values to
high relative accuracy, and a twisted factorisation for each gives its vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.text import CHUNK_BYTES
from tapeline.sources.tables import cut_lineage

#: An entry ``c`` becomes the whole number ``floor(SCALE * c) + SHIFT``, so that sums are exact.
SCALE, SHIFT = 64, 1_000_000
#: Triangles are reduced in so many groups before the last step.
GROUPS = 64
EPS = np.finfo(np.float64).eps
#: Singular values closer than this, relatively, share a space whose vectors are made orthogonal.
CLOSE = 1e-7

COMPONENTS = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_numbers(batch: pa.RecordBatch, size: int):
    """The ``vector`` column of a batch as arrays of some rows each, with where they start."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    step = max(CHUNK_BYTES // (8 * size), 1)
    for start in range(0, len(flat), step):
        scaled = np.floor(SCALE * flat[start : start + step].astype(np.float64))
        yield start, np.clip(scaled, -(2.0**52), 2.0**52).astype(np.int64) + SHIFT


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``U' r P`` for orthogonal ``U`` and ``P``, and ``P``."""
    r, n = r.copy(), len(r)
    p = np.eye(n)

    def reflector(x):
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(r[i:, i])
        r[i:, i:] -= 2 * np.outer(v, v @ r[i:, i:])
        if i < n - 2:
            v = reflector(r[i, i + 1 :])
            r[i:, i + 1 :] -= 2 * np.outer(r[i:, i + 1 :] @ v, v)
            p[:, i + 1 :] -= 2 * np.outer(p[:, i + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), p


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by dqds.

    A sweep without shift gives the diagonal of the inverse, whose sum bounds the
    smallest value from below: shifting by that bound never goes too far. Values
    are found from the smallest up.
    """
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    found, moved = [], 0.0

    def sweep(shift):
        d, inverse = q[0] - shift, 0.0
        for i in range(len(q) - 1):
            inverse += 1 / d if d > 0 else np.inf
            total = d + e[i]
            ratio = q[i + 1] / total if total > 0 else 0.0
            q[i], e[i] = total, e[i] * ratio
            d = d * ratio - shift
        q[-1] = max(d, 0.0)
        return inverse + (1 / d if d > 0 else np.inf)

    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]) or moved + q[-1] + e[-1] == 0:
            found.append(moved + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        bound = 1 / sweep(0.0)
        if bound > EPS * moved / 8:
            bound *= 1 - 4 * EPS
            sweep(bound)
            moved += bound
    return np.sort(found)[::-1]


def twisted_vector(pivots: np.ndarray, lower: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of ``L D L'`` for ``value``: factored from both ends, the two
    meet where the remainder is least, and the vector is solved outwards from there."""
    n, tiny = len(pivots), np.finfo(np.float64).tiny / EPS
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + pivots[i] or tiny
        down[i] = pivots[i] * lower[i] / pivot
        s[i + 1] = down[i] * lower[i] * s[i] - value
    p[-1] = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = pivots[i] * lower[i] ** 2 + p[i + 1] or tiny
        up[i] = lower[i] * pivots[i] / pivot
        p[i] = p[i + 1] * pivots[i] / pivot - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a triangle, falling, and the right vectors (columns) of
    the first ``most`` that rounding errors don't drown."""
    diagonal, upper, p = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    largest = values[0] if len(values) else 0.0
    k = int((values[:most] > largest * (len(r) * EPS) ** 2).sum()) if largest else 0
    least = np.sqrt(largest) * EPS**2
    diagonal = np.where(np.abs(diagonal) > least, diagonal, least or 1.0)
    lower, z = upper / diagonal[:-1], np.zeros((len(r), k))
    dense = None
    for i in range(k):
        z[:, i] = twisted_vector(diagonal**2, lower, values[i])
        first = i
        while first and values[first - 1] - values[first] < CLOSE * values[first]:
            first -= 1
        if first < i:
            if dense is None:
                b = np.diag(diagonal) + np.diag(upper, 1)
                dense = b.T @ b
            near = z[:, first:i]
            v = np.random.RandomState(i).standard_normal(len(r))
            for _ in range(4):
                v -= near @ (near.T @ v)
                v = np.linalg.solve(dense - values[i] * (1 + 8 * EPS) * np.eye(len(r)), v / np.linalg.norm(v))
            v -= near @ (near.T @ v)
            v /= np.linalg.norm(v)
            v -= near @ (near.T @ v)
            z[:, i] = v / np.linalg.norm(v)
    return values, p @ z


def _reduced(rows: DataFrame, name: str, step, merge) -> np.ndarray | None:
    """One array of all ``rows``: ``step`` takes those of a task batch by batch, ``merge``
    a list of results, first in groups, then of the groups."""
    schema = "part int, data binary"
    one = lambda part, data: pa.table({"part": pa.array([part], pa.int32()), "data": pa.array([data.astype(np.float64).tobytes()], pa.binary())})

    def task(batches):
        total = None
        for batch in batches:
            total = step(total, batch)
        if total is not None:
            yield from one(TaskContext.get().partitionId() % GROUPS, total).to_batches()

    def group(table: pa.Table) -> pa.Table:
        return one(0, merge([np.frombuffer(x, np.float64) for x in table["data"].to_pylist()]))

    found = rows.mapInArrow(task, schema).groupBy("part").applyInArrow(group, schema).select("data").collect()  # GROUPS rows at most
    return merge([np.frombuffer(r.data, np.float64) for r in found]) if found else None


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> DataFrame:
    """One row per row of ``vectors``, with ``vec_id``, and component up to ``components``.

    Columns: ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    ``n`` is the number of vectors and ``deviation`` the exact sum over dimensions of
    ``(n x - S)^2``, x being the whole numbers and S their sums (null beyond the range
    of a long). ``whitened`` has mean 0 and variance 1 in every component;
    ``explained`` is the component's share of all variance; ``identity_error`` is by
    how much the covariance of all ``whitened`` differs from the identity at most.

    Rows whose vector is null or empty or holds null or non-finite entries are left
    out, and so are vectors of another length than most have. Repeated rows count as
    often as they occur. Directions without variance give no component: if all
    vectors are the same, or the table is empty, there are no rows.
    """
    spark = vectors.sparkSession
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    given = vectors.select("vec_id", F.col(vector).alias("vector")).where(
        F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    common = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = (common["size"], common["count"]) if common else (0, 0)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"vec_id {id_type}, {COMPONENTS}")
    if not n:
        return empty
    rows = given.where(F.size("vector") == size)

    def sums(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, x in whole_numbers(batch, size):
                total += x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["dimension", "total"])

    totals = rows.mapInArrow(sums, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    s = np.array([r.total for r in totals.orderBy("dimension").collect()], np.int64)  # one row a dimension

    triangle = lambda parts: np.linalg.qr(np.concatenate([x.reshape(-1, size) for x in parts]), mode="r")

    def reduce_rows(r, batch):
        for _, x in whole_numbers(batch, size):
            r = triangle(([] if r is None else [r]) + [(n * x - s) / n])
        return r

    r = _reduced(rows, "triangle", reduce_rows, triangle)
    square = np.zeros((size, size))
    square[: len(r)] = r
    values, vectors_ = directions(square, components)
    k = vectors_.shape[1]
    if not k:
        return empty
    variance = values / n
    to_white = vectors_ / np.sqrt(variance[:k])

    def project(batches):
        for batch in batches:
            for start, x in whole_numbers(batch, size):
                far = n * x - s
                fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                white = (far / n) @ to_white
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].slice(start, len(x)), pa.array((far * far).sum(axis=1), mask=~fits),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k), pa.array(white.ravel())),
                ], ["vec_id", "deviation", "white"])

    whitened = cut_lineage(
        rows.mapInArrow(project, f"vec_id {id_type}, deviation long, white array<double>"), "whitened")

    def moments(total, batch):
        white = batch["white"].flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
        white = np.concatenate([white, np.ones((len(white), 1))], axis=1)
        return white.T @ white + (0 if total is None else total)

    second = _reduced(whitened.select("white"), "moments", moments, lambda parts: sum(parts)).reshape(k + 1, k + 1) / n
    error = float(np.abs(second[:k, :k] - np.outer(second[k, :k], second[k, :k]) - np.eye(k)).max())
    share = F.array(*[F.lit(float(v)) for v in variance[:k] / variance.sum()])
    return whitened.select("vec_id", "deviation", F.posexplode("white").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings table, whitened."""
    return whiten(spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet"))
