"""Whiten embeddings: uncorrelated components of unit variance, from eigenvectors in double precision.

Vectors are rounded to whole numbers, so that executors add up exact moments whose total does not depend on
how rows are dealt. The covariance matrix is as small as a vector is wide and is solved in one place: single
precision gives a first set of eigenvectors, and a few matrix products in extended precision correct all of
them at once (Ogita and Aishima). Vectors of eigenvalues too close to tell apart are turned within the space
they span by a small problem of their own.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.tables import Batches, map_arrow
from mixcast.session import materialize

#: Each correction doubles the right digits; clusters take a few more.
ROUNDS = 8
#: Eigenvalues this close, as a part of the largest entry, are always told apart by a problem of their own.
CLOSE = 1e-8
#: An eigenvalue below this part of the largest is rounding error.
ZERO = 1e-14


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors (columns) of a symmetric matrix, in its own precision."""
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    for _ in range(ROUNDS):
        x, step = corrected(a, x)
        if step <= np.finfo(a.dtype).eps * len(a):
            break
    values = measured(a, x)[2]
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def measured(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """How far ``x`` is from orthogonal, ``a`` as seen in ``x``, its eigenvalues, and how well these are known."""
    lack = np.eye(len(a), dtype=a.dtype) - x.T @ x
    seen = x.T @ (a @ x)
    values = np.diag(seen) / (1 - np.diag(lack))
    off = np.linalg.norm((seen - np.diag(values)).astype(float)) + np.linalg.norm(lack.astype(float))
    return lack, seen, values, max(2 * off, CLOSE)


def corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """All vectors after one correction, and how far it moved them."""
    lack, seen, values, blur = measured(a, x)
    order = np.argsort(values, kind="stable")
    groups = [g for g in np.split(order, np.flatnonzero(np.diff(values[order]) > blur) + 1) if len(g) > 1]
    for group in groups:  # turn the vectors of a cluster among themselves
        own = np.ix_(group, group)
        small = seen[own] - values[group].mean() * (np.eye(len(group)) - lack[own])
        x[:, group] = x[:, group] @ np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(float))[1]
    if groups:
        lack, seen, values, blur = measured(a, x)
    gap = values[None, :] - values[:, None]
    near = np.abs(gap) <= blur
    turn = np.triu(np.where(near, lack / 2, (seen + values[None, :] * lack) / np.where(near, 1, gap)), 1)
    turn += np.tril(lack, -1) - turn.T + np.diag(np.diag(lack)) / 2
    return x + x @ turn, float(np.abs(turn).max())


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def products(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Exact sums of ``y y'`` over the whole-number ``vectors(x)``, where y is x less ``centre``."""
    width = len(centre)

    def add(batches: Batches) -> Batches:
        total = np.zeros((width, width), dtype=object)
        for batch in batches:
            y = _matrix(batch["x"], width) - centre
            largest = int(np.abs(y).max(initial=0)) ** 2
            rows = max(1, (1 << 53) // max(largest, 1))  # so many squares add up exactly in a double
            for at in range(0, len(y), rows):
                part = y[at : at + rows].astype(float if largest < 1 << 53 else object)
                total += (part.T @ part).astype(np.int64 if largest < 1 << 53 else object)
        i, j = np.triu_indices(width)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j]])], ["i", "j", "value"])

    sums = map_arrow(vectors, add, "i long, j long, value string").groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    out = np.zeros((width, width), dtype=object)
    for i, j, value in sums.collect():  # half of a square as wide as a vector
        out[i, j] = out[j, i] = int(value)
    return out


def covariance(n: int, rest: list[int], squares: np.ndarray) -> np.ndarray:
    """``squares / n`` less the product of the means ``rest / n``, from whole numbers, rounded once at the end."""
    def exact(i: int, j: int) -> np.longdouble:
        value = Fraction(n * squares[i, j] - rest[i] * rest[j], n * n)
        high = float(value)
        return np.longdouble(high) + np.longdouble(float(value - Fraction(high)))

    out = np.zeros(squares.shape, dtype=np.longdouble)
    for i, j in zip(*np.triu_indices(len(rest)), strict=True):
        out[i, j] = out[j, i] = exact(i, j)
    return out


def identity_error(vectors: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray, basis: np.ndarray) -> float:
    """The largest difference between the covariance of the whitened ``vectors`` and the identity."""
    width, k = basis.shape

    def add(batches: Batches) -> Batches:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = (_matrix(batch["x"], width) - centre - rest) @ basis
            total[:k] += w.T @ w
            total[k] += w.sum(axis=0)
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "value"])

    found = np.zeros((k + 1, k))
    for i, j, value in map_arrow(vectors, add, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        found[i, j] = value / n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, components: int = 4) -> DataFrame:
    """Whiten the vectors of ``table`` after rounding ``scale`` times each entry down to a whole number, x.

    Mean and covariance are those of the different vectors x, each counted once. One row per vector and
    component: the id, ``component`` (from 1, by falling variance), ``n`` (different vectors), ``deviation``
    (squared distance of n x from the sum of all different vectors, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's part of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity).

    Rows whose vector is null or holds null, infinite or undefined entries are left out. Rows that share an id
    or have none are kept. Shorter vectors count as filled up with zeros. Components without variance are left
    out, so a table with fewer than two different vectors gives no rows. Other columns are ignored.
    """
    spark = table.sparkSession
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    rounded = table.filter(F.col(vector_col).isNotNull() & usable).select(F.col(id_col), whole.cast("array<bigint>").alias("x"))
    width, narrowest = rounded.agg(F.max(F.size("x")), F.min(F.size("x"))).first()
    if not width:
        return _result(rounded.withColumns({"deviation": F.lit(0).cast("long"), "whitened": F.array().cast("array<double>")}), id_col, 0, [], 0.0)
    if width != narrowest:
        rounded = rounded.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    different = materialize(rounded.select("x").distinct(), spark, "vectors")
    n = different.count()
    sums = [0] * width
    totals = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
    for at, total in totals.collect():  # one row per dimension
        sums[at] = int(total)
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], dtype=np.int64)
    spread = covariance(n, rest.tolist(), products(different, centre))
    values, vectors = eigenvectors(spread)
    k = min(components, int((values > ZERO * values.max(initial=0)).sum()))
    basis = (vectors[:, :k] / np.sqrt(values[:k])).astype(float)
    explained = (values[:k] / np.trace(spread)).astype(float).tolist() if k else []
    error = identity_error(different, n, centre, rest / n, basis) if k else 0.0
    own = int((rest.astype(object) ** 2).sum())

    def project(batches: Batches) -> Batches:
        for batch in batches:
            y = _matrix(batch["x"], len(centre)) - centre
            squares, along = (y * y).sum(axis=1).tolist(), (y @ rest).tolist()
            far = [n * n * a - 2 * n * b + own for a, b in zip(squares, along, strict=True)]
            w = (y - rest / n) @ basis
            lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * k, w.ravel())
            yield pa.record_batch(
                [batch[id_col], pa.array([d if d < 1 << 63 else None for d in far], pa.int64()), lists], [id_col, "deviation", "whitened"]
            )

    kind = rounded.schema[id_col].dataType.simpleString()
    found = map_arrow(rounded, project, f"`{id_col}` {kind}, deviation long, whitened array<double>")
    return _result(found, id_col, n, explained, error)


def _result(found: DataFrame, id_col: str, n: int, explained: list[float], error: float) -> DataFrame:
    """One row per vector and component."""
    return found.select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
