"""Whitening of embeddings: blockwise QR, then singular values and vectors of a bidiagonal matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag.llm.rows import bound_batches
from tailwag.session import checkpoint_dir

EPS = np.finfo(float).eps
#: Whole components beyond this size are an error, so that sums of a batch fit a long.
LARGEST = 1 << 40
_OUT = ("vec_id {id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides turn the matrix into an upper bidiagonal one.

    Returns its diagonal, the entries beside it and V, with ``square`` =
    U·B·Vᵀ for some orthogonal U.
    """
    a, d = np.array(square, float), len(square)
    v = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(d):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < d - 2:
            w = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step with a shift: new q and e, and the differences on the way."""
    d, new_q, new_e = q[0] - shift, [], []
    seen = [d]
    for next_q, beside in zip(q[1:], e):
        total = d + beside
        ratio = next_q / total if total else 0.0
        new_q.append(total)
        new_e.append(beside * ratio)
        d = d * ratio - shift if total else next_q - shift
        seen.append(d)
    return [*new_q, d], new_e, seen


def squared_singular_values(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Of an upper bidiagonal matrix, in falling order, each to high relative accuracy (dqds).

    A step without shift yields the diagonal of the inverse, and with it a
    shift that never exceeds the smallest value left.  A larger shift is
    tried first and given up if an entry turns negative.  Shifts add up
    until the last entry splits off.
    """
    found, blocks = [], [((diagonal ** 2).tolist(), (beside ** 2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (shifted + min(q[k], q[k + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, left = qd_step(q, e, 0.0)
            safe = (1 - 4 * len(q) * EPS) / sum(1 / x for x in left) if min(left) > 0 else 0.0
            # The estimate from the last entry comes closer, but may be too large.
            for shift in (min(left) - e[-1], safe):
                if shift >= safe > EPS * shifted:
                    moved = qd_step(q, e, shift)
                    if min(moved[0]) >= 0:
                        q, e, shifted = moved[0], moved[1], shifted + shift
                        break
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def twisted_solver(diagonal: np.ndarray, beside: np.ndarray, value: float) -> tuple[int, Callable[[np.ndarray], np.ndarray]]:
    """Solve (BᵀB - value)·z = f by the twisted factorisation with the smallest twist.

    Elimination runs from both ends and meets at the twist, where the
    sought eigenvector is largest; returns that place and the solver.
    """
    n, tiny = len(diagonal), EPS * EPS * (np.abs(diagonal).max() ** 2 or 1)
    main = diagonal ** 2
    factor = beside / np.where(diagonal[:-1] == 0, np.sqrt(tiny), diagonal[:-1])
    down, lower, s = np.empty(n), np.empty(n - 1), np.empty(n)
    up, upper, p = np.empty(n), np.empty(n - 1), np.empty(n)
    s[0], p[-1] = -value, main[-1] - value
    for i in range(n - 1):
        down[i] = s[i] + main[i] or tiny
        lower[i] = main[i] * factor[i] / down[i]
        s[i + 1] = lower[i] * factor[i] * s[i] - value
    down[-1] = s[-1] + main[-1] or tiny
    for i in range(n - 2, -1, -1):
        up[i + 1] = main[i] * factor[i] ** 2 + p[i + 1] or tiny
        ratio = main[i] / up[i + 1]
        upper[i] = factor[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twists = s + p + value
    at = int(np.argmin(np.abs(twists)))
    pivots = np.concatenate([down[:at], [twists[at] or tiny], up[at + 1:]])

    def solve(f: np.ndarray) -> np.ndarray:
        z = f.astype(float).copy()
        for i in range(at):
            z[i + 1] -= lower[i] * z[i]
        for i in range(n - 2, at - 1, -1):
            z[i] -= upper[i] * z[i + 1]
        z /= pivots
        for i in range(at - 1, -1, -1):
            z[i] -= lower[i] * z[i + 1]
        for i in range(at, n - 1):
            z[i + 1] -= upper[i] * z[i]
        return z

    return at, solve


def leading_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest eigenvalues of RᵀR, their unit eigenvectors as columns, and the sum of all eigenvalues.

    Directions without variation are left out.  Of a vector and its
    opposite, that whose largest entry is positive is returned.  Vectors
    of values that nearly agree are made orthogonal while they are refined.
    """
    scale = np.abs(triangle).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((len(triangle), 0)), 0.0
    diagonal, beside, v = bidiagonalise(triangle / scale)
    beside[np.abs(beside) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))] = 0
    ends = [0, *(np.flatnonzero(beside == 0) + 1).tolist(), len(diagonal)]
    parts = [(value, a, b) for a, b in zip(ends, ends[1:]) for value in squared_singular_values(diagonal[a:b], beside[a:b - 1])]
    parts.sort(key=lambda part: -part[0])
    total, kept, rows = sum(p[0] for p in parts), [p for p in parts[:count] if p[0] > 1e-22 * parts[0][0]], []
    for number, (value, a, b) in enumerate(kept):
        z = np.ones(1)
        if b - a > 1:
            at, solve = twisted_solver(diagonal[a:b], beside[a:b - 1], value)
            close = [rows[i][a:b] for i, p in enumerate(kept[:number]) if p[1] == a and p[0] - value <= 1e-3 * p[0]]
            z = np.eye(b - a)[at]
            for _ in range(4 if close else 2):
                z = solve(z)
                z /= np.abs(z).max()
                for other in close * 2:
                    z -= (other @ z) * other
                z /= np.linalg.norm(z)
        rows.append(np.zeros(len(diagonal)))
        rows[-1][a:b] = z
    directions = v @ np.array(rows).T
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    return np.array([p[0] for p in kept]) * scale ** 2, directions, total * scale ** 2


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _triangles(centre: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace a task's rows, less ``centre``, by the rows of their R factor: at most one for each dimension."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, len(centre)))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                r = np.linalg.qr(np.vstack([r, _matrix(batch[0].slice(at, 4096), len(centre)) - centre]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["x"])

    return reduce


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project embeddings on their main directions, each scaled to variance 1.

    Takes vec_id and embedding, and reads each component c as the whole
    number floor(``scale`` * c).  Mean, directions and variances are those
    of the distinct vectors, so copies don't weigh.  Returns for each row
    and component (from 1, by falling variance): n distinct vectors;
    deviation, the exact sum of squares of n·x less the sum of all; the
    whitened value; the share of the variance that the component explains;
    and identity_error, how far the covariance of the whitened vectors is
    from the identity.

    Rows whose vector is null or holds null or non-finite entries are left
    out; shorter vectors end in zeros; null and repeated ids stay.
    Components without variance are left out, so equal vectors alone give no
    rows.  Whole components over 2^40 in size are an error.

    Tasks reduce their centred rows to triangles, and these are reduced
    further in stages of 64, 8 and 1 tasks.  Spark's driver receives one
    triangle, whose size depends on the dimensions only.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    bound_batches(spark)
    kind = dict(vectors.dtypes)["vec_id"]
    finite = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x"))
    width, largest = usable.agg(F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    if not width:
        return spark.createDataFrame([], _OUT.format(id=kind))
    if largest > LARGEST:
        raise ValueError(f"a component of {largest / scale:.3g} is too large to whiten exactly")
    usable = usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = usable.select("x").distinct().checkpoint()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(width, object), 0
        for batch in batches:
            total, rows = total + _matrix(batch[0], width).sum(axis=0).astype(object), rows + batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width + 1), pa.int32()), pa.array([str(t) for t in (*total, rows)])], names=["at", "total"])

    *total, n = [int(r[1]) for r in fit.mapInArrow(sums, "at int, total string").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)"))).orderBy("at").collect()]
    centre = np.array([t / n for t in total])

    triangle = fit.mapInArrow(_triangles(centre), "x array<double>")
    for tasks in (64, 8, 1):
        triangle = triangle.repartition(tasks).mapInArrow(_triangles(np.zeros(width)), "x array<double>")
    r = np.array([row[0] for row in triangle.collect()])
    values, directions, variance = leading_directions(np.vstack([r, np.zeros((max(0, width - len(r)), width))]), components)
    whitener, found = directions / np.sqrt(values / n), len(values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((found, found))
        for batch in batches:
            white = (_matrix(batch[0], width) - centre) @ whitener
            gram += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(found ** 2), pa.int32()), pa.array(gram.ravel())], names=["at", "total"])

    gram = [row[1] for row in fit.mapInArrow(products, "at int, total double").groupBy("at").sum("total").orderBy("at").collect()]
    error = float(np.abs(np.reshape(gram, (found, found)) / n - np.eye(found)).max(initial=0))
    fits = width * (n * largest + max(map(abs, total))) ** 2 < 1 << 63

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            apart = x.astype(np.int64 if fits else object) * n - np.array(total, np.int64 if fits else object)
            deviation = pa.array([str(d) for d in (apart * apart).sum(axis=1)], pa.string()).cast(pa.decimal128(38, 0))
            rows, white = np.repeat(np.arange(len(x)), found), ((x - centre) @ whitener).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))), pa.array(np.full(len(rows), n)),
                 deviation.take(pa.array(rows)), pa.array(white), pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(rows), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, _OUT.format(id=kind))
