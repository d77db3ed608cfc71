"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of unit variance. The principal
components come from a QR factorisation of the centred rows: a pass over the
rows sums their Gram matrix, its Cholesky factor R orthogonalises the rows
through a triangular solve, and the next pass does the same with the solved
rows. The first Gram matrix is shifted, so that it has a Cholesky factor however
badly the rows are conditioned; later passes take the error out again. The
product of the factors has the singular values and right singular vectors of
the centred rows, so no eigenvalue is lost to squaring.

Vectors are whole numbers, and so are their sums: centring is exact, however
far from zero the vectors lie. Tasks send one sum each, and the driver holds
nothing but matrices of the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.common import written
from jobtide.llm.vectors import fixed_point, matrices
from jobtide.session import Scratch

#: A direction whose spread is a smaller share of the largest one is rounding noise.
LEAST_SPREAD = 1e-11
MOST_PASSES = 5


@dataclass
class Whitening:
    """``n`` rows with column sums ``sums``; unit components as columns, their variances, and the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a measure's flat result over all blocks of rows, added up by Spark place by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in matrices(batch):
                part = measure(block)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    parts = rows.select("vector").mapInArrow(run, f"total array<{kind}>")
    places = parts.select(F.posexplode("total").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x"))
    return np.array([r.x for r in places.orderBy("place").collect()])


def centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * block - sums) / n


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column after column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def fit(rows: DataFrame) -> Whitening | None:
    """The components of all rows of ``vector``, by falling variance; None without rows."""
    totals = summed(rows, lambda b: np.append(b.sum(axis=0), len(b)), "bigint")
    if not len(totals):
        return None
    n, sums, d = int(totals[-1]), totals[:-1], len(totals) - 1
    factors: list[np.ndarray] = []

    def gram(block: np.ndarray) -> np.ndarray:
        q = centred(block, n, sums)
        for factor in factors:
            q = solved(q, factor)
        return (q.T @ q).ravel()

    for _ in range(MOST_PASSES):
        g = summed(rows, gram, "double").reshape(d, d)
        if not factors:
            scatter = float(np.trace(g))
            if scatter == 0:
                return Whitening(n, sums, np.empty((d, 0)), np.empty(0), 0.0)
        near = bool(factors) and np.linalg.norm(g - np.eye(d)) < 0.5
        shift = 0 if near else 11 * (n * d + d * (d + 1)) * 2.0 ** -53 * np.trace(g)
        factors.append(np.linalg.cholesky(g + shift * np.eye(d)).T)
        if near:
            break
    product = np.eye(d)
    for factor in factors:
        product = factor @ product
    _, spread, right = np.linalg.svd(product)
    real = spread > LEAST_SPREAD * spread[0]
    return Whitening(n, sums, right[real].T, spread[real] ** 2 / n, scatter / n)


def applied(rows: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``id, deviation, whitened``: each row on the first components, in units of their standard deviation.

    ``deviation`` is the exact sum over entries of ``(n * x - column sum) ** 2``.
    """
    n, sums = model.n, model.sums
    axes = model.components[:, :components] / np.sqrt(model.variances[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in matrices(batch):
                apart = n * block - sums
                if float(np.abs(apart).max()) ** 2 * len(sums) >= 2.0 ** 63:
                    apart = apart.astype(object)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(block)),
                     pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0)),
                     pa.array(list(centred(block, n, sums) @ axes), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "vector").mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, by its largest entry."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    flat = whitened.select(*[F.col("whitened")[i].alias(f"w{i}") for i in range(components)])
    return flat.select(F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(f"w{i}", f"w{j}") - int(i == j)) for i, j in pairs])).first()[0]


def whitened(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8,
             scale: int = 1024, offset: int = 0) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error``: one row per vector that takes part.

    ``whitened`` and ``explained`` (each component's share of the variance) are
    arrays, shorter than ``components`` if the vectors vary in fewer directions.
    ``vectors.fixed_point`` says which rows take part and what ``scale`` and
    ``offset`` do; without any, there are no rows.
    """
    scratch = Scratch(df.sparkSession, "whitening")
    rows = written(fixed_point(df, id_col, vector_col, scale, offset), scratch, "rows")
    model = fit(rows)
    if model is None:
        return rows.selectExpr("id", "0L AS n", "CAST(0 AS DECIMAL(38,0)) AS deviation", "CAST(vector AS ARRAY<DOUBLE>) AS whitened",
                               "CAST(vector AS ARRAY<DOUBLE>) AS explained", "0D AS identity_error")
    found = len(model.variances[:components])
    out = written(applied(rows, model, components), scratch, "whitened")
    shares = (model.variances[:found] / model.total).tolist() if found else []
    return out.select("id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
                      F.lit(identity_error(out, found)).alias("identity_error"))
