"""Embeddings projected on their leading principal components and scaled to unit variance.

Entries become whole numbers, x = floor(1024 c) + 100000, so sums over any number of vectors are exact. Each pass over
the table adds up within its tasks and sends one small array per task: first the sums per dimension, then the products
of centred vectors. The covariance, whose size depends on the dimensions alone, is solved in `spectrum`. The projected
table is written once; its own covariance tells how far the result is from white.

Vectors that are null or hold null or non-finite entries are left out, and so are vectors of another length than most
(of equally frequent lengths, the shortest counts), which have no place in the same space. Entries beyond 10^9 count as
10^9. Directions without variance can't be scaled and give no component, so fewer dimensions, equal vectors or a single
one give fewer components or none. Repeated rows count each time; an empty table gives an empty result. Other columns don't
matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medianfold.llm.spectrum import EPS, leading_eigenpairs
from medianfold.llm.text import stored

LARGEST = 1e9


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _added(rows: DataFrame, column: str, part_of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `part_of(vectors)`, an array of fixed length, over all batches of vectors; empty without vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = part_of(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    sums = (rows.select(column).mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("sum")).toArrow())
    return sums.column("sum").to_numpy()[np.argsort(sums.column("pos").to_numpy())]


def _covariance(rows: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray], dims: int, n: int) -> np.ndarray:
    """The covariance of the vectors, centred before they are multiplied."""
    upper = np.triu_indices(dims)

    def products(vectors: np.ndarray) -> np.ndarray:
        c = centred(vectors)
        return (c.T @ c)[upper]

    out = np.zeros((dims, dims))
    out[upper] = _added(rows, column, products, "double") / n
    return out + np.triu(out, 1).T


def _squares(apart: np.ndarray) -> pa.Array:
    """Each row's exact sum of squares, with whole numbers of any size where 64 bits don't hold it."""
    if apart.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 < 2**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(a * a for a in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance: `n`, the number of vectors; `deviation`,
    the exact sum over the dimensions of (n x - sum of x)^2; `whitened`; `explained`, the component's share of all
    variance; and `identity_error`, the largest difference between the covariance of the result and the identity."""
    c = F.col(vector_col)
    finite = F.forall(c, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)))
    sound = vectors.where(c.isNotNull() & (F.size(c) > 0) & finite)
    common = sound.groupBy(F.size(c).alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dims").first()
    dims, n = common or (0, 0)
    whole = sound.where(F.size(c) == dims).select(F.col(id_col).alias("id"), F.transform(c, lambda e: F.floor(
        1024 * F.greatest(F.least(e.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))) + 100_000).alias("x"))
    kind = vectors.schema[id_col].dataType.simpleString()

    values, axes = np.empty(0), np.empty((0, dims))
    variance, sums = 0.0, np.zeros(dims, np.int64)
    if n:
        sums = _added(whole, "x", lambda x: x.sum(axis=0), "bigint")
        covariance = _covariance(whole, "x", lambda x: (n * x - sums) / n, dims, n)
        variance = float(np.trace(covariance))
        values, axes = leading_eigenpairs(covariance, components)
        clear = values > 8 * dims * EPS * variance
        values, axes = values[clear], axes[clear]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = n * _matrix(batch.column("x")) - sums
                white = (apart / n) @ axes.T / np.sqrt(values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), _squares(apart), pa.array(list(white), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])

    projected = stored(whole.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = 0.0
    if len(values):
        centre = _added(projected, "whitened", lambda w: w.sum(axis=0), "double") / n
        spread = _covariance(projected, "whitened", lambda w: w - centre, len(values), n)
        error = float(np.abs(spread - np.eye(len(values))).max())
    shares = F.array(*(F.lit(float(v / variance)) for v in values)).cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
