"""Whitens embeddings: their principal components, each scaled to variance one.

Vectors are first rounded to a grid of whole numbers (see ``on_grid``), so counts,
sums and deviations are exact and equal vectors can be told apart from near
ones. The components are fitted on the distinct vectors, so that copies don't
weigh more. Their covariance is summed by Spark; only a matrix of
dimensions x dimensions reaches the driver. Its eigenvectors are found in single
precision and then corrected by matrix products in higher precision (see
``eigenvectors``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table, stored

COMPONENTS = 16
STEPS, ORIGIN = 64, 1_000_000
#: Entries from here on can't be told from infinite ones on the grid.
LARGEST = 2.0**40
#: Least share of the largest variance that isn't rounding.
LEAST_VARIANCE = 1e-12
MAX_TURNS = 20


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors (columns) of a symmetric matrix, in double precision.

    Each turn computes how far the vectors are from having length one and right
    angles, and from making the matrix diagonal, and corrects both to first
    order; the error is squared each time. Where eigenvalues are too close for
    that, their vectors are turned among themselves by solving the small matrix
    that they span, less its mean eigenvalue.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    one, size, last = np.eye(len(matrix), dtype=np.longdouble), np.linalg.norm(exact.astype(float)), np.inf
    for turn in range(MAX_TURNS):
        skew = one - vectors.T @ vectors
        product = vectors.T @ (exact @ vectors)
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(skew))
        close = 2 * (np.linalg.norm((product - np.diag(values)).astype(float)) + size * np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        # Half of the skew sets lengths and angles; the rest only turns the vectors, whatever is lost to rounding.
        turned = (product + (values[None, :] + values[:, None]) / 2 * skew) / np.where(apart, gaps, 1)
        correction = np.where(apart, turned, 0) + skew / 2
        vectors = vectors + vectors @ correction
        order = np.argsort(values)
        for group in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
            if len(group) > 1:
                basis = vectors[:, group]
                small = basis.T @ (exact @ basis - values[group].mean() * basis)
                vectors[:, group] = basis @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1]
        change = float(np.abs(correction).max(initial=0))
        if change < 1e-17 or (turn > 3 and change > last / 2):
            break
        last = change
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


@dataclass(frozen=True)
class Whitening:
    """Number of distinct vectors, their sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def differences(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean; exact."""
        return vectors * self.n - self.sums

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The sum of squares of ``differences``; exact, or None where it exceeds 64 bits."""
        rows = self.differences(vectors)
        if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] < 2**62:
            return (rows * rows).sum(axis=1).tolist()
        exact = [sum(d * d for d in row) for row in rows.tolist()]
        return [d if d < 2**63 else None for d in exact]

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.differences(vectors) / self.n @ self.vectors / np.sqrt(self.variances)


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, where an entry c of the vector becomes floor(64 * c) + 1,000,000.

    Vectors that are null or empty, or hold a null or an entry that isn't
    finite (or as large as ``LARGEST``), are left out. So are vectors whose
    length isn't the most frequent one (the smallest, if several are).
    """
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))
    )
    found = embeddings.filter(usable)
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.filter(F.size("embedding") == (length.length if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x")
    )


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix that ``part`` gives for some of them; its size must not depend on their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            places = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(total.ravel())], ["i", "j", "value"])

    cells = vectors.select("x").mapInArrow(run, f"i bigint, j bigint, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    out = np.zeros((int(found.i.max()) + 1, int(found.j.max()) + 1) if len(found) else (0, 0), np.int64 if kind == "bigint" else float)
    out[found.i.to_numpy(), found.j.to_numpy()] = found.value.to_numpy()
    return out


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors in ``x`` by falling variance; None if there is no vector.

    There are fewer than ``components`` where the vectors vary in fewer directions.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    totals = _summed(distinct, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))[None, :], "bigint")
    if not totals.size:
        return None
    n, sums = int(totals[0, 0]), totals[0, 1:]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return centred.T @ centred

    covariance = _summed(distinct, products, "double") / n
    variances, found = eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum()))
    found, variances, total = found[:, :kept], variances[:kept], np.trace(covariance)
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(kept)])
    model = Whitening(n, sums, found, variances, variances / total if kept else variances)
    if not kept:
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack((model.whitened(x), np.ones(len(x))))
        return white.T @ white

    moments = _summed(distinct, whitened_products, "double") / n
    spread = moments[:kept, :kept] - np.outer(moments[kept, :kept], moments[kept, :kept])
    return replace(model, identity_error=float(np.abs(spread - np.eye(kept)).max()))


def _applied(model: Whitening) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                white = pa.FixedSizeListArray.from_arrays(pa.array(model.whitened(x).ravel()), len(model.variances))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(model.deviations(x), pa.int64()), white.cast(pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"],
                )

    return run


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The whitened vectors of ``embeddings`` (vec_id, embedding; other columns are ignored) and their model.

    Each usable vector (see ``on_grid``) has a row with vec_id, deviation and
    whitened, an array with its value for each component. Rows with a null or
    repeated vec_id each get a row; equal vectors get equal values. There are
    no rows if no vector is usable or all are equal.
    """
    vectors = on_grid(embeddings)
    model = fitted(vectors, components)
    row = "vec_id bigint, deviation bigint, whitened array<double>"
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], row), model
    return vectors.mapInArrow(_applied(model), row), model


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding of ``data_dir`` on up to 16 components, with the measures of the fit."""
    found, model = whitened(read_text_table(spark, data_dir, "embeddings"))
    explained = F.array(*(F.lit(float(e)) for e in (model.explained if model else [])))
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained.cast("array<double>"), "at").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
