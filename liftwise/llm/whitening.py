"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the covariance of all distinct vectors. Its eigenvectors are first
found in single precision. Each step of the refinement by Ogita and Aishima then
corrects all of them at once with a few matrix products in double precision, and
about doubles the number of right digits. Eigenvalues too close together for
that are told apart by solving the small problem that their own vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus, shared_folder, stored

# Entries count in steps of 1 / STEPS, from ORIGIN on.
STEPS = 64
ORIGIN = 1_000_000
LARGEST = 2.0 ** 56
MOST_CORRECTIONS = 20
# Directions with a smaller share of all variance have none but rounding errors.
LEAST_SHARE = 1e-12
LARGEST_DECIMAL = 10 ** 38


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def whole_vectors(embeddings: DataFrame, *carry: str) -> DataFrame:
    """The carried columns and ``steps``, the entries as whole numbers, of every vector that has them all."""
    entry: Column = F.col("embedding")
    usable = entry.isNotNull() & F.forall(entry, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return embeddings.where(usable).select(*carry, F.transform(
        entry, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("steps"))


def summed_rows(vectors: DataFrame, width: int, rows: int, kind: type,
                part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors)`` over all batches of ``vectors``: a matrix of so many rows.

    Every task sends one matrix, and each row of the sum is added up by itself.
    """
    dtype = "long" if kind is np.int64 else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(matrix(batch.column(0), width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, row = 0, None
        for batch in batches:
            row = batch.column(0)[:1]
            values = batch.column(1)
            total = total + matrix(values, len(values[0])).sum(axis=0)
        yield pa.RecordBatch.from_arrays([row, pa.array([total])], ["row", "sums"])

    schema = f"row int, sums array<{dtype}>"
    found = vectors.select("steps").mapInArrow(partial, schema).groupBy("row").applyInArrow(added, schema).collect()
    return np.array([row["sums"] for row in sorted(found)], kind)


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and unit eigenvectors as columns."""
    size = len(symmetric)
    scale = np.abs(symmetric).max(initial=0) or 1.0
    target = symmetric / scale
    whole = np.linalg.norm(target)
    vectors = np.linalg.eigh(target.astype(np.float32))[1].astype(np.float64)
    enough = 4 * size * np.finfo(np.float64).eps
    for _ in range(MOST_CORRECTIONS):
        unlike = np.eye(size) - vectors.T @ vectors
        seen = vectors.T @ target @ vectors
        seen = (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(unlike))
        left = np.linalg.norm(seen - np.diag(values)) + whole * np.linalg.norm(unlike)
        if left <= enough * whole:
            break
        bound = 2 * left
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= bound
        step = np.where(close, unlike / 2, (seen + values * unlike) / np.where(close, 1, gap))
        vectors = separate_clusters(target, vectors + vectors @ step, values, bound)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, target @ vectors) * scale
    order = values.argsort()[::-1]
    return values[order], vectors[:, order]


def separate_clusters(target: np.ndarray, vectors: np.ndarray, values: np.ndarray, bound: float) -> np.ndarray:
    """``vectors``, with those of each run of eigenvalues closer than ``bound`` turned to the run's own eigenvectors."""
    order = values.argsort()
    vectors = vectors.copy()
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1):
        if len(run) > 1:
            own = vectors[:, run]
            # Less their mean value, the small differences keep their digits.
            inner = own.T @ (target @ own - values[run].mean() * own)
            vectors[:, run] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def whiten(embeddings: DataFrame, folder: str, components: int = 16) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error of each vector and component.

    ``embeddings`` has vec_id and embedding, an array of numbers. Entries are
    counted in 64ths, rounded down. Mean and covariance are those of the distinct
    vectors, so copies have no weight; n is their number. Components are
    the covariance's eigenvectors by falling variance, at most ``components``
    of them and none without variance. whitened is the vector's distance from the mean along one,
    in standard deviations; explained is the component's share of all variance. deviation is
    the squared distance of n times the vector from the sum of all, null if it has more than 38 digits.
    identity_error is the largest entry by which the covariance of the whitened
    distinct vectors differs from the identity.

    A vector that is null, empty, or has null, non-finite or huge entries (2**56
    and more) is left out, and so is one of another length than most (the
    shorter, of equally frequent lengths). Repeated rows each get their rows.
    Without two different vectors there are no rows. The distinct vectors are written to ``folder``.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    fit = stored(whole_vectors(embeddings).distinct(), folder, "distinct")
    length = (fit.groupBy(F.size("steps").alias("width")).count().where("width > 0")
              .orderBy(F.desc("count"), "width").first())
    if length is None or length["count"] < 2:
        return spark.createDataFrame([], schema)
    width, n = length["width"], length["count"]
    fit = fit.where(F.size("steps") == width)
    total = summed_rows(fit, width, 1, np.int64, lambda x: (x - ORIGIN).sum(axis=0)[None])[0]
    # Whole numbers next to the mean are subtracted first, so that no digit is lost.
    centre = (total + n // 2) // n
    rest = total - n * centre

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - (ORIGIN + centre)) - rest / n

    def products(x: np.ndarray) -> np.ndarray:
        own = centred(x)
        return own.T @ own

    covariance = summed_rows(fit, width, width, np.float64, products) / n
    values, vectors = refined_eigenvectors(covariance)
    used = int((values[:components] > LEAST_SHARE * np.trace(covariance)).sum())
    if not used:
        return spark.createDataFrame([], schema)
    scaled = vectors[:, :used] / np.sqrt(values[:used])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ scaled
        return own.T @ own

    error = float(np.abs(summed_rows(fit, width, used, np.float64, whitened_products) / n - np.eye(used)).max())
    explained = values[:used] / np.trace(covariance)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), used)
            size = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, n)), squared_lengths(x - (ORIGIN + centre), rest, n).take(pa.array(each)),
                 pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole_vectors(embeddings, "vec_id").where(F.size("steps") == width).mapInArrow(projected, schema)


def squared_lengths(near: np.ndarray, rest: np.ndarray, n: int) -> pa.Array:
    """The exact sum of (n * entry - rest) ** 2 of every row, as decimals."""
    largest = n * (int(np.abs(near).max(initial=0)) + 1)
    if largest ** 2 * near.shape[1] < 1 << 63:
        return pa.array(((n * near - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38))
    exact = ((near.astype(object) * n - rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < LARGEST_DECIMAL else None for v in exact], pa.decimal128(38))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    found = whiten(read_corpus(spark, sf_dir, "embeddings"), shared_folder(spark, "whitening"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
