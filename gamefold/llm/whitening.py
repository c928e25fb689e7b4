"""Whiten embeddings: turn them into a few uncorrelated numbers of equal variance.

Vectors become whole numbers first, so that their sums are exact on any number of
tasks.  Tasks add up the products of centred vectors; only the covariance matrix, whose
size is that of the vectors and not of the table, reaches the driver, which finds its
leading eigenvectors.  Every vector is then projected on them where it lies.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.llm.eigen import leading_vectors
from gamefold.llm.scratch import Scratch
from gamefold.llm.vectors import SCHEMA, summed, vector_batch
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE, OFFSET = 1024, 100_000  # an entry c becomes floor(SCALE * c) + OFFSET
LARGEST = float(1 << 52)  # entries beyond it don't fit a long
LOW = 20  # bits; larger parts are added apart, so that no sum overflows
FLAT = 1e-12  # share of all variance below which a component is rounding


@dataclass
class Whitening:
    """What a list of vectors has in common: ``n``, sums, components (rows) and their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n * vectors - sums``, exact: as longs if their squares' sum fits, else as Python's whole numbers."""
        most = float(self.n) * (np.abs(vectors).max(initial=0).astype(float) + max(map(abs, self.sums), default=0) / self.n)
        if most < 2**62 and (apart := vectors * self.n - self.sums.astype(np.int64)).size:
            most = np.abs(apart).max().astype(float)
            if vectors.shape[1] * most**2 < 2**62:
                return apart
        return vectors.astype(object) * self.n - self.sums

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.deviations(vectors) / self.n).astype(float)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector ``x`` of whole numbers, of rows whose ``embedding`` is usable.

    Null and empty vectors go, as do those with null, non-finite or enormous entries.  Of
    several lengths the most frequent stays, of equally frequent ones the longest.
    """
    usable = vectors.where("size(embedding) > 0").where(F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False))))
    length = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return usable.where(F.size("embedding") == (length[0] if length else 0)).select("vec_id", whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch)
            totals = totals + np.concatenate([[len(x)], (x >> LOW).sum(axis=0), (x & ((1 << LOW) - 1)).sum(axis=0)])
    if np.ndim(totals):
        yield vector_batch(totals, np.int64)


def _products(centre: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre.sums), len(centre.sums)))
        for batch in batches:
            if batch.num_rows:
                apart = centre.centred(_matrix(batch))
                total += apart.T @ apart
        yield vector_batch(total.ravel(), np.float64)

    return run


def fit(whole: DataFrame, components: int) -> Whitening | None:
    """Up to ``components`` leading components of the vectors' covariance; None without vectors.

    Directions in which the vectors don't vary can't be whitened and are left out.
    """
    totals = summed(whole.select("x").mapInArrow(_sums, SCHEMA), np.int64)
    if totals is None:
        return None
    high, low = totals[1:].astype(object).reshape(2, -1)
    found = Whitening(int(totals[0]), high * (1 << LOW) + low, np.zeros((0, len(high))), np.zeros(0), 0.0)
    covariance = summed(whole.select("x").mapInArrow(_products(found), SCHEMA), np.float64).reshape(len(high), -1) / found.n
    found.total = float(np.trace(covariance))
    values, vectors = leading_vectors((covariance + covariance.T) / 2, min(components, len(high)))
    varied = values > FLAT * found.total
    found.variances, found.components = values[varied], vectors[varied]
    return found


def project(whole: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, the exact squared ``deviation`` of ``n * x`` from the sums, and the ``whitened`` numbers.

    A deviation that doesn't fit a long is null.
    """
    kind = whole.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fitted.components / np.sqrt(fitted.variances)[:, None]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            squares = [int(d) if d < 1 << 63 else None for d in (fitted.deviations(x) ** 2).sum(axis=1)]
            whitened = fitted.centred(x) @ scaled.T
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(scaled), whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(squares, pa.int64()), lists], names=["vec_id", "deviation", "whitened"])

    return whole.mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")


def identity_error(projected: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    entry = [F.col("whitened")[k] for k in range(components)]
    means = projected.agg(*map(F.avg, entry)).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = projected.agg(*(F.avg((entry[i] - means[i]) * (entry[j] - means[j])) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_components(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and component, the one with the most variance first.

    ``vectors`` has ``vec_id`` and ``embedding``.  Besides ``vec_id`` and ``component``: ``n``
    vectors were used, ``deviation`` as in ``project``, ``whitened``, the ``explained`` share of
    all variance, and ``identity_error`` of the whole result.  Vectors that are all equal
    have no components and give no rows.  Repeated rows count each.
    """
    whole = whole_vectors(vectors)
    fitted = fit(whole, components)
    if fitted is None or not len(fitted.variances):
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame(
            [], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        )
    projected = Scratch(spark, "whitening").keep(project(whole, fitted))
    shares = F.array(*(F.lit(float(value) / fitted.total) for value in fitted.variances))
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(identity_error(projected, len(fitted.variances))).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whitened_components(spark, read_table(spark, folder, "embeddings"))
