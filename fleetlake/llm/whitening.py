"""Whiten embeddings: turn them so that their directions are uncorrelated and equally wide.

Vectors are first put on a grid of 1/64, so that sums over any number of rows are
exact and repeated vectors are found; each different vector counts once. Tasks
reduce their centred vectors to a small triangular factor by blockwise QR, and
factors are merged in groups of ``FAN_IN`` until one is left. Only that square
matrix, as wide as a vector, is decomposed in one place (see ``spectrum``).

Vectors that are null, empty or hold null or non-finite entries are left out, and
so are those of another length than most. Directions without spread have no
component, so equal vectors alone give no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import load, map_batches, stored
from fleetlake.llm.spectrum import right_singular

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
FAN_IN = 16
LEAST_SPREAD = 1e-10


class Whitening(NamedTuple):
    """Fitted whitening: number of different vectors, their exact sums, directions as columns, and spread."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors."""
        return (vectors - self.sums / self.n) @ (self.directions / np.sqrt(self.variances))


def on_grid(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with the usable vectors as whole numbers, all of one length."""
    entry = F.col(vector).cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    lengths = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    of_length = usable.filter(F.size(vector) == (lengths["size"] if lengths else 0))
    return of_length.select("vec_id", F.transform(entry, lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _column_sums(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows and sum of each entry of a batch of vectors."""
    x = _matrix(batch.column(0))
    size = x.shape[1]
    return pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(np.full(size, len(x))), pa.array(x.sum(0))], ["entry", "n", "total"])


def _merged(factors: list[np.ndarray]) -> np.ndarray:
    """Triangular factor of matrices on top of each other."""
    return np.linalg.qr(np.vstack(factors), mode="r")


def triangular_factor(different: DataFrame, centre: np.ndarray) -> np.ndarray:
    """``R`` with ``R.T R`` equal to the sum of the centred vectors' outer products."""

    def reduce_task(batches):
        """One factor for all vectors of a task, a batch at a time."""
        factor = None
        for batch in batches:
            if len(batch):
                block = _matrix(batch.column(0)) - centre
                factor = _merged([block] if factor is None else [factor, block])
        if factor is not None:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([factor.tobytes()], pa.binary())], ["part", "factor"])

    def merge(group: pa.Table) -> pa.Table:
        """One factor for a group of them, in a fixed order."""
        factors = [np.frombuffer(factor.as_py()).reshape(-1, len(centre)) for factor in group.sort_by("part")["factor"]]
        return pa.table({"part": pa.array([group["part"][0].as_py() // FAN_IN]), "factor": pa.array([_merged(factors).tobytes()], pa.binary())})

    factors = stored(different.mapInArrow(reduce_task, "part bigint, factor binary"), "whitening")
    parts = factors.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        factors = factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, "part bigint, factor binary")
        parts = -(-parts // FAN_IN)
    factor = np.frombuffer(factors.first()["factor"]).reshape(-1, len(centre))
    return np.vstack([factor, np.zeros((len(centre) - len(factor), len(centre)))])


def fit(different: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of grid vectors ``x``, each of which should be there once; nothing for an empty table."""
    sums = map_batches(different.select("x"), _column_sums, "entry int, n bigint, total bigint")
    totals = sums.groupBy("entry").agg(F.sum("n"), F.sum("total")).orderBy("entry").collect()
    if not totals:
        return None
    n, exact = totals[0][1], np.array([row[2] for row in totals])
    factor = triangular_factor(different.select("x"), exact / n) / np.sqrt(n)
    variances, directions = right_singular(factor, min(components, len(exact)))
    spread = variances > LEAST_SPREAD**2 * variances[0]
    return Whitening(n, exact, directions[:, spread], variances[spread], float((factor**2).sum()))


def identity_error(different: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(whitening.variances)

    def products(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sums of the products of every two coordinates; a coordinate of ones adds their plain sums."""
        w = np.column_stack([whitening.apply(_matrix(batch.column(0))), np.ones(len(batch))])
        return pa.record_batch([pa.array(np.arange((size + 1) ** 2)), pa.array((w.T @ w).ravel())], ["cell", "total"])

    cells = map_batches(different.select("x"), products, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).orderBy("cell").collect()
    moments = np.array([row[1] for row in cells]).reshape(size + 1, size + 1) / whitening.n
    covariance = moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``(vec_id, component, whitened, deviation)`` of grid vectors, one row per component.

    ``deviation`` is ``n ** 2`` times the squared distance from the mean, exact, or
    null if it exceeds a bigint.
    """
    size = len(whitening.variances)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Coordinates of a batch of vectors."""
        x = _matrix(batch.column(1))
        away = x * whitening.n - whitening.sums
        large = np.square(away.astype(float)).sum(1) > 2.0**62
        deviation = pa.array(np.repeat(np.square(away).sum(1), size), mask=np.repeat(large, size))
        places = pa.array(np.repeat(np.arange(len(x)), size))
        component = pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)))
        return pa.record_batch([batch.column(0).take(places), component, pa.array(whitening.apply(x).ravel()), deviation], ["vec_id", "component", "whitened", "deviation"])

    return map_batches(vectors, rows, "vec_id bigint, component int, whitened double, deviation bigint")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every usable row of ``embeddings``, with how well the whitening fits."""
    vectors = on_grid(load(spark, tables_dir, "embeddings")).withColumn("vec_id", F.col("vec_id").cast("bigint"))
    different = stored(vectors.select("x").distinct(), "whitening")
    whitening = fit(different)
    if whitening is None:
        columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(share)) for share in whitening.variances / (whitening.total_variance or 1.0)])
    return whiten(vectors, whitening).select(
        "vec_id",
        "component",
        F.lit(whitening.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("component")).alias("explained"),
        F.lit(identity_error(different, whitening)).alias("identity_error"),
    )
