"""Whitening of embeddings with a covariance found by polarisation.

Vectors are first put on a grid of whole numbers, so that every sum is exact. Only variances are then
aggregated: one of each dimension, and one of the sum of each two dimensions. As
var(a + b) = var(a) + var(b) + 2 cov(a, b), their differences hold every covariance. Spark adds up
dims * (dims + 1) / 2 numbers from each task; only those totals reach the driver.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_folder
from tidemark.sources.tables import read_table

#: An entry c becomes floor(GRID * c) + ORIGIN.
GRID = 64
ORIGIN = 1_000_000

#: Entries of this size and more have no exact place on the grid.
LARGEST = 2.0 ** 47

COMPONENTS = 16

#: Components with a smaller share of the largest one's variance hold rounding errors only.
LEAST_SHARE = 1e-11


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What whitens a vector: `axes` has one column for each component, already divided by its deviation."""

    n: int
    centre: np.ndarray  # the whole numbers nearest to the means
    rest: np.ndarray  # n * mean - n * centre, exact
    axes: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row the sum of (n * x - sum of x)^2 over all dimensions, exact."""
        d = _exact(x - self.centre, max(self.n, x.shape[1]))
        squares, mixed = (d * d).sum(1).tolist(), (d * self.rest).sum(1).tolist()
        own = sum(r * r for r in self.rest.tolist())
        return [self.n * (self.n * a - 2 * b) + own for a, b in zip(squares, mixed)]


def _exact(d: np.ndarray, terms: int) -> np.ndarray:
    """Whole numbers of a type that can sum so many of their pairwise squares."""
    most = int(np.abs(d).max(initial=0))
    return d if 4 * (most + 1) ** 2 * terms < 2**63 else d.astype(object)


def on_grid(vector: Column) -> Column:
    """A vector as whole numbers; null if it is null or has an entry that is null, not finite or beyond the grid."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + ORIGIN))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sums that `add` takes of the vectors of each batch, added up over all of them."""
    wrap = Decimal if kind.startswith("decimal") else float

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                found = add(_matrix(batch.column(0)))
                sums = found if sums is None else sums + found
        if sums is not None:
            values = pa.array([wrap(v) for v in sums.tolist()], pa.decimal128(38, 0) if wrap is Decimal else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), values], ["place", "total"])

    rows = vectors.mapInArrow(partial, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [total for _, total in sorted(map(tuple, rows))]


def _pair_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums of d_i^2 for all i, then of (d_i + d_j)^2 for all i < j, where d is centred."""
    d = _exact(x - centre, len(x))
    sums = [(d * d).sum(0)]
    for i in range(d.shape[1] - 1):
        both = d[:, i:i + 1] + d[:, i + 1:]
        sums.append((both * both).sum(0))
    return np.concatenate(sums).astype(object)


def _covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, exact up to the last division."""
    dims = len(rest)
    own = [n * squares[i] - rest[i] ** 2 for i in range(dims)]
    cov, at = np.diag([v / n**2 for v in own]), dims
    for i in range(dims):
        for j in range(i + 1, dims):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            at += 1
    return cov


def fit_whitening(vectors: DataFrame, vector_col: str = "x", components: int = COMPONENTS) -> Whitening | None:
    """Fits on each distinct vector once; the vectors are those of `on_grid`, nulls aside.

    Vectors of another length than most distinct ones are left out. None without vectors that differ.
    """
    spark = vectors.sparkSession
    path = job_folder(spark, f"distinct-vectors-{uuid.uuid4().hex}")
    vectors.select(F.col(vector_col).alias("x")).where("size(x) > 0").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    lengths = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None or lengths["count"] < 2:
        return None
    dims, n = lengths
    distinct = distinct.where(F.size("x") == dims)

    sums = [int(s) for s in _totals(distinct, lambda x: x.astype(object).sum(0), "decimal(38,0)")]
    centre = [round(s / n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    middle = np.array(centre, np.int64)
    squares = [int(s) for s in _totals(distinct, lambda x: _pair_squares(x, middle), "decimal(38,0)")]
    values, axes = np.linalg.eigh(_covariance(n, rest, squares))
    order = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * values.max()]
    model = Whitening(n, middle, np.array(rest, np.int64), axes[:, order] / np.sqrt(values[order]), (values[order] / values.sum()).tolist())

    def products(x: np.ndarray) -> np.ndarray:
        w = model.apply(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])
    found, k = np.array(_totals(distinct, products, "double")) / n, len(order)
    left = found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)
    return dataclasses.replace(model, identity_error=float(np.abs(left).max()))


def whiten_vectors(rows: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The rows with `whitened` (array of double, one for each component) and `deviation` (decimal), and the fitted model.

    `deviation` is n^2 times the squared distance from the mean, on the grid. Rows are left out if their vector is
    null, holds an entry that is null, not finite or of 2^47 or more, or differs in length from most vectors. Repeated
    rows each get their result, and count once in the fit. There are fewer components if the vectors span
    fewer dimensions, and no rows if all vectors are equal. Columns named like the added ones are replaced.
    """
    placed = rows.withColumn("whitened", on_grid(F.col(vector_col)))
    model = fit_whitening(placed, "whitened", components)
    if model is None:
        return rows.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")}).where("false"), None

    def apply(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        k = len(model.explained)
        whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), pa.array(model.apply(x).ravel()))
        deviation = pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([whitened, deviation], ["whitened", "deviation"])

    whiten = F.arrow_udf(apply, "whitened array<double>, deviation decimal(38,0)")
    found = placed.where(F.size("whitened") == len(model.centre)).withColumn("whitened", whiten("whitened"))
    return found.withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")}), model


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's whitened components, one row each.

    `deviation` is null where it exceeds 64 bits, which takes tens of millions of distinct vectors.
    """
    rows, model = whiten_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    n, explained, error = (model.n, model.explained, model.identity_error) if model else (0, [], 0.0)
    return rows.select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained or [0.0]), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
