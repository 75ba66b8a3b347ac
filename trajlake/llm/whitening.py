"""Whiten embeddings: project them on their principal components, each scaled to variance one.

The covariance matrix is factored by a Cholesky decomposition that takes the
largest remaining variance first. One-sided Jacobi rotations then make the
triangular factor's columns perpendicular. Their squared lengths are the
covariance's eigenvalues and their directions its eigenvectors, so the product
of the factor with itself is never formed and small eigenvalues keep their digits.

Spark tasks sum up the vectors and, once the means are known, the products of
their distances from the mean. Only such sums reach Spark's driver: one matrix
with a row and a column for each dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import read_corpus
from trajlake.session import ship_package, write_once

COMPONENTS = 8
#: Entries are taken as whole numbers: so many steps to one, counted from an offset.
STEPS, OFFSET = 1024, 100_000
#: Rotations stop once no two columns are further from perpendicular than this cosine.
PERPENDICULAR = 1e-15
LONG_MAX = (1 << 63) - 1

WHITENED = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix`` for a covariance matrix; a column for each dimension of its rank.

    With its rows in the order of the pivots, the factor is lower triangular.
    """
    rest = np.array(matrix, dtype=np.float64)
    variances = np.diag(rest).copy()
    least = variances.max(initial=0) * len(rest) * np.finfo(np.float64).eps
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(variances))
        if variances[pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(variances[pivot])
        column[variances < 0] = 0  # pivots of earlier columns are settled
        rest -= np.outer(column, column)
        variances = np.where(variances < 0, variances, np.maximum(np.diag(rest), 0))
        variances[pivot] = -1
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T`` by falling size, and their unit eigenvectors as columns."""
    columns = np.array(factor.T)
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= PERPENDICULAR * len(a) * np.sqrt(aa * bb):
                    continue
                ratio = (bb - aa) / (2 * ab)
                tangent = (1 if ratio >= 0 else -1) / (abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
                turned = True
    lengths = np.linalg.norm(columns, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, (columns[order] / lengths[order, None]).T


def _per_batch(vectors: DataFrame, columns: str, make: Callable[[np.ndarray, pa.RecordBatch], dict]) -> DataFrame:
    """What ``make`` gives for each Arrow batch of ``vectors(.., x)``, whose ``x`` arrive as one matrix."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_pydict(make(x, batch))

    return vectors.mapInArrow(run, columns)


def _summed(parts: DataFrame) -> np.ndarray:
    """The element-wise sum of the arrays ``values``, added up by Spark."""
    sums = parts.select(F.posexplode("values").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([r.v for r in sums])


def _products(y: np.ndarray, _: pa.RecordBatch) -> dict:
    return {"values": [(y.T @ y).ravel()]}


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vectors as whole numbers, of all that can be used.

    Left out are null vectors, those with a null or non-finite entry or one
    too large for a long, empty ones, and those that are not as long as most.
    """
    usable = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**52)  # false for NaN and infinities, too
    fit = embeddings.filter(F.size("embedding") > 0).filter(F.forall("embedding", usable))
    x = F.transform("embedding", lambda c: (F.floor(c.cast("double") * STEPS) + OFFSET).cast("long"))
    fit = write_once(fit.select("vec_id", x.alias("x")))
    lengths = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return fit.filter(F.size("x") == (lengths.size if lengths else 0))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of ``(n x - sums) ** 2``; null where a long cannot hold one."""
    means = np.array([s // n for s in sums])
    rests = np.array([s % n for s in sums])
    if float(np.abs(x - means).max() + 1) ** 2 * float(n) ** 2 * len(sums) < LONG_MAX:
        return ((n * (x - means) - rests) ** 2).sum(axis=1).tolist()
    exact = (n * (x - means).astype(object) - rests.astype(object)) ** 2
    return [d if d <= LONG_MAX else None for d in exact.sum(axis=1)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row's coordinates on the first principal components, scaled to variance one.

    Means, covariance and components come from all usable rows (see
    ``whole_numbers``). There are fewer components where the vectors span fewer
    dimensions; so a table of one vector, of equal ones or of none gives no rows.
    ``deviation`` is null where a long can't hold it. ``vec_id`` may be null or
    repeat, each row counts; other columns are ignored.
    """
    spark = embeddings.sparkSession
    vectors = whole_numbers(embeddings)
    schema = WHITENED.format(embeddings.schema["vec_id"].dataType.simpleString())
    n = vectors.count()
    # Sums as decimals are exact for any number of rows.
    sums = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("v"))
    sums = [int(r.v) for r in sums.orderBy("i").collect()]
    if not n:
        return spark.createDataFrame([], schema)
    means, rests = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])
    centred = lambda x: (x - means) - rests

    scatter = _per_batch(vectors.select("x"), "values array<double>", lambda x, b: _products(centred(x), b))
    covariance = _summed(scatter).reshape(len(sums), len(sums)) / n
    values, directions = one_sided_jacobi(pivoted_cholesky(covariance))
    values, directions = values[:components], directions[:, :components]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(values)
    explained = values / np.trace(covariance)

    made = _per_batch(vectors.select("x"), "values array<double>", lambda x, b: _products(centred(x) @ scaled, b))
    identity_error = float(np.abs(_summed(made).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def rows(x: np.ndarray, batch: pa.RecordBatch) -> dict:
        each = np.repeat(np.arange(len(x)), len(values))
        return {
            "vec_id": batch.column("vec_id").take(pa.array(each)),
            "component": pa.array(np.tile(np.arange(1, len(values) + 1), len(x)), pa.int32()),
            "n": np.full(len(each), n),
            "deviation": pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(each)),
            "whitened": (centred(x) @ scaled).ravel(),
            "explained": np.tile(explained, len(x)),
            "identity_error": np.full(len(each), identity_error),
        }

    return _per_batch(vectors, schema, rows)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first eight principal components."""
    return whiten(read_corpus(spark, folder, "embeddings"))
