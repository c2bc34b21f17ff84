"""Whitening of embeddings: their leading principal components, scaled to equal variance.

Entries are turned into whole numbers first, so sums and products over all vectors are exact
and don't depend on how the vectors are spread. The covariance matrix, whose size depends on
the vectors' length alone, is solved by spectrum slicing.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.llm.spectrum import leading_eigenpairs
from tracehound.llm.vectors import finite_vectors, usual_length
from tracehound.session import stored
from tracehound.sources.tables import read_table

#: An entry c counts as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Components returned, and the least share of all variance that makes one.
COMPONENTS, LEAST_SHARE = 8, 1e-12
#: Vectors with larger whole numbers are left out: no column could hold their exact sums.
LARGEST = 2.0**44

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whole_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors and their entries as whole numbers (in doubles, exact)."""
    rows, matrix = finite_vectors(column, length)
    whole = np.floor(SCALE * matrix) + OFFSET
    small = (np.abs(whole) < LARGEST).all(axis=1)
    return rows[small], whole[small]


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """``vectorsᵀ · vectors`` of whole numbers as Python integers."""
    width = vectors.shape[1]
    total = np.zeros((width, width), dtype=object)
    most = float(np.abs(vectors).max(initial=1)) ** 2
    if most >= 2.0**52:
        whole = vectors.astype(np.int64).astype(object)
        return total + whole.T @ whole
    rows = int(2.0**52 / max(most, 1))  # as many as doubles can sum without rounding
    for at in range(0, len(vectors), rows):
        part = vectors[at:at + rows]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def summed(embeddings: DataFrame, length: int, measure) -> dict[int, int]:
    """Sums over all usable vectors of the whole numbers that ``measure`` makes of a matrix of them.

    Each task adds up its vectors first and sends one row for each place of the result.
    """
    def run(batches):
        total = None
        for batch in batches:
            made = measure(whole_vectors(batch.column(0), length)[1])
            total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))],
                names=["place", "amount"])

    parts = embeddings.select("embedding").mapInArrow(run, "place int, amount decimal(38,0)")
    return {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("amount").alias("total")).collect()}


def covariance(embeddings: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """The number of usable vectors, the sums of their entries, and their covariance matrix."""
    def counts(x: np.ndarray) -> np.ndarray:
        return np.append(x.sum(axis=0).astype(np.int64), len(x)).astype(object)

    sums = summed(embeddings, length, counts)
    n = sums.get(length, 0)
    if not n:
        return 0, [], np.zeros((0, 0))
    totals = [sums[i] for i in range(length)]
    middle = np.array([round(t / n) for t in totals], dtype=np.float64)
    upper = np.triu_indices(length)
    products = summed(embeddings, length, lambda x: exact_products(x - middle)[upper])
    off = [t - n * int(m) for t, m in zip(totals, middle)]
    matrix = np.zeros((length, length))
    for place, (i, j) in enumerate(zip(*upper)):
        matrix[i, j] = matrix[j, i] = (n * products[place] - off[i] * off[j]) / (n * n)
    return n, totals, matrix


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of each usable
    vector of ``embeddings`` (``vec_id, embedding``) and component, numbered from 1 by falling variance.

    Vectors that are null, hold null or non-finite entries, have another length than most, or
    entries beyond 2^33 are left out. Repeated rows and ids count each time. ``deviation`` is null where
    a long can't hold it. Components without variance aren't returned, so a table of equal vectors, like an
    empty one, gives no rows. ``identity_error`` is measured on the result itself.
    """
    spark = embeddings.sparkSession
    length = usual_length(embeddings)
    n, totals, matrix = covariance(embeddings, length) if length else (0, [], np.zeros((0, 0)))
    values, vectors = leading_eigenpairs(matrix, components)
    kept = values > LEAST_SHARE * np.trace(matrix)
    values, vectors = values[kept], vectors[kept]
    if not len(values):
        return spark.createDataFrame([], RESULT)
    projection = (vectors / np.sqrt(values)[:, None]).T

    def deviations(whole: np.ndarray) -> list[int | None]:
        rough = ((n * whole - np.array(totals, dtype=np.float64)) ** 2).sum(axis=1)
        if len(rough) and rough.max() < 2.0**62:
            return ((n * whole.astype(np.int64) - np.array(totals, dtype=np.int64)) ** 2).sum(axis=1).tolist()
        exact = (sum((n * int(x) - t) ** 2 for x, t in zip(row, totals)) for row in whole)
        return [v if v < 1 << 63 else None for v in exact]

    def project(batches):
        for batch in batches:
            rows, whole = whole_vectors(batch.column("embedding"), length)
            centred = whole - np.array([t // n for t in totals], dtype=np.float64) - np.array([t % n / n for t in totals])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(deviations(whole), pa.int64()),
                 pa.array(list(centred @ projection), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    result = stored(embeddings.select("vec_id", "embedding").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    places = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    found = result.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in places]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, places))
    explained = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values])
    return result.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
