"""Reading embedding vectors in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(embeddings: DataFrame, column: str = "embedding") -> int:
    """The commonest length of the vectors (the smaller one of a tie), 0 if there are none."""
    sizes = embeddings.groupBy(F.size(column).alias("length")).count().where("length > 0")
    first = sizes.orderBy(F.desc("count"), "length").first()
    return first.length if first else 0


def finite_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and values (as doubles) of the vectors of that length without nulls, NaN or infinities."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), length).fill_null(False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(column.take(pa.array(rows))).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(rows), length)
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]
