"""Bounded-memory summaries by Spark's built-in sketches, each in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, counters: int = 10_000) -> DataFrame:
    """``key, est``: keys whose share of rows may exceed ``support``.

    Every key above it is returned and none below ``support / 2``. Estimates are within
    about 4 / ``counters`` of all rows.
    """
    most = int(2 / support)
    # A constant group keeps tasks without rows from sending empty sketches.
    top = df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k(CAST(`{key}` AS STRING), {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.inline("top"))
               .where(F.col("count") > 0.75 * support * F.col("n"))
               .select(F.col("item").alias(key), F.col("count").alias("est")))


def distinct_estimates(df: DataFrame, values: dict[str, F.Column], lg_entries: int = 14) -> dict[str, int]:
    """Distinct-value counts of several columns, NULLs ignored.

    Theta sketches of 2 ** ``lg_entries`` entries are exact up to about that many values
    and within about 1 % beyond.
    """
    found = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(c.cast("string"), lg_entries)).alias(n)
                     for n, c in values.items()]).first()
    return {n: int(found[n] or 0) for n in values}
