"""Exact medians of columns too long to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def middle_values(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """For each column the value at position ceil(n / 2) of its n sorted values, none of them null.

    A sketch finds values just below and above the middle; only the distinct values between them are
    counted and put in order. A column without values is left out.
    """
    around = [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY]
    bounds = df.agg(F.count("*").alias("n"), *[F.percentile_approx(c, around, ACCURACY).alias(c) for c in columns]).first()
    if not bounds.n:
        return {}
    below = df.agg(*[F.count_if(F.col(c) < bounds[c][0]).alias(c) for c in columns]).first()
    near = [F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"), F.lit(below[c]).alias("below"),
                     F.col(c).between(*bounds[c]).alias("near")) for c in columns]
    counts = df.select(F.inline(F.array(*near))).where("near").groupBy("name", "below", "value").agg(F.count("*").alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("name").orderBy("value"))
    found = counts.withColumn("upto", upto).where(2 * F.col("upto") >= bounds.n).groupBy("name").agg(F.min("value").alias("value"))
    return {r.name: r.value for r in found.collect()}
