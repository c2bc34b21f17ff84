"""Largest distance between the value distributions of two files (Kolmogorov-Smirnov)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracehound.session import stored


def value_counts(rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """``key, feature, value, n``: how often each value occurs; NULL and NaN are left out."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    return rows.select(key, F.inline(pairs)).where("value IS NOT NULL AND NOT isnan(value)").groupBy(
        key, "feature", "value").agg(F.count("*").alias("n"))


def with_rank(counts: DataFrame, key: str) -> DataFrame:
    """Add ``below`` and ``total``: how many values of the key and feature are smaller, and how many there are.

    Values are sorted across tasks by range, and each range learns what the ones before it
    hold, so a key with a third of all values is spread over many ranges.
    """
    keys = [key, "feature"]
    ranges = stored(counts.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()), "value-ranges")
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*keys, "range").agg(F.sum("n").alias("sum")).select(
        *keys, "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"), F.sum("sum").over(every).alias("total"))
    in_range = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("inside", F.coalesce(F.sum("n").over(in_range), F.lit(0))).join(starts, [*keys, "range"])
            .select(*keys, "value", "n", (F.col("before") + F.col("inside")).alias("below"), "total"))


def largest_distances(files: DataFrame, baselines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``file, feature, distance`` for each of the ``pairs`` (``file, baseline``) where both sides have values.

    ``files`` and ``baselines`` are value counts by ``file`` and by ``baseline``. Between two values of
    a file its own share stands still while the baseline's only grows, so the largest difference
    lies at one of the file's values or just before it; no other values are compared.
    """
    own = stored(with_rank(files, "file").join(pairs, "file"), "file-values")
    asked = own.select("baseline", "feature", "value", F.lit(0).cast("bigint").alias("n")).distinct()
    base = with_rank(baselines.select("baseline", "feature", "value", "n").unionByName(asked).groupBy(
        "baseline", "feature", "value").agg(F.sum("n").alias("n")), "baseline").alias("b")
    both = own.alias("o").join(base, ["baseline", "feature", "value"]).where("b.total > 0")
    share = lambda side, upto: (F.col(f"{side}.below") + (F.col(f"{side}.n") if upto else 0)) / F.col(f"{side}.total")
    apart = F.greatest(*[F.abs(share("o", upto) - share("b", upto)) for upto in (False, True)])
    return both.groupBy("file", "feature").agg(F.max(apart).alias("distance"))
