"""Investigation reports over any table of flagged rows: rankings, breakdowns,
timelines, histograms, packet profiles and verdicts.

Each report aggregates before it shuffles. Where a report needs global bounds (the
span of a timeline, the range of a histogram) it computes them as a one-row aggregate
and reads that row on the driver: two numbers, whatever the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.functions.numbers import symlog
from tracehound.session import stored

# Fixed threat types reported per scan mode (text, not a classification).
THREAT_TYPES = {
    "web": "Brute Force / Scanning",
    "network": "Network Anomaly (DDoS / Exfiltration)",
}


def rank_by_count(df: DataFrame, key: str, count_name: str, k: int | None = None) -> DataFrame:
    """Rows per ``key``, ordered by count descending, then key ascending (binary order)."""
    ranked = (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
                .orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return ranked.limit(k) if k is not None else ranked


def top_one(df: DataFrame, key: str, count_name: str, missing: str = "N/A") -> DataFrame:
    """Exactly one row: the key with the most rows (ties to the smallest key), or
    ``missing`` with count 0 when there are no rows. A global aggregate over the
    per-key counts, so it returns a row even for empty input."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min_by(F.struct(F.col(key).alias("k"), F.col("n")),
                               F.struct((-F.col("n")).alias("neg"), F.col(key))).alias("best"))
    return best.select(F.coalesce(F.col("best.k"), F.lit(missing)).alias(key),
                       F.coalesce(F.col("best.n"), F.lit(0)).cast("bigint").alias(count_name))


def share_breakdown(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per ``key`` with each key's share of all rows.

    The total is a window over the already aggregated result (one row per key), so the
    single-partition window sees only the small grouped table.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_name) / total)


def _epoch_minute(ts_col: str):
    return F.floor(F.unix_seconds(F.col(ts_col)) / 60).cast("bigint")


def minute_timeline(spark: SparkSession, df: DataFrame, ts_col: str, count_name: str) -> DataFrame:
    """Rows per UTC minute from the first to the last minute, quiet minutes as 0.

    The minute spine is a distributed ``range`` between the two bounds, so a stray old
    timestamp widens the spine across tasks rather than inside one row.
    """
    # Read for the bounds and for the result, so the input runs once.
    per_minute = stored(df.groupBy(_epoch_minute(ts_col).alias("m")).agg(
        F.count(F.lit(1)).alias(count_name)), "minutes")
    bounds = per_minute.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"minute timestamp, {count_name} bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    spine = spark.range(lo, hi + 1).withColumnRenamed("id", "m")
    return (spine.join(per_minute, on="m", how="left")
                 .select(F.timestamp_seconds(F.col("m") * 60).alias("minute"),
                         F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def nice_step(span: float) -> float:
    """Smallest number of the form {1, 2, 5} x 10^k with span / step <= 10."""
    k = math.floor(math.log10(span / 10.0)) - 1
    while True:
        for m in (1, 2, 5):
            step = m * 10.0 ** k
            if span / step <= 10:
                return float(f"{step:.15g}")
        k += 1


def histogram(df: DataFrame, value_col: str, count_name: str) -> DataFrame:
    """Histogram with automatically chosen round bins.

    lo and hi come from a one-row aggregate; bins start at floor(lo / step) * step, are
    closed on the left, and the maximum falls in the last bin even on its upper edge.
    Empty bins are omitted.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], f"bin_start double, bin_end double, {count_name} bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    span = hi - lo
    if span == 0:
        span = abs(lo) or 1.0
    step = nice_step(span)
    start = math.floor(lo / step) * step
    last = max(math.floor((hi - start) / step), 0)
    if start + last * step == hi and last > 0:
        last -= 1
    idx = F.floor((F.col(value_col) - F.lit(start)) / F.lit(step)).cast("bigint")
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(last))
    binned = df.groupBy(idx.alias("b")).agg(F.count(F.lit(1)).alias(count_name))
    bin_start = F.lit(start) + F.col("b") * F.lit(step)
    # Edges keep three digits beyond the step's first, however small the step is.
    digits = max(12, 3 - math.floor(math.log10(step)))
    return binned.select(F.round(bin_start, digits).alias("bin_start"),
                         F.round(bin_start + F.lit(step), digits).alias("bin_end"),
                         F.col(count_name).cast("bigint").alias(count_name))


def packet_profile(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Flows per (fwd_packets, bwd_packets[, extra keys]) with symmetric-log coordinates."""
    keys = ["fwd_packets", "bwd_packets"] + list(by or [])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flows"))
              .withColumn("fwd_log", symlog(F.col("fwd_packets")))
              .withColumn("bwd_log", symlog(F.col("bwd_packets"))))


def verdict_columns(threats, mode: str):
    """verdict and threat_type columns for a threat count column."""
    healthy = threats == 0
    return [F.when(healthy, F.lit("healthy")).otherwise(F.lit("critical")).alias("verdict"),
            F.when(healthy, F.lit(None).cast("string"))
             .otherwise(F.lit(THREAT_TYPES[mode])).alias("threat_type")]


def threat_summary(flagged: DataFrame, mode: str, source: str) -> DataFrame:
    """One row: source, threat count, verdict and the fixed threat type of the mode."""
    n = F.count(F.lit(1)).cast("bigint")
    counted = flagged.agg(n.alias("threats"))
    return counted.select(F.lit(source).alias("source"), F.col("threats"),
                          *verdict_columns(F.col("threats"), mode))
