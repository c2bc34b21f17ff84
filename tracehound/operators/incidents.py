"""Behaviour of single addresses over time: sessions, and successes after many failures.

Both work on requests with ``ip``, ``ts`` and ``status``. Requests are first counted per
address and slice of time, with map-side combining, so what later meets in one task is
bounded by the time span and not by how many requests an address sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators.weblog import error_flag


def sessions(reqs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each address, split where more than ``gap_seconds`` pass without a request.

    Two requests in one slice of ``gap_seconds`` always share a session, so each slice
    shrinks to one row before the slices of an address are put in order.
    """
    second = F.unix_seconds("ts")
    slices = reqs.groupBy("ip", F.floor(second / gap_seconds).alias("slice")).agg(
        F.min(second).alias("first"), F.max(second).alias("last"),
        F.count(F.lit(1)).alias("requests"), F.sum(error_flag(F.col("status"))).alias("failing"))
    in_order = Window.partitionBy("ip").orderBy("slice")
    quiet = F.col("first") - F.lag("last").over(in_order)
    marked = slices.withColumn("starts", F.when(quiet <= gap_seconds, 0).otherwise(1))
    numbered = marked.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("ip", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("requests").alias("requests"), F.sum("failing").alias("failing")).select(
        "ip", F.timestamp_seconds("first").alias("session_start"), "requests",
        (F.col("failing") / F.col("requests")).alias("failing_share"),
        (F.col("last") - F.col("first")).alias("duration_s"))


def successes_after_failures(reqs: DataFrame, min_failures: int = 10, within_seconds: int = 600,
                             slice_seconds: int = 3600) -> DataFrame:
    """Successful requests with at least ``min_failures`` failures of the same address on the
    same URL in the ``within_seconds`` before them; requests of the same second don't count.

    Failures are counted per second and also handed to the later slices they reach into, so
    an address that fills the whole log is still spread over one task per slice.
    """
    second = F.unix_seconds("ts")
    per_second = reqs.groupBy("ip", "url", second.alias("second")).agg(
        F.count_if(F.col("status") >= 400).alias("failed"),
        F.count_if(F.col("status") < 400).alias("succeeded"))
    own = F.floor(F.col("second") / slice_seconds)
    reached = F.floor((F.col("second") + F.lit(within_seconds)) / slice_seconds)
    sliced = per_second.withColumn("slice", F.explode(F.sequence(own, reached))).where(
        (F.col("slice") == own) | (F.col("failed") > 0))
    before = Window.partitionBy("ip", "url", "slice").orderBy("second").rangeBetween(-within_seconds, -1)
    found = sliced.withColumn("failures", F.sum("failed").over(before)).where(
        (F.col("slice") == own) & (F.col("succeeded") > 0) & (F.col("failures") >= min_failures))
    return (reqs.where(F.col("status") < 400).withColumn("second", second)
                .join(found.select("ip", "url", "second", "failures"), ["ip", "url", "second"])
                .select("line_id", "ip", "ts", "url", "failures"))
