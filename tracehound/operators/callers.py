"""How regularly addresses call the same page: malware that reports home does so on a timer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracehound.session import stored

DAY = 86_400


def regular_callers(reqs: DataFrame, min_gaps: int = 10) -> DataFrame:
    """``ip, path, calls, period_s, regular_share`` of addresses with at least ``min_gaps`` gaps between calls of a page.

    ``reqs`` has ``ip``, ``url`` and ``ts``. Requests of one second are one call, the median gap is the
    period, and a gap is regular if it differs from the period by at most a tenth. Calls are put in
    order day by day, so an address that sends a third of all requests is spread over its days.
    """
    page = ["ip", "path"]
    calls = stored(reqs.select("ip", F.substring_index("url", "?", 1).alias("path"), F.unix_seconds("ts").alias("second"))
                   .distinct().withColumn("day", F.floor(F.col("second") / DAY)), "calls")
    within = calls.select(*page, (F.col("second") - F.lag("second").over(
        Window.partitionBy(*page, "day").orderBy("second"))).alias("gap"))
    days = calls.groupBy(*page, "day").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    between = days.select(*page, (F.col("first") - F.lag("last").over(
        Window.partitionBy(*page).orderBy("day"))).alias("gap"))
    gaps = within.unionAll(between).where("gap IS NOT NULL").groupBy(*page, "gap").agg(F.count("*").alias("n"))
    every, rising = Window.partitionBy(*page), Window.partitionBy(*page).orderBy("gap")
    ranked = gaps.withColumn("gaps", F.sum("n").over(every)).withColumn("upto", F.sum("n").over(rising)).where(
        F.col("gaps") >= min_gaps)
    median = F.min(F.when(2 * F.col("upto") >= F.col("gaps"), F.col("gap"))).over(every)
    near = F.when(10 * F.abs(F.col("gap") - F.col("period_s")) <= F.col("period_s"), F.col("n")).otherwise(0)
    return (ranked.withColumn("period_s", median).groupBy(*page, "period_s", "gaps").agg(F.sum(near).alias("regular"))
            .select(*page, (F.col("gaps") + 1).alias("calls"), "period_s", (F.col("regular") / F.col("gaps")).alias("regular_share")))
