"""Moments at which traffic moves to another level and stays there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600


def cut_points(lengths: np.ndarray, counts: np.ndarray) -> list[int]:
    """Where to cut a row of steps (``lengths`` in hours, requests in each) into stretches of even traffic.

    A stretch of n hours and s requests costs 2 s ln(n / s), each further stretch 3 ln(all hours). Returns
    the first step of every stretch of the cheapest cutting. A start that is already no cheaper than
    starting anew can't win later either, so it is dropped; few starts stay open at a time.
    """
    hours, sums = np.append(0, np.cumsum(lengths)), np.append(0, np.cumsum(counts))
    price = 3 * np.log(hours[-1])
    best, start_of = np.zeros(len(hours)), np.zeros(len(hours), dtype=np.int64)
    best[0], open_ = -price, np.array([0])
    for end in range(1, len(hours)):
        n, s = hours[end] - hours[open_], sums[end] - sums[open_]
        cost = best[open_] + 2 * s * np.log(n / np.maximum(s, 1))
        least = int(cost.argmin())
        best[end], start_of[end] = cost[least] + price, open_[least]
        open_ = np.append(open_[cost < best[end]], end)
    starts, at = [], len(hours) - 1
    while at > 0:
        at = int(start_of[at])
        starts.append(at)
    return starts[::-1]


def level_changes(reqs: DataFrame) -> DataFrame:
    """``level_start, hours, requests, per_hour``: stretches of hours with about the same traffic.

    ``reqs`` has ``ts``. Requests are counted per hour with map-side combining; the counts, one row for
    each hour that has requests, are then cut in one task. Hours without requests are one step
    however many they are, as a cut inside them never pays.
    """
    def stretches(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("hour")
        hour, n = counts["hour"].to_numpy(), counts["n"].to_numpy()
        quiet = np.flatnonzero(np.diff(hour) > 1)
        begins = np.insert(hour, quiet + 1, hour[quiet] + 1)
        requests = np.insert(n, quiet + 1, 0)
        lengths = np.diff(np.append(begins, hour[-1] + 1))
        first = cut_points(lengths, requests)
        return pd.DataFrame({"hour": begins[first], "hours": np.add.reduceat(lengths, first),
                             "requests": np.add.reduceat(requests, first)})

    hourly = reqs.groupBy(F.floor(F.unix_seconds("ts") / HOUR).alias("hour")).agg(F.count("*").alias("n"))
    found = hourly.withColumn("all", F.lit(True)).groupBy("all").applyInPandas(stretches, "hour long, hours long, requests long")
    return found.select(F.timestamp_seconds(F.col("hour") * HOUR).alias("level_start"), "hours", "requests",
                        (F.col("requests") / F.col("hours")).alias("per_hour"))
