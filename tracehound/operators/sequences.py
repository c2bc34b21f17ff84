"""Runs of three pages that attacking sessions request one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracehound.operators.skew import join_per_key
from tracehound.operators.templates import path_templates
from tracehound.session import stored

#: Seconds in a slice of an address's requests; at most the gap that ends a session.
SLICE = 60


def attack_sequences(reqs: DataFrame, gap_seconds: int = 1800, min_failing: int = 10) -> DataFrame:
    """``step1, step2, step3, attack_sessions, other_sessions`` of runs that an attacking session holds.

    ``reqs`` is stored, with ``line_id, ip, ts, url, status``; URLs are replaced by their templates. An
    attacking session has at least ``min_failing`` failing requests, and they are at least half of
    its requests. Requests are put in order minute by minute, and each minute learns the two
    requests that follow it, so a busy address is spread over its minutes.
    """
    pages = stored(path_templates(reqs).select("path", "template", "requests"), "path-templates")
    named = join_per_key(reqs.withColumn("path", F.substring_index("url", "?", 1)), pages, "path", "requests")
    second = F.unix_seconds("ts")
    in_slice = Window.partitionBy("ip", "slice").orderBy("ts", "line_id")
    placed = stored(named.select("ip", "ts", "line_id", "status", "template", second.alias("second"),
                                 F.floor(second / SLICE).alias("slice"))
                    .select("ip", "slice", "second", "template", (F.col("status") >= 400).alias("failed"),
                            F.row_number().over(in_slice).alias("place"), F.lead("template", 1).over(in_slice).alias("next1"),
                            F.lead("template", 2).over(in_slice).alias("next2")), "ordered-requests")

    first = lambda place: F.max(F.when(F.col("place") == place, F.col("template")))
    by_time = Window.partitionBy("ip").orderBy("slice")
    session = Window.partitionBy("ip", "session")
    following = session.orderBy("slice")
    slices = (placed.groupBy("ip", "slice").agg(
        F.min("second").alias("from"), F.max("second").alias("to"), F.count("*").alias("n"),
        F.count_if("failed").alias("failing"), first(1).alias("head1"), first(2).alias("head2"))
        .withColumn("starts", F.when(F.col("from") - F.lag("to").over(by_time) <= gap_seconds, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(by_time))
        .select("ip", "slice", "session", F.sum("n").over(session).alias("all"), F.sum("failing").over(session).alias("bad"),
                F.lead("head1", 1).over(following).alias("after1"),
                F.coalesce(F.lead("head2", 1).over(following), F.lead("head1", 2).over(following)).alias("after2")))
    third = F.when(F.col("next1").isNull(), F.col("after2")).otherwise(F.coalesce("next2", "after1"))
    steps = ["step1", "step2", "step3"]
    runs = placed.join(slices, ["ip", "slice"]).select(
        "ip", "session", ((F.col("bad") >= min_failing) & (2 * F.col("bad") >= F.col("all"))).alias("attack"),
        F.col("template").alias("step1"), F.coalesce("next1", "after1").alias("step2"), third.alias("step3"))
    return runs.where("step3 IS NOT NULL").distinct().groupBy(*steps).agg(
        F.count_if("attack").alias("attack_sessions"), F.count_if(~F.col("attack")).alias("other_sessions")).where(
        "attack_sessions > 0")
