"""A hot address holding a third of all requests: its rows are joined by broadcast,
the shuffle join that handles the other addresses never sees it, and counts stay exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracehound.operators import weblog

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_address_is_joined_by_broadcast(spark):
    # Made-up requests: one address sends a third of them, the rest are spread thin.
    n = 30000
    reqs = spark.range(n).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit("198.51.100.7"))
         .otherwise(F.concat(F.lit("10.0."), (F.col("id") % 997).cast("string"))).alias("ip"),
        F.when(F.col("id") % 5 == 0, F.lit(401)).otherwise(F.lit(200)).alias("status"))
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        feats = weblog.web_features(reqs)
        rows = feats.collect()
        plan = feats._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    counts = {r.ip: r.ip_count for r in rows}
    assert len(rows) == n and counts["198.51.100.7"] == n // 3
    assert all(counts[r.ip] == sum(1 for q in rows if q.ip == r.ip) for r in rows[:50])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan, plan


def test_file_table_join_both_ways(spark):
    from tracehound.operators.skew import join_file_table
    # Made-up rows: file 0 holds half of them.
    rows = spark.range(4000).select(F.col("id").alias("row_id"),
                                    F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("file_id"))
    files = spark.range(0, 50, 3).select(F.col("id").alias("file_id"), F.lit("x").alias("tag"))
    expected = sorted(tuple(r) for r in rows.join(files, "file_id", "left_semi").collect())
    small = sorted(tuple(r) for r in join_file_table(rows, files, "file_id", "left_semi").collect())
    salted = sorted(tuple(r) for r in join_file_table(rows, files, "file_id", "left_semi",
                                                       salts=8).collect())
    assert small == expected == salted
    inner = join_file_table(rows, files, "file_id", salts=8)
    assert inner.columns == ["file_id", "row_id", "tag"] and inner.count() == len(expected)
