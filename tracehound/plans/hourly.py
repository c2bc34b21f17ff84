"""An hourly traffic table that each day's uploads are added to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.operators import weblog
from tracehound.operators.skew import join_small_table
from tracehound.plans.weblog import PARSE_LOG_TIME_SQL
from tracehound.session import stored, work_path
from tracehound.sources.tables import read_table

COUNTS = "hour timestamp, ip string, requests bigint, failing bigint"


def add_upload_day(spark: SparkSession, tables_dir: str, day: dt.date, table: str) -> None:
    """Add the requests in files uploaded on a UTC ``day`` to the hourly counts kept in ``table``.

    Only lines of that day's files are decoded. Their counts per hour and address are a part of the
    table of their own, which a repeated run, or one after a failure, replaces.
    """
    uploaded = F.floor(F.unix_seconds("uploaded_at") / 86_400) == (day - dt.date(1970, 1, 1)).days
    files = stored(read_table(spark, tables_dir, "capture_files").where(uploaded).select("file_id"), "uploads-of-a-day")
    lines = join_small_table(read_table(spark, tables_dir, "access_lines"), files, "file_id")
    reqs = weblog.requests(lines, ["line_id", "ip", "ts", "status"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")
    (reqs.groupBy(hour, "ip").agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("failing"))
     .write.mode("overwrite").parquet(f"{table.rstrip('/')}/upload_day={day.isoformat()}"))


def hourly_traffic(spark: SparkSession, table: str) -> DataFrame:
    """``hour, requests, failing, clients`` over all upload days in ``table``; a client of several days counts once."""
    counts = spark.read.schema(f"{COUNTS}, upload_day date").parquet(table)
    per_client = counts.groupBy("hour", "ip").agg(F.sum("requests").alias("requests"), F.sum("failing").alias("failing"))
    return per_client.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("failing").alias("failing"),
                                          F.count("*").alias("clients"))


def incremental_hourly_traffic(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One run for each day with uploads, in order, and the table after the last."""
    table = table or work_path(spark, "hourly_traffic")
    # A part without rows, so that the table can be read before the first upload.
    spark.createDataFrame([], COUNTS).write.mode("ignore").parquet(f"{table}/upload_day=1970-01-01")
    days = read_table(spark, tables_dir, "capture_files").select(
        F.floor(F.unix_seconds("uploaded_at") / 86_400).cast("int").alias("day")).distinct().orderBy("day")
    for row in days.collect():
        add_upload_day(spark, tables_dir, dt.date(1970, 1, 1) + dt.timedelta(days=row.day), table)
    return hourly_traffic(spark, table)


# DuckDB check SQL: the same counts over all uploaded files at once.
INCREMENTAL_HOURLY_TRAFFIC_SQL = f"""
WITH req AS ({PARSE_LOG_TIME_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failing,
  count(DISTINCT ip) AS clients
FROM req WHERE file_id IN (SELECT file_id FROM capture_files) GROUP BY hour"""
