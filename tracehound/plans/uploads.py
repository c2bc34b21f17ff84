"""Upload jobs: route every uploaded file to its scan path, ingest all uploads into
typed tables, and report rows read and kept per upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.operators import weblog
from tracehound.operators.skew import join_file_table
from tracehound.plans.flows import typed_flows
from tracehound.plans.weblog import ACCESS_LINES_SQL_CTE, parsed_distinct_lines, write_parsed_lines
from tracehound.session import reliable_checkpoint, work_path
from tracehound.sources import uploads
from tracehound.sources.tables import read_spread, read_table


def parseable_files(access_lines: DataFrame) -> DataFrame:
    """file_id of every file with at least one line matching the log format.
    Duplicated lines do not matter for existence, so no de-duplication is needed."""
    return (weblog.parsed_lines(access_lines).where(F.col("matched"))
                  .select("file_id").distinct())


def route_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode and acceptance of every uploaded file."""
    files = read_table(spark, tables_dir, "capture_files")
    lines = read_spread(spark, tables_dir, "access_lines")
    return uploads.route(files, parseable_files(lines))


def ingest_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every upload by its mode: typed requests (by UTC day) and their rejected
    lines for web files, typed flows for network files, and the list of rejected
    uploads. Returns rows read and kept per upload.

    The access lines are decoded and parsed once; the parsed distinct lines are kept
    while routing, counting and both log writes read them.
    """
    out = out_dir or work_path(spark, "ingest")
    files = read_table(spark, tables_dir, "capture_files")
    lines = read_spread(spark, tables_dir, "access_lines")
    rows = read_spread(spark, tables_dir, "flow_rows")
    parsed = parsed_distinct_lines(lines).persist()
    try:
        parseable = parsed.where(F.col("matched")).select("file_id").distinct()
        routed = uploads.route(files, parseable)
        web_counts = parsed.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("web_read"), F.count(F.when(F.col("timed"), 1)).alias("web_kept"))
        flow_counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("flow_read"))
        report = (routed.join(web_counts, "file_id", "left").join(flow_counts, "file_id", "left")
                        .select("file_id", "file_name", "mode", "accepted",
                                F.when(F.col("mode") == "web", F.coalesce("web_read", F.lit(0)))
                                 .otherwise(F.coalesce("flow_read", F.lit(0))).cast("bigint").alias("rows_read"),
                                F.when(~F.col("accepted"), F.lit(0))
                                 .when(F.col("mode") == "web", F.coalesce("web_kept", F.lit(0)))
                                 .otherwise(F.coalesce("flow_read", F.lit(0))).cast("bigint").alias("rows_kept")))
        report = reliable_checkpoint(report)
        accepted = report.where(F.col("accepted"))
        web_ok = accepted.where(F.col("mode") == "web").select("file_id")
        net_ok = accepted.where(F.col("mode") == "network").select("file_id")
        write_parsed_lines(parsed, f"{out}/web", accepted_files=web_ok)
        typed_flows(join_file_table(rows, net_ok, "file_id", "left_semi")).write.mode("overwrite").parquet(f"{out}/flows")
        report.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected_uploads")
    finally:
        parsed.unpersist()
    return report


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

_ROUTED_CTE = ACCESS_LINES_SQL_CTE + """
, routed AS (
SELECT f.file_id, f.file_name,
  CASE WHEN lower(f.file_name) LIKE '%.csv' THEN 'network' ELSE 'web' END AS mode,
  f.byte_size > 0 AND (lower(f.file_name) LIKE '%.csv' OR f.file_id IN (SELECT file_id FROM parsed WHERE matched)) AS accepted
FROM capture_files f)
"""

ROUTE_UPLOADS_SQL = _ROUTED_CTE + "SELECT * FROM routed"

INGEST_UPLOADS_SQL = _ROUTED_CTE + """
, web AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE timed) AS kept FROM outcomes GROUP BY file_id)
, net AS (SELECT file_id, count(*) AS n FROM flow_rows GROUP BY file_id)
SELECT r.file_id, r.file_name, r.mode, r.accepted,
  CASE WHEN r.mode = 'web' THEN coalesce(web.n, 0) ELSE coalesce(net.n, 0) END AS rows_read,
  CASE WHEN NOT r.accepted THEN 0 WHEN r.mode = 'web' THEN coalesce(web.kept, 0)
       ELSE coalesce(net.n, 0) END AS rows_kept
FROM routed r LEFT JOIN web USING (file_id) LEFT JOIN net USING (file_id)"""
