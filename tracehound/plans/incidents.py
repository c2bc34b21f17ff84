"""Investigation jobs on single addresses: what is known about each, how it browsed, and
whether it may have guessed a password."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.functions.text import strip_blanks
from tracehound.operators import incidents, weblog
from tracehound.operators.classifier import ALERT_LABEL
from tracehound.plans.weblog import PARSE_LOG_TIME_SQL
from tracehound.session import stored
from tracehound.sources.tables import read_spread, read_table


def address_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything known about each address: its web requests and the flows it opened.

    Addresses seen on one side only have zero counts on the other. Flows without a source
    address are left out.
    """
    lines = read_spread(spark, tables_dir, "access_lines")
    web = weblog.requests(lines, ["line_id", "ip", "ts", "status"]).groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("failing"),
        F.min("ts").alias("first_request"), F.max("ts").alias("last_request"))
    # Counted per pair first, so distinct destinations of a busy address never meet unmerged.
    pairs = (read_table(spark, tables_dir, "flow_rows").where(strip_blanks(F.col("source_ip")) != "")
             .groupBy(F.col("source_ip").alias("ip"), "destination_ip")
             .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == ALERT_LABEL).alias("attack_flows")))
    net = pairs.groupBy("ip").agg(
        F.sum("flows").alias("flows"), F.sum("attack_flows").alias("attack_flows"),
        F.count_if(strip_blanks(F.col("destination_ip")) != "").alias("destinations"))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return web.join(net, "ip", "full").select(
        "ip", count("requests"), count("failing"), "first_request", "last_request",
        count("flows"), count("attack_flows"), count("destinations"))


def web_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address's requests grouped into sessions split at gaps over 30 minutes."""
    lines = read_spread(spark, tables_dir, "access_lines")
    return incidents.sessions(weblog.requests(lines, ["line_id", "ip", "ts", "status"]))


def brute_force_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that succeeded after ten or more failures by the same address on the same URL
    within ten minutes, the sign of a guessed password."""
    lines = read_spread(spark, tables_dir, "access_lines")
    # Read twice: for the counts and for the successes themselves.
    reqs = stored(weblog.requests(lines, ["line_id", "ip", "ts", "url", "status"]), "requests")
    return incidents.successes_after_failures(reqs)


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

ADDRESS_DOSSIER_SQL = f"""
WITH req AS ({PARSE_LOG_TIME_SQL})
, web AS (
  SELECT ip, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS failing,
    min(ts) AS first_request, max(ts) AS last_request FROM req GROUP BY ip)
, net AS (
  SELECT source_ip AS ip, count(*) AS flows, count(*) FILTER (WHERE label = 'DDoS') AS attack_flows,
    count(DISTINCT destination_ip) FILTER (WHERE regexp_matches(destination_ip, '[^ \\t\\n\\x0B\\f\\r]')) AS destinations
  FROM flow_rows WHERE regexp_matches(source_ip, '[^ \\t\\n\\x0B\\f\\r]') GROUP BY source_ip)
SELECT ip, coalesce(requests, 0) AS requests, coalesce(failing, 0) AS failing, first_request, last_request,
  coalesce(flows, 0) AS flows, coalesce(attack_flows, 0) AS attack_flows, coalesce(destinations, 0) AS destinations
FROM web FULL JOIN net USING (ip)"""

WEB_SESSIONS_SQL = f"""
WITH req AS ({PARSE_LOG_TIME_SQL})
, timed AS (SELECT ip, status, ts, line_id, epoch(ts)::BIGINT AS s FROM req)
, marked AS (
  SELECT *, coalesce(s - lag(s) OVER (PARTITION BY ip ORDER BY s, line_id) > 1800, true)::INT AS starts FROM timed)
, numbered AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY s, line_id) AS session FROM marked)
SELECT ip, min(ts) AS session_start, count(*) AS requests,
  count(*) FILTER (WHERE status >= 400) / count(*) AS failing_share, max(s) - min(s) AS duration_s
FROM numbered GROUP BY ip, session"""

BRUTE_FORCE_SUCCESSES_SQL = f"""
WITH req AS ({PARSE_LOG_TIME_SQL})
SELECT s.line_id, s.ip, s.ts, s.url, count(*) AS failures
FROM req s JOIN req f ON f.ip = s.ip AND f.url = s.url AND f.status >= 400
  AND f.ts >= s.ts - INTERVAL 600 SECOND AND f.ts < s.ts
WHERE s.status < 400
GROUP BY s.line_id, s.ip, s.ts, s.url HAVING count(*) >= 10"""
