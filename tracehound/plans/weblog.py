"""Access-log jobs: decoding, parsing, per-address counts, failing-request reports,
parse quality, quarantine, and the typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.operators import detect, reports, weblog
from tracehound.operators.skew import join_file_table
from tracehound.operators.sketches import distinct_estimates, heavy_hitters
from tracehound.session import stored, work_path
from tracehound.sources.tables import read_spread, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, "access_lines")


def _failing(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return weblog.requests(_lines(spark, tables_dir), columns).where(F.col("status") >= 400)


def decode_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line as text, UTF-8 or Latin-1 decided per line."""
    decoded = weblog.decode_lines(_lines(spark, tables_dir))
    return weblog.distinct_lines(
        decoded.select("line_id", "file_id", "line_no", "line", "encoding"))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines matching the combined format, split into request fields."""
    return weblog.matched_requests(_lines(spark, tables_dir))


def parse_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests whose time reads as a UTC instant."""
    return weblog.requests(_lines(spark, tables_dir))


def web_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: ip_count over the whole input and error_flag."""
    # Read by the counts and by both branches of the join, so parsed and written once.
    reqs = stored(weblog.requests(_lines(spark, tables_dir), ["line_id", "ip", "status"]), "requests")
    return weblog.web_features(reqs).select("line_id", "ip", "status", "ip_count", "error_flag")


def requests_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failing requests per client address."""
    reqs = weblog.requests(_lines(spark, tables_dir), ["line_id", "ip", "status"])
    return weblog.requests_per_ip(reqs)


def top_failing_ips(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Addresses ranked by failing requests (all of them unless ``k`` is given)."""
    failing = _failing(spark, tables_dir, ["line_id", "ip", "status"])
    return reports.rank_by_count(failing, "ip", "failing", k)


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code with each code's share."""
    reqs = weblog.requests(_lines(spark, tables_dir), ["line_id", "status"])
    return reports.share_breakdown(reqs, "status", "requests")


def failing_requests_by_agent(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """User agents ranked by failing requests, with how many addresses sent them:
    scripted scanners show many failures from few addresses and an unusual agent."""
    failing = _failing(spark, tables_dir, ["line_id", "ip", "status", "user_agent"])
    ranked = (failing.groupBy("user_agent")
                     .agg(F.count(F.lit(1)).alias("failing"), F.count_distinct("ip").alias("clients"))
                     .orderBy(F.col("failing").desc(), F.col("user_agent").asc()))
    return ranked.limit(k) if k is not None else ranked


def request_rate_spikes(spark: SparkSession, tables_dir: str, factor: float = 3.0,
                        min_requests: int = 5) -> DataFrame:
    """Minutes in which an address sent at least ``factor`` times its median per-minute
    rate (over the minutes it was active) and at least ``min_requests`` requests: bursts
    that a per-request forest does not see. Relative to its own median, so a client that
    is always busy still shows its bursts.

    Requests are counted per (address, minute) with partial aggregation; the median runs
    per address over its active minutes, a group bounded by the time span, not by the
    address's request count.
    """
    reqs = weblog.requests(_lines(spark, tables_dir), ["line_id", "ip", "ts"])
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 60) * 60)
    per_minute = reqs.groupBy("ip", minute.alias("minute")).agg(F.count(F.lit(1)).alias("requests"))
    medians = per_minute.groupBy("ip").agg(F.median("requests").alias("median_rate"))
    return (per_minute.join(medians, "ip")
                      .where((F.col("requests") >= F.lit(factor) * F.col("median_rate"))
                             & (F.col("requests") >= min_requests))
                      .select("ip", "minute", "requests", "median_rate",
                              (F.col("requests") / F.col("median_rate")).alias("ratio")))


def failing_request_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing requests per UTC minute over their whole span, quiet minutes as 0."""
    failing = _failing(spark, tables_dir, ["line_id", "ts", "status"])
    return reports.minute_timeline(spark, failing, "ts", "failing")


def primary_failing_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address with the most failing requests, or N/A."""
    failing = _failing(spark, tables_dir, ["line_id", "ip", "status"])
    return reports.top_one(failing, "ip", "failing")


def failing_threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healthy or critical verdict on the failing requests of all access logs."""
    failing = _failing(spark, tables_dir, ["line_id", "status"])
    return reports.threat_summary(failing, "web", "access_lines")


def line_outcomes(access_lines: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per distinct line with its file and what the parse made of it
    (matched, timed, latin1), and the decoded text when ``with_text``."""
    text = ["line"] if with_text else []
    parsed = weblog.parsed_lines(access_lines).select(
        "line_id", "file_id", "line_no", *text,
        F.col("matched"),
        (F.col("matched") & F.col("ts").isNotNull()).alias("timed"),
        (F.col("encoding") == "latin-1").alias("latin1"))
    return weblog.distinct_lines(parsed)


def log_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded log file: lines read, matched, timed and decoded as Latin-1."""
    outcomes = line_outcomes(_lines(spark, tables_dir), with_text=False)
    per_file = outcomes.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("matched"), 1)).alias("matched"),
        F.count(F.when(F.col("timed"), 1)).alias("timed"),
        F.count(F.when(F.col("latin1"), 1)).alias("latin1"))
    files = read_table(spark, tables_dir, "capture_files").select("file_id", "file_name")
    return per_file.join(files, on="file_id", how="left").select(
        "file_id", "file_name", "lines", "matched", "timed", "latin1")


def reject_lines(access_lines: DataFrame) -> DataFrame:
    """Distinct lines the parse drops, with reason 'no_match' or 'bad_time'. Only the
    text and the parse flags travel through the de-duplication."""
    return rejected_lines(line_outcomes(access_lines))


def log_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct line not kept by the time parse, with the reason."""
    return reject_lines(_lines(spark, tables_dir))


def web_feature_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per distinct (ip_count, error_flag) pair, from the counts per address."""
    reqs = weblog.requests(_lines(spark, tables_dir), ["line_id", "ip", "status"])
    flags = F.array(F.struct(F.lit(0).alias("error_flag"), (F.col("ip_count") - F.col("failing")).alias("requests")),
                    F.struct(F.lit(1).alias("error_flag"), F.col("failing").alias("requests")))
    pairs = detect.per_ip_counts(reqs).select("ip_count", F.inline(flags)).where(F.col("requests") > 0)
    return pairs.groupBy("ip_count", "error_flag").agg(F.sum("requests").alias("requests"))


def standardize_web_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ip_count and error_flag standardized by mean and population deviation."""
    reqs = stored(weblog.requests(_lines(spark, tables_dir), ["line_id", "ip", "status"]), "requests")
    scaler = detect.web_scaler(detect.per_ip_counts(reqs))
    return scaler.transform(weblog.web_features(reqs), suffix="_z").select("line_id", "ip_count_z", "error_flag_z")


def parsed_distinct_lines(access_lines: DataFrame) -> DataFrame:
    """Every distinct line with its text, encoding, parse flags and parsed fields: the one
    table typed requests, rejects and per-file counts can all be taken from."""
    parsed = weblog.parsed_lines(access_lines).select(
        "line_id", "file_id", "line_no", "line", "encoding", "matched",
        (F.col("matched") & F.col("ts").isNotNull()).alias("timed"),
        "ip", "ts", "method", "url", "status", "size", "user_agent")
    return weblog.distinct_lines(parsed)


def timed_requests(parsed: DataFrame) -> DataFrame:
    """Typed requests from :func:`parsed_distinct_lines`."""
    return parsed.where(F.col("timed")).select(*weblog.TIMED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Dropped lines with their reason ('no_match', else 'bad_time'), from distinct lines
    carrying text and parse flags (:func:`line_outcomes` or :func:`parsed_distinct_lines`)."""
    return parsed.where(~F.col("timed")).select(
        "line_id", "file_id", "line_no", "line",
        F.when(~F.col("matched"), F.lit("no_match")).otherwise(F.lit("bad_time")).alias("reason"))


def write_parsed_lines(parsed: DataFrame, out_dir: str, accepted_files: DataFrame | None = None) -> dict[str, str]:
    """Write typed requests partitioned by UTC day and the rejected lines beside them.

    ``accepted_files`` (file_id), when given, limits the typed requests to those files;
    every dropped line goes to the quarantine. Both writes replace earlier output at
    the same paths, so a rerun never duplicates. The day is computed from epoch
    seconds, independent of the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    requests_path = f"{out_dir}/requests"
    quarantine_path = f"{out_dir}/quarantine"
    reqs = timed_requests(parsed)
    if accepted_files is not None:
        reqs = join_file_table(reqs, accepted_files, "file_id", "left_semi").select(*weblog.TIMED_COLUMNS)
    # Days are gathered first (large ones in several tasks), else every task writes every day.
    (reqs.withColumn("day", day).hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day")
         .parquet(requests_path))
    rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    return {"requests": requests_path, "quarantine": quarantine_path}


def write_request_table(access_lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse the lines once (kept for the two writes) and write requests and rejects."""
    parsed = parsed_distinct_lines(access_lines).persist()
    try:
        return write_parsed_lines(parsed, out_dir)
    finally:
        parsed.unpersist()


def load_access_log_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all access-log lines into a day-partitioned request table and a quarantine;
    return the written request rows."""
    out = out_dir or work_path(spark, "access_log_table")
    paths = write_request_table(_lines(spark, tables_dir), out)
    return spark.read.parquet(paths["requests"]).select(*weblog.TIMED_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# The tests run these and compare them with the jobs above.
# ---------------------------------------------------------------------------

_NB = r"[^ \t\n\v\f\r]"
_LOG_RE = (rf'(?s)^({_NB}+) {_NB}+ {_NB}+ \[(.+?)\] "({_NB}+) ({_NB}+) {_NB}+" '
           rf'([0-9]{{3}}) ({_NB}+) "(.*?)" "(.*?)"')
_TIME_RE = r"[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2}"

ACCESS_LINES_SQL_CTE = f"""
WITH raw_lines AS (
  SELECT DISTINCT line_id, file_id, line_no, raw FROM access_lines
), lines AS (
  SELECT line_id, file_id, line_no,
    coalesce(try(decode(raw)), array_to_string(list_transform(range(0, octet_length(raw)),
      lambda i: chr(CAST('0x' || substr(hex(raw), 2 * i + 1, 2) AS INTEGER))), '')) AS line,
    CASE WHEN try(decode(raw)) IS NULL THEN 'latin-1' ELSE 'utf-8' END AS encoding
  FROM raw_lines
), parsed AS (
  SELECT line_id, file_id, line_no, line, encoding,
    regexp_matches(line, '{_LOG_RE}') AS matched,
    regexp_extract(line, '{_LOG_RE}', 1) AS ip,
    regexp_extract(line, '{_LOG_RE}', 2) AS time_text,
    regexp_extract(line, '{_LOG_RE}', 3) AS method,
    regexp_extract(line, '{_LOG_RE}', 4) AS url,
    regexp_extract(line, '{_LOG_RE}', 5) AS status_text,
    regexp_extract(line, '{_LOG_RE}', 6) AS size_text,
    regexp_extract(line, '{_LOG_RE}', 8) AS user_agent
  FROM lines
), matched AS (
  SELECT line_id, file_id, line_no, ip, time_text, method, url,
    CAST(status_text AS INTEGER) AS status,
    CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS BIGINT)
         ELSE 0 END AS size,
    user_agent,
    CASE WHEN regexp_full_match(time_text, '{_TIME_RE}')
         THEN CAST(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP)
    END AS ts
  FROM parsed WHERE matched
), reqs AS (
  SELECT line_id, file_id, line_no, ip, ts, method, url, status, size, user_agent
  FROM matched WHERE ts IS NOT NULL
), outcomes AS (
  SELECT p.line_id, p.file_id, p.line_no, p.line, p.encoding, p.matched,
    (r.line_id IS NOT NULL) AS timed
  FROM parsed p LEFT JOIN reqs r USING (line_id)
)
"""

DECODE_LOG_LINES_SQL = ACCESS_LINES_SQL_CTE + "SELECT line_id, file_id, line_no, line, encoding FROM lines"

PARSE_ACCESS_LOG_SQL = ACCESS_LINES_SQL_CTE + """
SELECT line_id, file_id, line_no, ip, time_text, method, url, status, size, user_agent FROM matched"""

PARSE_LOG_TIME_SQL = ACCESS_LINES_SQL_CTE + "SELECT * FROM reqs"

WEB_FEATURES_SQL_CTE = ACCESS_LINES_SQL_CTE + """
, wf AS (
  SELECT line_id, ip, status, count(*) OVER (PARTITION BY ip) AS ip_count,
    CASE WHEN status >= 400 THEN 1 ELSE 0 END AS error_flag
  FROM reqs)
"""

WEB_FEATURES_SQL = WEB_FEATURES_SQL_CTE + "SELECT * FROM wf"

REQUESTS_PER_IP_SQL = ACCESS_LINES_SQL_CTE + """
SELECT ip, count(*) AS requests, CAST(sum(CASE WHEN status >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS failing
FROM reqs GROUP BY ip"""

TOP_FAILING_IPS_SQL = ACCESS_LINES_SQL_CTE + """
SELECT ip, count(*) AS failing FROM reqs WHERE status >= 400
GROUP BY ip ORDER BY failing DESC, ip ASC"""

STATUS_BREAKDOWN_SQL = ACCESS_LINES_SQL_CTE + """
SELECT status, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM reqs GROUP BY status"""

FAILING_REQUEST_TIMELINE_SQL = ACCESS_LINES_SQL_CTE + """
, f AS (SELECT date_trunc('minute', ts) AS minute FROM reqs WHERE status >= 400)
, spine AS (
  SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
  FROM f HAVING count(*) > 0)
SELECT s.minute, count(f.minute) AS failing
FROM spine s LEFT JOIN f ON f.minute = s.minute GROUP BY s.minute"""

PRIMARY_FAILING_IP_SQL = ACCESS_LINES_SQL_CTE + """
, c AS (SELECT ip, count(*) AS n FROM reqs WHERE status >= 400 GROUP BY ip)
SELECT coalesce(max(ip) FILTER (WHERE rk = 1), 'N/A') AS ip,
       coalesce(max(n) FILTER (WHERE rk = 1), 0) AS failing
FROM (SELECT ip, n, row_number() OVER (ORDER BY n DESC, ip ASC) AS rk FROM c)"""

FAILING_THREAT_SUMMARY_SQL = ACCESS_LINES_SQL_CTE + """
SELECT 'access_lines' AS source, count(*) AS threats,
  CASE WHEN count(*) = 0 THEN 'healthy' ELSE 'critical' END AS verdict,
  CASE WHEN count(*) = 0 THEN NULL ELSE 'Brute Force / Scanning' END AS threat_type
FROM reqs WHERE status >= 400"""

LOG_PARSE_QUALITY_SQL = ACCESS_LINES_SQL_CTE + """
SELECT o.file_id, f.file_name, count(*) AS lines,
  count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE timed) AS timed,
  count(*) FILTER (WHERE encoding = 'latin-1') AS latin1
FROM outcomes o LEFT JOIN capture_files f USING (file_id)
GROUP BY o.file_id, f.file_name"""

LOG_REJECT_QUARANTINE_SQL = ACCESS_LINES_SQL_CTE + """
SELECT line_id, file_id, line_no, line,
  CASE WHEN NOT matched THEN 'no_match' ELSE 'bad_time' END AS reason
FROM outcomes WHERE NOT timed"""

WEB_FEATURE_PAIRS_SQL = WEB_FEATURES_SQL_CTE + """
SELECT ip_count, error_flag, count(*) AS requests FROM wf GROUP BY ip_count, error_flag"""

STANDARDIZE_WEB_FEATURES_SQL = WEB_FEATURES_SQL_CTE + """
, st AS (SELECT avg(ip_count) AS mi, stddev_pop(ip_count) AS si,
                avg(error_flag) AS me, stddev_pop(error_flag) AS se FROM wf)
SELECT line_id,
  CASE WHEN si = 0 THEN 0.0 ELSE (ip_count - mi) / si END AS ip_count_z,
  CASE WHEN se = 0 THEN 0.0 ELSE (error_flag - me) / se END AS error_flag_z
FROM wf, st"""

LOAD_ACCESS_LOG_TABLE_SQL = PARSE_LOG_TIME_SQL


def failing_ip_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses sending more than 1 % of failing requests, found in bounded memory."""
    failing = _failing(spark, tables_dir, ["line_id", "ip", "status"])
    return heavy_hitters(failing, "ip", support=0.01).select(
        "ip", F.col("est").cast("bigint").alias("failing_est"))


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses, overall and among failing requests."""
    # A line delivered twice carries the same address, so distinct counts need no
    # de-duplication of lines: the timed rows are sketched straight from the scan stage.
    timed = weblog.parsed_lines(_lines(spark, tables_dir)).where(
        F.col("matched") & F.col("ts").isNotNull()).select("ip", "status")
    est = distinct_estimates(timed, {"all": F.col("ip"),
                                    "failing": F.when(F.col("status") >= 400, F.col("ip"))})
    return spark.createDataFrame([(est["all"], est["failing"])],
                                 "clients_est bigint, failing_clients_est bigint")


DISTINCT_CLIENTS_APPROX_SQL = ACCESS_LINES_SQL_CTE + """
SELECT count(DISTINCT ip) AS clients_est,
  count(DISTINCT ip) FILTER (WHERE status >= 400) AS failing_clients_est
FROM reqs"""

FAILING_REQUESTS_BY_AGENT_SQL = ACCESS_LINES_SQL_CTE + """
SELECT user_agent, count(*) AS failing, count(DISTINCT ip) AS clients
FROM reqs WHERE status >= 400 GROUP BY user_agent"""

REQUEST_RATE_SPIKES_SQL = ACCESS_LINES_SQL_CTE + """
, pm AS (SELECT ip, date_trunc('minute', ts) AS minute, count(*) AS requests FROM reqs GROUP BY 1, 2)
, md AS (SELECT ip, median(requests) AS median_rate FROM pm GROUP BY ip)
SELECT ip, minute, requests, median_rate, requests / median_rate AS ratio
FROM pm JOIN md USING (ip)
WHERE requests >= 3 * median_rate AND requests >= 5"""
