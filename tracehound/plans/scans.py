"""Scan jobs: Isolation Forest scores for web requests and flows, the anomaly tables
of both scans, their reports, verdicts and evidence exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators import detect, reports, weblog
from tracehound.operators import flows as flow_ops
from tracehound.operators.grouped_isolation import GroupedIsolationForest
from tracehound.operators.isolation import IsolationForest, anomaly_label
from tracehound.operators.middle import middle_values
from tracehound.operators.skew import join_small_table
from tracehound.session import stored, work_path
from tracehound.sources import uploads as upload_routing
from tracehound.sources.tables import LOSSLESS_CSV, read_spread, read_table

SCAN_WEB_COLUMNS = ["line_id", "ip", "ts", "method", "url", "status", "size", "user_agent",
                    "ip_count", "error_flag", "anomaly_score"]
SCAN_FLOW_COLUMNS = ["row_id", "file_id", "source_ip", "fwd_packets", "bwd_packets",
                     "flow_iat_mean", "fwd_pkt_len_mean", "anomaly_score"]
SOURCES = {"web": "access_lines", "network": "flow_rows"}


def _requests(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Distinct timed requests, written once to the shared checkpoint folder: the scan
    reads them three times (address counts, forest pool, scoring join)."""
    return stored(weblog.requests(read_spread(spark, tables_dir, "access_lines"), columns), "requests")


def web_detection(spark: SparkSession, tables_dir: str, columns: list[str] | None = None):
    cols = columns or weblog.TIMED_COLUMNS
    return detect.detect_web(_requests(spark, tables_dir, cols), IsolationForest(100, 256, 42))


def flow_detection(spark: SparkSession, tables_dir: str, keep: list[str] | None = None):
    """All flows scored; ``keep`` names the raw columns carried through besides the features."""
    rows = read_spread(spark, tables_dir, "flow_rows")
    return detect.detect_network(rows, "row_id", keep=keep, forest=IsolationForest(100, 256, 42))


def isolation_scores_web(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed request with its forest score and label."""
    scored = web_detection(spark, tables_dir, ["line_id", "ip", "status"]).scored
    return scored.select("line_id", "ip_count", "error_flag", "isolation_score", "anomaly_score")


def isolation_scores_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow row with its zero-filled features, forest score and label."""
    scored = flow_detection(spark, tables_dir).scored
    return scored.select("row_id", "fwd_packets", "bwd_packets", "flow_iat_mean",
                         "fwd_pkt_len_mean", "isolation_score", "anomaly_score")


def web_anomalies(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The anomalous web requests with ``columns``; reports carry only what they show."""
    needed = list(dict.fromkeys(["line_id", "ip", "status", *columns]))
    return detect.anomalies(web_detection(spark, tables_dir, needed).scored).select(*columns)


def scan_web_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomalous web requests."""
    return detect.anomalies(web_detection(spark, tables_dir).scored).select(*SCAN_WEB_COLUMNS)


def scan_flow_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomalous flows."""
    scored = flow_detection(spark, tables_dir, keep=["file_id", "source_ip"]).scored
    return detect.anomalies(scored).select(*SCAN_FLOW_COLUMNS)


def explain_flow_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every anomalous flow, the packet feature that made it stand out."""
    detection = flow_detection(spark, tables_dir)
    typical = middle_values(detection.scored.select(*flow_ops.FOREST_FEATURES), flow_ops.FOREST_FEATURES)
    if not typical:
        return spark.createDataFrame([], "row_id bigint, isolation_score double, main_feature string, value double, "
                                         "typical double, score_without double")
    return detect.explained_flows(detection, typical)


def isolation_forest_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit both forests, save them as reusable model tables, and return their nodes."""
    out = out_dir or work_path(spark, "isolation_forests")
    tables = []
    for mode, detection in (("web", web_detection(spark, tables_dir, ["line_id", "ip", "status"])),
                            ("network", flow_detection(spark, tables_dir))):
        detection.model.save(spark, f"{out}/{mode}")
        tables.append(spark.read.parquet(f"{out}/{mode}/nodes").select(F.lit(mode).alias("mode"), "*"))
    return tables[0].unionByName(tables[1])


def top_anomalous_ips(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Addresses ranked by anomalous requests."""
    return reports.rank_by_count(web_anomalies(spark, tables_dir, ["ip"]), "ip", "anomalies", k)


def anomaly_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous requests per status with each code's share."""
    return reports.share_breakdown(web_anomalies(spark, tables_dir, ["status"]), "status", "anomalies")


def anomaly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous requests per UTC minute, quiet minutes as 0."""
    return reports.minute_timeline(spark, web_anomalies(spark, tables_dir, ["ts"]), "ts", "anomalies")


def primary_suspect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address with the most anomalous requests, or N/A."""
    return reports.top_one(web_anomalies(spark, tables_dir, ["ip"]), "ip", "anomalies")


def iat_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of mean inter-arrival time over the anomalous flows."""
    flagged = detect.anomalies(flow_detection(spark, tables_dir).scored).select("flow_iat_mean")
    # Read for the range and for the bins, so the flows are scored once.
    return reports.histogram(stored(flagged, "anomalies"), "flow_iat_mean", "flows")


def packet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward against backward packets for all flows, split by the anomaly label."""
    scored = flow_detection(spark, tables_dir).scored
    return reports.packet_profile(scored, by=["anomaly_score"]).select(
        "fwd_packets", "bwd_packets", "anomaly_score", "flows", "fwd_log", "bwd_log")


def threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict row per scan mode."""
    web = reports.threat_summary(web_anomalies(spark, tables_dir, ["line_id"]), "web", SOURCES["web"])
    net = reports.threat_summary(scan_flow_files(spark, tables_dir), "network", SOURCES["network"])
    return (web.select(F.lit("web").alias("mode"), "*")
               .unionByName(net.select(F.lit("network").alias("mode"), "*")))


def export_evidence(rows: DataFrame, source: str, out_dir: str) -> DataFrame:
    """Write the rows as headed CSV and a three-line report beside them; reruns replace
    both. Returns the report lines as (line, text).

    The CSV is a Spark CSV dataset (one header line per part file), so no single task
    has to hold every row; read it with ``LOSSLESS_CSV``. The rows are counted as they are written.
    """
    csv_path, report_path = f"{out_dir}/anomalies_{source}", f"{out_dir}/security_report"
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**LOSSLESS_CSV).csv(csv_path)
    spark = rows.sparkSession
    report = spark.range(1).select(F.lit(written.get["n"]).alias("n")).select(F.explode(F.array(
        F.struct(F.lit(1).alias("line"), F.lit("AI Analysis Report").alias("text")),
        F.struct(F.lit(2).alias("line"), F.lit(f"Target: {source}").alias("text")),
        F.struct(F.lit(3).alias("line"), F.concat(F.lit("Threats: "), F.col("n").cast("string")).alias("text")),
    )).alias("r")).select("r.line", "r.text")
    # Three lines in one ordered file.
    report.coalesce(1).orderBy("line").select("text").write.mode("overwrite").text(report_path)
    return spark.read.text(report_path).select(
        F.monotonically_increasing_id().alias("_i"), "value").select(
        F.row_number().over(_report_order()).cast("int").alias("line"), F.col("value").alias("text"))


def _report_order():
    # The report holds three lines in one file, so this window sees three rows.
    return Window.orderBy("_i")


def evidence_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the anomalies of both scans with their reports; return the report lines."""
    out = out_dir or work_path(spark, "evidence")
    web = export_evidence(scan_web_logs(spark, tables_dir), SOURCES["web"], f"{out}/web")
    net = export_evidence(scan_flow_files(spark, tables_dir), SOURCES["network"], f"{out}/network")
    return (web.select(F.lit("web").alias("mode"), "line", "text")
               .unionByName(net.select(F.lit("network").alias("mode"), "line", "text")))


def failing_evidence_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every failing request (with its web features) and a report."""
    out = out_dir or work_path(spark, "failing_evidence")
    reqs = _requests(spark, tables_dir, weblog.TIMED_COLUMNS)
    failing = weblog.web_features(reqs).where(F.col("status") >= 400).select(
        *weblog.TIMED_COLUMNS, "error_flag", "ip_count")
    return export_evidence(failing, SOURCES["web"], out)


def _file_web_threats(reqs: DataFrame, forest) -> DataFrame:
    """Anomalous requests per web file, each file scanned on its own (its own ip_count,
    standardization and forest). Scores depend on (ip_count, error_flag) only, so each
    file's distinct pairs are scored and weighted by their request counts."""
    per_ip = reqs.groupBy("file_id", "ip").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(weblog.error_flag(F.col("status"))).cast("bigint").alias("f"))
    c = F.col("c").cast("decimal(38,0)")
    stats = per_ip.groupBy("file_id").agg(
        F.sum(c).cast("double").alias("n"), F.sum(c * c).cast("double").alias("s1"),
        F.sum(c * c * c).cast("double").alias("s2"), F.sum("f").cast("double").alias("nf"))
    stats = stats.select(
        "file_id", (F.col("s1") / F.col("n")).alias("mc"),
        F.sqrt(F.greatest(F.col("s2") / F.col("n") - (F.col("s1") / F.col("n")) ** 2, F.lit(0.0))).alias("sc"),
        (F.col("nf") / F.col("n")).alias("mf"),
        F.sqrt(F.col("nf") / F.col("n") * (1 - F.col("nf") / F.col("n"))).alias("sf"))

    def z(value, m, s):
        return F.round(F.when(F.col(s) > 0, (value.cast("double") - F.col(m)) / F.col(s)).otherwise(0.0), 9)

    pool = forest.sample(reqs, "file_id", "line_id")
    pool = (pool.join(per_ip.select("file_id", "ip", "c"), ["file_id", "ip"]).join(stats, "file_id")
                .select("file_id", "_rank", "_pool",
                        z(F.col("c"), "mc", "sc").alias("zc"),
                        z(weblog.error_flag(F.col("status")), "mf", "sf").alias("zf")))
    pairs = per_ip.select("file_id", "c", F.explode(F.array(
        F.struct(F.lit(0).alias("flag"), (F.col("c") - F.col("f")).alias("requests")),
        F.struct(F.lit(1).alias("flag"), F.col("f").alias("requests")))).alias("p")).select(
        "file_id", "c", "p.flag", "p.requests").where(F.col("requests") > 0)
    pairs = pairs.groupBy("file_id", "c", "flag").agg(F.sum("requests").alias("requests"))
    pairs = pairs.join(stats, "file_id").select(
        "file_id", "requests", z(F.col("c"), "mc", "sc").alias("zc"), z(F.col("flag"), "mf", "sf").alias("zf"))
    scored = forest.fit_score(pool, pairs, "file_id", ["zc", "zf"])
    return scored.where(anomaly_label(F.col("isolation_score")) == -1).groupBy("file_id").agg(
        F.sum("requests").cast("bigint").alias("threats"))


def _file_flow_threats(rows: DataFrame, forest) -> DataFrame:
    """Anomalous flows per flow file, each file scanned on its own."""
    feats = flow_ops.FOREST_FEATURES
    filled = flow_ops.zero_filled(rows, keep=["row_id", "file_id"])
    aggs = []
    for f in feats:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = filled.groupBy("file_id").agg(*aggs)
    zs = [F.round(F.when(F.col(f"s_{f}") > 0, (F.col(f) - F.col(f"m_{f}")) / F.col(f"s_{f}"))
                  .otherwise(0.0), 9).alias(f"z_{f}") for f in feats]
    with_z = stored(join_small_table(filled, stored(stats, "file-stats"), "file_id").select("row_id", "file_id", *zs),
                    "standardized-flows")
    z_names = [f"z_{f}" for f in feats]
    pool = forest.sample(with_z, "file_id", "row_id")
    tuples = with_z.groupBy("file_id", *z_names).agg(F.count(F.lit(1)).alias("flows"))
    scored = forest.fit_score(pool, tuples, "file_id", z_names)
    return scored.where(anomaly_label(F.col("isolation_score")) == -1).groupBy("file_id").agg(
        F.sum("flows").cast("bigint").alias("threats"))


def upload_scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file scanned on its own, as one dashboard upload: mode,
    acceptance, threat count and verdict (NULL for rejected files)."""
    files = read_table(spark, tables_dir, "capture_files")
    lines = read_spread(spark, tables_dir, "access_lines")
    rows = read_spread(spark, tables_dir, "flow_rows")
    # Routing and the web scan both read the parsed lines, so each line is parsed once.
    parsed = stored(weblog.parsed_lines(lines).where("matched").select(
        "line_id", "file_id", "ip", "status", F.col("ts").isNotNull().alias("timed")), "parsed-lines")
    routed = stored(upload_routing.route(files, parsed.select("file_id").distinct()), "routed-uploads")
    accepted_web = routed.where(F.col("accepted") & (F.col("mode") == "web")).select("file_id")
    accepted_net = routed.where(F.col("accepted") & (F.col("mode") == "network")).select("file_id")
    timed = join_small_table(parsed.where("timed").drop("timed"), accepted_web, "file_id", "left_semi")
    reqs = stored(weblog.distinct_lines(timed), "requests")
    forest = GroupedIsolationForest(100, 256, 42)
    web = _file_web_threats(reqs, forest)
    net = _file_flow_threats(join_small_table(rows, accepted_net, "file_id", "left_semi"), forest)
    threats = web.unionByName(net)
    joined = routed.join(threats, "file_id", "left")
    count = F.when(F.col("accepted"), F.coalesce(F.col("threats"), F.lit(0)).cast("bigint"))
    healthy = count == 0
    return joined.select(
        "file_id", "file_name", "mode", "accepted", count.alias("threats"),
        F.when(F.col("accepted"), F.when(healthy, F.lit("healthy")).otherwise(F.lit("critical"))).alias("verdict"),
        F.when(F.col("accepted") & ~healthy,
               F.when(F.col("mode") == "web", F.lit(reports.THREAT_TYPES["web"]))
                .otherwise(F.lit(reports.THREAT_TYPES["network"]))).alias("threat_type"))


def top_anomalous_destinations(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Destinations (address and port text) ranked by anomalous flows aimed at them:
    the network counterpart of the top attacking addresses. Flows from files without
    a destination column count under a NULL address."""
    scored = flow_detection(spark, tables_dir, keep=["destination_ip", "destination_port"]).scored
    flagged = detect.anomalies(scored)
    ranked = (flagged.groupBy("destination_ip", "destination_port")
                     .agg(F.count(F.lit(1)).alias("anomalies"))
                     .orderBy(F.col("anomalies").desc(), F.col("destination_ip").asc_nulls_last(),
                              F.col("destination_port").asc_nulls_last()))
    return ranked.limit(k) if k is not None else ranked


def anomalous_url_paths(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """URL paths (query string removed) ranked by anomalous web requests, with the
    number of distinct addresses that requested them: which endpoints a scan targets."""
    flagged = web_anomalies(spark, tables_dir, ["ip", "url"]).withColumn(
        "path", F.regexp_extract(F.col("url"), r"^([^?#]*)", 1))
    ranked = (flagged.groupBy("path")
                     .agg(F.count(F.lit(1)).alias("anomalies"),
                          F.count_distinct("ip").alias("clients"))
                     .orderBy(F.col("anomalies").desc(), F.col("path").asc()))
    return ranked.limit(k) if k is not None else ranked
