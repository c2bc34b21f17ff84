"""Flow-row jobs: typed features, training rows and their quarantine, forest inputs,
standardization, summaries, header checks, placeholder addresses, the typed flow
table, and all-flow histograms and packet profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.functions.numbers import parse_int
from tracehound.operators import flows, reports, scaling
from tracehound.operators.skew import join_file_table
from tracehound.session import work_path
from tracehound.sources.tables import read_spread, read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, "flow_rows")


def flow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five classifier features of every flow row as doubles."""
    return flows.with_features(_rows(spark, tables_dir), keep=["row_id", "file_id"])


def drop_incomplete_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows: five readable, non-NaN features and a label."""
    return flows.complete(flow_features(spark, tables_dir))


def flow_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow rows the training path drops, with the first unusable field."""
    feats = flows.with_features(_rows(spark, tables_dir), keep=["row_id", "file_id", "line_no"])
    reason = flows.first_defect()
    return feats.select("row_id", "file_id", "line_no", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def zero_fill_flow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four forest features of every flow row, bad values as 0.0."""
    return flows.zero_filled(_rows(spark, tables_dir), keep=["row_id"])


def standardize_flow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled forest features standardized over all flow rows."""
    filled = zero_fill_flow_features(spark, tables_dir)
    scaler = scaling.StandardizerModel.fit(filled, flows.FOREST_FEATURES)
    return scaler.transform(filled, suffix="_z").select(
        "row_id", *[f + "_z" for f in flows.FOREST_FEATURES])


def flow_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of each zero-filled feature."""
    return scaling.feature_stats(zero_fill_flow_features(spark, tables_dir), flows.FOREST_FEATURES)


def normalize_flow_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped CSV header names per position, with clashes flagged."""
    return flows.header_names(read_table(spark, tables_dir, "capture_files"))


def backfill_flow_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder addresses for rows of files with no address column."""
    files = flows.files_without_address(read_table(spark, tables_dir, "capture_files"))
    rows = _rows(spark, tables_dir).select("row_id", "file_id", "line_no")
    return join_file_table(rows, files, "file_id", "left_semi").select(
        "row_id", "file_id", "line_no", flows.placeholder_ip(F.col("line_no")).alias("ip"))


def iat_histogram_all_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the zero-filled mean inter-arrival time over all flow rows."""
    filled = zero_fill_flow_features(spark, tables_dir)
    return reports.histogram(filled.select("flow_iat_mean"), "flow_iat_mean", "flows")


def packet_profile_all_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows per (fwd_packets, bwd_packets) with symmetric-log coordinates."""
    return reports.packet_profile(zero_fill_flow_features(spark, tables_dir))


TYPED_FLOW_COLUMNS = ["row_id", "file_id", "line_no", "source_ip", "destination_ip",
                      "destination_port", "protocol", *flows.FEATURE_NAMES, "label_name"]


def typed_flows(rows: DataFrame) -> DataFrame:
    """All flow rows typed: ports and protocols as int, features as double."""
    feats = flows.with_features(rows, keep=["row_id", "file_id", "line_no", "source_ip",
                                            "destination_ip", "destination_port", "protocol"])
    return feats.withColumns({"destination_port": parse_int(F.col("destination_port")),
                              "protocol": parse_int(F.col("protocol"))})


def write_flow_table(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write complete typed flows and the quarantined rows; reruns replace both."""
    typed = typed_flows(rows)
    flows_path, quarantine_path = f"{out_dir}/flows", f"{out_dir}/quarantine"
    flows.complete(typed).select(*TYPED_FLOW_COLUMNS).write.mode("overwrite").parquet(flows_path)
    reason = flows.first_defect()
    (typed.select("row_id", "file_id", "line_no", reason.alias("reason"))
          .where(F.col("reason").isNotNull())
          .write.mode("overwrite").parquet(quarantine_path))
    return {"flows": flows_path, "quarantine": quarantine_path}


def load_flow_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all flow rows into a typed table and a quarantine; return the typed rows."""
    out = out_dir or work_path(spark, "flow_table")
    paths = write_flow_table(_rows(spark, tables_dir), out)
    return spark.read.parquet(paths["flows"]).select(*TYPED_FLOW_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

def number_sql(col: str) -> str:
    """DuckDB expression reading trimmed text as a number, as parse_double does."""
    t = f"regexp_replace({col}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
            f" OR regexp_full_match({t}, '(?i)(nan|[+-]?infinity)') THEN TRY_CAST({t} AS DOUBLE) END")


def _zero_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END"


FLOW_FEATURES_SQL_CTE = f"""
WITH ff AS (
  SELECT row_id, file_id, line_no, source_ip, destination_ip, destination_port, protocol,
    {number_sql('total_fwd_packets')} AS fwd_packets,
    {number_sql('total_backward_packets')} AS bwd_packets,
    {number_sql('flow_iat_mean')} AS flow_iat_mean,
    {number_sql('fwd_packet_length_mean')} AS fwd_pkt_len_mean,
    {number_sql('bwd_packet_length_mean')} AS bwd_pkt_len_mean,
    label AS label_name
  FROM flow_rows
), complete_ff AS (
  SELECT * FROM ff WHERE label_name IS NOT NULL
    AND fwd_packets IS NOT NULL AND NOT isnan(fwd_packets)
    AND bwd_packets IS NOT NULL AND NOT isnan(bwd_packets)
    AND flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean)
    AND fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean)
    AND bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean)
), zf AS (
  SELECT row_id, file_id, source_ip,
    {_zero_sql('fwd_packets')} AS fwd_packets, {_zero_sql('bwd_packets')} AS bwd_packets,
    {_zero_sql('flow_iat_mean')} AS flow_iat_mean, {_zero_sql('fwd_pkt_len_mean')} AS fwd_pkt_len_mean
  FROM ff
)
"""

FLOW_FEATURES_SQL = FLOW_FEATURES_SQL_CTE + """
SELECT row_id, file_id, fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean,
  bwd_pkt_len_mean, label_name FROM ff"""

DROP_INCOMPLETE_FLOWS_SQL = FLOW_FEATURES_SQL_CTE + """
SELECT row_id, file_id, fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean,
  bwd_pkt_len_mean, label_name FROM complete_ff"""

_REASON_SQL = " ".join(
    f"WHEN {f} IS NULL THEN '{f} missing' WHEN isnan({f}) THEN '{f} nan'"
    for f in flows.FEATURE_NAMES) + " WHEN label_name IS NULL THEN 'label_name missing'"

FLOW_REJECT_QUARANTINE_SQL = FLOW_FEATURES_SQL_CTE + f"""
SELECT row_id, file_id, line_no, CASE {_REASON_SQL} END AS reason FROM ff
WHERE row_id NOT IN (SELECT row_id FROM complete_ff)"""

ZERO_FILL_FLOW_FEATURES_SQL = FLOW_FEATURES_SQL_CTE + """
SELECT row_id, fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean FROM zf"""

STANDARDIZE_FLOW_FEATURES_SQL = FLOW_FEATURES_SQL_CTE + ", st AS (SELECT " + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in flows.FOREST_FEATURES) + """ FROM zf)
SELECT row_id, """ + ", ".join(
    f"CASE WHEN s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}_z"
    for f in flows.FOREST_FEATURES) + " FROM zf, st"

FLOW_FEATURE_STATS_SQL = FLOW_FEATURES_SQL_CTE + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count(*) AS rows, avg({f}) AS mean, stddev_pop({f}) AS stddev_pop, "
    f"min({f}) AS min, max({f}) AS max FROM zf" for f in flows.FOREST_FEATURES)

HEADER_NAMES_SQL_CTE = """
WITH hn AS (
  SELECT file_id, position, raw_name,
    regexp_replace(raw_name, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g') AS name
  FROM (SELECT file_id, unnest(string_split(header, ',')) AS raw_name,
               generate_subscripts(string_split(header, ','), 1) AS position
        FROM capture_files WHERE header IS NOT NULL AND header <> '')
)
"""

NORMALIZE_FLOW_HEADERS_SQL = HEADER_NAMES_SQL_CTE + """
SELECT file_id, position, raw_name, name,
  count(*) OVER (PARTITION BY file_id, lower(name)) > 1 AS clash FROM hn"""

BACKFILL_FLOW_IP_SQL = HEADER_NAMES_SQL_CTE + """
, no_addr AS (SELECT file_id FROM hn GROUP BY file_id
              HAVING NOT bool_or(name IN ('Source IP', 'ip')))
SELECT row_id, file_id, line_no, '192.168.1.' || CAST((line_no - 1) % 255 AS VARCHAR) AS ip
FROM flow_rows WHERE file_id IN (SELECT file_id FROM no_addr)"""

PACKET_PROFILE_ALL_FLOWS_SQL = FLOW_FEATURES_SQL_CTE + """
SELECT fwd_packets, bwd_packets, count(*) AS flows,
  sign(fwd_packets) * ln(1 + abs(fwd_packets)) AS fwd_log,
  sign(bwd_packets) * ln(1 + abs(bwd_packets)) AS bwd_log
FROM zf GROUP BY fwd_packets, bwd_packets"""


def histogram_sql(values_sql: str, count_name: str) -> str:
    """DuckDB SQL of the round-bin histogram over a query returning column ``v``."""
    return f"""
, vals AS ({values_sql})
, b AS (SELECT min(v) AS lo, max(v) AS hi FROM vals HAVING count(*) > 0)
, s AS (SELECT lo, hi, CASE WHEN hi - lo <> 0 THEN hi - lo WHEN abs(lo) <> 0 THEN abs(lo) ELSE 1 END AS span FROM b)
, st AS (SELECT lo, hi, span, list_min(list_filter(flatten(list_transform(range(0, 4),
            lambda j: list_transform([1, 2, 5], lambda m: m * pow(10, floor(log10(span / 10)) - 1 + j)))),
            lambda x: span / x <= 10)) AS step FROM s)
, g AS (SELECT lo, hi, step, floor(lo / step) * step AS start FROM st)
, g2 AS (SELECT *, CASE WHEN floor((hi - start) / step) > 0 AND start + floor((hi - start) / step) * step = hi
                   THEN floor((hi - start) / step) - 1 ELSE floor((hi - start) / step) END AS last FROM g)
SELECT round(start + bi * step, 12) AS bin_start, round(start + (bi + 1) * step, 12) AS bin_end,
  count(*) AS {count_name}
FROM (SELECT least(greatest(floor((v - start) / step), 0), last) AS bi, start, step FROM vals, g2)
GROUP BY bi, start, step"""


IAT_HISTOGRAM_ALL_FLOWS_SQL = FLOW_FEATURES_SQL_CTE + histogram_sql(
    "SELECT flow_iat_mean AS v FROM zf", "flows")

LOAD_FLOW_TABLE_SQL = FLOW_FEATURES_SQL_CTE + """
SELECT row_id, file_id, line_no, source_ip, destination_ip,
  CASE WHEN regexp_full_match(trim(destination_port), '[+-]?[0-9]+') THEN TRY_CAST(trim(destination_port) AS INTEGER) END AS destination_port,
  CASE WHEN regexp_full_match(trim(protocol), '[+-]?[0-9]+') THEN TRY_CAST(trim(protocol) AS INTEGER) END AS protocol,
  fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean, bwd_pkt_len_mean, label_name
FROM complete_ff"""
