"""Classifier jobs: label index, feature vectors, categorical features, training with
confusion counts, save/reload checks and batch scoring of stream flows; plus the
stream's header check and scoreable rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.operators import classifier, flows
from tracehound.operators.skew import join_file_table
from tracehound.plans.flows import FLOW_FEATURES_SQL_CTE, number_sql
from tracehound.session import work_path
from tracehound.streaming.alerts import STREAM_HEADER
from tracehound.sources.tables import read_table



def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow rows with five readable, non-NaN features and a label."""
    rows = read_table(spark, tables_dir, "flow_rows")
    return flows.complete(flows.with_features(rows, keep=["row_id", "file_id", "line_no"]))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels with their frequency-order index and the alert flag."""
    return classifier.label_table(training_rows(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id, the five features as an ordered array, and the indexed label."""
    rows = training_rows(spark, tables_dir)
    indexed = classifier.label_indexer().fit(rows).transform(rows)
    packed = classifier.feature_assembler().transform(indexed)
    return packed.select("row_id", vector_to_array(F.col("features")).alias("features"), "label")


def categorical_feature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of the features with at most four distinct training values."""
    mapping = classifier.category_map(training_rows(spark, tables_dir))
    return spark.createDataFrame(mapping, "position int, feature string, value double, category int")


def trained_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    """Train on all labelled flow rows, save (replacing), and return (path, reloaded model)."""
    path = model_dir or work_path(spark, "flow_classifier")
    model = classifier.train_classifier(training_rows(spark, tables_dir))
    classifier.save_model(model, path)
    return path, model


def train_flow_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, save, reload, and report confusion counts of the saved model on its training rows."""
    path, _ = trained_model(spark, tables_dir, model_dir)
    saved = classifier.load_model(path)
    rows = training_rows(spark, tables_dir)
    return classifier.confusion(classifier.classify(saved, rows))


def stream_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dropped file: whether its header is the expected layout, and its row count."""
    drops = read_table(spark, tables_dir, "stream_drops")
    counts = read_table(spark, tables_dir, "stream_flows").groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return drops.join(counts, "drop_id", "left").select(
        "drop_id", "file_name", (F.col("header") == F.lit(STREAM_HEADER)).alias("accepted"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def stream_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dropped file the scorer rejects, with its header and why: 'wrong_width'
    (not seven names), 'respaced' (the right names in order, spaced differently),
    'reordered' (the right names in another order) or 'unknown_names'."""
    expected = [n.strip() for n in STREAM_HEADER.split(",")]
    drops = read_table(spark, tables_dir, "stream_drops").where(F.col("header") != F.lit(STREAM_HEADER))
    names = F.transform(F.split(F.col("header"), ",", -1), lambda n: F.trim(n))
    wanted = F.array(*[F.lit(n) for n in expected])
    reason = (F.when(F.size(names) != len(expected), F.lit("wrong_width"))
               .when(names == wanted, F.lit("respaced"))
               .when(F.array_sort(names) == F.array_sort(wanted), F.lit("reordered"))
               .otherwise(F.lit("unknown_names")))
    return drops.select("drop_id", "file_name", "header", reason.alias("reason"))


def complete_stream_rows(stream_flows: DataFrame) -> DataFrame:
    """Stream rows with five readable, non-NaN features; the label may be missing."""
    feats = flows.with_features(stream_flows, keep=["drop_id", "line_no"])
    return flows.complete(feats, need_label=False)


def stream_complete_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoreable rows of accepted stream files."""
    drops = read_table(spark, tables_dir, "stream_drops").where(
        F.col("header") == F.lit(STREAM_HEADER)).select("drop_id")
    rows = join_file_table(read_table(spark, tables_dir, "stream_flows"), drops, "drop_id", "left_semi")
    return complete_stream_rows(rows)


def score_flows_batch(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score complete rows of accepted stream files in one batch.

    ``model_dir`` names a saved classifier, which is only read; without it one is trained.
    """
    path = model_dir or trained_model(spark, tables_dir)[0]
    model = classifier.load_model(path)
    scored = classifier.classify(model, stream_complete_flows(spark, tables_dir))
    return scored.select("drop_id", "line_no", "prediction",
                         F.col(f"p_{classifier.ALERT_LABEL}").alias("p_alert"))


def classifier_reload(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predictions before saving and after reloading, on every complete stream row."""
    path, fitted = trained_model(spark, tables_dir, model_dir)
    reloaded = classifier.load_model(path)
    rows = complete_stream_rows(read_table(spark, tables_dir, "stream_flows"))
    before = classifier.classify(fitted, rows).select("drop_id", "line_no", *flows.FEATURE_NAMES,
                                                      "prediction")
    after = classifier.classify(reloaded, before.withColumnRenamed("prediction", "first"))
    return after.select("drop_id", "line_no", F.col("first").alias("prediction"),
                        F.col("prediction").alias("reloaded_prediction"))


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

_LABELS_CTE = FLOW_FEATURES_SQL_CTE + """
, lab AS (
  SELECT label_name, count(*) AS rows,
    CAST(row_number() OVER (ORDER BY count(*) DESC, label_name ASC) - 1 AS DOUBLE) AS label_index
  FROM complete_ff GROUP BY label_name)
"""

LABEL_INDEX_SQL = _LABELS_CTE + """
SELECT label_name, rows, label_index, label_name = 'DDoS' AS alert FROM lab"""

FEATURE_VECTORS_SQL = _LABELS_CTE + """
SELECT row_id, [fwd_packets, bwd_packets, flow_iat_mean, fwd_pkt_len_mean, bwd_pkt_len_mean] AS features,
  lab.label_index AS label
FROM complete_ff JOIN lab USING (label_name)"""

CATEGORICAL_FEATURE_MAP_SQL = FLOW_FEATURES_SQL_CTE + """
, longf AS (
  SELECT 0 AS position, 'fwd_packets' AS feature, fwd_packets AS value FROM complete_ff UNION ALL
  SELECT 1, 'bwd_packets', bwd_packets FROM complete_ff UNION ALL
  SELECT 2, 'flow_iat_mean', flow_iat_mean FROM complete_ff UNION ALL
  SELECT 3, 'fwd_pkt_len_mean', fwd_pkt_len_mean FROM complete_ff UNION ALL
  SELECT 4, 'bwd_pkt_len_mean', bwd_pkt_len_mean FROM complete_ff)
, dv AS (SELECT DISTINCT position, feature, value FROM longf)
, small AS (SELECT position FROM dv GROUP BY position HAVING count(*) <= 4)
SELECT position, feature, value,
  CAST(row_number() OVER (PARTITION BY position ORDER BY value <> 0, value) - 1 AS INTEGER) AS category
FROM dv WHERE position IN (SELECT position FROM small)"""

_STREAM_HEADER_SQL = STREAM_HEADER.replace("'", "''")

STREAM_HEADER_CHECK_SQL = f"""
SELECT d.drop_id, d.file_name, d.header = '{_STREAM_HEADER_SQL}' AS accepted,
  (SELECT count(*) FROM stream_flows s WHERE s.drop_id = d.drop_id) AS rows
FROM stream_drops d"""


STREAM_COMPLETE_FLOWS_SQL = f"""
WITH sf AS (
  SELECT drop_id, line_no,
    {number_sql('total_fwd_packets')} AS fwd_packets,
    {number_sql('total_backward_packets')} AS bwd_packets,
    {number_sql('flow_iat_mean')} AS flow_iat_mean,
    {number_sql('fwd_packet_length_mean')} AS fwd_pkt_len_mean,
    {number_sql('bwd_packet_length_mean')} AS bwd_pkt_len_mean,
    label AS label_name
  FROM stream_flows
  WHERE drop_id IN (SELECT drop_id FROM stream_drops WHERE header = '{_STREAM_HEADER_SQL}'))
SELECT * FROM sf WHERE fwd_packets IS NOT NULL AND NOT isnan(fwd_packets)
  AND bwd_packets IS NOT NULL AND NOT isnan(bwd_packets)
  AND flow_iat_mean IS NOT NULL AND NOT isnan(flow_iat_mean)
  AND fwd_pkt_len_mean IS NOT NULL AND NOT isnan(fwd_pkt_len_mean)
  AND bwd_pkt_len_mean IS NOT NULL AND NOT isnan(bwd_pkt_len_mean)"""

_EXPECTED_NAMES_SQL = "[" + ", ".join(f"'{n.strip()}'" for n in STREAM_HEADER.split(",")) + "]"

STREAM_FILE_QUARANTINE_SQL = f"""
WITH d AS (
  SELECT drop_id, file_name, header,
    list_transform(string_split(header, ','), lambda n: trim(n)) AS names
  FROM stream_drops WHERE header <> '{_STREAM_HEADER_SQL}')
SELECT drop_id, file_name, header,
  CASE WHEN len(names) <> 7 THEN 'wrong_width'
       WHEN names = {_EXPECTED_NAMES_SQL} THEN 'respaced'
       WHEN list_sort(names) = list_sort({_EXPECTED_NAMES_SQL}) THEN 'reordered'
       ELSE 'unknown_names' END AS reason
FROM d"""
