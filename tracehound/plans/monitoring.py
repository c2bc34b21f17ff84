"""Jobs that tell how far the detectors can be trusted: the classifier on flows it never saw,
the forest against attack labels, drift of live flows, attack shares of uploads scored with a
saved classifier, stream files that were sent twice, and stream files beside earlier captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators import classifier, distance, flows
from tracehound.operators.drift import stability_index
from tracehound.operators.skew import join_file_table
from tracehound.plans.classifier import (
    STREAM_COMPLETE_FLOWS_SQL, stream_complete_flows, trained_model, training_rows)
from tracehound.plans.flows import DROP_INCOMPLETE_FLOWS_SQL, FLOW_FEATURES_SQL_CTE, number_sql
from tracehound.plans.scans import flow_detection
from tracehound.session import stored, work_path
from tracehound.sources.tables import read_table
from tracehound.sources.uploads import upload_mode
from tracehound.streaming.alerts import STREAM_FIELDS


def held_out(row_id):
    """Three of sixteen rows, chosen by a hash of their id, so reruns hold out the same ones."""
    return F.substring(F.md5(row_id.cast("string").cast("binary")), 1, 1).isin("0", "1", "2")


def classifier_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the flow classifier on labelled flows held out of its
    training. Raises ``ValueError`` if a held-out label never occurs in training."""
    rows = training_rows(spark, tables_dir)
    model = classifier.train_classifier(rows.where(~held_out(F.col("row_id"))))
    labels = classifier.labels_of(model)
    tested = rows.where(held_out(F.col("row_id")))
    if unknown := tested.where(~F.col("label_name").isin(labels)).select("label_name").first():
        raise ValueError(f"held-out label {unknown[0]!r} is not one of the trained labels {labels}")
    name = F.element_at(F.array(*[F.lit(label) for label in labels]), F.col("prediction").cast("int") + 1)
    pairs = classifier.confusion(classifier.classify(model, tested)).select(
        "label_name", name.alias("predicted_label"), "count")
    # Two labels, so at most four rows meet in this window.
    everything = Window.partitionBy()
    right = F.sum(F.when(F.col("label_name") == F.col("predicted_label"), F.col("count")).otherwise(0))
    return pairs.withColumn("accuracy", right.over(everything) / F.sum("count").over(everything))


def forest_against_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the flow forest's anomalies against the attack labels.

    The forest is fitted on all flows and never sees a label.
    """
    scored = flow_detection(spark, tables_dir, keep=["label"]).scored.where(F.col("label").isNotNull())
    attack, flagged = F.col("label") == classifier.ALERT_LABEL, F.col("anomaly_score") == -1
    counts = scored.agg(F.count(F.lit(1)).alias("flows"), F.count_if(attack).alias("attacks"),
                        F.count_if(flagged).alias("flagged"), F.count_if(attack & flagged).alias("caught"))
    return counts.select("*", F.try_divide("caught", "flagged").alias("precision"),
                         F.try_divide("caught", "attacks").alias("recall"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far live flows drifted from the training flows, per classifier feature."""
    return stability_index(training_rows(spark, tables_dir), stream_complete_flows(spark, tables_dir),
                           flows.FEATURE_NAMES)


def triage_uploads(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each uploaded flow file's share of attack flows, by a saved classifier.

    ``model_dir`` names the classifier, which is only read; a folder without one is an error.
    Without ``model_dir`` a classifier is trained and saved first.
    """
    model = classifier.load_model(model_dir or trained_model(spark, tables_dir)[0])
    files = read_table(spark, tables_dir, "capture_files").where(upload_mode(F.col("file_name")) == "network")
    rows = read_table(spark, tables_dir, "flow_rows")
    read = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("flows"))
    usable = flows.complete(flows.with_features(rows, keep=["file_id"]), need_label=False)
    alert = F.col("prediction") == classifier.alert_index(model)
    scored = classifier.classify(model, usable).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(alert).alias("alerts"))
    return files.join(read, "file_id", "left").join(scored, "file_id", "left").select(
        "file_id", "file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("flows", "scored", "alerts")],
        F.try_divide("alerts", "scored").alias("alert_share"))


def resent_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream files whose header and rows equal those of an earlier file, with that original.

    A file's rows are compared by the sums of their SHA-256 digests, cut into four numbers:
    the sums don't depend on row order and are added up before the shuffle.
    """
    rows = read_table(spark, tables_dir, "stream_flows")
    # NULL fields are left out of the JSON text, empty ones are not.
    digest = F.sha2(F.to_json(F.struct("line_no", *STREAM_FIELDS)), 256)
    parts = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(4)]
    names = [f"digest_{i}" for i in range(4)]
    content = rows.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(p).alias(n) for p, n in zip(parts, names)])
    drops = read_table(spark, tables_dir, "stream_drops").select("drop_id", "header", "arrived_at")
    files = drops.join(content, "drop_id")
    same = ["header", "rows", *names]
    originals = files.groupBy(*same).agg(
        F.min(F.struct("arrived_at", "drop_id")).alias("first"), F.count(F.lit(1)).alias("files")).where(
        F.col("files") > 1).select(*same, F.col("first.drop_id").alias("original_drop_id"))
    return join_file_table(files, originals, same).where(
        F.col("drop_id") != F.col("original_drop_id")).select("drop_id", "original_drop_id", "rows")


def retrain_flow_classifier(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                            judged_hours: int = 72) -> DataFrame:
    """Retrain the flow classifier with labelled live flows and use it only if it is better.

    Both models predict the live flows of the last ``judged_hours``, which neither was trained on;
    files sent again count once. One row per model: what it was trained on and how many of the judged
    flows it got right. The model in use is saved as ``<models_dir>/current``, where scoring jobs load
    it; a model it replaced is first saved as ``<models_dir>/replaced`` and can be restored from there.
    """
    models = (models_dir or work_path(spark, "flow_classifiers")).rstrip("/")
    path, current = trained_model(spark, tables_dir, f"{models}/current")
    known = training_rows(spark, tables_dir).select(*flows.FEATURE_NAMES, "label_name")
    drops = read_table(spark, tables_dir, "stream_drops")
    newest = drops.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
    age = F.lit(newest).cast("bigint") - F.unix_micros("arrived_at")
    files = drops.join(resent_drops(spark, tables_dir), "drop_id", "left_anti").select(
        "drop_id", (age < judged_hours * 3_600_000_000).alias("judged"))
    live = stored(join_file_table(stream_complete_flows(spark, tables_dir).where("label_name IS NOT NULL"), files, "drop_id")
                  .select(*flows.FEATURE_NAMES, "label_name", "judged"), "live-flows")
    judged, added = live.where("judged").drop("judged"), live.where("NOT judged").drop("judged")
    candidate = classifier.train_classifier(known.unionByName(added))

    def right(model) -> int:
        names = F.array(*[F.lit(label) for label in classifier.labels_of(model)])
        return classifier.classify(model, judged).where(
            F.element_at(names, F.col("prediction").cast("int") + 1) == F.col("label_name")).count()

    trained, scores = known.count(), (right(current), right(candidate))
    better = scores[1] > scores[0]
    if better:
        classifier.save_model(current, f"{models}/replaced")
        classifier.save_model(candidate, path)
    rows = [("current", trained, judged.count(), scores[0], not better),
            ("candidate", trained + added.count(), judged.count(), scores[1], better)]
    return spark.createDataFrame(rows, "model string, training_rows bigint, judged_rows bigint, correct bigint, in_use boolean")


def stream_files_against_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stream file's values are from the latest capture its sensor had uploaded before.

    One row per file and feature. The distance is the largest difference between the shares of
    values up to any number, from 0 (same distribution) to 1; NULL without values to compare.
    """
    flow_rows, stream_flows = (read_table(spark, tables_dir, t) for t in ("flow_rows", "stream_flows"))
    uploads, drops = (read_table(spark, tables_dir, t) for t in ("capture_files", "stream_drops"))
    captures = uploads.join(flow_rows.select("file_id").distinct(), "file_id", "left_semi").where(
        F.contains("file_name", F.lit("_"))).select(
        F.substring_index("file_name", "_", 1).alias("sensor"), F.col("uploaded_at").alias("at"),
        F.lit(None).cast("bigint").alias("drop_id"), "file_id")
    arrived = drops.select(
        F.when(F.contains("file_name", F.lit("/")), F.substring_index("file_name", "/", 1)).alias("sensor"),
        F.col("arrived_at").alias("at"), "drop_id", F.lit(None).cast("bigint").alias("file_id"))
    # In order of time, a capture comes before the files that arrive in the same instant.
    so_far = Window.partitionBy("sensor").orderBy("at", F.col("file_id").isNull(), "file_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    chosen = stored(captures.unionByName(arrived).withColumn("baseline", F.last("file_id", ignorenulls=True).over(so_far))
                    .where("drop_id IS NOT NULL").select(F.col("drop_id").alias("file"), "baseline"), "baselines")
    live = distance.value_counts(flows.with_features(stream_flows, ["drop_id"]), "drop_id", flows.FEATURE_NAMES)
    known = distance.value_counts(flows.with_features(flow_rows, ["file_id"]), "file_id", flows.FEATURE_NAMES)
    found = distance.largest_distances(live.withColumnRenamed("drop_id", "file"), known.withColumnRenamed("file_id", "baseline"),
                                       chosen.where("baseline IS NOT NULL"))
    features = F.explode(F.array(*[F.lit(f) for f in flows.FEATURE_NAMES]))
    return chosen.withColumn("feature", features).join(found, ["file", "feature"], "left").select(
        F.col("file").alias("drop_id"), "feature", F.col("baseline").alias("baseline_file_id"), "distance")


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

def _unpivot_sql(table: str) -> str:
    return " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS value FROM {table}" for f in flows.FEATURE_NAMES)


FEATURE_DRIFT_SQL = f"""
WITH train AS ({DROP_INCOMPLETE_FLOWS_SQL}), live AS ({STREAM_COMPLETE_FLOWS_SQL})
, t AS ({_unpivot_sql('train')}), l AS ({_unpivot_sql('live')})
, ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS pos,
    count(*) OVER (PARTITION BY feature) AS n FROM t)
, edges AS (
  SELECT feature, list(value) AS edges FROM ranked, range(1, 10) AS k(k) WHERE pos = (k * n + 9) // 10 GROUP BY feature)
, binned AS (
  SELECT feature, len(list_filter(edges, lambda e: e < value)) AS bin, side FROM (
    SELECT *, 't' AS side FROM t UNION ALL SELECT *, 'l' FROM l) JOIN edges USING (feature))
, totals AS (
  SELECT feature, count(*) FILTER (WHERE side = 't') AS training_rows, count(*) FILTER (WHERE side = 'l') AS live_rows
  FROM binned GROUP BY feature)
, shares AS (
  SELECT feature, greatest(count(side) FILTER (WHERE side = 't') / any_value(training_rows), 0.0001) AS p,
    greatest(count(side) FILTER (WHERE side = 'l') / any_value(live_rows), 0.0001) AS q
  FROM totals JOIN range(0, 10) AS b(bin) ON true LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin)
SELECT feature, any_value(training_rows) AS training_rows, any_value(live_rows) AS live_rows,
  sum((q - p) * ln(q / p)) AS psi
FROM shares JOIN totals USING (feature) GROUP BY feature"""

RESENT_DROPS_SQL = f"""
WITH content AS (
  SELECT drop_id, count(*) AS rows,
    list({{'line_no': line_no, {', '.join(f"'{f}': {f}" for f in STREAM_FIELDS)}}} ORDER BY line_no)::VARCHAR
      || list([{', '.join(f"({f} IS NULL)" for f in STREAM_FIELDS)}] ORDER BY line_no)::VARCHAR AS content
  FROM stream_flows GROUP BY drop_id)
, files AS (
  SELECT drop_id, rows, first_value(drop_id) OVER (
    PARTITION BY header, content ORDER BY arrived_at, drop_id) AS original_drop_id
  FROM stream_drops JOIN content USING (drop_id))
SELECT drop_id, original_drop_id, rows FROM files WHERE drop_id <> original_drop_id"""

_STREAM_FEATURES = ", ".join(f"{number_sql(raw)} AS {name}" for name, raw in flows.CLASSIFIER_FEATURES.items())

STREAM_FILES_AGAINST_BASELINE_SQL = FLOW_FEATURES_SQL_CTE + f"""
, captures AS (
  SELECT file_id, uploaded_at, split_part(file_name, '_', 1) AS sensor FROM capture_files
  WHERE contains(file_name, '_') AND file_id IN (SELECT file_id FROM flow_rows))
, chosen AS (
  SELECT drop_id, max({{'at': uploaded_at, 'id': file_id}}).id AS file_id FROM stream_drops LEFT JOIN captures
    ON contains(file_name, '/') AND split_part(file_name, '/', 1) = sensor AND uploaded_at <= arrived_at GROUP BY drop_id)
, sf AS (SELECT drop_id, {_STREAM_FEATURES} FROM stream_flows)
, bf AS (SELECT drop_id, ff.* FROM chosen JOIN ff USING (file_id))
, vals AS (
  {" UNION ALL ".join(f"SELECT drop_id, '{f}' AS feature, {f} AS value, {own} AS own FROM {t}"
                      for f in flows.FEATURE_NAMES for t, own in (("sf", 1), ("bf", 0)))})
, shares AS (
  SELECT drop_id, feature, sum(own) OVER upto / nullif(sum(own) OVER every, 0) AS p,
    sum(1 - own) OVER upto / nullif(sum(1 - own) OVER every, 0) AS q
  FROM vals WHERE value IS NOT NULL AND NOT isnan(value)
  WINDOW upto AS (PARTITION BY drop_id, feature ORDER BY value), every AS (PARTITION BY drop_id, feature))
, apart AS (SELECT drop_id, feature, max(abs(p - q)) AS distance FROM shares GROUP BY drop_id, feature)
SELECT drop_id, feature, file_id AS baseline_file_id, distance
FROM chosen CROSS JOIN (SELECT unnest({flows.FEATURE_NAMES}) AS feature) LEFT JOIN apart USING (drop_id, feature)"""
