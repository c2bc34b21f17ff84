"""Classifier jobs: DuckDB check SQL where the result is fixed, laws where it is learned."""

from __future__ import annotations

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tracehound.operators import classifier as clf
from tracehound.plans import classifier

CASES = [
    ("label_index", classifier.label_index, classifier.LABEL_INDEX_SQL),
    ("feature_vectors", classifier.feature_vectors, classifier.FEATURE_VECTORS_SQL),
    ("categorical_feature_map", classifier.categorical_feature_map, classifier.CATEGORICAL_FEATURE_MAP_SQL),
    ("stream_header_check", classifier.stream_header_check, classifier.STREAM_HEADER_CHECK_SQL),
    ("stream_complete_flows", classifier.stream_complete_flows, classifier.STREAM_COMPLETE_FLOWS_SQL),
    ("stream_file_quarantine", classifier.stream_file_quarantine, classifier.STREAM_FILE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_categorical_map_numbers_zero_first(spark):
    # Made-up training rows: bwd_packets takes three values including 0.
    rows = spark.createDataFrame(
        [(float(i), [5.0, 0.0, 2.0][i % 3], float(i) * 1.5, 10.0 + i, 3.0 * i, "BENIGN")
         for i in range(30)],
        "fwd_packets double, bwd_packets double, flow_iat_mean double, fwd_pkt_len_mean double,"
        " bwd_pkt_len_mean double, label_name string")
    mapping = clf.category_map(rows)
    assert [(p, v, c) for p, _, v, c in mapping] == [(1, 0.0, 0), (1, 2.0, 1), (1, 5.0, 2)]


def test_training_confusion_and_reload(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    confusion = classifier.train_flow_classifier(spark, tables, str(tmp_path / "model")).collect()
    labels = {r.label_name: r.rows for r in classifier.label_index(spark, tables).collect()}
    per_label = {}
    for r in confusion:
        per_label[r.label_name] = per_label.get(r.label_name, 0) + r["count"]
    assert per_label == labels
    reload = classifier.classifier_reload(spark, tables, str(tmp_path / "model")).collect()
    assert reload and all(r.prediction == r.reloaded_prediction for r in reload)


def test_batch_scores_agree_with_alert_probability(spark, data_dir, tmp_path):
    tables, model = f"{data_dir}/odd", tmp_path / "model"
    classifier.trained_model(spark, tables, str(model))
    saved = {p: p.read_bytes() for p in model.rglob("*") if p.is_file()}
    rows = classifier.score_flows_batch(spark, tables, str(model)).collect()
    assert sorted(rows) == sorted(classifier.score_flows_batch(spark, tables, str(model)).collect())
    assert saved == {p: p.read_bytes() for p in model.rglob("*") if p.is_file()}
    alert = {r.label_name: r.label_index for r in classifier.label_index(spark, tables).collect()}["DDoS"]
    assert rows
    assert all((r.prediction == alert) == (r.p_alert > 0.5) for r in rows)


def test_more_than_two_labels_is_an_error(spark):
    # Made-up rows with three labels.
    rows = spark.createDataFrame(
        [(1.0, 1.0, 1.0, 1.0, 1.0, lab) for lab in ["a", "b", "c"]],
        "fwd_packets double, bwd_packets double, flow_iat_mean double, fwd_pkt_len_mean double,"
        " bwd_pkt_len_mean double, label_name string")
    with pytest.raises(ValueError):
        clf.train_classifier(rows)


def test_stream_file_quarantine_reasons(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = classifier.stream_file_quarantine(spark, tables).collect()
    rejected = {r.drop_id for r in classifier.stream_header_check(spark, tables).collect() if not r.accepted}
    assert {r.drop_id for r in rows} == rejected
    assert {r.reason for r in rows} <= {"wrong_width", "respaced", "reordered", "unknown_names"}
    assert {"respaced", "reordered"} <= {r.reason for r in rows}


def test_rows_of_one_piece_are_learned_from_in_all_tasks(spark, monkeypatch):
    """Made-up rows in one partition: the learner gets them all, dealt evenly and in the same order in each run."""
    seen = []

    class Learner(Estimator):
        def _fit(self, rows):
            seen.append([[str(r.features) for r in part] for part in rows.select("features").rdd.glom().collect()])
            raise InterruptedError

    monkeypatch.setattr(clf, "gbt", lambda seed: Learner())
    numbers = [F.col("id").cast("double").alias(name) for name in clf.FEATURE_NAMES]
    rows = spark.range(0, 1000, 1, 1).select(*numbers, F.when(F.col("id") < 300, "DDoS").otherwise("BENIGN").alias("label_name"))
    for _ in range(2):
        with pytest.raises(InterruptedError):
            clf.train_classifier(rows)
    assert seen[0] == seen[1]
    assert [len(part) for part in seen[0]] == [1000 // spark.sparkContext.defaultParallelism] * spark.sparkContext.defaultParallelism
    assert len({row for part in seen[0] for row in part}) == 1000
