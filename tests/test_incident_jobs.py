"""Jobs on single addresses and on the detectors' quality, against SQL and known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tracehound.operators import drift, incidents
from tracehound.plans import incidents as jobs
from tracehound.plans import monitoring, scans
from tracehound.plans.classifier import trained_model, training_rows
from tracehound.streaming import web_alerts

CASES = [
    ("address_dossier", jobs.address_dossier, jobs.ADDRESS_DOSSIER_SQL),
    ("web_sessions", jobs.web_sessions, jobs.WEB_SESSIONS_SQL),
    ("brute_force_successes", jobs.brute_force_successes, jobs.BRUTE_FORCE_SUCCESSES_SQL),
    ("feature_drift", monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
    ("resent_drops", monitoring.resent_drops, monitoring.RESENT_DROPS_SQL),
    ("stream_web_alerts", web_alerts.stream_web_alerts, web_alerts.STREAM_WEB_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _requests(spark, rows):
    """Made-up requests of one address and URL: (second, status)."""
    return spark.createDataFrame([(i, "10.0.0.1", s, "/login", status) for i, (s, status) in enumerate(rows)],
                                 "line_id long, ip string, s long, url string, status int").withColumn(
        "ts", F.timestamp_seconds("s")).drop("s")


def test_sessions_split_only_after_more_than_the_gap(spark):
    # 1799 and 3599 lie in neighbouring slices; 5399 follows by exactly the gap, 7200 by one second more.
    got = incidents.sessions(_requests(spark, [(1799, 200), (3599, 404), (5399, 200), (7200, 200)])).collect()
    assert sorted((r.requests, r.failing_share, r.duration_s) for r in got) == [(1, 0.0, 0), (3, 1 / 3, 3600)]


def test_success_after_failures_over_a_slice_border(spark):
    burst = [(3595 + i // 2, 401) for i in range(10)]  # 3595 to 3599, two a second
    got = incidents.successes_after_failures(_requests(
        spark, burst + [(3599, 200), (3600, 200), (4195, 302), (4196, 200)])).collect()
    # At 3599 two failures share the second; at 4196 the first two are over ten minutes old.
    assert sorted((r.line_id, r.failures) for r in got) == [(11, 10), (12, 10)]


def test_drift_is_zero_for_equal_sides_and_null_without_rows(spark):
    rows = spark.createDataFrame([(float(i % 7), float("inf")) for i in range(50)], "a double, b double")
    same = drift.stability_index(rows, rows.union(rows), ["a", "b"]).collect()
    assert {(r.feature, r.training_rows, r.live_rows, r.psi) for r in same} == {("a", 50, 100, 0.0), ("b", 50, 100, 0.0)}
    for training, live in ((rows, rows.limit(0)), (rows.limit(0), rows)):
        got = drift.stability_index(training, live, ["a", "b"]).collect()
        assert [r.psi for r in got] == [None, None]
        assert {(r.training_rows, r.live_rows) for r in got} == {(training.count(), live.count())}


def test_forest_against_labels_counts_the_scored_flows(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = monitoring.forest_against_labels(spark, tables).first()
    labels = spark.read.parquet(f"{tables}/flow_rows.parquet").select("row_id", "label").where("label is not null")
    scored = scans.isolation_scores_flows(spark, tables).join(labels, "row_id").collect()
    flagged = [r for r in scored if r.anomaly_score == -1]
    caught = sum(r.label == "DDoS" for r in flagged)
    assert (got.flows, got.attacks, got.flagged, got.caught) == (
        len(scored), sum(r.label == "DDoS" for r in scored), len(flagged), caught)
    assert got.precision == (caught / len(flagged) if flagged else None)


def test_holdout_accuracy_covers_exactly_the_held_out_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = monitoring.classifier_holdout_accuracy(spark, tables).collect()
    rows = training_rows(spark, tables)
    tested = rows.where(monitoring.held_out(F.col("row_id"))).groupBy("label_name").count().collect()
    per_label = {}
    for r in got:
        per_label[r.label_name] = per_label.get(r.label_name, 0) + r["count"]
    assert per_label == {r.label_name: r["count"] for r in tested}
    right = sum(r["count"] for r in got if r.label_name == r.predicted_label)
    assert {r.accuracy for r in got} == {right / sum(per_label.values())}
    assert right / sum(per_label.values()) > 0.8


def test_triage_only_reads_the_saved_model(spark, data_dir, tmp_path):
    tables, model = f"{data_dir}/sf0.001", tmp_path / "model"
    trained_model(spark, tables, str(model))
    before = {p: p.read_bytes() for p in model.rglob("*") if p.is_file()}
    first = sorted(map(tuple, monitoring.triage_uploads(spark, tables, str(model)).collect()))
    again = sorted(map(tuple, monitoring.triage_uploads(spark, tables, str(model)).collect()))
    assert first == again
    assert before == {p: p.read_bytes() for p in model.rglob("*") if p.is_file()}
    assert all(alerts <= scored <= flows for _, _, flows, scored, alerts, _ in first)
    assert sum(r[2] for r in first) == spark.read.parquet(f"{tables}/flow_rows.parquet").count()
    with pytest.raises(Exception, match="(?i)path|exist"):
        monitoring.triage_uploads(spark, tables, str(tmp_path / "none"))


def test_web_alerts_resume_without_losing_or_recounting(spark, tmp_path):
    """Made-up log lines: six failures, then a restart with one of them again and four more."""
    def lines(ids, name):
        at = dt.datetime(2024, 3, 4, 10, 0)
        rows = [(i, (f'10.0.0.9 - - [{at + dt.timedelta(seconds=i):%d/%b/%Y:%H:%M:%S} +0000] '
                     '"GET /login HTTP/1.1" 401 12 "-" "curl"').encode()) for i in ids]
        spark.createDataFrame(rows, "line_id long, raw binary").coalesce(1).write.parquet(f"{tmp_path}/logs/{name}")

    def run():
        stream = spark.readStream.schema("line_id long, raw binary").option("recursiveFileLookup", "true").parquet(
            f"{tmp_path}/logs")
        web_alerts.start_web_alert_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint",
                                          available_now=True).awaitTermination()
        return [(r.ip, r.failing) for r in web_alerts.read_web_alerts(spark, f"{tmp_path}/out").collect()]

    lines(range(6), "first")
    assert run() == []
    lines(range(5, 10), "second")
    assert run() == [("10.0.0.9", 10)]
    lines(range(8, 12), "third")
    assert run() == [("10.0.0.9", 12)]
