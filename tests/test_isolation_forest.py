"""Isolation Forest: hand-checked values, a brute-force re-computation, and its laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracehound.operators import detect
from tracehound.operators.grouped_isolation import GroupedIsolationForest
from tracehound.operators.isolation import IsolationForest, average_path_length, grow_tree
from tracehound.plans import scans
from tracehound.sources.tables import read_table


def test_average_path_length():
    assert average_path_length(0) == 0 and average_path_length(1) == 0
    assert average_path_length(2) == 1
    expected = 2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256
    assert average_path_length(256) == pytest.approx(expected)


def test_two_rows_split_at_root():
    nodes = grow_tree(0, np.array([[0.0], [1.0]]), seed=42, max_depth=1)
    root = [n for n in nodes if n[1] == 1][0]
    assert root[2] == 0 and 0.0 <= root[3] < 1.0
    assert sorted((n[1], n[4]) for n in nodes if n[2] == -1) == [(2, 1), (3, 1)]


def test_counted_rows_grow_the_same_tree_as_repeated_rows():
    # Made-up rows: many equal ones, two features.
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(256, 2)), 1)
    distinct, counts = np.unique(x, axis=0, return_counts=True)
    assert len(distinct) < len(x)
    for tree in range(5):
        assert repr(grow_tree(tree, x, 42, 8)) == repr(grow_tree(tree, distinct, 42, 8, counts))


def _brute_force_scores(rows, hashes, trees, psi_max, seed):
    """Pool, membership, growth and a per-row walk, written out directly."""
    keys = sorted(rows, key=lambda k: (hashes[k], k))[: trees * psi_max]
    size = len(keys)
    psi = min(psi_max, size)
    depth = math.ceil(math.log2(max(psi, 2)))
    c_psi = average_path_length(psi)
    forests = []
    for t in range(trees):
        members = sorted(k for r, k in enumerate(keys) if (r - t * psi) % size < psi)
        x = np.array([rows[k] for k in members])
        forests.append({n[1]: n for n in grow_tree(t, x, seed, depth)})
    scores = {}
    for k, x in rows.items():
        total = 0.0
        for nodes in forests:
            node, d = 1, 0
            while nodes[node][2] >= 0:
                node = 2 * node + (1 if x[nodes[node][2]] > nodes[node][3] else 0)
                d += 1
            total += d + float(average_path_length(nodes[node][4]))
        scores[k] = 0.5 if c_psi == 0 else 2 ** (-(total / trees) / c_psi)
    return scores


def test_matches_brute_force(spark):
    # Made-up points: a dense cloud, repeated rows, and two planted outliers.
    rng = np.random.default_rng(7)
    pts = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(300, 2)))]
    pts += [(300 + i, 0.5, 0.5) for i in range(20)] + [(400, 9.0, 9.0), (401, -8.0, 7.5)]
    df = spark.createDataFrame(pts, "key long, a double, b double").repartition(5)
    model = IsolationForest(num_trees=12, sample_size=64, seed=42).fit(df, ["a", "b"], "key")
    got = {r.key: r.isolation_score for r in model.transform(df).collect()}
    hashes = {r.key: r.h for r in df.select("key", F.xxhash64(F.lit(42), "key").alias("h")).collect()}
    want = _brute_force_scores({k: (a, b) for k, a, b in pts}, hashes, 12, 64, 42)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in got)
    assert sorted(got, key=got.get)[-2:] in ([400, 401], [401, 400])
    assert len({got[300 + i] for i in range(20)}) == 1


def test_partitioning_does_not_change_scores(spark):
    rng = np.random.default_rng(3)
    pts = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(500, 2)))]
    df = spark.createDataFrame(pts, "key long, a double, b double")
    forest = IsolationForest(num_trees=20, sample_size=32, seed=42)
    one = {r.key: r.isolation_score for r in forest.fit(df.coalesce(1), ["a", "b"], "key")
           .transform(df).collect()}
    many = {r.key: r.isolation_score for r in forest.fit(df.repartition(9), ["a", "b"], "key")
            .transform(df.repartition(4)).collect()}
    assert one == many


def test_constant_input_and_single_row(spark):
    same = spark.createDataFrame([(i, 1.0, 2.0) for i in range(50)], "key long, a double, b double")
    scored = IsolationForest(10, 16, 42).fit(same, ["a", "b"], "key").transform(same).collect()
    assert {r.isolation_score for r in scored} == {0.5} and {r.anomaly_score for r in scored} == {1}
    one = same.limit(1)
    scored = IsolationForest(10, 16, 42).fit(one, ["a", "b"], "key").transform(one).collect()
    assert [(r.isolation_score, r.anomaly_score) for r in scored] == [(0.5, 1)]


def test_web_scan_laws(spark, data_dir):
    tables = f"{data_dir}/odd"
    scores = scans.isolation_scores_web(spark, tables).collect()
    by_pair = {}
    for r in scores:
        by_pair.setdefault((r.ip_count, r.error_flag), set()).add((r.isolation_score, r.anomaly_score))
    assert all(len(v) == 1 for v in by_pair.values())
    flagged = {r.line_id for r in scores if r.anomaly_score == -1}
    assert {r.line_id for r in scans.scan_web_logs(spark, tables).collect()} == flagged


def test_network_scan_laws(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    scores = scans.isolation_scores_flows(spark, tables).collect()
    assert len(scores) == read_table(spark, tables, "flow_rows").count()
    by_values = {}
    for r in scores:
        by_values.setdefault((r.fwd_packets, r.bwd_packets, r.flow_iat_mean, r.fwd_pkt_len_mean),
                             set()).add(r.isolation_score)
    assert all(len(v) == 1 for v in by_values.values())
    assert all(0 < r.isolation_score <= 1 for r in scores)
    profile = scans.packet_profile(spark, tables).collect()
    assert sum(r.flows for r in profile) == len(scores)


def test_per_file_scan_equals_single_file_scan(spark, data_dir):
    """A file scanned inside the per-upload job gets the same threats as the whole-table
    scan run on that file alone (files this small keep every row in the pool)."""
    tables = f"{data_dir}/sf0.001"
    reports = {r.file_id: r for r in scans.upload_scan_reports(spark, tables).collect()}
    rows = read_table(spark, tables, "flow_rows")
    for fid in [r.file_id for r in reports.values() if r.mode == "network" and r.accepted][:2]:
        alone = detect.detect_network(rows.where(F.col("file_id") == fid), "row_id")
        assert detect.anomalies(alone.scored).count() == reports[fid].threats
    lines = read_table(spark, tables, "access_lines")
    from tracehound.operators import weblog
    for fid in [r.file_id for r in reports.values() if r.mode == "web" and r.accepted][:2]:
        reqs = weblog.requests(lines.where(F.col("file_id") == fid), ["line_id", "ip", "status"])
        alone = detect.detect_web(reqs)
        assert detect.anomalies(alone.scored).count() == reports[fid].threats


def test_grouped_pool_is_exact_for_large_groups(spark):
    # Made-up groups: one far larger than the pool, one smaller.
    df = spark.range(6000).select(F.col("id").alias("key"), (F.col("id") % 7 == 0).cast("long").alias("g"))
    pool = GroupedIsolationForest(num_trees=4, sample_size=50, seed=42).sample(df, "g", "key")
    sizes = {r.g: r["count"] for r in pool.groupBy("g").count().collect()}
    assert sizes == {0: 200, 1: 200}


def test_filtered_pool_grows_the_same_forest(spark):
    rng = np.random.default_rng(11)
    pts = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(3000, 2)))]
    df = spark.createDataFrame(pts, "key long, a double, b double").repartition(6)
    forest = IsolationForest(num_trees=4, sample_size=64, seed=42)
    plain = forest.fit(df, ["a", "b"], "key")
    filtered = forest.fit(df, ["a", "b"], "key", rows=3000)
    # A row count far too large makes the filter keep too few rows: the fit must repair it.
    repaired = forest.fit(df, ["a", "b"], "key", rows=10_000_000)
    for other in (filtered, repaired):
        assert other.psi == plain.psi
        assert other.nodes.equals(plain.nodes)


def test_added_reports_sum_to_scan_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    flows_flagged = scans.scan_flow_files(spark, tables).count()
    by_dest = scans.top_anomalous_destinations(spark, tables).collect()
    assert sum(r.anomalies for r in by_dest) == flows_flagged
    web_flagged = scans.scan_web_logs(spark, tables).count()
    by_path = scans.anomalous_url_paths(spark, tables).collect()
    assert sum(r.anomalies for r in by_path) == web_flagged
    assert all("?" not in r.path and 1 <= r.clients <= r.anomalies for r in by_path)
    counts = [r.anomalies for r in by_path]
    assert counts == sorted(counts, reverse=True)


def test_evidence_export_round_trip(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    out = str(tmp_path / "evidence")
    report = [r.text for r in scans.failing_evidence_export(spark, tables, out).orderBy("line").collect()]
    from tracehound.operators import weblog
    failing = weblog.web_features(weblog.requests(read_table(spark, tables, "access_lines"))).where(
        F.col("status") >= 400).select(*weblog.TIMED_COLUMNS, "error_flag", "ip_count")
    back = spark.read.option("header", True).schema(failing.schema).csv(f"{out}/anomalies_access_lines")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, failing.collect()))
    assert report == ["AI Analysis Report", "Target: access_lines", f"Threats: {failing.count()}"]
    again = [r.text for r in scans.failing_evidence_export(spark, tables, out).orderBy("line").collect()]
    assert again == report
    assert spark.read.option("header", True).csv(f"{out}/anomalies_access_lines").count() == failing.count()
