"""Upload routing and ingest against DuckDB check SQL; sketches against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_same_rows, duck
from tracehound.operators.sketches import heavy_hitters
from tracehound.plans import uploads, weblog


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_route_uploads(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(uploads.route_uploads(spark, tables), duck(tables), uploads.ROUTE_UPLOADS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_uploads(spark, data_dir, scale, tmp_path):
    tables = f"{data_dir}/{scale}"
    got = uploads.ingest_uploads(spark, tables, str(tmp_path / "ingest"))
    assert_same_rows(got, duck(tables), uploads.INGEST_UPLOADS_SQL)
    written = spark.read.parquet(str(tmp_path / "ingest" / "web" / "requests")).count()
    assert written == sum(r.rows_kept for r in got.collect() if r.mode == "web")


def test_distinct_clients_exact_below_sketch_size(spark, data_dir):
    tables = f"{data_dir}/odd"
    assert_same_rows(weblog.distinct_clients_approx(spark, tables), duck(tables),
                     weblog.DISTINCT_CLIENTS_APPROX_SQL)


def test_distinct_estimates_within_three_percent(spark):
    # Made-up addresses: 60,000 distinct values, well above the exact-recount limit.
    df = spark.range(200000).selectExpr("concat('10.', CAST(id % 60000 AS STRING)) AS ip")
    from pyspark.sql import functions as F
    from tracehound.operators.sketches import distinct_estimates
    est = distinct_estimates(df, {"all": F.col("ip"), "few": F.when(F.col("ip") < "10.1", F.col("ip"))})
    assert abs(est["all"] - 60000) <= 0.03 * 60000
    assert est["few"] == df.where("ip < '10.1'").distinct().count()


def test_heavy_hitters_bounds(spark):
    # Made-up stream: three hot keys over a long tail, spread over many partitions.
    rows = [("hot1",)] * 900 + [("hot2",)] * 300 + [("mid",)] * 60 + [(f"k{i}",) for i in range(8740)]
    df = spark.createDataFrame(rows, "ip string").repartition(7)
    n = len(rows)
    exact = Counter(r[0] for r in rows)
    got = {r.ip: r.est for r in heavy_hitters(df, "ip", support=0.01, counters=4000).collect()}
    for key, count in exact.items():
        if count > 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_failing_heavy_hitters_on_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    failing = {r.ip: r.failing for r in weblog.top_failing_ips(spark, tables).collect()}
    n = sum(failing.values())
    got = {r.ip: r.failing_est for r in weblog.failing_ip_heavy_hitters(spark, tables).collect()}
    assert {ip for ip, c in failing.items() if c > 0.01 * n} <= set(got)
    assert not {ip for ip, c in failing.items() if c < 0.005 * n} & set(got)
    assert all(abs(got[ip] - failing[ip]) <= 0.001 * n for ip in got)
