"""The hourly table over several runs, and explanations of anomalous flows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck
from tracehound.operators.flows import FOREST_FEATURES
from tracehound.operators.middle import middle_values
from tracehound.plans import hourly, scans


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_table(spark, data_dir, tmp_path, scale):
    tables, table = f"{data_dir}/{scale}", str(tmp_path / "hourly")
    made = hourly.incremental_hourly_traffic(spark, tables, table)
    assert_same_rows(made, duck(tables), hourly.INCREMENTAL_HOURLY_TRAFFIC_SQL)
    before = sorted(map(tuple, made.collect()))
    last = spark.read.parquet(f"{tables}/capture_files.parquet").agg({"uploaded_at": "max"}).first()[0]
    hourly.add_upload_day(spark, tables, last.date(), table)  # a finished day again
    hourly.add_upload_day(spark, tables, dt.date(1999, 1, 1), table)  # a day without uploads
    assert sorted(map(tuple, hourly.hourly_traffic(spark, table).collect())) == before


def test_middle_values(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 1001, 20_000):
        rows = np.stack([rng.integers(0, 7, n), rng.standard_normal(n)], axis=1)
        found = middle_values(spark.createDataFrame(rows.tolist(), "a double, b double"), ["a", "b"])
        assert [found["a"], found["b"]] == np.sort(rows, axis=0)[(n + 1) // 2 - 1].tolist()
    assert middle_values(spark.createDataFrame([], "a double"), ["a"]) == {}


def test_explained_anomalies(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {r.row_id: r for r in scans.explain_flow_anomalies(spark, tables).collect()}
    flagged = {r.row_id for r in scans.scan_flow_files(spark, tables).select("row_id").collect()}
    assert set(got) == flagged and flagged
    detection = scans.flow_detection(spark, tables)
    rows = detection.scored.select("row_id", *FOREST_FEATURES).collect()
    values = np.array([r[1:] for r in rows], dtype=float)
    typical = np.sort(values, axis=0)[(len(values) + 1) // 2 - 1]
    mean, deviation = np.array(detection.scaler.means), np.array(detection.scaler.stddevs)
    chosen = [i for i, r in enumerate(rows) if r.row_id in flagged]
    changed = np.repeat(values[chosen][None], 4, axis=0)
    for f in range(4):
        changed[f, :, f] = typical[f]
    scores = detection.model.score_arrays(np.round((changed.reshape(-1, 4) - mean) / deviation, 9)).reshape(4, -1)
    main = np.round(scores, 9).argmin(axis=0)
    for at, (i, f) in enumerate(zip(chosen, main)):
        r = got[rows[i].row_id]
        assert (r.main_feature, r.value, r.typical) == (FOREST_FEATURES[f], values[i, f], typical[f])
        assert abs(r.score_without - scores[f, at]) < 1e-9
