"""Retraining keeps the better classifier in use."""

from __future__ import annotations

import os

from tests.compare import duck
from tracehound.operators import classifier
from tracehound.plans import monitoring
from tracehound.plans.classifier import STREAM_COMPLETE_FLOWS_SQL
from tracehound.plans.flows import DROP_INCOMPLETE_FLOWS_SQL


def test_retraining(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    con = duck(tables)
    known = con.execute(f"SELECT count(*) FROM ({DROP_INCOMPLETE_FLOWS_SQL})").fetchone()[0]
    judged, added = con.execute(f"""
      SELECT count(*) FILTER (WHERE new), count(*) FILTER (WHERE NOT new) FROM (
        SELECT arrived_at > (SELECT max(arrived_at) FROM stream_drops) - INTERVAL 72 HOUR AS new
        FROM ({STREAM_COMPLETE_FLOWS_SQL}) f JOIN stream_flows s USING (drop_id, line_no) JOIN stream_drops USING (drop_id)
        WHERE s.label IS NOT NULL AND drop_id NOT IN (SELECT drop_id FROM ({monitoring.RESENT_DROPS_SQL})))""").fetchone()
    rows = {r.model: r for r in monitoring.retrain_flow_classifier(spark, tables, str(tmp_path)).collect()}
    current, candidate = rows["current"], rows["candidate"]
    assert (current.training_rows, candidate.training_rows) == (known, known + added)
    assert current.judged_rows == candidate.judged_rows == judged
    assert candidate.in_use == (candidate.correct > current.correct) != current.in_use
    assert max(current.correct, candidate.correct) <= judged
    assert classifier.labels_of(classifier.load_model(f"{tmp_path}/current"))
    assert os.path.exists(f"{tmp_path}/replaced") == candidate.in_use
