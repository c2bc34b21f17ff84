"""Flow-row jobs against the DuckDB check SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tracehound.plans import flows

CASES = [
    ("flow_features", flows.flow_features, flows.FLOW_FEATURES_SQL),
    ("drop_incomplete_flows", flows.drop_incomplete_flows, flows.DROP_INCOMPLETE_FLOWS_SQL),
    ("flow_reject_quarantine", flows.flow_reject_quarantine, flows.FLOW_REJECT_QUARANTINE_SQL),
    ("zero_fill_flow_features", flows.zero_fill_flow_features, flows.ZERO_FILL_FLOW_FEATURES_SQL),
    ("standardize_flow_features", flows.standardize_flow_features, flows.STANDARDIZE_FLOW_FEATURES_SQL),
    ("flow_feature_stats", flows.flow_feature_stats, flows.FLOW_FEATURE_STATS_SQL),
    ("normalize_flow_headers", flows.normalize_flow_headers, flows.NORMALIZE_FLOW_HEADERS_SQL),
    ("backfill_flow_ip", flows.backfill_flow_ip, flows.BACKFILL_FLOW_IP_SQL),
    ("iat_histogram_all_flows", flows.iat_histogram_all_flows, flows.IAT_HISTOGRAM_ALL_FLOWS_SQL),
    ("packet_profile_all_flows", flows.packet_profile_all_flows, flows.PACKET_PROFILE_ALL_FLOWS_SQL),
    ("load_flow_table", flows.load_flow_table, flows.LOAD_FLOW_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_training_rows_and_quarantine_partition_all_rows(spark, data_dir):
    tables = f"{data_dir}/odd"
    kept = {r.row_id for r in flows.drop_incomplete_flows(spark, tables).collect()}
    rejected = {r.row_id for r in flows.flow_reject_quarantine(spark, tables).collect()}
    everything = {r.row_id for r in flows.flow_features(spark, tables).collect()}
    assert not kept & rejected
    assert kept | rejected == everything
