"""Access-log jobs against the DuckDB check SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tracehound.plans import weblog

CASES = [
    ("decode_log_lines", weblog.decode_log_lines, weblog.DECODE_LOG_LINES_SQL),
    ("parse_access_log", weblog.parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    ("parse_log_time", weblog.parse_log_time, weblog.PARSE_LOG_TIME_SQL),
    ("web_features", weblog.web_features, weblog.WEB_FEATURES_SQL),
    ("requests_per_ip", weblog.requests_per_ip, weblog.REQUESTS_PER_IP_SQL),
    ("top_failing_ips", weblog.top_failing_ips, weblog.TOP_FAILING_IPS_SQL),
    ("status_breakdown", weblog.status_breakdown, weblog.STATUS_BREAKDOWN_SQL),
    ("failing_request_timeline", weblog.failing_request_timeline, weblog.FAILING_REQUEST_TIMELINE_SQL),
    ("primary_failing_ip", weblog.primary_failing_ip, weblog.PRIMARY_FAILING_IP_SQL),
    ("failing_threat_summary", weblog.failing_threat_summary, weblog.FAILING_THREAT_SUMMARY_SQL),
    ("log_parse_quality", weblog.log_parse_quality, weblog.LOG_PARSE_QUALITY_SQL),
    ("log_reject_quarantine", weblog.log_reject_quarantine, weblog.LOG_REJECT_QUARANTINE_SQL),
    ("web_feature_pairs", weblog.web_feature_pairs, weblog.WEB_FEATURE_PAIRS_SQL),
    ("standardize_web_features", weblog.standardize_web_features, weblog.STANDARDIZE_WEB_FEATURES_SQL),
    ("load_access_log_table", weblog.load_access_log_table, weblog.LOAD_ACCESS_LOG_TABLE_SQL),
    ("failing_requests_by_agent", weblog.failing_requests_by_agent, weblog.FAILING_REQUESTS_BY_AGENT_SQL),
    ("request_rate_spikes", weblog.request_rate_spikes, weblog.REQUEST_RATE_SPIKES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_top_failing_ips_order_and_limit(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    full = [tuple(r) for r in weblog.top_failing_ips(spark, tables).collect()]
    assert full == sorted(full, key=lambda r: (-r[1], r[0].encode()))
    assert [tuple(r) for r in weblog.top_failing_ips(spark, tables, k=3).collect()] == full[:3]


def test_primary_failing_ip_is_first_ranked(spark, data_dir):
    tables = f"{data_dir}/odd"
    first = weblog.top_failing_ips(spark, tables, k=1).collect()
    assert tuple(weblog.primary_failing_ip(spark, tables).first()) == tuple(first[0])
