"""Physical plan properties: parsing and reports stay in the JVM, raw rows never pass
through a single-partition exchange, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from tracehound.plans import flows, weblog

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    weblog.parse_log_time, weblog.requests_per_ip, weblog.top_failing_ips, weblog.web_features,
    weblog.log_parse_quality, flows.flow_features, flows.zero_fill_flow_features,
    flows.drop_incomplete_flows, flows.packet_profile_all_flows,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition_exchange(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(weblog.requests_per_ip(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,raw:binary>" in plan


def test_parse_runs_once_per_line(spark, data_dir):
    """The format regex appears in one generator, not copied into filters."""
    plan = _plan(weblog.parse_log_time(spark, f"{data_dir}/sf0.001"))
    assert plan.count("regexp_replace") == 1, plan


def test_lines_are_parsed_before_the_address_join(spark, data_dir):
    """The counts and the join read the stored requests; none of them parses again."""
    for job in (weblog.web_features, weblog.standardize_web_features):
        assert "regexp_replace" not in _plan(job(spark, f"{data_dir}/sf0.001"))
    assert _plan(weblog.web_feature_pairs(spark, f"{data_dir}/sf0.001")).count("regexp_replace") == 1
