"""Patterns of web traffic: pages, page sequences, regular callers, attacking networks and levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracehound.operators import callers, levels, networks, sequences, templates, weblog
from tracehound.plans.weblog import PARSE_LOG_TIME_SQL
from tracehound.session import stored
from tracehound.sources.tables import read_spread


def _requests(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return weblog.requests(read_spread(spark, tables_dir, "access_lines"), ["line_id", *columns])


def regular_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that call a page again and again, with their period and how strictly they keep it."""
    return callers.regular_callers(_requests(spark, tables_dir, "ip", "url", "ts"))


def url_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failures of each page, where paths that differ in a number or name are one page."""
    return templates.url_templates(_requests(spark, tables_dir, "url", "status"))


def failing_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks behind more than one percent of the failing requests."""
    return networks.heavy_networks(_requests(spark, tables_dir, "ip", "status"))


def attack_url_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three pages that attacking sessions hold, with how many other sessions hold them too."""
    return sequences.attack_sequences(stored(_requests(spark, tables_dir, "ip", "ts", "url", "status"), "requests"))


def traffic_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of hours with about the same traffic; each start is a move to another level."""
    return levels.level_changes(_requests(spark, tables_dir, "ts"))


# ---------------------------------------------------------------------------
# DuckDB check SQL over the input tables registered as views under their names.
# ---------------------------------------------------------------------------

REGULAR_CALLERS_SQL = f"""
WITH req AS ({PARSE_LOG_TIME_SQL})
, calls AS (SELECT DISTINCT ip, split_part(url, '?', 1) AS path, epoch(ts)::BIGINT AS s FROM req)
, gaps AS (SELECT ip, path, s - lag(s) OVER (PARTITION BY ip, path ORDER BY s) AS gap FROM calls)
, pages AS (
  SELECT ip, path, count(gap) AS n, list_sort(list(gap) FILTER (WHERE gap IS NOT NULL))[(count(gap) + 1) // 2] AS period_s,
    list(gap) FILTER (WHERE gap IS NOT NULL) AS gaps
  FROM gaps GROUP BY ip, path HAVING count(gap) >= 10)
SELECT ip, path, n + 1 AS calls, period_s,
  len(list_filter(gaps, lambda g: 10 * abs(g - period_s) <= period_s)) / n AS regular_share
FROM pages"""
