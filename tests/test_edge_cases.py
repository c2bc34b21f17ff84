"""Hand-written edge cases for the parsing, feature and report rules (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracehound.operators import flows, reports, scaling, weblog

BASE = '192.0.2.1 - - [10/Oct/2023:13:55:36 -0700] "GET /a HTTP/1.1" 200 512 "-" "ua/1"'


def _lines(spark, texts):
    rows = [(i, 1, i, t if isinstance(t, bytes) else t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no int, raw binary")


def _requests(spark, texts):
    return {r.line_id: r for r in weblog.requests(_lines(spark, texts)).collect()}


def test_log_line_variants(spark):
    cases = [
        BASE,                                                   # 0 kept
        BASE.replace(" 200 ", " 399 "),                         # 1 not failing
        BASE.replace(" 200 ", " 400 "),                         # 2 failing
        BASE.replace(" 200 ", " 20 "),                          # 3 two-digit status: dropped
        BASE.replace(" 512 ", " - "),                           # 4 size 0
        BASE.replace(" 512 ", " -5 "),                          # 5 size 0
        BASE.replace("192.0.2.1", "2001:db8::1"),               # 6 IPv6 kept
        BASE + ' "extra"',                                      # 7 trailing field kept
        BASE.split(' "-"')[0],                                  # 8 no referer/agent: dropped
        BASE.replace('"GET /a HTTP/1.1"', '"-"'),               # 9 dropped
        BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'),  # 10 four tokens: dropped
        BASE.replace('"ua/1"', '"ua \\"x\\" y"'),               # 11 agent ends at first quote
        BASE.replace("10/Oct/2023", "31/Feb/2023"),             # 12 impossible date: dropped
        BASE.replace("-0700", "+05:30"),                        # 13 colon offset
        BASE.replace("ua/1", "caf\xe9").encode("latin-1"),     # 14 Latin-1 byte
        " " + BASE,                                             # 15 leading blank: dropped
        BASE.replace("10/Oct/", "10/oct/"),                     # 16 month case: dropped
    ]
    got = _requests(spark, cases)
    assert sorted(got) == [0, 1, 2, 4, 5, 6, 7, 11, 13, 14]
    assert got[0].ts == dt.datetime(2023, 10, 10, 20, 55, 36) and got[0].size == 512
    assert (got[1].status, got[2].status) == (399, 400)
    assert got[4].size == 0 and got[5].size == 0
    assert got[6].ip == "2001:db8::1"
    assert got[11].user_agent == "ua \\"
    assert got[13].ts == dt.datetime(2023, 10, 10, 8, 25, 36)
    assert got[14].user_agent == "café"
    flags = {r.line_id: r.error_flag for r in weblog.web_features(weblog.requests(_lines(spark, cases))).collect()}
    assert (flags[1], flags[2]) == (0, 1)


def test_flow_value_rules(spark):
    raw = [" 1.5 ", "1e3", "", "abc", "NaN", "Infinity", None, "-1", "inf", "1d"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "row_id long, total_fwd_packets string")
    for c in ["total_backward_packets", "flow_iat_mean", "fwd_packet_length_mean",
              "bwd_packet_length_mean", "label"]:
        df = df.withColumn(c, F.lit("1" if c != "label" else "BENIGN"))
    typed = {r.row_id: r.fwd_packets for r in flows.with_features(df, keep=["row_id"]).collect()}
    assert typed[0] == 1.5 and typed[1] == 1000.0 and typed[7] == -1.0
    assert typed[2] is None and typed[3] is None and typed[6] is None and typed[8] is None and typed[9] is None
    assert typed[4] != typed[4] and typed[5] == float("inf")
    kept = {r.row_id for r in flows.complete(flows.with_features(df, keep=["row_id"])).collect()}
    assert kept == {0, 1, 5, 7}
    filled = {r.row_id: r.fwd_packets for r in flows.zero_filled(df, keep=["row_id"]).collect()}
    assert filled[4] == 0.0 and filled[5] == 0.0 and filled[2] == 0.0 and filled[0] == 1.5


def test_timeline_fills_quiet_minutes(spark):
    times = [dt.datetime(2024, 3, 5, 10, 0, 5), dt.datetime(2024, 3, 5, 10, 0, 59),
             dt.datetime(2024, 3, 5, 10, 3, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [(r.minute.minute, r.n) for r in reports.minute_timeline(spark, df, "ts", "n").orderBy("minute").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]
    empty = spark.createDataFrame([], "ts timestamp")
    assert reports.minute_timeline(spark, empty, "ts", "n").count() == 0


def test_histogram_round_bins(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 5.0, 95.0, 100.0]], "v double")
    got = sorted((r.bin_start, r.bin_end, r.n) for r in reports.histogram(df, "v", "n").collect())
    assert got == [(0.0, 10.0, 2), (90.0, 100.0, 2)]
    same = spark.createDataFrame([(0.0,), (0.0,)], "v double")
    assert [(r.bin_start, r.n) for r in reports.histogram(same, "v", "n").collect()] == [(0.0, 2)]
    assert reports.nice_step(7.0) == 1.0 and reports.nice_step(0.35) == 0.05


def test_top_one_ties_and_empty(spark):
    df = spark.createDataFrame([("9.0.0.1",), ("10.0.0.1",)], "ip string")
    assert tuple(reports.top_one(df, "ip", "n").first()) == ("10.0.0.1", 1)
    empty = spark.createDataFrame([], "ip string")
    assert tuple(reports.top_one(empty, "ip", "n").first()) == ("N/A", 0)
    verdict = reports.threat_summary(empty, "web", "access_lines").first()
    assert (verdict.threats, verdict.verdict, verdict.threat_type) == (0, "healthy", None)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(0.0, 3.0), (1.0, 3.0), (2.0, 3.0)], "x double, c double")
    model = scaling.StandardizerModel.fit(df, ["x", "c"])
    got = sorted((r.x, r.c) for r in model.transform(df).collect())
    assert [round(x, 6) for x, _ in got] == [-1.224745, 0.0, 1.224745]
    assert {c for _, c in got} == {0.0}


def test_share_breakdown_sums_to_one(spark):
    df = spark.createDataFrame([(200,), (200,), (404,)], "status int")
    rows = reports.share_breakdown(df, "status", "n").collect()
    assert sum(r.share for r in rows) == pytest.approx(1.0)
