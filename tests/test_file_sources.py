"""Readers over files: raw log lines, folder routing, header normalisation."""

from __future__ import annotations

import pytest

from tracehound.operators import flows, weblog
from tracehound.sources import flowcsv
from tracehound.sources.logs import read_log_lines
from tracehound.sources.uploads import ingest_folder

# Made-up access-log lines: one valid line, one Latin-1 agent, one malformed line.
LOG = (b'192.0.2.1 - - [10/Oct/2023:13:55:36 -0700] "GET /a HTTP/1.1" 200 512 "-" "ua/1"\r\n'
       b'192.0.2.2 - - [10/Oct/2023:13:55:37 +05:30] "GET /b HTTP/1.1" 404 - "-" "caf\xe9"\n'
       b'not a log line\n')


def test_log_files_decode_per_line(spark, tmp_path):
    (tmp_path / "access.LOG").write_bytes(LOG)
    lines = read_log_lines(spark, str(tmp_path))
    decoded = {r.line_no: (r.line, r.encoding) for r in weblog.decode_lines(lines).collect()}
    assert decoded[2] == ('192.0.2.2 - - [10/Oct/2023:13:55:37 +05:30] "GET /b HTTP/1.1" 404 - "-" "café"',
                          "latin-1")
    assert decoded[1][1] == "utf-8" and not decoded[1][0].endswith("\r")
    reqs = {r.line_no: r for r in weblog.requests(lines).collect()}
    assert sorted(reqs) == [1, 2]
    assert reqs[1].ts.isoformat() == "2023-10-10T20:55:36" and reqs[1].size == 512
    assert reqs[2].ts.isoformat() == "2023-10-10T08:25:37" and reqs[2].size == 0


def test_ingest_folder_routes_by_name(spark, tmp_path):
    (tmp_path / "web").mkdir()
    (tmp_path / "web" / "access.log.1").write_bytes(LOG)
    (tmp_path / "web" / "junk.txt").write_bytes(b"nothing to see\n")
    (tmp_path / "empty.log").write_bytes(b"")
    # Made-up flow upload with a reordered header.
    (tmp_path / "flows.CSV").write_text(" Label, Total Fwd Packets\nBENIGN, 3\n")
    (tmp_path / "web" / "more.csv").write_text("ip, Label\n10.0.0.9,DDoS\n")
    (tmp_path / "_access.log").write_bytes(LOG)
    (tmp_path / ".old").mkdir()
    (tmp_path / ".old" / "flows.csv").write_text("ip, Label\n10.0.0.9,DDoS\n")
    (tmp_path / "clash.csv").write_text(" Label,label\nBENIGN,DDoS\n")
    out = ingest_folder(spark, str(tmp_path))
    routes = {r.file_name: (r.mode, r.accepted) for r in out["routes"].collect()}
    assert routes == {"web/access.log.1": ("web", True), "web/junk.txt": ("web", False),
                      "empty.log": ("web", False), "flows.CSV": ("network", True),
                      "web/more.csv": ("network", True), "_access.log": ("web", False),
                      ".old/flows.csv": ("network", False), "clash.csv": ("network", False)}
    assert out["web"].count() == 2
    got = sorted((r.file_name, r.label, r.total_fwd_packets, r.source_ip) for r in out["network"].collect())
    assert got == [("flows.CSV", "BENIGN", " 3", None), ("web/more.csv", "DDoS", None, "10.0.0.9")]


def test_file_with_clashing_header_is_listed_and_others_are_read(spark, tmp_path):
    # Made-up upload whose names repeat once blanks are stripped.
    (tmp_path / "clash.csv").write_text(" Label,Label\nBENIGN,DDoS\n")
    (tmp_path / "fine.csv").write_text(" Label, Flow IAT Mean, Protocol\n\"a,b\", 3,\"say \"\"hi\"\"\"\n")
    headers = flowcsv.csv_headers(spark, str(tmp_path))
    assert {(r.file_name, r.header, r.accepted) for r in headers.collect()} == {
        ("clash.csv", " Label,Label", False), ("fine.csv", " Label, Flow IAT Mean, Protocol", True)}
    rows = flowcsv.read_flow_csv(spark, str(tmp_path)).collect()
    assert [(r.file_name, r.label, r.flow_iat_mean, r.source_ip, r.protocol) for r in rows] == [
        ("fine.csv", "a,b", " 3", None, 'say "hi"')]


def test_numbering_spans_splits_without_shuffling_text(spark, tmp_path):
    (tmp_path / "long.log").write_text("".join(f"line {i}\n" for i in range(5000)))
    (tmp_path / "short.log").write_text("line 0\nline 1\n")
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = read_log_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        rows = lines.select("line_no", lines.raw.cast("string").alias("text")).collect()
        assert len(rows) == 5002 and all(r.text == f"line {r.line_no - 1}" for r in rows)
        assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Flow IAT Mean` int, `Label ` int")
    assert flows.normalize_headers(df).columns == ["Flow IAT Mean", "Label"]
    clash = spark.createDataFrame([(1, 2)], "` Label` int, `label` int")
    with pytest.raises(ValueError):
        flows.normalize_headers(clash)
