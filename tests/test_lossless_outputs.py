"""Exports, reports and plans on small made-up rows with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracehound.operators import flows, reports
from tracehound.operators.sketches import distinct_estimates
from tracehound.plans import scans
from tracehound.session import work_path
from tracehound.sources.tables import LOSSLESS_CSV


def test_evidence_reads_back_as_written(spark):
    # Made-up texts: outer blanks, quotes, commas, line breaks, empty and missing.
    texts = [" pad ", 'say "hi", twice', "two\nlines", "", None, "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    out = work_path(spark, "evidence-test")
    report = {r.line: r.text for r in scans.export_evidence(rows, "made_up", out).collect()}
    assert report[3] == f"Threats: {len(texts)}"
    back = spark.read.options(**LOSSLESS_CSV).schema(rows.schema).csv(f"{out}/anomalies_made_up")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == list(enumerate(texts))


def test_histogram_of_values_very_close_together(spark):
    values = spark.range(11).select((F.col("id") * 1e-13).alias("v"))
    bins = reports.histogram(values, "v", "n").orderBy("bin_start").collect()
    assert sum(b.n for b in bins) == 11
    assert all(b.bin_end > b.bin_start for b in bins)
    assert len({b.bin_start for b in bins}) == len(bins) > 1


def test_distinct_counts_around_ten_thousand(spark):
    ids = spark.range(12_000).repartition(9)
    found = distinct_estimates(ids, {"all": F.col("id"), "few": F.when(F.col("id") < 999, F.col("id"))})
    assert found == {"all": 12_000, "few": 999}


def test_flow_values_are_parsed_once(spark):
    raw = ", ".join(f"{c} string" for c in [*flows.CLASSIFIER_FEATURES.values(), "label"])
    rows = spark.createDataFrame([("1", " 2 ", "3.5", "NaN", "5", "BENIGN"), ("1", "2", "3", "4", "5", "DDoS")], raw)
    complete = flows.complete(flows.with_features(rows.repartition(2)))
    plan = complete._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[eE]") == len(flows.CLASSIFIER_FEATURES)
    assert [r.label_name for r in complete.collect()] == ["DDoS"]
