"""Silent sensors and stream files beside their sensor's captures."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tracehound.operators import distance
from tracehound.plans import monitoring
from tracehound.session import stored


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_files_against_baseline(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(monitoring.stream_files_against_baseline(spark, tables), duck(tables),
                     monitoring.STREAM_FILES_AGAINST_BASELINE_SQL)


def test_distances(spark):
    rows = [(1, 1.0), (1, 2.0), (2, float("inf")), (3, float("nan")), (3, None), (4, 0.0), (4, -0.0), (5, 1.5)]
    counts = distance.value_counts(spark.createDataFrame(rows, "file long, x double"), "file", ["x"])
    pairs = stored(spark.createDataFrame([(2, 1), (3, 1), (1, 5), (4, 4)], "file long, baseline long"), "pairs")
    got = distance.largest_distances(counts, counts.withColumnRenamed("file", "baseline"), pairs)
    assert {r.file: r.distance for r in got.collect()} == {2: 1.0, 1: 0.5, 4: 0.0}
