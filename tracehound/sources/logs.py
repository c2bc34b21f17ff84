"""Web access-log files read as numbered raw lines.

Spark's text source keeps each line's bytes as they are (no decoding or replacement),
so casting the line to binary recovers the raw bytes, and the per-line UTF-8 / Latin-1
decision of :func:`tracehound.functions.text.decode_line` applies to files as it does to
stored lines. Lines break at LF, CR or CRLF.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.sources.textfiles import number_lines, qualified


def read_log_lines(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """file_name, line_no (1-based), raw (bytes), plus keys derived from them:
    file_id = hash of the name and line_id = hash of (name, line_no), so the parse,
    de-duplication and sampling steps work on files as on the line table."""
    paths = [path] if isinstance(path, str) else list(path)
    base = qualified(spark, root or (paths[0] if len(paths) == 1 else _common_parent(paths)))
    lines = (spark.read.format("text").option("recursiveFileLookup", "true").load(paths)
                  .select("value", F.col("_metadata.file_path").alias("path"),
                          F.col("_metadata.file_block_start").alias("block_start")))
    numbered = number_lines(lines, base)
    return numbered.select(
        F.xxhash64("file_name").alias("file_id"),
        F.xxhash64("file_name", "idx").alias("line_id"),
        "file_name", (F.col("idx") + 1).alias("line_no"),
        F.col("value").cast("binary").alias("raw"))


def _common_parent(paths: list[str]) -> str:
    return os.path.commonpath([p.rstrip("/") for p in paths])
