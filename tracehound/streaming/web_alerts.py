"""Alerts on addresses that send many failing requests within ten minutes, raised while
access logs arrive.

The stream keeps one entry for every failing line, so that a line delivered again is not
counted again, and one count for every address and window. Neither expires: a line counts
in its own window however late it arrives. Keep this state in RocksDB, as
``RECOMMENDED_CONF`` of :mod:`tracehound.session` does, not in the executors' heap.

An alert is written again when its count grows; :func:`read_web_alerts` returns the last count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracehound.operators import weblog
from tracehound.plans.weblog import PARSE_LOG_TIME_SQL
from tracehound.session import work_path
from tracehound.sources.tables import read_table
from tracehound.streaming.alerts import none_if_missing

WEB_ALERT_SCHEMA = "ip string, window_start timestamp, failing bigint"


def failing_per_window(lines: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Failing requests of each address and window; ``lines`` may be a stream."""
    parsed = weblog.parsed_lines(lines).where(
        F.col("matched") & F.col("ts").isNotNull() & (F.col("status") >= 400))
    once = parsed.select("line_id", "ip", "ts").dropDuplicates(["line_id"])
    return once.groupBy("ip", F.window("ts", window).alias("w")).agg(F.count(F.lit(1)).alias("failing")).select(
        "ip", F.col("w.start").alias("window_start"), "failing")


def start_web_alert_stream(lines: DataFrame, out_dir: str, checkpoint: str, min_failing: int = 10,
                           processing_time: str = "15 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the stream over ``lines`` (a streaming frame with ``line_id`` and ``raw``).

    Each batch writes its new and grown alerts to ``<out_dir>/batch_id=<id>``; a batch that is
    replayed after a failure replaces its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("failing") >= min_failing).hint("rebalance")
              .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}"))

    writer = (failing_per_window(lines).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def read_web_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per address and window with its latest count; none if no batch has run."""
    written = none_if_missing(spark, WEB_ALERT_SCHEMA, lambda r: r.parquet(out_dir))
    return written.groupBy("ip", "window_start").agg(F.max("failing").alias("failing"))


def stream_web_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the whole ``access_lines`` table and return its alerts.

    With an ``out_dir`` used before, only files added since are read.
    """
    out = out_dir or work_path(spark, "web_alerts")
    schema = read_table(spark, tables_dir, "access_lines").schema
    # As a pattern, the path may name a single file or a folder of files.
    lines = spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{{access_lines}}.parquet")
    start_web_alert_stream(lines, f"{out}/alerts", f"{out}/checkpoint", available_now=True).awaitTermination()
    return read_web_alerts(spark, f"{out}/alerts")


# DuckDB check SQL over the input tables registered as views under their names.
STREAM_WEB_ALERTS_SQL = f"""
SELECT ip, time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS window_start, count(*) AS failing
FROM ({PARSE_LOG_TIME_SQL}) WHERE status >= 400
GROUP BY ip, window_start HAVING count(*) >= 10"""
