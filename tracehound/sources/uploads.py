"""Routing of uploaded files: '.csv' names (any case) go to the network path, every
other name to the web path; empty uploads and log files without a single parseable
line are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracehound.operators import weblog
from tracehound.session import work_path
from tracehound.sources.flowcsv import csv_headers, read_flow_csv
from tracehound.sources.logs import read_log_lines
from tracehound.sources.textfiles import qualified


#: Names that :func:`upload_mode` routes to the network path.
CSV_NAMES = "*.[cC][sS][vV]"


def upload_mode(file_name: Column) -> Column:
    """'network' for names ending in '.csv' in any letter case, else 'web'."""
    return F.when(F.lower(file_name).endswith(".csv"), F.lit("network")).otherwise(F.lit("web"))


def route(files: DataFrame, parseable_files: DataFrame) -> DataFrame:
    """file_id, file_name, mode, accepted.

    ``parseable_files`` holds the file_id of every web file with at least one line
    matching the log format (a small table: one row per file).
    """
    marked = files.join(parseable_files.select("file_id", F.lit(True).alias("_parseable")),
                        on="file_id", how="left")
    mode = upload_mode(F.col("file_name"))
    accepted = (F.col("byte_size") > 0) & (
        (mode == "network") | F.coalesce(F.col("_parseable"), F.lit(False)))
    return marked.select("file_id", "file_name", mode.alias("mode"), accepted.alias("accepted"))


def list_files(spark, folder: str, at_once: int = 100_000) -> DataFrame:
    """``path, byte_size`` of every file below ``folder``.

    Spark's own file sources pass over empty files and names that begin with ``_`` or ``.``, so
    the file system is asked. Its answer comes page by page and is stored ``at_once`` names at a time.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    schema, listing = "path string, byte_size long", work_path(spark, "listed-files")
    names, more = [], True
    while more:
        if more := found.hasNext():
            status = found.next()
            names.append((status.getPath().toString(), int(status.getLen())))
        if len(names) >= at_once or not more:
            spark.createDataFrame(names, schema).write.mode("append").parquet(listing)
            names = []
    return spark.read.schema(schema).parquet(listing)


def ingest_folder(spark, folder: str) -> dict[str, DataFrame]:
    """Route every file below ``folder`` by its lower-cased name and read it.

    Returns ``routes`` (path, mode, byte_size, accepted), ``network`` (flow rows of the
    CSV files, bound by each file's header; None without such files) and ``web`` (timed requests
    of the other files). Empty files are rejected, and so are web files without a line in the log
    format and CSV files whose header names clash.
    """
    root = qualified(spark, folder)
    files = list_files(spark, folder).withColumn("file_name", F.expr(f"substring(path, {len(root) + 2})"))
    readable = (F.col("byte_size") > 0) & ~F.col("file_name").rlike("(^|/)[._]")
    lines = read_log_lines(spark, folder, root=folder).where(upload_mode(F.col("file_name")) == "web")
    parseable = weblog.parsed_lines(lines).where(F.col("matched")).select("file_name").distinct()
    network, accepted = None, parseable
    if not files.where(readable & (upload_mode(F.col("file_name")) == "network")).isEmpty():
        headers = csv_headers(spark, folder, name_glob=CSV_NAMES)
        network = read_flow_csv(spark, folder, headers=headers, name_glob=CSV_NAMES)
        accepted = parseable.unionAll(headers.where("accepted").select("file_name"))
    routes = files.join(accepted.withColumn("_ok", F.lit(True)), "file_name", "left").select(
        "file_name", upload_mode(F.col("file_name")).alias("mode"), "byte_size",
        (readable & F.coalesce("_ok", F.lit(False))).alias("accepted"))
    web = weblog.requests(lines, ["line_id", "file_id", "line_no", "ip", "ts", "method", "url",
                                  "status", "size", "user_agent"])
    return {"routes": routes, "network": network, "web": web}
