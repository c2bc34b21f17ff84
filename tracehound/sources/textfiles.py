"""Line-numbered text files: the building block for readers that need each file's
first line (a CSV header) and the position of every later line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators.skew import join_small_table
from tracehound.session import stored


def read_lines(spark, path: str | list[str], name_glob: str = "*") -> DataFrame:
    """Lines of every file below ``path`` (a folder, a file, or a list of them; subfolders
    included) whose name matches ``name_glob``, with file path and split start."""
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
    return (reader.load(paths)
                 .select("value", F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_block_start").alias("block_start")))


def bound_listing_tasks(spark) -> None:
    """List large folders in a few tasks for each core.

    Spark starts a task for every few of up to 10,000 paths otherwise, which takes far longer than
    the listing. A lower setting stays. The session keeps the bound, as a stream lists its folder
    as long as it runs.
    """
    name, most = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(name)) > most:
        spark.conf.set(name, str(most))


def relative_name(root: str) -> Column:
    """``path`` relative to ``root``, where it lies below it."""
    prefix = root.rstrip("/") + "/"
    return F.when(F.col("path").startswith(prefix),
                  F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(F.col("path"))


def first_lines(lines: DataFrame, root: str) -> DataFrame:
    """file_name and value of each file's first line. Only lines of first splits are compared,
    and each task passes on one line a file."""
    start = lines.where(F.col("block_start") == 0).withColumn("seq", F.monotonically_increasing_id())
    first = start.groupBy("path").agg(F.min_by("value", "seq").alias("value"))
    return first.select(relative_name(root).alias("file_name"), "value")


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """file_name (relative to ``root``), idx (0 = first line) and value for each line.

    Lines of one split are read in order into one task, so an id that increases within
    a task orders them. Per split only its first id and line count are aggregated; a
    window over the splits of one file (a handful of rows) turns counts into offsets.
    These offsets, two numbers for each split, go to the lines: no text is shuffled and no
    file is sorted.
    """
    split = F.xxhash64("path", "block_start").alias("split")
    seq = lines.withColumn("seq", F.monotonically_increasing_id())
    splits = seq.groupBy("path", "block_start").agg(F.min("seq").alias("first_seq"),
                                                    F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    offsets = stored(splits.select(split, (before - F.col("first_seq")).alias("offset")), "split-offsets")
    return join_small_table(seq.select("*", split), offsets, "split").select(
        relative_name(root).alias("file_name"), (F.col("offset") + F.col("seq")).cast("int").alias("idx"), "value")


def qualified(spark, path: str) -> str:
    """The fully qualified form of ``path``, as file sources report file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")
