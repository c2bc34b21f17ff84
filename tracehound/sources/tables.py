"""Input tables as delivered: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: CSV that reads back as it was written: outer blanks, quotes, line breaks, and empty text
#: apart from NULL.
LOSSLESS_CSV = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\\N",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row work.

    A Parquet row group is read by one task, so a table stored as a few large row groups
    would decode and parse in a few tasks. When the scan yields fewer partitions than the
    session's default parallelism, rows are dealt round-robin to that many partitions.
    Large inputs already have more splits than cores and pass through unchanged, without
    a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as is
        return df
    return df.repartition(cores) if splits < cores else df


def read_spread(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """:func:`read_table`, projected to ``columns``, then :func:`spread`."""
    df = read_table(spark, tables_dir, name)
    return spread(df.select(*columns) if columns else df)
