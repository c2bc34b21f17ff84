"""Flow CSV uploads read with each file's own header.

Spark's CSV source applies one schema to all files and binds columns by position, so
files whose columns come in another order, or lack some, would be misread. Here every
file's first line is taken as its header and each field is bound by the header's
name: lines are numbered per file (see :mod:`tracehound.sources.textfiles`), the
per-file header table (one row per file) is joined back, and fields are picked by
their position in that file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracehound.functions.text import strip_blanks
from tracehound.operators.skew import join_small_table
from tracehound.session import stored
from tracehound.sources.textfiles import first_lines, number_lines, qualified, read_lines

# Flow CSV header names (blanks stripped) and the column name each one is read into.
FLOW_HEADER_NAMES = {
    "Source IP": "source_ip", "ip": "source_ip", "Destination IP": "destination_ip",
    "Destination Port": "destination_port", "Protocol": "protocol",
    "Flow Duration": "flow_duration", "Total Fwd Packets": "total_fwd_packets",
    "Total Backward Packets": "total_backward_packets",
    "Fwd Packet Length Mean": "fwd_packet_length_mean",
    "Bwd Packet Length Mean": "bwd_packet_length_mean",
    "Flow IAT Mean": "flow_iat_mean", "Label": "label",
}
FLOW_COLUMNS = ["source_ip", "destination_ip", "destination_port", "protocol", "flow_duration",
                "total_fwd_packets", "total_backward_packets", "fwd_packet_length_mean",
                "bwd_packet_length_mean", "flow_iat_mean", "label"]


# CSV as written by common tools: a quote inside a quoted field is doubled.
CSV_OPTIONS = {"escape": '"'}


def _split_csv(line: Column, width: int) -> Column:
    """A CSV line as an array of ``width`` strings (quotes honoured, empty as NULL)."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"c{i}") for i in range(width)])


def csv_headers(spark: SparkSession, path: str | list[str], root: str | None = None, name_glob: str = "*") -> DataFrame:
    """``file_name, header, names, accepted`` of the CSV files at ``path`` (a folder, or a list of
    files) whose names match ``name_glob``.

    ``names`` are stripped of blanks. A file is not accepted if two of its names are then the
    same, compared without case: its values can't be bound by name.
    """
    base = qualified(spark, root or (path if isinstance(path, str) else path[0].rsplit("/", 1)[0]))
    headers = first_lines(read_lines(spark, path, name_glob), base).select("file_name", F.col("value").alias("header"))
    headers = headers.withColumn("names", F.transform(F.split("header", ",", -1), strip_blanks))
    lowered = F.transform("names", lambda n: F.lower(n))
    return stored(headers.withColumn("accepted", F.size(F.array_distinct(lowered)) == F.size("names")), "csv-headers")


def read_csv_by_header(spark: SparkSession, path: str | list[str], root: str | None = None,
                       headers: DataFrame | None = None, name_glob: str = "*") -> DataFrame:
    """Every data line of the CSV files at ``path`` as file_name (relative to ``root``, by default
    the folder), line_no and one string column per distinct header name (blanks stripped), bound by name per file.

    ``headers`` are those of :func:`csv_headers`, read here if not given. Files that it does not
    accept are left out; it names them.
    """
    base = qualified(spark, root or (path if isinstance(path, str) else path[0].rsplit("/", 1)[0]))
    headers = (headers or csv_headers(spark, path, root, name_glob)).where("accepted").select("file_name", "names")
    # Only summaries reach the driver: the distinct names, the widest header.
    # Files may spell a name in different case; the first spelling names the column.
    names = sorted(r.name for r in headers.select(F.explode("names").alias("name")).where("name != ''")
                   .groupBy(F.lower("name")).agg(F.min("name").alias("name")).collect())
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    data = number_lines(read_lines(spark, path, name_glob), base).where(F.col("idx") >= 1).select(
        "file_name", F.col("idx").alias("line_no"), _split_csv(F.col("value"), width).alias("fields"))
    bound = join_small_table(data, headers, "file_name")
    picked = []
    for n in names:
        pos = F.array_position(F.transform("names", lambda x: F.lower(x)), F.lit(n.lower())).cast("int")
        picked.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(n))
    return bound.select("file_name", "line_no", *picked)


def read_flow_csv(spark: SparkSession, path: str | list[str], root: str | None = None,
                  headers: DataFrame | None = None, name_glob: str = "*") -> DataFrame:
    """Flow CSV files as text columns under our names; absent columns are NULL."""
    raw = read_csv_by_header(spark, path, root, headers, name_glob)
    present = {c.lower() for c in raw.columns}
    cols = []
    for target in FLOW_COLUMNS:
        sources = [F.col(f"`{n}`") for n, t in FLOW_HEADER_NAMES.items() if t == target and n.lower() in present]
        value = F.coalesce(*sources) if len(sources) > 1 else (sources[0] if sources else F.lit(None).cast("string"))
        cols.append(value.alias(target))
    return raw.select("file_name", "line_no", *cols)


def _infer(col: Column):
    """Conditions under which a trimmed text value reads as int, bigint or double."""
    t = strip_blanks(col)
    is_int = t.rlike(r"^[+-]?[0-9]+$")
    return t, is_int & t.try_cast("int").isNotNull(), is_int & t.try_cast("bigint").isNotNull(), \
        t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") | t.rlike(r"^(?i)(nan|[+-]?infinity)$")


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Give each text column the narrowest type all its non-NULL values read as
    (int, bigint, double, else string), decided by one aggregate pass."""
    aggs = []
    for c in columns:
        t, is_int, is_long, is_num = _infer(F.col(f"`{c}`"))
        present = t.isNotNull() & (t != "")
        aggs += [F.count(F.when(present & ~is_int, 1)).alias(f"{c}\x00int"),
                 F.count(F.when(present & ~is_long, 1)).alias(f"{c}\x00long"),
                 F.count(F.when(present & ~is_num, 1)).alias(f"{c}\x00num")]
    if not aggs:
        return df
    row = df.agg(*aggs).first()
    out = []
    for c in columns:
        t = strip_blanks(F.col(f"`{c}`"))
        if row[f"{c}\x00int"] == 0:
            out.append(F.when(t != "", t.try_cast("int")).alias(c))
        elif row[f"{c}\x00long"] == 0:
            out.append(F.when(t != "", t.try_cast("bigint")).alias(c))
        elif row[f"{c}\x00num"] == 0:
            out.append(F.when(t != "", t.try_cast("double")).alias(c))
        else:
            out.append(F.col(f"`{c}`").alias(c))
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, *out)


def read_flow_csv_inferred(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """Flow CSV files with every column kept (stripped header names) and typed by inference."""
    raw = read_csv_by_header(spark, path, root)
    return infer_types(raw, [c for c in raw.columns if c not in ("file_name", "line_no")])
