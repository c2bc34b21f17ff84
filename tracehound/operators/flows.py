"""Flow-row operators: typed features, completeness rules, zero filling, header
normalisation and placeholder addresses. All are narrow projections or filters,
except header normalisation, which works on the small per-file header table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.functions.numbers import finite_or_zero, parse_double
from tracehound.functions.text import strip_blanks

# Classifier features in vector order, with the raw column each is read from.
CLASSIFIER_FEATURES = {
    "fwd_packets": "total_fwd_packets",
    "bwd_packets": "total_backward_packets",
    "flow_iat_mean": "flow_iat_mean",
    "fwd_pkt_len_mean": "fwd_packet_length_mean",
    "bwd_pkt_len_mean": "bwd_packet_length_mean",
}
# The four features the Isolation Forest uses, in order.
FOREST_FEATURES = ["fwd_packets", "bwd_packets", "flow_iat_mean", "fwd_pkt_len_mean"]
FEATURE_NAMES = list(CLASSIFIER_FEATURES)


def with_features(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Read the five classifier features as doubles (NULL when unreadable) and the label."""
    cols = [F.col(c) for c in (keep or [])]
    feats = [parse_double(F.col(raw)).alias(name) for name, raw in CLASSIFIER_FEATURES.items()]
    # Through a generator, so that filters on the features do not parse them again.
    return rows.select(*cols, F.col("label").alias("label_name"), F.inline(F.array(F.struct(*feats)))).select(
        *(keep or []), *CLASSIFIER_FEATURES, "label_name")


def complete(df: DataFrame, features: list[str] | None = None, need_label: bool = True) -> DataFrame:
    """Rows whose features are non-NULL and not NaN (and, if asked, with a label).
    Infinite values are kept."""
    cond = F.lit(True)
    for f in features or FEATURE_NAMES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    if need_label:
        cond = cond & F.col("label_name").isNotNull()
    return df.where(cond)


def first_defect(features: list[str] | None = None, need_label: bool = True):
    """'<field> missing' / '<field> nan' for the first unusable field, NULL if none."""
    expr = None
    checks = []
    for f in features or FEATURE_NAMES:
        checks.append((F.col(f).isNull(), f"{f} missing"))
        checks.append((F.isnan(F.col(f)), f"{f} nan"))
    if need_label:
        checks.append((F.col("label_name").isNull(), "label_name missing"))
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def zero_filled(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The four forest features, with NULL, NaN and infinities set to 0.0."""
    cols = [F.col(c) for c in (keep or [])]
    feats = [finite_or_zero(parse_double(F.col(CLASSIFIER_FEATURES[f]))).alias(f)
             for f in FOREST_FEATURES]
    return rows.select(*cols, F.inline(F.array(F.struct(*feats))))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding blanks from every column name; raise if two names then clash
    (compared without case, as Spark resolves names)."""
    stripped = [c.strip(" \t\r\n\f\v") for c in df.columns]
    seen = {}
    for raw, name in zip(df.columns, stripped):
        if name.lower() in seen:
            raise ValueError(f"columns {seen[name.lower()]!r} and {raw!r} clash once stripped")
        seen[name.lower()] = raw
    return df.toDF(*stripped)


def header_names(files: DataFrame) -> DataFrame:
    """One row per header position of each CSV file with a non-empty header:
    file_id, position, raw_name, name (blanks stripped) and clash (case-insensitive)."""
    with_header = files.where(F.col("header").isNotNull() & (F.col("header") != ""))
    exploded = with_header.select(
        "file_id", F.posexplode(F.split(F.col("header"), ",", -1)).alias("pos", "raw_name"))
    named = exploded.select("file_id", (F.col("pos") + 1).alias("position"), "raw_name",
                            strip_blanks(F.col("raw_name")).alias("name"))
    same = Window.partitionBy("file_id", F.lower(F.col("name")))
    return named.withColumn("clash", F.count(F.lit(1)).over(same) > 1)


def files_without_address(files: DataFrame) -> DataFrame:
    """CSV files whose stripped header names include neither 'Source IP' nor 'ip'."""
    names = header_names(files)
    has_addr = names.groupBy("file_id").agg(
        F.max(F.col("name").isin("Source IP", "ip").cast("int")).alias("has_addr"))
    return has_addr.where(F.col("has_addr") == 0).select("file_id")


def placeholder_ip(line_no):
    """'192.168.1.<(line_no - 1) mod 255>': a stand-in address from the row position."""
    return F.concat(F.lit("192.168.1."), F.pmod(line_no - 1, F.lit(255)).cast("string"))
