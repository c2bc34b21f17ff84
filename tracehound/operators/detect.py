"""Anomaly detection end to end, per scan mode.

web:     requests -> ip_count and error_flag -> standardize -> forest -> label
network: flow rows -> four zero-filled features -> standardize -> forest -> label

Both return the full scored table (reports need normal rows too) together with the
fitted forest; :func:`anomalies` keeps the rows labelled -1.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracehound.operators import flows as flow_ops
from tracehound.operators.isolation import IsolationForest, IsolationForestModel, anomaly_label, rounded
from tracehound.operators.scaling import StandardizerModel
from tracehound.operators.skew import join_per_key
from tracehound.operators.weblog import error_flag
from tracehound.session import reliable_checkpoint

WEB_FEATURES = ["ip_count", "error_flag"]


@dataclass
class Detection:
    scored: DataFrame
    model: IsolationForestModel
    scaler: StandardizerModel


def anomalies(scored: DataFrame) -> DataFrame:
    """Rows the forest labels anomalous (anomaly_score == -1)."""
    return scored.where(F.col("anomaly_score") == -1)


def per_ip_counts(reqs: DataFrame) -> DataFrame:
    """ip, ip_count (requests of the ip) and failing (its requests with status >= 400)."""
    return reqs.groupBy("ip").agg(F.count(F.lit(1)).alias("ip_count"),
                                  F.sum(error_flag(F.col("status"))).cast("bigint").alias("failing"))


def web_scaler(per_ip: DataFrame) -> StandardizerModel:
    """Exact mean and population deviation of the per-request web features, from
    per-address sums: over requests, sum(ip_count) = sum(c^2) and sum(ip_count^2) =
    sum(c^3). Decimal sums and exact fractions make the result independent of
    partitioning and free of rounding until the final square root."""
    c = F.col("ip_count").cast("decimal(38,0)")
    row = per_ip.agg(F.sum(c).alias("n"), F.sum(c * c).alias("s1"), F.sum(c * c * c).alias("s2"),
                     F.sum(F.col("failing").cast("decimal(38,0)")).alias("f")).first()
    n = int(row["n"] or 0)
    if n == 0:
        return StandardizerModel(tuple(WEB_FEATURES), (0.0, 0.0), (0.0, 0.0), 0)
    s1, s2, f = int(row["s1"]), int(row["s2"]), int(row["f"])
    mean_c, var_c = Fraction(s1, n), Fraction(n * s2 - s1 * s1, n * n)
    mean_f, var_f = Fraction(f, n), Fraction(f * (n - f), n * n)
    return StandardizerModel(tuple(WEB_FEATURES), (float(mean_c), float(mean_f)),
                             (sqrt(var_c), sqrt(var_f)), n)


def _z(scaler: StandardizerModel, feature: str, value) -> F.Column:
    i = scaler.features.index(feature)
    m, s = scaler.means[i], scaler.stddevs[i]
    z = F.lit(0.0) if s == 0.0 else (value.cast("double") - F.lit(m)) / F.lit(s)
    return F.round(z, 9)


def detect_web(reqs: DataFrame, forest: IsolationForest | None = None) -> Detection:
    """Score every request (one row per line_id, with at least ip and status).

    ip_count is one aggregate per address. The forest's pool is sampled from the
    requests by key and joined to the per-address counts with the pool broadcast (its
    size is bounded by trees x sample size). Since the features of a request are
    (ip_count, error_flag), each address gets the scores of both flag values, and one
    join on ip (hot addresses by broadcast) brings ip_count and the score back.
    """
    forest = forest or IsolationForest()
    # One row per address, used three times: written once to the shared checkpoint folder.
    per_ip = reliable_checkpoint(per_ip_counts(reqs))
    scaler = web_scaler(per_ip)
    zc = _z(scaler, "ip_count", F.col("ip_count"))
    zf = _z(scaler, "error_flag", F.col("error_flag"))

    def pool_with_features(rows):
        pool = forest.sample(reqs.select("line_id", "ip", "status"), "line_id", rows)
        return (per_ip.select("ip", "ip_count").join(F.broadcast(pool), on="ip")
                      .withColumn("error_flag", error_flag(F.col("status")))
                      .select("line_id", "_rank", zc.alias("ip_count"), zf.alias("error_flag")))

    model = forest.fit_pool(pool_with_features(scaler.rows), WEB_FEATURES, "line_id", scaler.rows,
                            unfiltered=lambda: pool_with_features(None))

    z_count = zc
    scores = per_ip.select(
        "ip", "ip_count",
        model.score_column(z_count, _z(scaler, "error_flag", F.lit(0))).alias("score0"),
        model.score_column(z_count, _z(scaler, "error_flag", F.lit(1))).alias("score1"))
    scored = (join_per_key(reqs, scores, "ip", "ip_count")
                  .withColumn("error_flag", error_flag(F.col("status")))
                  .withColumn("isolation_score",
                              F.when(F.col("error_flag") == 1, F.col("score1")).otherwise(F.col("score0")))
                  .drop("score0", "score1")
                  .withColumn("anomaly_score", anomaly_label(F.col("isolation_score"))))
    return Detection(scored, model, scaler)


def detect_network(rows: DataFrame, key: str = "row_id", keep: list[str] | None = None,
                   forest: IsolationForest | None = None) -> Detection:
    """Score every flow row on its four zero-filled features (unscaled in the output)."""
    forest = forest or IsolationForest()
    feats = flow_ops.FOREST_FEATURES
    filled = flow_ops.zero_filled(rows, keep=[key, *(keep or [])])
    scaler = StandardizerModel.fit(filled, feats)
    z_names = [f"_z_{f}" for f in feats]
    with_z = rounded(filled.withColumns({z: scaler.column(f) for z, f in zip(z_names, feats)}), z_names)
    model = forest.fit(with_z, z_names, key, rows=scaler.rows)
    scored = model.transform(with_z, z_names).drop(*z_names)
    return Detection(scored, model, scaler)


def explained_flows(detection: Detection, typical: dict[str, float], key: str = "row_id") -> DataFrame:
    """``main_feature, value, typical, score_without`` of each anomalous flow, beside its key and score.

    Each feature in turn takes its ``typical`` value, and the forest that flagged the flow scores it again.
    The feature whose change lowers the score most is the main one (the first of equal ones, to 9 decimals).
    """
    feats = flow_ops.FOREST_FEATURES
    own = {f: F.round(detection.scaler.column(f), 9) for f in feats}
    usual = {f: F.round(detection.scaler.column(f, F.lit(typical[f])), 9) for f in feats}
    scores = {f"_without_{f}": detection.model.score_column(*[usual[g] if g == f else own[g] for g in feats]) for f in feats}
    choices = F.array(*[F.struct(
        F.round(f"_without_{f}", 9).alias("rounded"), F.lit(i).alias("place"), F.lit(f).alias("main_feature"), F.col(f).alias("value"),
        F.lit(typical[f]).alias("typical"), F.col(f"_without_{f}").alias("score_without")) for i, f in enumerate(feats)])
    lowest = F.array_min(choices)
    return anomalies(detection.scored).withColumns(scores).withColumn("_main", lowest).select(
        key, "isolation_score", "_main.main_feature", "_main.value", "_main.typical", "_main.score_without")
