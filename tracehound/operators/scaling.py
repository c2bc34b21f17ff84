"""Standardization by mean and population deviation, and per-feature summaries.

Fitting is one global aggregate (partial per task, merged once); its result is one
row of 2 x features numbers, read on the driver and applied as literals, so the
transform is a narrow projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StandardizerModel:
    """Per-feature mean and population standard deviation."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    rows: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: list[str]) -> "StandardizerModel":
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in features:
            x = F.col(f).cast("double")
            aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
        row = df.agg(*aggs).first()
        means = tuple(float(row[f"m_{f}"] or 0.0) for f in features)
        stds = tuple(float(row[f"s_{f}"] or 0.0) for f in features)
        return cls(tuple(features), means, stds, int(row["_rows"]))

    def column(self, feature: str, value: Column | None = None) -> Column:
        """The standardized expression for one feature, or for ``value`` in its place; 0 for a constant feature."""
        i = self.features.index(feature)
        m, s = self.means[i], self.stddevs[i]
        if s == 0.0:
            return F.lit(0.0)
        x = F.col(feature) if value is None else value
        return (x.cast("double") - F.lit(m)) / F.lit(s)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Standardize the features, in place or into ``<feature><suffix>`` columns."""
        return df.withColumns({f + suffix: self.column(f) for f in self.features})


def feature_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: rows, mean, population deviation, min and max.

    All features are summarised in a single pass, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"sd_{f}"),
                 F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"),
                     F.col(f"sd_{f}").alias("stddev_pop"), F.col(f"min_{f}").alias("min"),
                     F.col(f"max_{f}").alias("max")) for f in features]
    return wide.select("rows", F.explode(F.array(*rows)).alias("s")).select(
        "s.feature", "rows", "s.mean", "s.stddev_pop", "s.min", "s.max")
