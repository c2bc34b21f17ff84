"""Population stability of numeric features between training rows and live rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.session import stored

BINS = 10
#: An empty bin would make the index infinite, so shares are at least this.
SMALLEST_SHARE = 0.0001


def value_counts(training: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """How often each value of each feature occurs on either side."""
    both = training.select(*features, F.lit(1).alias("trained")).unionByName(
        live.select(*features, F.lit(0).alias("trained")))
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    return both.select("trained", F.inline(pairs)).groupBy("feature", "value").agg(
        F.sum("trained").alias("training"), F.sum(1 - F.col("trained")).alias("live"))


def decile_edges(counts: DataFrame) -> DataFrame:
    """Per feature the nine exact decile values of the training side, ascending.

    Values are sorted across tasks by range, each range counts its own rows, and the
    ranges before it give the rank its first value starts from.
    """
    ranges = stored(counts.where(F.col("training") > 0).repartitionByRange("feature", "value")
                          .withColumn("range", F.spark_partition_id()), "value_ranges")
    by_feature = Window.partitionBy("feature")
    earlier = by_feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("feature", "range").agg(F.sum("training").alias("n")).select(
        "feature", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(by_feature).alias("total"))
    in_range = Window.partitionBy("feature", "range").orderBy("value")
    ranked = ranges.withColumn("upto", F.sum("training").over(in_range)).join(
        starts, ["feature", "range"]).withColumn("upto", F.col("before") + F.col("upto"))
    # Position of edge k: k * total / BINS, rounded up.
    edge = F.explode(F.sequence(F.lit(1), F.lit(BINS - 1)))
    position = F.floor((F.col("k") * F.col("total") + (BINS - 1)) / BINS)
    hit = ranked.select("*", edge.alias("k")).where(
        (position <= F.col("upto")) & (position > F.col("upto") - F.col("training")))
    return hit.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("edges"))


def stability_index(training: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: rows of both sides and the population stability index over the training
    side's deciles (NULL if a side has no rows). 0 means equal distributions."""
    spark = training.sparkSession
    counts = stored(value_counts(training, live, features), "value_counts")
    # One row per feature, nine numbers each.
    edges = F.broadcast(decile_edges(counts))
    bin_of = F.size(F.filter("edges", lambda e: e < F.col("value")))
    binned = counts.join(edges, "feature", "left").withColumn("bin", bin_of)

    def in_bin(side: str, k: int) -> Column:
        return F.sum(F.when(F.col("bin") == k, F.col(side)).otherwise(0)).alias(f"{side}_{k}")

    sums = binned.groupBy("feature").agg(
        F.sum("training").alias("training_rows"), F.sum("live").alias("live_rows"),
        *[in_bin(side, k) for side in ("training", "live") for k in range(BINS)])

    def share(side: str, k: int) -> Column:
        return F.greatest(F.try_divide(F.col(f"{side}_{k}"), F.col(f"{side}_rows")), F.lit(SMALLEST_SHARE))

    index = F.lit(0.0)
    for k in range(BINS):
        p, q = share("training", k), share("live", k)
        index = index + (q - p) * F.log(q / p)
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(sums, "feature", "left").select(
        "feature", F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.coalesce("live_rows", F.lit(0)).alias("live_rows"),
        F.when((F.col("training_rows") > 0) & (F.col("live_rows") > 0), index).alias("psi"))
