"""Running totals over ordered groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE, _BEFORE = "__slice", "__before"


def running_total(df: DataFrame, keys: list[str], slice_id: Column, order: list[str],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` that come before.

    ``slice_id`` cuts each group into ordered slices (rows of a lower slice come first);
    within a slice rows follow ``order``. Slices are summed with map-side combining, the
    sums are accumulated per group, and only single slices are ever sorted, so a group that
    holds a third of all rows is spread over its slices. ``df`` is read twice: store it first.
    """
    sliced = df.withColumn(_SLICE, slice_id).withColumn(name, value)
    before = (sliced.groupBy(*keys, _SLICE).agg(F.sum(name).alias("__sum"))
              .select(*keys, _SLICE, F.coalesce(
                  F.sum("__sum").over(Window.partitionBy(*keys).orderBy(_SLICE)
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias(_BEFORE)))
    within = F.coalesce(F.sum(name).over(Window.partitionBy(*keys, _SLICE).orderBy(*order)
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = sliced.withColumn(name, within).alias("r")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in [*keys, _SLICE]]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    return (ranked.join(before.alias("b"), condition)
            .select(*[F.col(f"r.{c}") for c in df.columns if c != name],
                    (F.col(f"r.{name}") + F.col(f"b.{_BEFORE}")).alias(name)))
