"""One Isolation Forest per group (for example per uploaded file), all groups at once.

Pool: per group, rows with hash-derived u < q = min(1, 2L / n_g) are kept (L = trees x
psi), then ranked by hash inside the group; the first L ranks form the pool. The window
sees about 2L rows per group however large the group. Groups that by chance keep fewer
than min(n_g, L) rows are redone with every row kept, so the pool is always exact.

Trees and scores: rows (or distinct feature tuples with a weight) are split into buckets of
at most ``rows_per_task`` per group, and the group's pool is replicated to each of its buckets.
A cogrouped map grows the group's trees from the pool, with the same draws as
:mod:`tracehound.operators.isolation`, and scores its bucket with them: a pool is smaller than
its forest, so no forest is stored or sent. A group holding a third of all rows is therefore
spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracehound.operators.isolation import _Scorer, depth_limit, grow_tree
from tracehound.session import reliable_checkpoint


class GroupedIsolationForest:
    def __init__(self, num_trees: int = 100, sample_size: int = 256, seed: int = 42,
                 oversample: float = 2.0):
        self.num_trees, self.sample_size, self.seed = num_trees, sample_size, seed
        self.oversample = oversample

    def _ranked(self, df: DataFrame, group: str, key: str, counts: DataFrame, keep_all: bool) -> DataFrame:
        limit = self.num_trees * self.sample_size
        h = F.xxhash64(F.lit(self.seed), F.col(key))
        u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
        q = F.lit(1.0) if keep_all else F.least(F.lit(1.0), F.lit(self.oversample * limit) / F.col("n"))
        kept = df.join(counts, group).withColumn("_h", h).where(u < q)
        order = Window.partitionBy(group).orderBy("_h", key)
        return kept.withColumn("_rank", F.row_number().over(order) - 1).where(F.col("_rank") < limit)

    def sample(self, df: DataFrame, group: str, key: str) -> DataFrame:
        """Per group pool with ``_rank`` and the pool size ``_pool``."""
        limit = self.num_trees * self.sample_size
        counts = reliable_checkpoint(df.groupBy(group).agg(F.count(F.lit(1)).alias("n")))
        ranked = reliable_checkpoint(self._ranked(df, group, key, counts, keep_all=False))
        got = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("got"))
        short = (counts.join(got, group, "left")
                       .where(F.coalesce("got", F.lit(0)) < F.least("n", F.lit(limit)))
                       .select(group))
        # Groups the threshold under-sampled (vanishingly rare): redo them with all rows.
        short_ids = [r[0] for r in short.collect()]
        if short_ids:
            redo = self._ranked(df.where(F.col(group).isin(short_ids)), group, key, counts, keep_all=True)
            ranked = ranked.where(~F.col(group).isin(short_ids)).unionByName(redo)
        return ranked.withColumn("_pool", F.least(F.col("n"), F.lit(limit))).drop("n", "_h")

    def fit_score(self, pool: DataFrame, data: DataFrame, group: str, features: list[str],
                  rows_per_task: int = 500_000) -> DataFrame:
        """``data`` with an ``isolation_score`` column, each row scored by the forest of its
        group, grown from the group's ``pool`` (see :meth:`sample`).

        Tree t takes pool ranks (t * psi + j) mod P. Equal rows are counted, so a tree
        handles each distinct row once.
        """
        counts = data.groupBy(group).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task))).cast("int").alias("_buckets"))
        salted = data.join(counts, group).withColumn(
            "_bucket", F.pmod(F.xxhash64(*[F.col(f) for f in features]), F.col("_buckets")).cast("int")
        ).drop("_buckets")
        copies = pool.select(group, "_rank", "_pool", *[F.col(f).cast("double").alias(f) for f in features]).join(
            counts, group).withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")
        out_schema = salted.drop("_bucket").schema.add("isolation_score", "double")
        names = [f.name for f in out_schema.fields]
        trees, psi_max, seed = self.num_trees, self.sample_size, self.seed

        def score_bucket(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
            if rows.empty:
                return pd.DataFrame(columns=names)
            members = members.sort_values("_rank", kind="mergesort")
            size = int(members["_pool"].iloc[0])
            psi = min(psi_max, size)
            depth = depth_limit(psi)
            distinct, which = np.unique(members[features].to_numpy(dtype=float), axis=0, return_inverse=True)
            nodes = []
            for tree in range(trees):
                counts = np.bincount(which[(tree * psi + np.arange(psi)) % size], minlength=len(distinct))
                held = np.flatnonzero(counts)
                nodes.extend(grow_tree(tree, distinct[held], seed, depth, counts[held]))
            t, i, feature, threshold, count = (np.array(c) for c in zip(*nodes))
            width = 2 ** (depth + 1)
            feat = np.full((trees, width), -1, dtype=np.int32)
            thr = np.zeros((trees, width))
            sizes = np.zeros((trees, width))
            feat[t, i], thr[t, i], sizes[t, i] = feature, np.nan_to_num(threshold), count
            scorer = _Scorer((feat, thr, sizes), psi, trees, depth)
            return rows.assign(isolation_score=scorer.score(rows[features].to_numpy(dtype=float)))[names]

        # The pools are small, so adaptive execution would merge them into one task and
        # grow every forest serially; an explicit partition count keeps groups spread.
        spread_to = 2 * data.sparkSession.sparkContext.defaultParallelism
        salted, copies = (df.repartition(spread_to, group, "_bucket") for df in (salted, copies))
        return (salted.groupBy(group, "_bucket")
                      .cogroup(copies.groupBy(group, "_bucket"))
                      .applyInPandas(score_bucket, out_schema))
