"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) as a Spark job.

Fit:
  1. Pool: the P = min(n, trees x psi) rows with the smallest hash of (seed, key), taken
     in one top-k pass (each task keeps at most P rows). Hashing the key, not the
     values, samples repeated value rows independently.
  2. Tree t takes pool ranks (t * psi + j) mod P for j < psi, so each tree holds psi
     distinct rows drawn without replacement.
  3. Trees grow in parallel, one ``applyInPandas`` group per tree (at most psi rows).
     Every random draw comes from a generator seeded by (seed, tree), and rows are sorted
     by key first, so the forest does not depend on partitioning.
The model is a node table (tree, node, feature, threshold, size) of at most
trees x (2^(depth+1) - 1) rows, with children of node i at 2i and 2i + 1.

Score: the node table is shipped to executors as arrays (size bound above) and a
pandas UDF walks all trees over Arrow batches in depth-limit vectorised steps.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature int, threshold double, size int"


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    safe = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def grow_tree(tree: int, x: np.ndarray, seed: int, max_depth: int, counts: np.ndarray | None = None) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``, each there ``counts`` times (once by
    default); return its node rows. The order of the rows makes no difference.

    A node splits on a random non-constant feature at a threshold uniform in
    [min, max); rows at or below go left. It stops at the depth limit, at one row,
    or when all its rows are equal. Most nodes hold a few rows, which plain lists
    handle several times faster than arrays.
    """
    rng = np.random.default_rng([seed, tree])
    columns = x.T.tolist()
    counts = [1] * len(x) if counts is None else counts.tolist()
    nodes = []
    stack = [(1, 0, list(range(len(x))))]
    while stack:
        node, depth, rows = stack.pop()
        size = sum([counts[i] for i in rows])
        varying = []
        if depth < max_depth and len(rows) > 1:
            for f, column in enumerate(columns):
                values = [column[i] for i in rows]
                lo, hi = min(values), max(values)
                if hi > lo:
                    varying.append((f, lo, hi))
        if not varying:
            nodes.append((tree, node, -1, float("nan"), size))
            continue
        f, lo, hi = varying[rng.integers(len(varying)) if len(varying) > 1 else 0]
        thr = lo + (hi - lo) * rng.random()
        nodes.append((tree, node, f, thr, size))
        column = columns[f]
        stack.append((2 * node + 1, depth + 1, [i for i in rows if not column[i] <= thr]))
        stack.append((2 * node, depth + 1, [i for i in rows if column[i] <= thr]))
    return nodes


class _Scorer:
    """Vectorised path lengths over all trees at once: depth-limit steps of array lookups."""

    def __init__(self, arrays, psi: int, num_trees: int, max_depth: int):
        self.feat, self.thr, size = arrays
        self.size = size.astype(np.int64)
        self.psi, self.num_trees, self.max_depth = psi, num_trees, max_depth

    def score(self, x: np.ndarray) -> np.ndarray:
        n = len(x)
        if n == 0:
            return np.zeros(0)
        c_psi = float(average_path_length(self.psi))
        if self.num_trees == 0 or c_psi == 0.0:
            return np.full(n, 0.5)
        trees = np.arange(self.num_trees)[None, :]
        rows = np.arange(n)[:, None]
        node = np.ones((n, self.num_trees), dtype=np.int64)
        depth = np.zeros((n, self.num_trees), dtype=np.int64)
        for _ in range(self.max_depth):
            f = self.feat[trees, node]
            inner = f >= 0
            if not inner.any():
                break
            value = x[rows, np.maximum(f, 0)]
            right = (value > self.thr[trees, node]).astype(np.int64)
            node = np.where(inner, 2 * node + right, node)
            depth = depth + inner
        h = depth + average_path_length(np.arange(self.psi + 1))[self.size[trees, node]]
        return np.power(2.0, -h.mean(axis=1) / c_psi)


@dataclass
class IsolationForestModel:
    """A fitted forest: node arrays plus the sample size it was grown with."""

    features: list[str]
    psi: int
    num_trees: int
    seed: int
    nodes: pd.DataFrame

    @property
    def max_depth(self) -> int:
        return depth_limit(self.psi)

    def arrays(self):
        width = 2 ** (self.max_depth + 1)
        feat = np.full((self.num_trees, width), -1, dtype=np.int32)
        thr = np.zeros((self.num_trees, width), dtype=float)
        size = np.zeros((self.num_trees, width), dtype=float)
        n = self.nodes
        t, i = n["tree"].to_numpy(), n["node"].to_numpy()
        feat[t, i] = n["feature"].to_numpy()
        thr[t, i] = np.nan_to_num(n["threshold"].to_numpy())
        size[t, i] = n["size"].to_numpy()
        return feat, thr, size

    def score_arrays(self, x: np.ndarray) -> np.ndarray:
        """Isolation scores 2^(-mean h / c(psi)) for the rows of ``x``."""
        return _Scorer(self.arrays(), self.psi, self.num_trees, self.max_depth).score(x)

    def score_column(self, *cols):
        """A pandas UDF column computing the isolation score of the feature columns.

        Only the node arrays travel with the function (bounded by trees x 2^(depth+1)).
        """
        scorer = _Scorer(self.arrays(), self.psi, self.num_trees, self.max_depth)

        @F.pandas_udf("double")
        def isolation_score(*series: pd.Series) -> pd.Series:
            x = np.column_stack([s.to_numpy(dtype=float) for s in series])
            return pd.Series(scorer.score(x))

        return isolation_score(*cols)

    def transform(self, df: DataFrame, features: list[str] | None = None) -> DataFrame:
        """Add isolation_score and anomaly_score (-1 when the rounded score exceeds 0.5)."""
        cols = [F.col(c) for c in (features or self.features)]
        scored = df.withColumn("isolation_score", self.score_column(*cols))
        return scored.withColumn("anomaly_score", anomaly_label(F.col("isolation_score")))

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table as Parquet and the settings as JSON; reruns replace both."""
        self.node_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        meta = {"features": self.features, "psi": self.psi, "num_trees": self.num_trees,
                "seed": self.seed}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return cls(meta["features"], meta["psi"], meta["num_trees"], meta["seed"], nodes)


def anomaly_label(score):
    """-1 for an anomaly (score rounded to 9 decimals above 0.5), else 1."""
    return F.when(F.round(score, 9) > 0.5, F.lit(-1)).otherwise(F.lit(1))


class IsolationForest:
    """Estimator: ``IsolationForest(num_trees, sample_size, seed).fit(df, features, key)``."""

    def __init__(self, num_trees: int = 100, sample_size: int = 256, seed: int = 42):
        self.num_trees = num_trees
        self.sample_size = sample_size
        self.seed = seed

    def sample(self, df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
        """The pool: the rows with the smallest hash of (seed, key), at most
        trees x sample_size of them, each with its 0-based ``_rank``.

        A top-k keeps k rows per input partition before its single final merge, so with
        many partitions the merge would receive partitions x k rows. When the row count
        is known, rows are first filtered to hashes below the quantile that keeps about
        twice k of them; the k smallest hashes all pass that filter unless fewer than k
        pass, which :meth:`fit_pool` detects and repairs by sampling without the filter.
        """
        limit = self.num_trees * self.sample_size
        with_h = df.withColumn("_h", F.xxhash64(F.lit(self.seed), F.col(key)))
        if rows is not None and rows > 2 * limit:
            cut = int((2.0 * limit / rows) * 2.0 ** 64) - 2 ** 63
            with_h = with_h.where(F.col("_h") < F.lit(cut))
        pool = with_h.orderBy("_h", key).limit(limit)
        # The pool is bounded by ``limit`` rows, so one ordered window over it is cheap.
        return pool.withColumn("_rank", F.row_number().over(Window.orderBy("_h", key)) - 1)

    def fit_pool(self, pool: DataFrame, features: list[str], key: str,
                 rows: int | None = None, unfiltered=None) -> IsolationForestModel:
        """Grow the trees from a pool made by :meth:`sample` carrying the feature columns.

        ``rows`` is the input row count given to :meth:`sample`; if the filtered pool came
        out short of min(rows, trees x sample_size), ``unfiltered()`` builds it again
        without the hash filter.
        """
        pool = pool.select(key, "_rank", *[F.col(f).cast("double").alias(f) for f in features])
        pool = pool.persist()
        size = pool.count()
        limit = self.num_trees * self.sample_size
        if rows is not None and unfiltered is not None and size < min(rows, limit):
            pool.unpersist()
            return self.fit_pool(unfiltered(), features, key)
        psi = min(self.sample_size, size)
        if size == 0:
            pool.unpersist()
            return IsolationForestModel(features, 0, 0, self.seed,
                                        pd.DataFrame(columns=["tree", "node", "feature", "threshold", "size"]))
        trees = self.num_trees
        # Tree t holds ranks (t * psi + j) mod size, j < psi.
        members = pool.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).where(
            F.pmod(F.col("_rank") - F.col("tree") * psi, F.lit(size)) < psi)
        seed, max_depth = self.seed, depth_limit(psi)

        def grow(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(key, kind="mergesort")
            tree = int(group["tree"].iloc[0])
            x = group[features].to_numpy(dtype=float)
            return pd.DataFrame(grow_tree(tree, x, seed, max_depth),
                                columns=["tree", "node", "feature", "threshold", "size"])

        # The pool is small, so adaptive execution would merge it into one task and grow
        # the trees serially; an explicit partition count keeps them spread over cores.
        spread_to = min(trees, pool.sparkSession.sparkContext.defaultParallelism)
        nodes = members.repartition(spread_to, "tree").groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
        # At most trees x 2^(depth+1) rows: a bounded table read on the driver.
        node_rows = nodes.toPandas()
        pool.unpersist()
        node_rows = node_rows.sort_values(["tree", "node"]).reset_index(drop=True)
        return IsolationForestModel(features, psi, trees, seed, node_rows)

    def fit(self, df: DataFrame, features: list[str], key: str, rows: int | None = None) -> IsolationForestModel:
        """Fit on ``df``; pass its row count as ``rows`` to bound the sampling merge."""
        return self.fit_pool(self.sample(df, key, rows), features, key, rows,
                             unfiltered=lambda: self.sample(df, key))


def rounded(df: DataFrame, features: list[str], digits: int = 9) -> DataFrame:
    """Round features so float noise from aggregation order never reaches the forest."""
    return df.withColumns({f: F.round(F.col(f), digits) for f in features})
