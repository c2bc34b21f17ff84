"""Whitening and neighbour search against dense linear algebra on small, made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracehound.llm import neighbours, spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, component int, rank int, score string, node long"


def table(spark, vectors):
    """Vectors by id, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 0, 0, "x", 0) for i, v in vectors], SCHEMA)


def odd_vectors(length):
    ones = [1.0] * length
    return [(9901, None), (9902, [None, *ones[1:]]), (9903, [math.nan, *ones[1:]]), (9904, [-math.inf, *ones[1:]]), (9905, []), (9906, ones[1:])]


def random_vectors(n, length, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, length)) * np.linspace(0.5, 0.1, length)).astype(np.float32).astype(float).tolist()


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3, 3, 1, 0]), np.ones((4, 4)), np.eye(1), np.diag([1, 1 - 1e-9, 0.5, -2]),
                                    np.cov(np.array(random_vectors(50, 30)).T)])
def test_eigenpairs(matrix):
    values, vectors = spectrum.leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.allclose(values, expected, rtol=0, atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    for shift in (-1.0, 0.25, 0.75, 2.0):
        assert spectrum.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_components(spark):
    vectors = [*enumerate(random_vectors(200, 12)), (7, [0.5] * 12), (None, [0.25] * 12)]
    rows = whitening.whitened(table(spark, [*vectors, *odd_vectors(12)]).repartition(5)).collect()
    x = np.floor(1024 * np.array([v for _, v in vectors])).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    deviation = {i: int(d) for (i, _), d in zip(vectors, ((n * x - total) ** 2).sum(axis=1)) if i != 7}
    assert all(r.deviation == deviation[r.vec_id] for r in rows if r.vec_id != 7)
    for k in range(8):
        made = {r.vec_id: r.whitened for r in rows if r.component == k + 1 and r.vec_id != 7}
        expected = {i: v for (i, _), v in zip(vectors, (x - total / n) @ axes[:, k] / np.sqrt(values[k])) if i != 7}
        sign = np.sign(made[0] * expected[0])
        assert all(abs(made[i] - sign * expected[i]) < 1e-8 for i in expected)
        assert all(abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9 for r in rows if r.component == k + 1)
    assert max(r.identity_error for r in rows) < 1e-10


def test_large_entries_stay_exact(spark):
    vectors = [(0, [1e9, 0.0]), (1, [-1e9, 1.0]), (2, [0.5, 3e5]), (3, [1e30, 0.0])]
    rows = whitening.whitened(table(spark, vectors)).collect()
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in vectors[:3]]
    total = [sum(c) for c in zip(*x)]
    exact = {i: sum((3 * c - t) ** 2 for c, t in zip(v, total)) for i, v in enumerate(x)}
    assert {r.vec_id: r.deviation for r in rows} == {i: v if v < 1 << 63 else None for i, v in exact.items()}


def test_nothing_to_whiten(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, odd_vectors(1)[:5])).count() == 0
    assert whitening.whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def nearest(vectors, query, most=5):
    u = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    others = sorted((round(-float(u[i] @ u[query]), 12), i) for i in u if i != query)
    return [(i, -s) for s, i in others[:most]]


def test_neighbours(spark):
    """A third of the rows are copies of one vector; every hundredth row asks."""
    vectors = dict(enumerate(random_vectors(1500, 10, 1)))
    vectors |= {i: vectors[0] for i in range(0, 1500, 3)}
    rows = neighbours.nearest_neighbours(
        table(spark, [*vectors.items(), *odd_vectors(10), (9907, [0.0] * 10)]), F.col("vec_id") % 100 == 0).collect()
    found, hits = {}, 0
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 100))
    for query, near in found.items():
        expected = nearest(vectors, query)
        assert len(near) == 5 and query not in dict(near)
        hits += len({i for i, _ in near} & {i for i, _ in expected})
        if query % 3 == 0:
            assert [i for i, _ in near] == [i for i in range(0, 30, 3) if i != query][:5]
    assert hits >= 0.95 * 5 * len(found)


def test_a_group_answers_each_asking_group_with_one_row():
    vectors = np.arange(12, dtype=np.float32).reshape(4, 3)
    known = pa.table({"other": pa.array([7, 3, 9, 1]), "vector": pa.array(neighbours.packed(vectors), pa.binary()),
                      "limit": pa.array([0.7, 0.3, 0.9, 0.1], pa.float32()), "home": pa.array([0] * 4)})
    asked = pa.table({"home": pa.array([0, 0]), "group": pa.array([5, 6]), "others": pa.array([[9, 1, 7], [3]], pa.list_(pa.int64()))})
    sent = neighbours.sent_vectors(asked, known).to_pylist()
    assert [(r["group"], r["others"]) for r in sent] == [(5, [9, 1, 7]), (6, [3])]
    assert np.allclose(sent[0]["limits"], [0.9, 0.1, 0.7])
    assert np.array_equal(np.frombuffer(sent[0]["vectors"], np.float16).reshape(3, 3), vectors[[2, 3, 0]])
    assert np.array_equal(np.frombuffer(sent[1]["vectors"], np.float16), vectors[1])


def test_few_neighbours(spark):
    few = {1: [1.0, 0.0], 2: [2.0, 0.1], 3: [0.0, -1.0]}
    rows = neighbours.nearest_neighbours(table(spark, [*few.items(), (4, [0.0, 0.0])]), F.lit(True)).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in rows} == {(q, k + 1, i) for q in few for k, (i, _) in enumerate(nearest(few, q))}
    assert all(abs(r.score - dict(nearest(few, r.query_id))[r.vec_id]) < 1e-9 for r in rows)
    for none in ([], odd_vectors(1)[:5], [(1, [1.0])]):
        assert neighbours.nearest_neighbours(table(spark, none), F.lit(True)).count() == 0


def test_registered_jobs(spark, data_dir):
    components = whitening.embedding_components(spark, f"{data_dir}/odd")
    assert components.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    usable = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect() if r.embedding}
    assert components.select("vec_id").distinct().count() == len(usable)
    near = neighbours.embedding_neighbours(spark, f"{data_dir}/odd").collect()
    expected = {q: {i for i, _ in nearest(usable, q)} for q in usable if q % 50 == 0}
    assert len(near) == 5 * len(expected)
    assert sum(r.vec_id in expected[r.query_id] for r in near) >= 0.9 * len(near)
