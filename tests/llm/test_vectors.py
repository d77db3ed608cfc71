"""Hard negatives and whitening against plain numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import hard_negatives as hn
from jobtide.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def table(spark, vectors, labels):
    """Rows of the embeddings table, with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, l, "clash", 7) for i, (v, l) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)


def made_up(rows=300, d=20, seed=3):
    """Invented vectors: copies, near copies, nulls, other lengths and entries that aren't finite among plain ones."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(rows, d)).astype(np.float32)
    vectors[50:90] = vectors[0]
    vectors[90:120] = vectors[1] + rng.normal(size=(30, d)).astype(np.float32) * 0.05
    out = vectors.tolist()
    out[7], out[8], out[9] = None, [math.nan] * d, [None, *out[9][1:]]
    out[10], out[11], out[12] = [math.inf, *out[10][1:]], [], [0.5] * (d + 1)
    labels = [None if i == 13 else int(x) for i, x in enumerate(rng.integers(0, 3, rows))]
    return out, labels, [i for i in range(rows) if i not in range(7, 13)]


def brute(vectors, labels, rows, every=10, k=5):
    rows = [i for i in rows if labels[i] is not None]
    q = {i: np.floor(256 * np.array(vectors[i], float)).astype(int) for i in rows}
    out = set()
    for a in (i for i in rows if i % every == 0):
        ranked = sorted((-int(q[a] @ q[i]), i) for i in rows if i != a)
        for s, p in [x for x in ranked if labels[x[1]] == labels[a]][:k]:
            found = [x for x in ranked if labels[x[1]] != labels[a] and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out |= {(a, p, r, i, -s, -t) for r, (t, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives_equal_scoring_every_pair(spark, monkeypatch, block):
    vectors, labels, rows = made_up()
    monkeypatch.setattr(hn, "ANCHORS_A_BLOCK", block)
    found = hn.hard_negatives(table(spark, vectors, labels).repartition(5), F.expr("id % 10 = 0")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(vectors, labels, rows)


def test_no_score_lies_outside_its_interval():
    rng = np.random.default_rng(5)
    for d in (3, 64, 130):
        a, b = (np.floor(256 * rng.normal(size=(40, d))) for _ in range(2))
        b[0] = 0
        turn = hn.rotation(d)
        low, high = hn.intervals(hn.encode(a, turn), hn.encode(b, turn), d)
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    vectors, labels, rows = made_up()
    out = {r.id: r for r in whitening.whitened(table(spark, vectors, labels).repartition(5), components=4, scale=1024, offset=100_000).collect()}
    assert sorted(out) == rows
    x = np.array([np.floor(1024 * np.array(vectors[i], float)).astype(int) + 100_000 for i in rows])
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    assert [int(out[i].deviation) for i in rows] == (apart ** 2).sum(axis=1).tolist() and out[0].n == n
    variances, axes = np.linalg.eigh(apart.T @ (apart / n ** 3))
    expected = (apart / n) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.array([out[i].whitened for i in rows])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-9)
    assert np.allclose(out[0].explained, variances[::-1][:4] / variances.sum()) and out[0].identity_error < 1e-9


def test_vectors_that_vary_in_few_directions(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(20)]
    flat = whitening.whitened(table(spark, line, [0] * 20)).collect()
    assert all(len(r.whitened) == len(r.explained) == 1 for r in flat) and flat[0].identity_error < 1e-9
    assert [list(r.whitened) for r in whitening.whitened(table(spark, [[1.0, 2.0]] * 3, [0] * 3)).collect()] == [[]] * 3


def test_tables_without_usable_vectors(spark):
    for vectors in ([], [None, [math.nan]]):
        empty = table(spark, vectors, [1] * len(vectors))
        assert whitening.whitened(empty).count() == 0 and hn.hard_negatives(empty, F.expr("id % 10 = 0")).count() == 0


def test_whitened_embeddings_query(spark, data_dir):
    out = queries.whitened_embeddings(spark, f"{data_dir}/odd")
    assert dict(out.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
                                "whitened": "double", "explained": "double", "identity_error": "double"}
    rows = out.toPandas()
    assert set(rows.component) == set(range(1, 9)) and (rows.groupby("vec_id").size() == 8).all()
    assert rows.n.iloc[0] == rows.vec_id.nunique() and rows.identity_error.max() <= 1e-4
    assert np.allclose(rows.pivot(index="vec_id", columns="component", values="whitened").cov(ddof=0), np.eye(8), atol=1e-6)
