"""Hard negatives and clustering against brute force, on rows made here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from stockcount.llm import centroids, negatives

VECTORS = "vec_id long, label int, vector array<long>"
EMBEDDINGS = "vec_id long, embedding array<float>, label int, note string"


def points(seed, n, dims=6, labels=3):
    """Vectors around a few centres, with near copies, exact copies and a zero vector."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-90, 90, (4, dims))
    x = centres[rng.integers(0, 4, n)] + rng.integers(-40, 40, (n, dims))
    x[n // 2:n // 2 + 5], x[3] = x[0], 0
    return [(i, int(rng.integers(0, labels)) if i % 3 else 0, v.tolist()) for i, v in enumerate(x)]


def brute_negatives(rows, anchors, k, n, low, high):
    out = []
    for a, label, v in anchors:
        scores = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows)
        positives = [(s, i) for s, i, other in scores if other == label and i != a][:k]
        for s, i in positives:
            inside = [(t, j) for t, j, other in scores if other != label and low * -s <= 100 * -t <= high * -s][:n]
            out += [(a, i, rank + 1, j, -s, -t) for rank, (t, j) in enumerate(inside)]
    return sorted(out)


@pytest.mark.parametrize("block", [negatives.BLOCK, 37])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS", block)
    rows = points(1, 400)
    table = spark.createDataFrame(rows, VECTORS)
    got = negatives.hard_negatives(table, table.where("vec_id % 9 = 0"), positives=3, negatives=4, low=20, high=95)
    want = brute_negatives(rows, [r for r in rows if r[0] % 9 == 0], 3, 4, 20, 95)
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == want


def test_score_bounds_hold_every_product():
    rng = np.random.default_rng(2)
    x = np.vstack([rng.integers(-300, 300, (200, 8)), np.zeros((1, 8)), np.full((2, 8), 7)]).astype(float)
    directions = x[:5] / np.linalg.norm(x[:5], axis=1)[:, None]
    norms = np.linalg.norm(x, axis=1)
    angles = np.arccos(np.clip(x @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))
    for i in range(len(x)):
        lowest, highest = negatives.score_bounds(norms[i], angles[i], norms, angles)
        assert (lowest <= x @ x[i]).all() and (x @ x[i] <= highest).all()


def test_hard_negatives_skip_unusable_rows(spark):
    rows = [(1, 0, [3, 0]), (2, 0, [3, 0]), (3, 1, [2, 0]), (3, 1, [2, 0]), (4, None, [2, 0]), (5, 1, None), (6, 1, [2]), (None, 1, [2, 0])]
    table = spark.createDataFrame(rows, VECTORS)
    got = negatives.hard_negatives(table, table.where("vec_id = 1"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, 3, 9, 6), (1, 2, 2, 3, 9, 6)]
    assert negatives.hard_negatives(table.limit(0), table.limit(0)).collect() == []


@pytest.mark.parametrize("count", [1, 2, 9, 60])
def test_nearest_centroid_equals_all_distances(count):
    rng = np.random.default_rng(count)
    x, c = rng.integers(-20, 20, (500, 5)), rng.integers(-20, 20, (count, 5))
    c[-1] = c[0]  # equal centroids: the smaller number wins
    x[:count] = c
    every = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    number, distance = centroids.nearest_centroids(x, c)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clustered_embeddings_equal_plain_lloyd(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)).astype(np.float32)
    x[40:60] = x[0]
    odd = [(900, None, 1, None), (901, [1.0, None, 0.0, 0.0], 1, "x"), (902, [math.nan, 0.0, 0.0, 0.0], 1, "x"),
           (903, [math.inf, 0.0, 0.0, 0.0], 1, "x"), (904, [1.0], 1, "x"), (905, [], 1, "x")]
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(x)]
    spark.createDataFrame(rows + odd, EMBEDDINGS).write.parquet(str(tmp_path / "embeddings.parquet"))

    v = np.floor(1024 * x.astype(float)).astype(int)
    first = sorted(range(len(v)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    c = v[first]
    distances = lambda: ((v[:, None] - c[None]) ** 2).sum(axis=2)
    for _ in range(4):
        nearest = distances().argmin(axis=1)
        c = np.array([v[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c[i] for i in range(5)])
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    hashes = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c.tolist()]
    want = [(i, nearest[i], least[i], least[nearest == nearest[i]].sum(), least.sum(), hashes[nearest[i]]) for i in range(len(v))]
    got = centroids.clustered_embeddings(spark, str(tmp_path), clusters=5, rounds=4, dims=4)
    assert sorted(map(tuple, got.collect())) == want


def test_clustering_takes_small_tables_and_refuses_huge_numbers(spark, tmp_path):
    for name, rows in {"none": [], "two": [(1, [1.0], 0, ""), (1, [1.0], 0, ""), (None, [2.0], 0, "")], "huge": [(1, [1e9], 0, "")]}.items():
        spark.createDataFrame(rows, EMBEDDINGS).write.parquet(str(tmp_path / name / "embeddings.parquet"))
    run = lambda name: centroids.clustered_embeddings(spark, str(tmp_path / name), dims=1)
    assert run("none").collect() == []
    assert [(r.distance, r.inertia) for r in run("two").collect()] == [(0, 0)] * 3
    with pytest.raises(Exception, match="a vector has a component beyond"):
        run("huge")
