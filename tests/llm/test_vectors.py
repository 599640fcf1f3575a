"""Clusters and whitening of vectors, against brute force on small rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from blotter.llm import clusters, queries, whitening

VECTOR = "vec_id long, vector array<long>, nearest string"


def _frame(spark, ids, points):
    rows = [(i, [int(x) for x in point], "taken") for i, point in zip(ids, points)]
    return spark.createDataFrame(rows, VECTOR)


def _by_hand(ids, points, k, rounds, seed):
    """Centroids by plain distances to each of them."""
    drawn = sorted((sha256(f"{seed}:{i}".encode()).hexdigest(), list(point)) for i, point in zip(ids, points))
    centroids = np.array([point for _, point in drawn[:k]])
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        own = nearest()
        for n in range(len(centroids)):
            if (own == n).any():
                centroids[n] = points[own == n].sum(axis=0) // (own == n).sum()
    return centroids


@pytest.mark.parametrize(("rows", "k", "values"), [(300, 7, 3), (300, 16, 50), (4, 16, 9)])
def test_clusters_match_plain_distances(spark, rows, k, values):
    rng = np.random.default_rng(rows + k)
    points = rng.integers(-values, values + 1, (rows, 5))  # few values, so distances tie
    points[rows // 2 :: 5] = points[0]  # repeated rows
    df = _frame(spark, range(rows), points).repartition(3)
    centroids = clusters.fit_centroids(df, k=k, rounds=3)
    assert centroids.tolist() == _by_hand(range(rows), points, k, 3, 1).tolist()
    apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
    found = clusters.with_nearest_centroid(df, centroids)
    assert found.columns == df.columns
    assert {r["vec_id"]: tuple(r["nearest"]) for r in found.collect()} == {
        i: (int(row.argmin()), int(row.min())) for i, row in enumerate(apart)
    }


def test_clusters_of_an_empty_table(spark):
    df = _frame(spark, [], [])
    centroids = clusters.fit_centroids(df)
    assert len(centroids) == 0
    assert clusters.with_nearest_centroid(df, centroids).count() == 0


def _directions(points):
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(points))
    return centred, values[::-1], vectors[:, ::-1]


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(3)
    points = np.rint(rng.standard_normal((400, 12)) * np.geomspace(1000, 20, 12) @ rng.standard_normal((12, 12)))
    df = _frame(spark, range(400), points + 1_000_000).repartition(3)
    found = whitening.fit_whitening(df, components=5)
    centred, values, vectors = _directions(points)
    assert np.allclose(found.variances, values[:5], rtol=1e-12)
    assert np.isclose(found.total_variance, values.sum())
    rows = {r["vec_id"]: r["nearest"] for r in whitening.with_whitened(df, found, into="nearest").collect()}
    projected = centred @ vectors[:, :5] / np.sqrt(values[:5])
    own = np.array([rows[i] for i in range(400)])
    assert np.allclose(own * np.sign((own * projected).sum(axis=0)), projected, atol=1e-9)
    assert whitening.identity_error(df, found) < 1e-12


def test_whitening_leaves_out_directions_without_variance(spark):
    """Equal variances and constant or repeated components end the search early; it starts anew."""
    corners = np.array([[x, y, 5, x, 0] for x in (-4, 4) for y in (-4, 4)] * 3)
    found = whitening.fit_whitening(_frame(spark, range(12), corners))
    assert np.allclose(found.variances, [32, 16])
    equal = np.vstack([np.eye(6), -np.eye(6)]) * 3
    assert np.allclose(whitening.fit_whitening(_frame(spark, range(12), equal)).variances, 1.5)
    same = _frame(spark, range(3), np.ones((3, 4)))
    found = whitening.fit_whitening(same)
    assert len(found.variances) == 0 and whitening.identity_error(same, found) == 0
    assert [r["nearest"] for r in whitening.with_whitened(same, found, into="nearest").collect()] == [[]] * 3
    assert whitening.fit_whitening(same.limit(0)) is None


def test_tables_of_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.uniform(-1, 1, 64)] for _ in range(70)]
    odd = [None, [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows = list(enumerate(vectors + odd))
    schema = "vec_id long, embedding array<double>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    spark.createDataFrame(rows[70:], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")

    whole = np.floor(np.array(vectors) * 64).astype(int)
    centroids = _by_hand(range(70), whole, 16, 3, 1)
    apart = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    own = apart.argmin(axis=1)
    found = queries.vector_clusters(spark, f"{tmp_path}/some")
    assert {tuple(r) for r in found.collect()} == {
        (
            i,
            int(own[i]),
            int(apart[i].min()),
            int(apart.min(axis=1)[own == own[i]].sum()),
            int(apart.min(axis=1).sum()),
            sha256(",".join(map(str, centroids[own[i]].tolist())).encode()).hexdigest(),
        )
        for i in range(70)
    }

    rows = queries.whitened_vectors(spark, f"{tmp_path}/some").collect()
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(i, c) for i in range(70) for c in range(1, 33)]
    deviation = ((70 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == 70 for r in rows)
    _, values, _ = _directions(whole)
    assert all(np.isclose(r["explained"], values[r["component"] - 1] / values.sum()) for r in rows)
    assert rows[0]["identity_error"] < 1e-9

    for query, full in ((queries.vector_clusters, found), (queries.whitened_vectors, None)):
        empty = query(spark, f"{tmp_path}/none")
        assert empty.count() == 0
        assert full is None or empty.dtypes == full.dtypes
