"""Clusters of whole-number vectors, each vector with its nearest centroid.

Two centroids are parted by their bisector: an integer normal and a threshold, made once for
every pair.  A vector's nearest centroid is the winner of a tournament of linear sign tests,
one for each centroid but the first.  All numbers are whole, so nothing is rounded and reruns
agree on any number of tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.sums import total


class Bisectors:
    """Normals and thresholds of all pairs of centroids.

    Vector x is at least as close to centroid a as to b where
    2 (a - b) . x >= |a|^2 - |b|^2.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self.normals = 2 * (centroids[:, None] - centroids[None, :])
        self.thresholds = squares[:, None] - squares[None, :]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Number of every point's nearest centroid; of equally near ones the smallest."""
        leader = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[leader, rival])
            # The leader has the smaller number, so it also wins on the bisector itself.
            leader[side < self.thresholds[leader, rival]] = rival
        return leader

    def distances(self, points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Squared distance of every point to its centroid."""
        apart = points - self.centroids[nearest]
        return (apart * apart).sum(axis=1)


def first_centroids(vectors: DataFrame, k: int, key: str, vector: str, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded key hash is smallest, in the order of the hash."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.select(drawn.alias("drawn"), F.col(vector).alias("vector"))
    rows = first.orderBy(F.asc_nulls_last("drawn"), "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def fit_centroids(
    vectors: DataFrame, k: int = 16, rounds: int = 3, key: str = "vec_id", vector: str = "vector", seed: int = 1
) -> np.ndarray:
    """Centroids after ``rounds`` passes over all ``vectors``, one per row of the result.

    ``vector`` holds equally long arrays of whole numbers, none null; squared distances must
    stay below 2**63.  A pass assigns every vector and moves each centroid to the floor of
    its vectors' mean; one without vectors stays.  Repeated rows count as often as they
    occur.  With fewer than ``k`` vectors each is a centroid; without any there is none.
    ``vectors`` is read once a pass, so it should be a written table.
    """
    centroids = first_centroids(vectors, k, key, vector, seed)
    for _ in range(rounds if len(centroids) else 0):
        bisectors = Bisectors(centroids)

        def members(points: np.ndarray, bisectors: Bisectors = bisectors) -> np.ndarray:
            """Count and componentwise sum of every centroid's points."""
            nearest = bisectors.nearest(points)
            counted = np.column_stack([np.ones(len(points), np.int64), points])
            return np.stack([counted[nearest == n].sum(axis=0) for n in range(len(bisectors.centroids))])

        like = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        sums = total(vectors.select(vector), members, like)
        filled = sums[:, 0] > 0
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]
    return centroids


def with_nearest_centroid(
    df: DataFrame, centroids: np.ndarray, vector: str = "vector", into: str = "nearest"
) -> DataFrame:
    """Append struct ``into``: number of the nearest centroid and the squared distance to it.

    ``centroids`` has one row at least, unless ``df`` is empty.
    """

    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"cluster": [], "distance": []}, dtype="int64")
        bisectors = Bisectors(centroids)
        points = np.stack(vectors.to_list())
        nearest = bisectors.nearest(points)
        return pd.DataFrame({"cluster": nearest, "distance": bisectors.distances(points, nearest)})

    return df.withColumn(into, assign(F.col(vector)))
