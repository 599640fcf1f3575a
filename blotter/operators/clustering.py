"""K-means hotspots of incident positions (Lloyd's algorithm on DataFrames).

Equal positions are first joined into one weighted position, which loses nothing
and makes every pass shorter.  A pass is one distributed job: tasks assign Arrow
batches of positions to their nearest centre with numpy and fold them to k rows of
sums, which Spark adds.  Only k rows reach the driver, which computes the next
centres.  Passes go on until the centres stop moving.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import is_located
from blotter.operators.relational import checkpoint_table

# Centres closer than this between passes (degrees) count as converged.
CONVERGED_DEGREES = 1e-9


def _squared_distance(centres: list[tuple[float, float]]) -> Column:
    """Squared distance of a position to its nearest centre."""
    x, y = F.col("x"), F.col("y")
    each = [(x - F.lit(a)) * (x - F.lit(a)) + (y - F.lit(b)) * (y - F.lit(b)) for a, b in centres]
    return each[0] if len(each) == 1 else F.least(*each)


def _starting_centres(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """k positions drawn one by one, each likelier the more points lie far from those before.

    A position's key is an exponential draw over its weight; the smallest key of all is a
    draw in proportion to the weights.  Fewer than k distinct positions give fewer centres.
    """
    centres: list[tuple[float, float]] = []
    for turn in range(k):
        draw = (F.pmod(F.xxhash64("x", "y", F.lit(seed + turn)), F.lit(1 << 30)) + 1) / ((1 << 30) + 1)
        weight = F.col("n") * (_squared_distance(centres) if centres else F.lit(1.0))
        best = (
            points.where(weight > 0)
            .agg(F.min(F.struct((-F.log(draw) / weight).alias("key"), "x", "y")).alias("best"))
            .first()["best"]
        )
        if best is None:
            break
        centres.append((best["x"], best["y"]))
    return centres


def _assign(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Nearest centre of each point (squared Euclidean distance, ties to the lower index)."""
    d = (x[:, None] - centres[None, :, 0]) * (x[:, None] - centres[None, :, 0]) + (
        y[:, None] - centres[None, :, 1]
    ) * (y[:, None] - centres[None, :, 1])
    return d.argmin(axis=1)


def _fold_partition(centres: np.ndarray):
    """Per-partition fold: weighted sums of x and y and weights per nearest centre."""
    k = len(centres)

    def fold(batches):
        sums = np.zeros((3, k))
        for b in batches:
            x, y, n = (b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(3))
            label = _assign(x, y, centres)
            for i, values in enumerate((x * n, y * n, n)):
                sums[i] += np.bincount(label, weights=values, minlength=k)
        yield pa.RecordBatch.from_pydict(
            {"cluster": np.arange(k, dtype=np.int32), "sx": sums[0], "sy": sums[1], "n": sums[2]}
        )

    return fold


def _cluster_means(points: DataFrame, centres: list[tuple[float, float]]) -> list[tuple[float, float, int]]:
    """One pass: (mean x, mean y, points) per nearest centre; an empty one keeps its place."""
    partial = points.select("x", "y", "n").mapInArrow(
        _fold_partition(np.array(centres, dtype=float)), "cluster int, sx double, sy double, n double"
    )
    rows = partial.groupBy("cluster").agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n"))
    means = [(x, y, 0) for x, y in centres]
    for r in rows.collect():
        if r["n"]:
            means[r["cluster"]] = (r["sx"] / r["n"], r["sy"] / r["n"], int(r["n"]))
    return means


def kmeans(
    df: DataFrame,
    k: int = 8,
    *,
    lat: str = "latitude",
    lng: str = "longitude",
    max_passes: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Converged k-means clusters of located positions: cluster, latitude, longitude, n.

    Every point belongs to its nearest centre and each centre is the mean of its
    points.  A cluster that loses all points restarts at the position farthest from
    every centre, so there are k clusters whenever there are k distinct positions.
    Raises ``RuntimeError`` if the centres still move after ``max_passes``.
    """
    spark = df.sparkSession
    located = df.where(is_located(lat, lng)).select(F.col(lat).alias("x"), F.col(lng).alias("y"))
    points = checkpoint_table(located.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))).cache()
    try:
        centres = _starting_centres(points, k, seed)
        for _ in range(max_passes if centres else 0):
            means = _cluster_means(points, centres)
            new = [(x, y) for x, y, _ in means]
            empty = [i for i, mean in enumerate(means) if not mean[2]]
            if empty:
                far = points.select(_squared_distance(new).alias("far"), "x", "y")
                best = far.agg(F.max(F.struct("far", "x", "y")).alias("best")).first()["best"]
                new[empty[0]] = (best["x"], best["y"])
            moved = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(new, centres))
            if not empty and moved <= CONVERGED_DEGREES:
                break
            centres = new
        else:
            if centres:
                raise RuntimeError(f"k-means did not converge in {max_passes} passes")
            means = []
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [(i, x, y, n) for i, (x, y, n) in enumerate(means)],
        "cluster int, latitude double, longitude double, n bigint",
    )
