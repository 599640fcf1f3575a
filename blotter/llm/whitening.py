"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

With X the table of centred vectors, the method alternates the products X v and X' u.  It
turns X into a small bidiagonal table whose singular values and vectors give the components
and deviations of X.  Both products of a step come from one pass over the vectors.

The left vectors u have one entry per row of the data.  They are never stored: each is X m
for a short vector m, so a task computes the entries of its own rows.  Every new u and v is
made orthogonal to all earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.sums import total

NEGLIGIBLE = 1e-13


@dataclass(frozen=True)
class Centre:
    """Count and exact sum of all vectors."""

    n: int
    sums: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean; the difference is taken in whole numbers, then divided."""
        return (self.n * points - self.sums) / self.n


@dataclass(frozen=True)
class Whitening:
    """Mean, unit components (columns), their variances, falling, and the total variance."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Projections of centred points on the components, each with variance one."""
        return self.centre.centred(points) @ (self.components / np.sqrt(self.variances))


def orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the orthonormal columns of ``others``."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector


def singular_directions(vectors: DataFrame, centre: Centre, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of the centred vectors and their right vectors.

    Takes as many steps as the wanted ones need to settle, at most one per dimension.  Of
    directions that vary exactly alike, some can be missed if it settles before that.
    """
    width = len(centre.sums)
    draws = np.random.default_rng(1)
    right = np.zeros((width, 0))  # v of each step
    maps = np.zeros((width, 0))  # m of each step: u = X m
    back = np.zeros((width, 0))  # X' u of each step
    small = np.zeros((0, 0))
    v, beta = draws.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    while True:
        step = right.shape[1]
        m = v - beta * maps[:, -1] if step else v

        def products(points: np.ndarray, m: np.ndarray = m) -> np.ndarray:
            """X' u and u . u for u = X m."""
            rows = centre.centred(points)
            u = rows @ m
            return np.append(u @ rows, u @ u)

        *onward, square = total(vectors, products, np.zeros(width + 1))
        along = onward @ maps  # products of u with all earlier left vectors
        m, onward = m - maps @ along, onward - back @ along
        alpha = np.sqrt(max(square - along @ along, 0.0))
        largest = max(alpha, np.abs(small).max(initial=0.0))
        if alpha <= NEGLIGIBLE * largest or alpha == 0:
            alpha, m, onward = 0.0, np.zeros(width), np.zeros(width)
        else:
            m, onward = m / alpha, onward / alpha
        small = np.pad(small, (0, 1))
        small[-1, -1] = alpha
        if step:
            small[-2, -1] = beta
        right, maps, back = (np.column_stack(pair) for pair in ((right, v), (maps, m), (back, onward)))
        left, values, turned = np.linalg.svd(small)
        v = orthogonal(onward, right)
        beta = float(np.linalg.norm(v))
        settled = step + 1 >= wanted and (beta * np.abs(left[-1, :wanted]) <= 1e-16 * values[0]).all()
        if step + 1 == width or (settled and beta > NEGLIGIBLE * largest):
            return values[:wanted], right @ turned[:wanted].T
        if beta <= NEGLIGIBLE * largest:
            # These directions are closed in themselves; others may follow from a new start.
            v, beta = orthogonal(draws.standard_normal(width), right), 0.0
            v /= np.linalg.norm(v)
        else:
            v /= beta


def fit_whitening(vectors: DataFrame, components: int = 32, vector: str = "vector") -> Whitening | None:
    """Whitening by the directions in which ``vectors`` vary most; None without any vector.

    ``vector`` holds equally long arrays of whole numbers, none null; their sums must stay
    below 2**63.  Repeated rows count as often as they occur.  Directions without variance
    are left out, so there can be fewer than ``components``, or none where all vectors are
    equal.  ``vectors`` is read once a step, so it should be a written table.
    """
    first = vectors.select(F.size(vector)).first()
    if first is None:
        return None
    rows = vectors.select(vector)
    counted = total(
        rows,
        lambda points: np.append(points.sum(axis=0), len(points)),
        np.zeros(first[0] + 1, np.int64),
    )
    centre = Centre(int(counted[-1]), counted[:-1])
    squares = total(rows, lambda points: np.array([np.square(centre.centred(points)).sum()]), np.zeros(1))
    if not squares[0]:
        return Whitening(centre, np.zeros((first[0], 0)), np.zeros(0), 0.0)
    values, directions = singular_directions(rows, centre, min(components, first[0]))
    varied = values > 1e-10 * values[0]
    return Whitening(centre, directions[:, varied], values[varied] ** 2 / centre.n, squares[0] / centre.n)


def with_whitened(df: DataFrame, whitening: Whitening, vector: str = "vector", into: str = "whitened") -> DataFrame:
    """Append array ``into``: the vector's projection on every component, over its deviation."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series([*whitening.apply(np.stack(vectors.to_list()))] if len(vectors) else [], dtype=object)

    return df.withColumn(into, project(F.col(vector)))


def identity_error(vectors: DataFrame, whitening: Whitening, vector: str = "vector") -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    width = len(whitening.variances)

    def moments(points: np.ndarray) -> np.ndarray:
        rows = whitening.apply(points)
        return np.vstack([rows.T @ rows, rows.sum(axis=0)])

    sums = total(vectors.select(vector), moments, np.zeros((width + 1, width))) / whitening.centre.n
    covariance = sums[:-1] - np.outer(sums[-1], sums[-1])
    return float(np.abs(covariance - np.eye(width)).max(initial=0.0))
