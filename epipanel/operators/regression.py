"""Linear least squares and correlation from sums that Spark gathers.

A fit needs only counts, means and products of deviations, so each group of rows
becomes one small row, whatever its size; groups are merged and solved afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count and means of some variables, and the sums of products of their deviations from the means."""

    count: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        if not self.count or not other.count:
            return self if self.count else other
        apart = other.means - self.means
        products = self.products + other.products + np.outer(apart, apart) * (self.count * other.count / count)
        return Moments(count, self.means + apart * (other.count / count), products)


def moments(df: DataFrame, variables: Sequence[str], by: str | None = None) -> dict[object, Moments]:
    """Moments of the rows of each value of ``by``, a column of few values (of all rows, under None, without it).

    Rows with a NULL in any of the variables are left out.
    """
    known = df.dropna(subset=list(variables))
    size = len(variables)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = known.groupBy(*([by] if by else [])).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(v) for v in variables]).alias("means"),
        F.array(*[F.covar_pop(variables[i], variables[j]) for i, j in pairs]).alias("covariances"),
    )
    found = {}
    for row in sums.filter("n > 0").collect():
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["covariances"], strict=True):
            products[i, j] = products[j, i] = value * row["n"]
        found[row[by] if by else None] = Moments(row["n"], np.array(row["means"], dtype=float), products)
    return found


@dataclass(frozen=True)
class LinearModel:
    """``target_mean + sum(coefficient * (feature - feature_mean))``.

    ``unique`` is false where other coefficients fit as well; these are then the
    smallest ones, in units of each feature's spread.
    """

    features: tuple[str, ...]
    feature_means: tuple[float, ...]
    coefficients: tuple[float, ...]
    target_mean: float
    unique: bool

    @property
    def intercept(self) -> float:
        return self.target_mean - sum(c * m for c, m in zip(self.coefficients, self.feature_means, strict=True))

    def predict(self) -> Column:
        value = F.lit(self.target_mean)
        for name, mean, coefficient in zip(self.features, self.feature_means, self.coefficients, strict=True):
            value = value + F.lit(coefficient) * (F.col(name) - F.lit(mean))
        return value


def least_squares(sums: Moments, features: Sequence[str], columns: Sequence[int] | None = None) -> LinearModel:
    """Fit the last variable of ``sums`` on the others, or on those at ``columns``, with an intercept and no penalty.

    Features are scaled to equal spread before solving, so their units do not matter.
    """
    used = list(range(len(features)) if columns is None else columns)
    spread = np.sqrt(np.diag(sums.products)[used])
    scale = np.where(spread > 0, spread, 1.0)
    within = sums.products[np.ix_(used, used)] / np.outer(scale, scale)
    solved, _, rank, _ = np.linalg.lstsq(within, sums.products[used, -1] / scale, rcond=1e-12)
    return LinearModel(
        tuple(features[i] for i in used), tuple(sums.means[used].tolist()), tuple((solved / scale).tolist()),
        float(sums.means[-1]), bool(rank == len(used) and sums.count > len(used)),
    )


def correlation(x: str, y: str) -> Column:
    """Pearson correlation of two columns without NULLs; NULL below two rows or where one of them never varies."""
    share = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))
