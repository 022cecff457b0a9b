"""Second moments of (features, label): every linear model's error from one pass.

The mean squared error of any linear model over a table depends only on the
means and the covariance of (x, y). Two native aggregate passes (means, then
centered cross-products) give those moments, so backtesting many model
versions or finding the least-squares floor never pairs rows with models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """n, feature means, label mean, feature covariance, feature-label covariance, label variance."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float

    def mse(self, weights: np.ndarray, intercept: float) -> float:
        bias = float(weights @ self.mean_x + intercept - self.mean_y)
        var = float(weights @ self.cov_xx @ weights - 2 * weights @ self.cov_xy + self.var_y)
        return max(var, 0.0) + bias * bias

    def least_squares_mse(self) -> float:
        """The smallest mean squared error over all weights and intercepts (no penalty)."""
        w, *_ = np.linalg.lstsq(self.cov_xx, self.cov_xy, rcond=None)
        resid = float(self.var_y - 2 * w @ self.cov_xy + w @ self.cov_xx @ w)
        return max(resid, 0.0)


def moments(df: DataFrame, features_col: str, label_col: str, n_features: int) -> Moments | None:
    """Moments of the rows of `df` (None when empty), from two aggregate passes."""
    x = [F.col(features_col).getItem(i) for i in range(n_features)]
    y = F.col(label_col)
    first = df.agg(F.count("*").alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
                   F.avg(y).alias("my")).first()
    n = int(first["n"])
    if n == 0:
        return None
    mx = np.array([float(first[f"m{i}"]) for i in range(n_features)])
    my = float(first["my"])
    cx = [v - F.lit(mx[i]) for i, v in enumerate(x)]
    cy = y - F.lit(my)
    aggs = []
    for i in range(n_features):
        for j in range(i, n_features):
            aggs.append(F.avg(cx[i] * cx[j]).alias(f"c{i}_{j}"))
        aggs.append(F.avg(cx[i] * cy).alias(f"xy{i}"))
    aggs.append(F.avg(cy * cy).alias("yy"))
    second = df.agg(*aggs).first()
    cov = np.zeros((n_features, n_features))
    for i in range(n_features):
        for j in range(i, n_features):
            cov[i, j] = cov[j, i] = float(second[f"c{i}_{j}"])
    cxy = np.array([float(second[f"xy{i}"]) for i in range(n_features)])
    return Moments(n, mx, my, cov, cxy, float(second["yy"]))


def moments_by_key(df: DataFrame, key_col: str, features_col: str, label_col: str, n_features: int) -> dict[object, Moments]:
    """Moments of each key's rows from one aggregate pass; the result grows with the number of keys alone."""
    v = [*[F.col(features_col).getItem(i) for i in range(n_features)], F.col(label_col)]
    pairs = [(i, j) for i in range(n_features + 1) for j in range(i, n_features + 1)]
    rows = df.groupBy(F.col(key_col).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in v]).alias("means"),
        F.array(*[F.covar_pop(v[i], v[j]) for i, j in pairs]).alias("products")).collect()
    out = {}
    for r in rows:
        cov = np.zeros((n_features + 1, n_features + 1))
        for (i, j), value in zip(pairs, r["products"]):
            cov[i, j] = cov[j, i] = value
        out[r["key"]] = Moments(r["n"], np.array(r["means"][:-1]), r["means"][-1], cov[:-1, :-1], cov[:-1, -1], float(cov[-1, -1]))
    return out


def rmse_expression(m: Moments, weights: Sequence[Column], intercept: Column) -> Column:
    """Native RMSE of the model (weights, intercept) given as columns, over the moment rows."""
    d = len(weights)
    bias = intercept - F.lit(m.mean_y)
    for i in range(d):
        bias = bias + weights[i] * F.lit(float(m.mean_x[i]))
    var = F.lit(m.var_y)
    for i in range(d):
        var = var - weights[i] * F.lit(2 * float(m.cov_xy[i]))
        for j in range(d):
            if m.cov_xx[i, j] != 0.0:
                var = var + weights[i] * weights[j] * F.lit(float(m.cov_xx[i, j]))
    return F.sqrt(F.greatest(var, F.lit(0.0)) + bias * bias)
