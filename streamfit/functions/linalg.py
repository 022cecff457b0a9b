"""Dense linear algebra over array columns, unrolled into native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfit.spec import VEHICLE, FeatureSpec


def feature_array(spec: FeatureSpec = VEHICLE, center: Column | None = None,
                  scale: Column | None = None, prefix: str = "") -> Column:
    """Pack the features in vector order as doubles; flags become 1.0 or 0.0.

    With `center` and `scale` (array columns over the numeric features, possibly
    null) each numeric feature becomes (x - center) / scale when both are set.
    """
    items = []
    for i, name in enumerate(spec.numeric):
        x = F.col(prefix + name).cast("double")
        if center is not None and scale is not None:
            std = (x - center.getItem(i)) / scale.getItem(i)
            x = F.when(center.isNotNull() & scale.isNotNull(), std).otherwise(x)
        items.append(x)
    for name in spec.flags:
        items.append(F.col(prefix + name).cast("double"))
    return F.array(*items)


def dot(x: Column, weights: Column | Sequence[float], n: int) -> Column:
    """Sum of x[i] * w[i] for i < n; `weights` is an array column or numbers."""
    terms = []
    for i in range(n):
        w = F.lit(float(weights[i])) if not isinstance(weights, Column) else weights.getItem(i)
        terms.append(x.getItem(i) * w)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def linear_prediction(x: Column, weights: Column | Sequence[float],
                      intercept: Column | float, n: int) -> Column:
    """w . x + b, not clamped."""
    b = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    return dot(x, weights, n) + b


def all_finite(values: Sequence[Column]) -> Column:
    """True when no value is NaN or infinite (nulls give null)."""
    inf = F.lit(float("inf"))
    cond = None
    for v in values:
        c = ~F.isnan(v) & (F.abs(v) != inf)
        cond = c if cond is None else cond & c
    return cond


def to_dense(vector: Column) -> Column:
    """An ML vector column (dense or sparse) as an array of doubles."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(vector)
