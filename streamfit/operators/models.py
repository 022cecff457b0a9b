"""Linear models as stored versions: loading one, and scoring with it natively."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array, linear_prediction
from streamfit.spec import DEFAULT_ALPHA, DEFAULT_ETA0, DEFAULT_POWER_T, VEHICLE, FeatureSpec

MODEL_COLUMNS = ("version", "query_id", "batch", "weights", "intercept", "rows_seen",
                 "eta0", "power_t", "alpha", "center", "scale")


@dataclass(frozen=True)
class StoredModel:
    """One model version: weights in feature order, settings and optional standardization."""

    version: int
    weights: tuple[float, ...]
    intercept: float
    rows_seen: int = 0
    eta0: float = DEFAULT_ETA0
    power_t: float = DEFAULT_POWER_T
    alpha: float = DEFAULT_ALPHA
    center: tuple[float, ...] | None = None
    scale: tuple[float, ...] | None = None
    query_id: str | None = None
    batch: int | None = None

    @classmethod
    def from_row(cls, r) -> StoredModel:
        d = r.asDict()
        return cls(version=int(d["version"]), weights=tuple(float(w) for w in d["weights"]),
                   intercept=float(d["intercept"]), rows_seen=int(d.get("rows_seen") or 0),
                   eta0=float(d.get("eta0", DEFAULT_ETA0)), power_t=float(d.get("power_t", DEFAULT_POWER_T)),
                   alpha=float(d.get("alpha", DEFAULT_ALPHA)),
                   center=None if d.get("center") is None else tuple(float(v) for v in d["center"]),
                   scale=None if d.get("scale") is None else tuple(float(v) for v in d["scale"]),
                   query_id=d.get("query_id"), batch=None if d.get("batch") is None else int(d["batch"]))

    @property
    def standardized(self) -> bool:
        return self.center is not None and self.scale is not None

    def features(self, spec: FeatureSpec = VEHICLE, prefix: str = "") -> Column:
        """The model's input vector: numeric features standardized when it stores center and scale."""
        if not self.standardized:
            return feature_array(spec, prefix=prefix)
        return feature_array(spec, F.array(*[F.lit(v) for v in self.center]),
                             F.array(*[F.lit(v) for v in self.scale]), prefix=prefix)

    def predict(self, spec: FeatureSpec = VEHICLE, x: Column | None = None) -> Column:
        """w . x + b as a native expression, not clamped."""
        x = self.features(spec) if x is None else x
        return linear_prediction(x, self.weights, self.intercept, spec.n_features)


def latest_version(versions: DataFrame) -> StoredModel | None:
    """The row with the highest version (commit order), or None for an empty store."""
    rows = versions.orderBy(F.desc("version")).limit(1).collect()
    return StoredModel.from_row(rows[0]) if rows else None


def require_latest(versions: DataFrame) -> StoredModel:
    model = latest_version(versions)
    if model is None:
        raise RuntimeError("the model store holds no version; train a model first")
    return model


def raw_space_weights(spec: FeatureSpec = VEHICLE) -> tuple[list[Column], Column]:
    """Per-row stored weights mapped to raw (unstandardized) feature space.

    For (x - c) / s inputs, w' = w / s on numeric features and
    b' = b - sum(w * c / s); without center and scale the weights are unchanged.
    Returns the ten weight columns and the intercept column.
    """
    has = F.col("center").isNotNull() & F.col("scale").isNotNull()
    w = [F.col("weights").getItem(i) for i in range(spec.n_features)]
    out = []
    shift = F.lit(0.0)
    for i in range(spec.n_features):
        if i < len(spec.numeric):
            c = F.col("center").getItem(i)
            s = F.col("scale").getItem(i)
            out.append(F.when(has, w[i] / s).otherwise(w[i]))
            shift = shift + F.when(has, w[i] * c / s).otherwise(F.lit(0.0))
        else:
            out.append(w[i])
    return out, F.col("intercept") - shift


def predict(df: DataFrame, model: StoredModel, spec: FeatureSpec = VEHICLE, features_col: str | None = None,
            out: str = "prediction") -> DataFrame:
    """Add the model's prediction to every row, from the record fields or a feature array column."""
    x = None if features_col is None else F.col(features_col)
    return df.withColumn(out, model.predict(spec, x))
