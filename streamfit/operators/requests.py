"""Prediction requests: defaults, input domains, one-hot encoding and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfit.functions.formatting import format_prediction
from streamfit.functions.linalg import linear_prediction
from streamfit.spec import VEHICLE, FeatureSpec


def fill_defaults(requests: DataFrame, spec: FeatureSpec = VEHICLE, keep=("request_id",)) -> DataFrame:
    """Every input left untouched (null) takes its form default; other values stay exact."""
    cols = [F.coalesce(F.col(n), F.lit(float(d))).alias(n) for n, d in zip(spec.numeric, spec.numeric_defaults)]
    cols.append(F.coalesce(F.col(spec.category_input), F.lit(spec.default_category)).alias(spec.category_input))
    return requests.select(*keep, *cols)


def violations(spec: FeatureSpec = VEHICLE) -> Column:
    """Names of violated inputs, in input order: inclusive ranges, whole counts, known codes.

    NaN violates its domain; codes must match exactly (case and white space count).
    """
    checks = []
    for n, (lo, hi) in zip(spec.numeric, spec.numeric_bounds):
        x = F.col(n)
        ok = ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi))
        if n in spec.integral:
            ok = ok & (x == F.floor(x))
        checks.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(n)))
    cat = F.col(spec.category_input)
    checks.append(F.when(~F.coalesce(cat.isin(*spec.categories), F.lit(False)), F.lit(spec.category_input)))
    return F.array_compact(F.array(*checks))


def one_hot(spec: FeatureSpec = VEHICLE) -> list[Column]:
    """One flag per category, none dropped: true exactly when the code matches."""
    cat = F.col(spec.category_input)
    return [F.coalesce(cat == F.lit(code), F.lit(False)).alias(flag)
            for code, flag in zip(spec.categories, spec.flags)]


def validated(requests: DataFrame, spec: FeatureSpec = VEHICLE, keep=("request_id",)) -> DataFrame:
    """Filled requests with `violations` and `valid`."""
    filled = fill_defaults(requests, spec, keep)
    return filled.withColumn("violations", violations(spec)).withColumn(
        "valid", F.size("violations") == 0)


def encoded(requests: DataFrame, spec: FeatureSpec = VEHICLE, keep=("request_id",)) -> DataFrame:
    """Validated requests with the five model flags."""
    return validated(requests, spec, keep).select("*", *one_hot(spec))


def score_encoded(df: DataFrame, x: Column, weights, intercept, n: int) -> DataFrame:
    """Add prediction (null for invalid requests) and its display text."""
    pred = F.when(F.col("valid"), linear_prediction(x, weights, intercept, n))
    return df.withColumn("prediction", pred).withColumn(
        "prediction_text", F.when(F.col("valid"), format_prediction(F.col("prediction"))))
