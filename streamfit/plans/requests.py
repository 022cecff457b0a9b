"""Jobs over prediction requests: defaults, validation, encoding and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array
from streamfit.operators.asof import asof_key
from streamfit.operators.distributions import compare_distributions
from streamfit.operators.models import StoredModel, require_latest
from streamfit.operators.neighbours import nearest_neighbours
from streamfit.operators.records import fuel_type_of_flags
from streamfit.operators.requests import encoded, fill_defaults, one_hot, score_encoded, validated
from streamfit.plans.history import history_training_rows
from streamfit.plans.topic import topic_training_rows
from streamfit.sources.tables import read_table
from streamfit.spec import VEHICLE, FeatureSpec

REQUESTS_TABLE = "score_requests"
STORE_TABLE = "model_versions"


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REQUESTS_TABLE)


def fill_request_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Every untouched (null) request input replaced by its form default."""
    return fill_defaults(requests(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Violated input names per request (input order) and whether it is valid."""
    return validated(requests(spark, root)).select("request_id", "violations", "valid")


def one_hot_fuel_type(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """The five fuel-type flags of each filled request, no level dropped."""
    return fill_defaults(requests(spark, root), spec).select("request_id", *one_hot(spec))


def validation_violation_summary(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Requests violating each input domain, one row per input (zero counts included)."""
    v = validated(requests(spark, root), spec)
    counts = v.agg(*[F.sum(F.array_contains("violations", n).cast("long")).alias(n)
                     for n in spec.request_inputs])
    items = F.explode(F.array(*[F.struct(F.lit(n).alias("field"),
                                         F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_requests"))
                                for n in spec.request_inputs]))
    return counts.select(items.alias("s")).select("s.field", "s.n_requests")


def predict_requests_latest_model(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Score all requests with the latest stored model, as the form does.

    Inputs are filled, validated and one-hot encoded; invalid requests get a
    null prediction. The model is one row, so it enters the plan as literals.
    An empty store fails the job.
    """
    return score_requests(requests(spark, root), require_latest(read_table(spark, root, STORE_TABLE)), spec)


def score_requests(reqs: DataFrame, model: StoredModel, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Requests filled, validated, encoded and scored with one model."""
    enc = encoded(reqs, spec)
    scored = score_encoded(enc, model.features(spec), model.weights, model.intercept, spec.n_features)
    return scored.select("request_id", F.lit(model.version).cast("long").alias("model_version"),
                         "violations", "prediction", "prediction_text")


def score_requests_as_of_model(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Score each request with the model version current when it was submitted.

    The current version is the one with the latest commit at or before the
    submission (ties: higher version), found by an as-of lookup; its weights
    are then joined by version. Requests before any commit get nulls.
    """
    scored = score_as_of(requests(spark, root), read_table(spark, root, STORE_TABLE), "committed_at", spec)
    return scored.select("request_id", "model_version", "prediction")


def score_as_of(reqs: DataFrame, versions: DataFrame, valid_from: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Score each request with the version whose time `valid_from` is the latest at or before its submission."""
    matched = asof_key(reqs, "submitted_at", versions.select("version", valid_from), valid_from, "version", out_col="model_version")
    enc = encoded(matched, spec, keep=("request_id", "model_version"))
    models = versions.select(F.col("version").alias("model_version"), "weights", "intercept", "center", "scale")
    joined = enc.join(models, "model_version", "left")
    x = feature_array(spec, F.col("center"), F.col("scale"))
    scored = score_encoded(joined.withColumn("valid", F.col("valid") & F.col("weights").isNotNull()),
                           x, F.col("weights"), F.col("intercept"), spec.n_features)
    return scored.select("request_id", "model_version", "violations", "prediction")


def compare_requests_with_training_data(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """How far valid requests differ from the topic's training rows, feature by feature.

    A large distance means that the model is asked about vehicles unlike those it learned from.
    """
    asked = encoded(requests(spark, root), spec).filter("valid").select(feature_array(spec).alias("features"))
    learned = topic_training_rows(spark, root, (), spec).select(feature_array(spec).alias("features"))
    return compare_distributions(asked, learned, [*spec.numeric, *spec.flags]).withColumnsRenamed(
        {"n_left": "n_requests", "n_right": "n_training_rows", "left_mean": "request_mean", "right_mean": "training_mean"})


def compare_predictions_with_similar_vehicles(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Each valid request's prediction beside the measured CO2 of the five most similar vehicles of its fuel type, ties included.

    A prediction outside the range of what such vehicles emit is one to doubt. Requests that ask the same are compared once.
    """
    model = require_latest(read_table(spark, root, STORE_TABLE))
    asked = score_encoded(encoded(requests(spark, root), spec), model.features(spec), model.weights, model.intercept, spec.n_features).where("valid")
    vehicles = history_training_rows(spark, root, spec).select(*spec.measures, fuel_type_of_flags(spec).alias(spec.category_input)).distinct()
    inputs = [*spec.numeric, spec.category_input]
    similar = nearest_neighbours(asked, vehicles, kind=spec.category_input, coordinates=spec.numeric, value=spec.label, k=5)
    co2, n = F.array_sort(F.transform("neighbours", lambda v: v["value"])), F.size("neighbours")
    middle = (F.get(co2, F.floor((n - 1) / 2).cast("int")) + F.get(co2, F.floor(n / 2).cast("int"))) / 2
    facts = similar.select(*inputs, n.cast("long").alias("n_neighbours"), F.array_max(F.transform("neighbours", lambda v: v["distance"])).alias("max_distance"),
                           F.array_min(co2).alias("lowest_co2"), middle.alias("median_co2"), F.array_max(co2).alias("highest_co2"))
    return asked.join(facts, inputs).select("request_id", "prediction", "n_neighbours", "max_distance", "lowest_co2", "median_co2", "highest_co2")


def _filled_sql(spec: FeatureSpec = VEHICLE) -> str:
    cols = [f"coalesce({n}, {d}) AS {n}" for n, d in zip(spec.numeric, spec.numeric_defaults)]
    cols.append(f"coalesce({spec.category_input}, '{spec.default_category}') AS {spec.category_input}")
    return "SELECT request_id, submitted_at, " + ", ".join(cols) + " FROM score_requests"


def _violations_sql(spec: FeatureSpec = VEHICLE) -> str:
    items = []
    for n, (lo, hi) in zip(spec.numeric, spec.numeric_bounds):
        ok = f"(NOT isnan({n}) AND {n} >= {lo} AND {n} <= {hi}" + (f" AND {n} = floor({n}))" if n in spec.integral else ")")
        items.append(f"CASE WHEN {ok} THEN NULL ELSE '{n}' END")
    codes = ", ".join(f"'{c}'" for c in spec.categories)
    items.append(f"CASE WHEN {spec.category_input} IN ({codes}) THEN NULL ELSE '{spec.category_input}' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


# DuckDB: requests with defaults filled in.
FILL_REQUEST_DEFAULTS_SQL = ("SELECT request_id, " + ", ".join(VEHICLE.request_inputs)
                             + " FROM (" + _filled_sql() + ")")

# DuckDB: violated inputs per request.
VALIDATE_REQUESTS_SQL = (f"SELECT request_id, {_violations_sql()} AS violations, "
                         f"len({_violations_sql()}) = 0 AS valid FROM ({_filled_sql()})")

# DuckDB: the five fuel-type flags of each filled request.
ONE_HOT_FUEL_TYPE_SQL = ("SELECT request_id, " + ", ".join(
    f"fuel_type = '{c}' AS {f}" for c, f in zip(VEHICLE.categories, VEHICLE.flags)) + f" FROM ({_filled_sql()})")

# DuckDB: requests violating each input.
VALIDATION_VIOLATION_SUMMARY_SQL = (
    "WITH v AS (" + VALIDATE_REQUESTS_SQL + "), f AS (SELECT unnest(["
    + ", ".join(f"'{n}'" for n in VEHICLE.request_inputs) + "]) AS field) "
    "SELECT field, (SELECT count(*) FROM v WHERE list_contains(v.violations, f.field)) AS n_requests FROM f")


def _prediction_sql(alias: str = "m", spec: FeatureSpec = VEHICLE) -> str:
    terms = []
    for i, n in enumerate(spec.numeric):
        x = (f"CASE WHEN {alias}.center IS NOT NULL AND {alias}.scale IS NOT NULL "
             f"THEN ({n} - {alias}.center[{i + 1}]) / {alias}.scale[{i + 1}] ELSE {n} END")
        terms.append(f"{alias}.weights[{i + 1}] * ({x})")
    for i, c in enumerate(spec.categories):
        terms.append(f"{alias}.weights[{len(spec.numeric) + i + 1}] * (fuel_type = '{c}')::DOUBLE")
    return " + ".join(terms) + f" + {alias}.intercept"


# DuckDB: scoring with the latest stored model.
PREDICT_REQUESTS_LATEST_MODEL_SQL = (
    f"WITH m AS (SELECT * FROM model_versions ORDER BY version DESC LIMIT 1), r AS ({_filled_sql()}) "
    f"SELECT request_id, m.version AS model_version, {_violations_sql()} AS violations, "
    f"CASE WHEN len({_violations_sql()}) = 0 THEN {_prediction_sql()} END AS prediction, "
    f"CASE WHEN len({_violations_sql()}) = 0 THEN format('{{:.2f}}', {_prediction_sql()}) || ' g/km CO₂' END "
    f"AS prediction_text FROM r, m")

# DuckDB: scoring with the version current at submission (an ASOF join).
SCORE_REQUESTS_AS_OF_MODEL_SQL = (
    f"WITH r AS ({_filled_sql()}), v AS (SELECT * FROM model_versions), "
    "pick AS (SELECT r.request_id, max_by(v.version, (v.committed_at, v.version)) AS model_version "
    "FROM r LEFT JOIN v ON v.committed_at <= r.submitted_at GROUP BY r.request_id) "
    f"SELECT r.request_id, pick.model_version, "
    f"CASE WHEN len({_violations_sql()}) = 0 AND m.version IS NOT NULL THEN {_prediction_sql()} END AS prediction "
    "FROM r JOIN pick USING (request_id) LEFT JOIN model_versions m ON m.version = pick.model_version")
