"""Training jobs: one ordered SGD pass, models per batch and their in-sample error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array, linear_prediction
from streamfit.operators.sgd import SGDSettings, batch_rmse, fit_by_key, fit_ordered
from streamfit.operators.store import write_atomically
from streamfit.session import work_path
from streamfit.spec import VEHICLE, FeatureSpec


def rmse_after_each_batch(records: DataFrame, *, batch_col: str = "batch", seq_col: str = "seq",
                          spec: FeatureSpec = VEHICLE, settings: SGDSettings = SGDSettings(),
                          chunk_rows: int | None = None) -> DataFrame:
    """RMSE after each training batch of clean records carrying a sequence number.

    Rows are trained in `seq_col` order (batches must not decrease along it),
    from a zero model with t = position in that order. Each batch's error is
    that of the model after its last row, over the batch's rows (in-sample,
    after the update), rounded to 4 places. Columns: batch, rmse. Records
    without a batch or sequence number, or that are not training rows (a null
    field or a non-finite number), have no place in the pass and are not used.
    """
    from streamfit.operators.records import is_training_row
    usable = F.col(batch_col).isNotNull() & F.col(seq_col).isNotNull() & is_training_row(spec)
    rows = records.select(F.col(batch_col).cast("long").alias("batch"), F.col(seq_col).alias("seq"),
                          feature_array(spec).alias("features"),
                          F.col(spec.label).cast("double").alias("label"), usable.alias("usable"))
    kw = {} if chunk_rows is None else {"chunk_rows": chunk_rows}
    fit = fit_ordered(rows, batch_col="batch", order_cols=["seq"], n_features=spec.n_features,
                      settings=settings, keep=F.col("usable"), **kw)
    return batch_rmse(fit).select("batch", F.round("rmse", 4).alias("rmse"))


def _history(spark, root, spec, center=None, scale=None):
    from streamfit.plans.history import history_examples
    return history_examples(spark, root, spec, center, scale)


def fit_history(spark, root: str, *, spec: FeatureSpec = VEHICLE, settings: SGDSettings = SGDSettings(),
                center=None, scale=None):
    """One ordered pass over all history training rows (export order: file_name, line_no)."""
    rows = _history(spark, root, spec, center, scale).withColumn("batch", F.lit(0).cast("long"))
    return fit_ordered(rows, batch_col="batch", order_cols=["file_name", "line_no"],
                       n_features=spec.n_features, settings=settings)


def incremental_fit_history(spark, root: str) -> DataFrame:
    """The model after one sequential pass over all history training rows, and its in-sample RMSE."""
    res = batch_rmse(fit_history(spark, root))
    return res.select("rows_seen", "rmse", "weights", "intercept")


def least_squares_baseline(spark, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """The lowest RMSE any linear model reaches on the history training rows."""
    import math

    from streamfit.operators.moments import moments
    m = moments(_history(spark, root, spec), "features", "label", spec.n_features)
    n, rmse = (0, None) if m is None else (m.n, math.sqrt(m.least_squares_mse()))
    return spark.createDataFrame([(n, rmse)], "n_rows long, rmse double")


def _first_file_stats(spark, root: str, spec: FeatureSpec):
    """Mean and population stddev (1.0 when zero) over the first export file with training rows."""
    from streamfit.plans.history import history_training_rows
    from streamfit.plans.topic import standardization_stats
    rows = history_training_rows(spark, root, spec)
    first = rows.agg(F.min("file_name").alias("f")).first()["f"]
    if first is None:
        return None, None
    stats = standardization_stats(rows.filter(F.col("file_name") == F.lit(first)), spec).orderBy("position").collect()
    return [float(r["center"]) for r in stats], [float(r["scale"]) for r in stats]


def step_size_sweep(spark, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Final in-sample RMSE of four training settings: eta0 0.01 and 0.001, raw or standardized.

    The rows are chunked and checkpointed once; the four passes reuse them,
    standardizing inside the pass where asked.
    """
    from streamfit.operators.sgd import fold_ordered, prepare_ordered
    center, scale = _first_file_stats(spark, root, spec)
    rows = _history(spark, root, spec).withColumn("batch", F.lit(0).cast("long"))
    order = ("file_name", "line_no")
    prepared = prepare_ordered(rows, batch_col="batch", order_cols=order)
    out = []
    for eta0 in (0.01, 0.001):
        for standardized in (False, True):
            scaling = (center, scale) if standardized and center is not None else None
            fit = fold_ordered(prepared, spark, n_features=spec.n_features, settings=SGDSettings(eta0=eta0),
                               scaling=scaling, batch_col="batch", order_cols=order)
            r = batch_rmse(fit).first()
            out.append((eta0, standardized, 0 if r is None else int(r["rows_seen"]),
                        None if r is None else float(r["rmse"])))
    return spark.createDataFrame(out, "eta0 double, standardized boolean, rows_seen long, rmse double")


def _topic_by_day(spark, root: str, spec: FeatureSpec, center=None, scale=None):
    from streamfit.functions.timefn import utc_day
    from streamfit.plans.topic import topic_training_rows
    rows = topic_training_rows(spark, root, ("partition", "offset", "timestamp"), spec)
    return rows.select(F.unix_date(utc_day(F.col("timestamp"))).cast("long").alias("batch"),
                       "timestamp", "partition", "offset",
                       feature_array(spec, center, scale).alias("features"),
                       F.col(spec.label).cast("double").alias("label"))


def fit_topic_by_day(spark, root: str, *, spec: FeatureSpec = VEHICLE, settings: SGDSettings = SGDSettings(),
                     center=None, scale=None):
    """One pass over the topic's training rows: UTC days as batches, then timestamp, partition, offset."""
    rows = _topic_by_day(spark, root, spec, center, scale)
    return fit_ordered(rows, batch_col="batch", order_cols=["timestamp", "partition", "offset"],
                       n_features=spec.n_features, settings=settings)


def train_model_per_fuel_type(spark, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """One model for each fuel type of the topic, stored as a table, beside the shared model's error on the same rows.

    The fuel type is read from the flags of the rows that the shared model was trained on, so the topic is
    decoded once. Rows with no true flag or several train only the shared model.
    """
    schema = "fuel_type string, n_rows long, rmse double, shared_rmse double, weights array<double>, intercept double"
    order = ("timestamp", "partition", "offset")
    shared = fit_topic_by_day(spark, root, spec=spec)
    if shared.rows is None:
        return spark.createDataFrame([], schema)
    flags = F.slice("features", len(spec.numeric) + 1, len(spec.flags))
    fuel = F.when(F.aggregate(flags, F.lit(0.0), lambda a, v: a + v) == 1.0,
                  F.get(F.array(*map(F.lit, spec.categories)), F.array_position(flags, 1.0).cast("int") - 1))
    rows = shared.rows.select(*order, F.col("__x").alias("features"), F.col("__y").alias("label")).withColumn("fuel_type", fuel)
    models = fit_by_key(rows, key_col="fuel_type", order_cols=order, n_features=spec.n_features)
    if models is None:
        return spark.createDataFrame([], schema)
    error = linear_prediction(F.col("features"), shared.final.weights.tolist(), shared.final.intercept, spec.n_features) - F.col("label")
    shared_errors = rows.groupBy(F.col("fuel_type").alias("key")).agg(F.sqrt(F.avg(error * error)).alias("shared_rmse"))
    path = work_path(spark, "fuel-type-models")
    write_atomically(models.join(shared_errors, "key").select(
        F.col("key").alias("fuel_type"), "n_rows", "rmse", "shared_rmse", "weights", "intercept"), path)
    return spark.read.parquet(path)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.date_from_unix_date(F.col("batch").cast("int")))


def train_topic_by_day(spark, root: str) -> DataFrame:
    """Per UTC day: rows, running total, the model after the day and its in-sample RMSE."""
    res = _with_day(batch_rmse(fit_topic_by_day(spark, root)))
    return res.select("day", "n_rows", "rows_seen", "rmse", "weights", "intercept")


def prequential_rmse_by_day(spark, root: str) -> DataFrame:
    """Per day: test-then-train RMSE (each row predicted before its update) and in-sample RMSE."""
    from streamfit.operators.sgd import prequential_errors
    fit = fit_topic_by_day(spark, root)
    pre = prequential_errors(fit)
    ins = batch_rmse(fit).select("batch", F.col("rmse").alias("in_sample_rmse"))
    return (_with_day(pre.join(ins, "batch"))
            .select("day", "n_rows", "prequential_rmse", "in_sample_rmse"))


def standardized_training_by_day(spark, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Train by day with the numeric features standardized by statistics frozen from the first day.

    The topic is decoded and chunked once; the first day's means and
    population deviations (a zero deviation counts as 1.0) come from the
    checkpointed rows, and the pass standardizes each row as it trains.
    """
    from streamfit.operators.sgd import fold_ordered, prepare_ordered
    order = ("timestamp", "partition", "offset")
    prepared = prepare_ordered(_topic_by_day(spark, root, spec), batch_col="batch", order_cols=order)
    n_num = len(spec.numeric)
    if prepared is None:
        return spark.createDataFrame(
            [], "day date, n_rows long, rows_seen long, rmse double, center array<double>, "
                "scale array<double>, weights array<double>, intercept double")
    first = min(b for _, b, _ in prepared.segments)
    x = F.col("__x")
    stats = (prepared.rows.filter(F.col("__batch") == F.lit(first))
             .agg(*[F.avg(x.getItem(i)).alias(f"c{i}") for i in range(n_num)],
                  *[F.stddev_pop(x.getItem(i)).alias(f"s{i}") for i in range(n_num)]).first())
    center = [float(stats[f"c{i}"]) for i in range(n_num)]
    scale = [float(stats[f"s{i}"]) if stats[f"s{i}"] != 0 else 1.0 for i in range(n_num)]
    fit = fold_ordered(prepared, spark, n_features=spec.n_features, scaling=(center, scale),
                       batch_col="batch", order_cols=order)
    c = F.array(*[F.lit(v) for v in center])
    s = F.array(*[F.lit(v) for v in scale])
    res = _with_day(batch_rmse(fit))
    return res.select("day", "n_rows", "rows_seen", "rmse", c.alias("center"), s.alias("scale"),
                      "weights", "intercept")
