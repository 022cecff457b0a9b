"""One model through the export and the live topic, and requests answered while it is trained."""

from __future__ import annotations

import datetime
import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array
from streamfit.functions.timefn import MICROS_PER_DAY, utc_day
from streamfit.operators.moments import moments_by_key
from streamfit.operators.sgd import LinearState, SGDSettings, fit_ordered
from streamfit.operators.store import ModelStore, replace_text_file
from streamfit.plans.history import history_examples
from streamfit.plans.requests import REQUESTS_TABLE, score_as_of
from streamfit.plans.streams import topic_stream
from streamfit.plans.topic import topic_training_rows
from streamfit.plans.training import fit_topic_by_day
from streamfit.session import work_path
from streamfit.sources.tables import read_table_stream, table_path
from streamfit.spec import VEHICLE, FeatureSpec
from streamfit.streaming.ranges import train_offset_ranges
from streamfit.streaming.runner import run_available
from streamfit.streaming.scoring import ScoringSink

#: Microseconds since 1970 from which the last history version is valid: some thousand years earlier.
BEFORE_ALL_REQUESTS = -(10 ** 15) * 32


def continue_training(store: ModelStore, examples: DataFrame, source: str, order_cols: tuple[str, ...], metrics: str,
                      settings: SGDSettings = SGDSettings()) -> int:
    """Train the store's latest model on the batches of `source` that it hasn't seen; returns their number.

    `examples` holds `batch_label`, the order columns, `features` and `label`. Batches run in the order of their
    labels, and those up to the last one committed for this source are skipped, so a
    run that was stopped goes on without training a row twice. Every batch is committed as one
    version, after which the file `metrics` is replaced with the batches and errors so far.
    """
    past = store.read().select("version", "batch", "rmse", "rows_seen", "weights", "intercept", "source", "batch_label").orderBy("version").collect()
    seen = max((r["batch_label"] for r in past if r["source"] == source), default=None)
    last = past[-1] if past else None
    state = None if last is None else LinearState(np.array(last["weights"]), last["intercept"], last["rows_seen"])
    fit = fit_ordered(examples if seen is None else examples.where(F.col("batch_label") > seen), batch_col="batch_label", order_cols=order_cols,
                      n_features=store.spec.n_features, settings=settings, start=state)
    document = {"batch": [r["batch"] for r in past], "rmse": [r["rmse"] for r in past]}

    def publish(row: dict) -> None:
        for name, values in document.items():
            values.append(row[name])
        replace_text_file(store.spark, json.dumps(document), metrics)

    committed = store.commit_fit(fit, query_id=store.path, source=source, first_batch=last["batch"] + 1 if last else 1, after_each=publish)
    fit.release()
    return committed


def train_on_history_and_topic(spark: SparkSession, root: str, store: ModelStore, metrics: str, spec: FeatureSpec = VEHICLE) -> None:
    """Bring the store's model up to date with the export, one batch a file, and then with the topic, one batch a UTC day."""
    history = history_examples(spark, root, spec).withColumn("batch_label", F.col("file_name"))
    continue_training(store, history, "history", ("line_no",), metrics)
    order = ("timestamp", "partition", "offset")
    topic = topic_training_rows(spark, root, order, spec).select(
        utc_day(F.col("timestamp")).cast("string").alias("batch_label"), *order, feature_array(spec).alias("features"), F.col(spec.label).alias("label"))
    continue_training(store, topic, "topic", order, metrics)


def train_history_then_topic(spark: SparkSession, root: str) -> DataFrame:
    """The model and its error after every export file and then every day of the topic, trained in one pass through both."""
    base = work_path(spark, "history-then-topic")
    store = ModelStore(spark, f"{base}/store")
    train_on_history_and_topic(spark, root, store, f"{base}/metrics.json")
    return store.read().select("version", "source", "batch_label", "n_rows", "rows_seen", "rmse", "weights", "intercept")


class DailyModels:
    """The versions of a growing store, each valid from the day after the one it was trained on.

    `reload()` takes in versions committed meanwhile. Of the versions trained on history only the last is
    served, until the first day of the topic is over.
    """

    def __init__(self, store: ModelStore):
        self.store = store
        self.model: DataFrame | None = None

    def reload(self) -> None:
        versions = self.store.read()
        last = versions.where("source = 'history'").agg(F.max("version").alias("version"))
        next_day = (F.unix_date(F.col("batch_label").cast("date")) + 1).cast("long") * MICROS_PER_DAY
        ready = F.timestamp_micros(F.when(F.col("source") == "topic", next_day).otherwise(F.lit(BEFORE_ALL_REQUESTS)))
        self.model = versions.where("source = 'topic'").unionByName(versions.join(last, "version", "left_semi")).withColumn("valid_from", ready)


def serve_requests_while_training(spark: SparkSession, root: str) -> DataFrame:
    """Answer every request with the newest model trained before its day, as a service that reloads daily would.

    Training commits to a store, and the stream of requests takes in the store's new versions before every
    micro-batch. A version is served only from the day after its batch, so
    messages of a day never influence that day's answers, even if training is ahead.
    """
    base = work_path(spark, "serving")
    store = ModelStore(spark, f"{base}/store")
    train_on_history_and_topic(spark, root, store, f"{base}/metrics.json")
    sink = ScoringSink(DailyModels(store), f"{base}/predictions", refresh=True, score=lambda batch, versions: score_as_of(batch, versions, "valid_from"))
    run_available(read_table_stream(spark, table_path(root, REQUESTS_TABLE)).writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/predictions/batch=*")


def release_models_by_day(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Train daily, but release a day's model only if it beats the released one on the next day's rows.

    Neither model has seen the rows that judge it. Every day's model is stored; the file `released.json` holds the
    one to serve and is replaced when a candidate wins. Errors come from each day's means and covariances, so rows are read once
    however many models they judge.
    """
    base = work_path(spark, "released-models")
    store = ModelStore(spark, f"{base}/store")
    fit, days, models = fit_topic_by_day(spark, root, spec=spec), {}, {}
    if fit.rows is not None:
        days = moments_by_key(fit.rows, "__batch", "__x", "__y", spec.n_features)
        store.commit_fit(fit, query_id=store.path)
        models = {r["batch"]: r for r in store.read().select("batch", "version", "weights", "intercept").collect()}
        fit.release()

    def error(day: int, model: int) -> float:
        return math.sqrt(days[day].mse(np.array(models[model]["weights"]), models[model]["intercept"]))

    def date(day: int | None) -> datetime.date | None:
        return None if day is None else datetime.date(1970, 1, 1) + datetime.timedelta(days=day)

    decisions, released = [], None
    for candidate, day in zip(sorted(days), sorted(days)[1:]):
        new, old = error(day, candidate), None if released is None else error(day, released)
        promoted = old is None or new < old
        decisions.append((date(day), days[day].n, date(candidate), new, date(released), old, promoted))
        if promoted:
            released = candidate
            replace_text_file(spark, json.dumps(models[candidate].asDict()), f"{base}/released.json")
    return spark.createDataFrame(decisions, "day date, n_rows long, candidate_day date, candidate_rmse double, released_day date, "
                                            "released_rmse double, promoted boolean")


def train_topic_stream_fixed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Train on the topic as a stream in batches of 500 offsets of every partition, so that any replay gives the same models."""
    base = work_path(spark, "fixed-batches")
    store = ModelStore(spark, f"{base}/store")
    train_offset_ranges(topic_stream(spark, root), store, base, size=500, ended=True)
    return store.read().select("version", "batch", "n_rows", "rows_seen", "rmse", "weights", "intercept")
