"""Training through several sources, by fuel type and by offset range, against plain Python loops."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfit.functions.linalg import feature_array
from streamfit.operators.sgd import SGDSettings, delete_checkpoint, fit_by_key, sequential_fit
from streamfit.operators.store import ModelStore
from streamfit.plans import continuous, training
from streamfit.plans.history import history_examples
from streamfit.plans.requests import validate_requests
from streamfit.plans.topic import topic_training_rows
from streamfit.session import work_path
from streamfit.sources.kafka import read_topic_table
from streamfit.streaming.ranges import train_offset_ranges


def topic_rows(spark, root):
    rows = topic_training_rows(spark, root).select("timestamp", "partition", "offset", feature_array().alias("x"), F.col("CO2_Emissions").alias("y"),
                                                   F.date_format("timestamp", "yyyy-MM-dd").alias("day"))
    return [r.asDict() for r in rows.collect()]


def trained(rows, theta=None, t=0):
    return sequential_fit(np.array([r["x"] for r in rows]), np.array([r["y"] for r in rows]), np.zeros(11) if theta is None else theta, t, SGDSettings())


def rmse(rows, theta):
    return math.sqrt(np.mean([(np.dot(theta[:-1], r["x"]) + theta[-1] - r["y"]) ** 2 for r in rows]))


def close(row, theta):
    return [*row["weights"], row["intercept"]] == pytest.approx(list(theta), rel=1e-9, abs=1e-9)


def test_models_by_key_with_a_hot_key(spark):
    random = np.random.default_rng(8)
    keys = ["hot"] * 700 + [f"k{i % 60}" for i in range(240)] + [None, "é"]
    rows = [{"key": k, "at": int(i), "x": random.normal(size=3).tolist(), "y": float(random.normal())} for k, i in zip(keys, random.permutation(len(keys)))]
    df = spark.createDataFrame([(r["key"], r["at"], r["x"], r["y"]) for r in rows], "key string, at long, features array<double>, label double")
    import streamfit.operators.sgd as sgd
    least, sgd.MIN_CHUNK_ROWS = sgd.MIN_CHUNK_ROWS, 10
    try:
        got = {r["key"]: r for r in fit_by_key(df, key_col="key", order_cols=["at"], n_features=3, chunk_rows=90).collect()}
    finally:
        sgd.MIN_CHUNK_ROWS = least
    assert set(got) == set(keys) - {None}
    for key, r in got.items():
        own = sorted((x for x in rows if x["key"] == key), key=lambda x: x["at"])
        theta = sequential_fit(np.array([x["x"] for x in own]), np.array([x["y"] for x in own]), np.zeros(4), 0, SGDSettings())
        assert close(r, theta) and r["n_rows"] == len(own) and r["rmse"] == pytest.approx(rmse(own, theta))
    assert fit_by_key(df.where("key IS NULL"), key_col="key", order_cols=["at"], n_features=3) is None


def test_fuel_types_beside_the_shared_model(spark, sf0001):
    rows = sorted(topic_rows(spark, sf0001), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    shared, by_fuel = training.train_topic_by_day(spark, sf0001).orderBy(F.desc("day")).first(), defaultdict(list)
    for r in rows:
        if sum(r["x"][5:]) == 1:
            by_fuel["DENXZ"[r["x"][5:].index(1.0)]].append(r)
    got = {r["fuel_type"]: r for r in training.train_model_per_fuel_type(spark, sf0001).collect()}
    assert set(got) == set(by_fuel)
    for fuel, own in by_fuel.items():
        theta = trained(own)
        assert close(got[fuel], theta) and got[fuel]["n_rows"] == len(own)
        assert got[fuel]["rmse"] == pytest.approx(rmse(own, theta))
        assert got[fuel]["shared_rmse"] == pytest.approx(rmse(own, np.array([*shared["weights"], shared["intercept"]])))


def test_history_then_topic_and_a_stop_in_between(spark, sf0001):
    versions = continuous.train_history_then_topic(spark, sf0001).orderBy("version").collect()
    single = training.incremental_fit_history(spark, sf0001).first()
    history = [v for v in versions if v["source"] == "history"]
    assert close(history[-1], [*single["weights"], single["intercept"]]) and history[-1]["rows_seen"] == single["rows_seen"]
    theta, t, days = np.array([*single["weights"], single["intercept"]]), single["rows_seen"], defaultdict(list)
    for r in sorted(topic_rows(spark, sf0001), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        days[r["day"]].append(r)
    assert [(v["source"], v["batch_label"]) for v in versions[len(history):]] == [("topic", d) for d in sorted(days)]
    for v, day in zip(versions[len(history):], sorted(days)):
        theta, t = trained(days[day], theta, t), t + len(days[day])
        assert close(v, theta) and v["rows_seen"] == t and v["rmse"] == pytest.approx(rmse(days[day], theta))

    # A first run that sees only some files, then one that sees all, gives the same versions.
    base = work_path(spark, "stopped")
    store, metrics = ModelStore(spark, f"{base}/store"), f"{base}/metrics.json"
    examples = history_examples(spark, sf0001).withColumn("batch_label", F.col("file_name"))
    names = [v["batch_label"] for v in history]
    for seen in (names[:len(names) // 2], names, names):
        continuous.continue_training(store, examples.where(F.col("file_name").isin(seen)), "history", ("line_no",), metrics)
    again = store.read().orderBy("version").collect()
    assert [(v["version"], v["batch_label"], v["rows_seen"]) for v in again] == [(v["version"], v["batch_label"], v["rows_seen"]) for v in history]
    assert close(again[-1], [*single["weights"], single["intercept"]])
    assert json.loads(spark.read.text(metrics, wholetext=True).first()[0]) == {"batch": [v["batch"] for v in again], "rmse": [v["rmse"] for v in again]}


def test_requests_never_see_their_own_day(spark, sf0001):
    versions = continuous.train_history_then_topic(spark, sf0001).orderBy("version").collect()
    last_history = max(v["version"] for v in versions if v["source"] == "history")
    requests = {r["request_id"]: r for r in spark.read.parquet(f"{sf0001}/score_requests.parquet").collect()}
    violations = {r["request_id"]: r["violations"] for r in validate_requests(spark, sf0001).collect()}
    got = continuous.serve_requests_while_training(spark, sf0001).collect()
    assert sorted(r["request_id"] for r in got) == sorted(requests)
    for r in got:
        day = requests[r["request_id"]]["submitted_at"].strftime("%Y-%m-%d")
        assert r["model_version"] == max([v["version"] for v in versions if v["source"] == "topic" and v["batch_label"] < day], default=last_history)
        assert r["violations"] == violations[r["request_id"]] and (r["prediction"] is None) == bool(r["violations"])


def test_offset_ranges_don_t_depend_on_how_messages_arrive(spark, sf0001):
    topic = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    last, results = topic.agg(F.max("offset")).first()[0], []
    for layout in ([(0, last)], [(last // 2 + 1, last), (0, last // 2)], [(0, 130), (131, last)]):
        base = work_path(spark, "layout")
        store = ModelStore(spark, f"{base}/store")
        for i, (lo, hi) in enumerate(layout):
            topic.where(F.col("offset").between(lo, hi)).coalesce(1).write.mode("append").parquet(f"{base}/topic")
            ended = i == len(layout) - 1
            if ended or lo == 0:  # later messages first: nothing is complete yet
                stream = read_topic_table(spark, f"{base}/topic", streaming=True, max_files_per_trigger=1)
                train_offset_ranges(stream, store, base, size=50, ended=ended)
        results.append([(v["version"], v["batch"], v["n_rows"], v["rows_seen"]) for v in store.read().orderBy("version").collect()])
        final = store.latest_row()
        rows = sorted(topic_rows(spark, sf0001), key=lambda r: (r["offset"] // 50, r["partition"], r["offset"]))
        assert close(final, trained(rows)) and final["rows_seen"] == len(rows)
    assert results[0] == results[1] == results[2] and len(results[0]) > 2
    topic.limit(1).withColumn("offset", F.lit(3).cast("long")).withColumn("value", topic_value(spark, sf0001)).write.mode("append").parquet(f"{base}/topic")
    with pytest.raises(ValueError, match="already trained"):
        train_offset_ranges(read_topic_table(spark, f"{base}/topic", streaming=True), store, base, size=50)


def topic_value(spark, root):
    """The value of a message that can be trained on."""
    first = topic_training_rows(spark, root).select("partition", "offset").first()
    found = spark.read.parquet(f"{root}/feed_messages.parquet").where((F.col("partition") == first["partition"]) & (F.col("offset") == first["offset"])).first()
    return F.lit(bytes(found["value"]))


def test_a_checkpoint_can_be_deleted(spark):
    rows = spark.range(10).checkpoint()
    path = rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    on = fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert on.exists(fs)
    delete_checkpoint(rows)
    assert not on.exists(fs)


def test_releases_a_model_only_if_it_beats_the_released_one(spark, sf0001):
    from streamfit.functions.linalg import feature_array
    from streamfit.functions.timefn import utc_day
    from streamfit.plans.continuous import release_models_by_day
    from streamfit.plans.topic import topic_training_rows
    from streamfit.plans.training import train_topic_by_day
    models = {r["day"]: (np.array(r["weights"]), r["intercept"]) for r in train_topic_by_day(spark, sf0001).collect()}
    rows = {}
    for r in topic_training_rows(spark, sf0001, ("timestamp",)).select(utc_day(F.col("timestamp")).alias("day"), feature_array().alias("x"), "CO2_Emissions").collect():
        rows.setdefault(r["day"], []).append((*r["x"], r["CO2_Emissions"]))

    def error(day, model):
        data = np.array(rows[day])
        return np.sqrt(np.mean((data[:, :-1] @ models[model][0] + models[model][1] - data[:, -1]) ** 2))

    released, days = None, sorted(models)
    got = release_models_by_day(spark, sf0001).orderBy("day").collect()
    assert [r["day"] for r in got] == days[1:]
    for before, r in zip(days, got):
        assert (r["candidate_day"], r["released_day"], r["n_rows"]) == (before, released, len(rows[r["day"]]))
        assert r["candidate_rmse"] == pytest.approx(error(r["day"], before), rel=1e-6)
        if released:
            assert r["released_rmse"] == pytest.approx(error(r["day"], released), rel=1e-6)
        assert r["promoted"] == (released is None or error(r["day"], before) < error(r["day"], released))
        released = before if r["promoted"] else released
    assert {r["promoted"] for r in got} == {True, False}
