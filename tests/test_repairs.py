"""Repaired messages, listed fields and implausible labels. All messages and rows are made up for these tests."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfit.operators.records import is_training_row
from streamfit.plans.repairs import inventory_topic_fields, mark_implausible, read_messages, repair_messages, repair_rejected_messages
from streamfit.plans.topic import topic, topic_training_rows
from streamfit.spec import VEHICLE

RECORD = dict.fromkeys(VEHICLE.measures, 2.5) | dict.fromkeys(VEHICLE.flags, False) | {"Fuel_Type_X": True}
LAST = "Fuel_Type_Z"


def changed(**values):
    return json.dumps(RECORD | values)


def renamed(**names):
    return json.dumps({names.get(k, k): v for k, v in RECORD.items()})


REPAIRED = {
    "byte-order mark": "\ufeff" + changed(),
    "array": f" [ {changed()} ] ",
    "nested": json.dumps({"record": RECORD}),
    "all at once": "\ufeff[" + renamed(Cylinders="CYLINDERS").replace("2.5", '" 2.50 "') + "]",
    "case": renamed(Cylinders="cylinders", Fuel_Type_X="fuel_type_x"),
    "number in quotes": changed(Cylinders=" 2.5e0"),
    "flags": changed(Fuel_Type_X=1, Fuel_Type_D=0, Fuel_Type_E="False", Fuel_Type_N=0.0),
}
REJECTED = {
    "two layers": json.dumps([{"record": RECORD}]),
    "two elements": f"[{changed()},{changed()}]",
    "two spellings": renamed(Cylinders="cylinders")[:-1] + ', "CYLINDERS": 2.5}',
    "exact key is null": changed(Cylinders=None, cylinders=2.5),
    "decimal comma": changed(Cylinders="2,5"),
    "not finite": changed(Cylinders="NaN"),
    "too large": changed(Cylinders="1e999"),
    "other number as flag": changed(Fuel_Type_X=2),
    "digit in quotes as flag": changed(Fuel_Type_X="1"),
    "flag as number": changed(Cylinders=True),
    "other letters": renamed(Cylinders="Cyl\u0131nders"),
    "truncated": changed()[:-1],
    "nothing": None,
    "empty": "",
    "text after": changed() + " x",
    "no keys": "{}",
}


def messages(spark, texts):
    rows = [(None, None if t is None else bytearray(t.encode()), "t", 0, i, datetime(2026, 6, 1, 0, i % 60), 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_repairs_form_but_guesses_nothing(spark):
    cases = {**REPAIRED, **REJECTED, "well-formed": changed()}
    got = {list(cases)[r.offset]: r for r in repair_messages(messages(spark, cases.values())).collect()}
    assert set(got) == set(cases) - {"well-formed"}
    assert {name for name, r in got.items() if r.repaired} == set(REPAIRED)
    for name in REPAIRED:
        assert json.loads(got[name].value) == RECORD, name
    assert all(got[name].value == text for name, text in REJECTED.items())


def test_repaired_messages_can_be_trained_on(spark):
    from streamfit.operators.records import decode_messages, training_rows
    repaired = repair_messages(messages(spark, REPAIRED.values())).where("repaired")
    assert training_rows(decode_messages(repaired.withColumn("value", repaired["value"].cast("binary")))).count() == len(REPAIRED)


def test_lists_each_key_by_type(spark, tmp_path):
    texts = ['{"a": 1, "b": "x", "A": null}', '{"a": NaN, "b": [1], "c d": {"a": 1}}', '{"a": "1", "\\u0061a": true}', "[1]", '{"a": 1} {}', None, "{}"]
    messages(spark, texts).write.parquet(str(tmp_path / "feed_messages.parquet"))
    got = {(r.field, r.json_type): (r.n_messages, r.first_timestamp.minute, r.last_timestamp.minute) for r in inventory_topic_fields(spark, str(tmp_path)).collect()}
    assert got == {("a", "number"): (2, 0, 1), ("a", "string"): (1, 2, 2), ("b", "string"): (1, 0, 0), ("b", "array"): (1, 1, 1),
                   ("A", "null"): (1, 0, 0), ("c d", "object"): (1, 1, 1), ("aa", "boolean"): (1, 2, 2)}


def by_rounds(x, y):
    """The same removal with NumPy: the penalized fit as a least-squares problem with extra rows."""
    removed = np.zeros(len(y), int)
    for number in range(1, 100):
        k = removed == 0
        mx, my, n = x[k].mean(0), y[k].mean(), k.sum()
        a = np.vstack([(x[k] - mx) / np.sqrt(n), np.sqrt(0.0001) * np.eye(x.shape[1])])
        w = np.linalg.lstsq(a, np.append((y[k] - my) / np.sqrt(n), np.zeros(x.shape[1])), rcond=None)[0]
        error = np.abs((x - mx) @ w + my - y)
        bad = k & (error > 5 * np.sqrt((error[k] ** 2).mean()))
        if not bad.any():
            return removed, (x - mx) @ w + my
        removed[bad] = number


def test_removes_implausible_labels_in_rounds(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = x @ [3.0, -2.0, 0.5] + 7 + rng.normal(size=400) * 0.1
    y[[3, 50, 51]] += [900.0, 40.0, -3.0]
    x[60], y[60] = x[3], y[3]
    df = spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))], "i int, features array<double>, label double")
    rows = mark_implausible(df, 3).orderBy("i").collect()
    removed, expected = by_rounds(x, y)
    assert [r.removed_in_round or 0 for r in rows] == removed.tolist() and removed.max() > 1 and removed[3] == removed[60] == 1
    assert [r.expected for r in rows] == pytest.approx(expected.tolist())
    assert mark_implausible(df.limit(0), 3).count() == 0


def test_each_round_reads_the_rows_once(spark, tmp_path):
    x = [[float(i % 7), float(i % 5)] for i in range(2000)]
    y = [3 * a - b + (i % 3) * 0.1 + 10.0 ** (i // 100 + 1) * (i % 100 == 50 and i < 500) for i, (a, b) in enumerate(x)]
    spark.createDataFrame(list(zip(x, y)), "features array<double>, label double").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    spark.sparkContext.setJobGroup("rounds", "rounds")
    marked = mark_implausible(df, 2)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("rounds"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rounds = {r[0] for r in marked.select("removed_in_round").distinct().collect()} - {None}
    assert len(rounds) > 1 and jobs == max(rounds) + 2


def test_one_reading_gives_received_and_repaired_messages(spark, sf0001):
    read = read_messages(topic(spark, sf0001))
    plan = read._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
    rows = read.collect()
    assert len(rows) == topic(spark, sf0001).count()
    places = lambda of: sorted((r["partition"], r["offset"]) for r in of)
    assert places(r for r in rows if r["received"]) == places(topic_training_rows(spark, sf0001).collect())
    repaired = read.where(is_training_row() & ~F.col("received")).collect()
    assert repaired and places(repaired) == places(repair_rejected_messages(spark, sf0001).collect())
