"""Topic and feed decoding checked row by row against a plain-Python decoder."""

import math
import os

import pytest
from pyspark.sql import functions as F

from streamfit.operators.records import decode_messages
from streamfit.plans import feed, topic
from tests.python_decoder import FIELDS, decode_bytes, decode_text, is_training, outcome, same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def messages(spark, root):
    rows = spark.read.parquet(f"{root}/feed_messages.parquet").select(
        "partition", "offset", "timestamp", "value").collect()
    return {(r["partition"], r["offset"]): r for r in rows}


def test_decode_topic_messages_matches_python(spark, root, messages):
    got = topic.decode_topic_messages(spark, root).collect()
    assert len(got) == len(messages)
    for r in got:
        want = decode_bytes(messages[(r["partition"], r["offset"])]["value"])
        assert all(same(r[f], want[f]) for f in FIELDS), (r, want)


def test_clean_and_training_rows_match_python(spark, root, messages):
    clean = {(r["partition"], r["offset"]) for r in topic.clean_topic_records(spark, root).collect()}
    want_clean = set()
    want_training = set()
    for k, r in messages.items():
        rec = decode_bytes(r["value"])
        if all(rec[f] is not None for f in FIELDS) and not any(
                isinstance(rec[f], float) and math.isnan(rec[f]) for f in FIELDS):
            want_clean.add(k)
        if is_training(rec):
            want_training.add(k)
    assert clean == want_clean
    examples = topic.training_examples(spark, root).collect()
    assert {(r["partition"], r["offset"]) for r in examples} == want_training
    for r in examples[:200]:
        rec = decode_bytes(messages[(r["partition"], r["offset"])]["value"])
        assert r["label"] == rec["CO2_Emissions"]
        assert r["features"][:5] == [rec[f] for f in FIELDS[:5]]
        assert r["features"][5:] == [1.0 if rec[f] else 0.0 for f in FIELDS[6:]]


def test_quality_report_and_quarantine_partition_all_messages(spark, root, messages):
    want = {}
    for r in messages.values():
        o = outcome(r["value"])
        want[o] = want.get(o, 0) + 1
    report = {r["outcome"]: (r["n_messages"], r["share"]) for r in topic.message_quality_report(spark, root).collect()}
    assert {k: v[0] for k, v in report.items()} == want
    assert abs(sum(v[1] for v in report.values()) - 1.0) < 1e-12
    q = topic.quarantined_messages(spark, root).collect()
    assert len(q) == len(messages) - want.get("training", 0)
    for r in q:
        raw = messages[(r["partition"], r["offset"])]["value"]
        assert r["reason"] == outcome(raw)
        assert r["value"] == (None if raw is None else bytes(raw).decode("utf-8", errors="replace"))


def test_encode_then_decode_gives_back_the_fields(spark, root):
    decoded = decode_messages(spark.read.parquet(f"{root}/feed_messages.parquet"), ("partition", "offset"))
    encoded = topic.encode_records_json(spark, root)
    again = decode_messages(encoded.select("partition", "offset", F.col("value").cast("binary").alias("value")),
                            ("partition", "offset"))
    a = {(r["partition"], r["offset"]): r for r in decoded.collect()}
    for r in again.collect():
        assert all(same(r[f], a[(r["partition"], r["offset"])][f]) for f in FIELDS)
    for r in encoded.limit(50).collect():
        rec = decode_text(r["value"])
        assert set(FIELDS) <= set(__import__("json").loads(r["value"]).keys()), rec


def test_archive_lines_are_stripped_raw_text(spark, root, messages):
    from streamfit.plans.streams import archive_topic_ndjson
    got = {(r["partition"], r["offset"]): r["line"] for r in archive_topic_ndjson(spark, root).collect()}
    want = {}
    for k, r in messages.items():
        if r["value"] is None:
            continue
        s = bytes(r["value"]).decode("utf-8", errors="replace").strip(" \t\r\n")
        if s:
            want[k] = s
    assert got == want


def test_decode_feed_lines_and_connection_summary(spark, root):
    lines = spark.read.parquet(f"{root}/feed_lines.parquet").collect()
    got = {(r["connection_id"], r["line_no"]): r for r in feed.decode_feed_lines(spark, root).collect()}
    assert len(got) == len(lines)
    by_conn = {}
    for r in lines:
        rec = decode_text(r["line"])
        g = got[(r["connection_id"], r["line_no"])]
        assert all(same(g[f], rec[f]) for f in FIELDS)
        assert g["training"] == is_training(rec)
        import json
        s = r["line"]
        try:
            obj = json.loads(s) if s.strip(" \t\r\n").startswith("{") and s.strip(" \t\r\n").endswith("}") else None
        except ValueError:
            obj = None
        readable = isinstance(obj, dict)
        c = by_conn.setdefault(r["connection_id"], {"n": 0, "empty": 0, "bad": 0, "err": 0, "last": (0, False)})
        c["n"] += 1
        c["empty"] += len(s) == 0
        c["bad"] += len(s) > 0 and not readable
        is_err = readable and "error" in obj
        c["err"] += is_err
        if r["line_no"] > c["last"][0]:
            c["last"] = (r["line_no"], is_err)
    summary = {r["connection_id"]: r for r in feed.connection_feed_summary(spark, root).collect()}
    assert set(summary) == set(by_conn)
    for k, c in by_conn.items():
        s = summary[k]
        assert (s["n_lines"], s["n_empty"], s["n_unreadable"], s["n_error"], s["ends_with_error"]) == (
            c["n"], c["empty"], c["bad"], c["err"], c["last"][1])
    relayed = feed.relay_feed_to_topic(spark, root).count()
    assert relayed == sum(c["n"] - c["empty"] - c["bad"] for c in by_conn.values())


WIRE_CASES = [
    # Message values made up for the test, one per wire rule.
    ('{"Engine_Size": 1.5, "Cylinders": 4, "Fuel_Consumption_City": 8.0, "Fuel_Consumption_Hwy": 6.0, '
     '"Fuel_Consumption_Comb": 7.0, "CO2_Emissions": 150.0, "Fuel_Type_D": true, "Fuel_Type_E": false, '
     '"Fuel_Type_N": false, "Fuel_Type_X": false, "Fuel_Type_Z": false, "Make": "x"}', "training"),
    ('  {"Engine_Size": "NaN", "Fuel_Type_D": true}\n', "incomplete"),
    ('{"Engine_Size": "Infinity", "Fuel_Type_D": true}', "incomplete"),
    ('{"Engine_Size": Infinity, "Cylinders": 4, "Fuel_Consumption_City": 8.0, "Fuel_Consumption_Hwy": 6.0, '
     '"Fuel_Consumption_Comb": 7.0, "CO2_Emissions": 150.0, "Fuel_Type_D": true, "Fuel_Type_E": false, '
     '"Fuel_Type_N": false, "Fuel_Type_X": false, "Fuel_Type_Z": false}', "non_finite"),
    ('{"Engine_Size": "1.5", "Fuel_Type_D": 1}', "unreadable"),
    ('{"engine_size": 1.5, "Fuel_Type_D": "true"}', "unreadable"),
    ('{"error": "feed failed"}', "unreadable"),
    ('{"record": {"Engine_Size": 1.5}}', "unreadable"),
    ('[{"Engine_Size": 1.5}]', "unreadable"),
    ('﻿{"Engine_Size": 1.5}', "unreadable"),
    ('{"Engine_Size": 1.5', "unreadable"),
    ('{"Engine_Size": 1.5} trailing', "unreadable"),
    ("\t\t", "blank"),
    ("", "blank"),
    (None, "blank"),
]


def test_wire_rules_on_built_values(spark):
    from streamfit.operators.records import decode_outcome
    from tests.python_decoder import decode_text, outcome
    df = spark.createDataFrame([(i, None if v is None else v.encode("utf-8")) for i, (v, _) in enumerate(WIRE_CASES)],
                               "offset long, value binary").withColumn("partition", F.lit(0))
    decoded = decode_messages(df, ("partition", "offset"), keep_text=True)
    got = {r["offset"]: r for r in decoded.withColumn("outcome", decode_outcome(F.col("__text"))).collect()}
    for i, (value, want) in enumerate(WIRE_CASES):
        assert got[i]["outcome"] == want == outcome(None if value is None else value.encode("utf-8")), value
        rec = decode_text(value)
        assert all(same(got[i][f], rec[f]) for f in FIELDS), value
