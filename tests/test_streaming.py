"""Streaming jobs: stream equals batch, restarts resume, replays change nothing."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfit.operators.records import decode_messages, training_rows
from streamfit.operators.store import ModelStore
from streamfit.plans import streams, topic
from streamfit.sources.kafka import read_topic_table
from streamfit.streaming.landing import land_stream, read_landed
from streamfit.streaming.scoring import PinnedScorer


def _split_topic(spark, sf0001, folder, parts=3):
    """Write the small topic as `parts` files, each a range of offsets, in offset order."""
    msgs = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    bounds = np.linspace(0, msgs.agg(F.max("offset")).first()[0] + 1, parts + 1).astype(int)
    for i in range(parts):
        sel = msgs.filter((F.col("offset") >= int(bounds[i])) & (F.col("offset") < int(bounds[i + 1])))
        sel.coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/part{i}/{f}", f"{folder}/topic/{i:03d}.parquet")
                os.utime(f"{folder}/topic/{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return msgs


def test_landing_is_idempotent_across_replays(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{work}/landed"
    path = f"{sf0001}/feed_messages.parquet"
    land_stream(read_topic_table(spark, path, streaming=True), table, f"{work}/ckpt1")
    first = read_landed(spark, table)
    n = first.count()
    # A second run with a new checkpoint replays the whole topic and adds nothing.
    land_stream(read_topic_table(spark, path, streaming=True), table, f"{work}/ckpt2")
    again = read_landed(spark, table)
    assert again.count() == n
    assert again.select("partition", "offset").distinct().count() == n
    want = topic.topic_training_rows(spark, sf0001, ("partition", "offset")).count()
    assert n == want


def test_monitors_match_batch_counts(spark, sf0001):
    got = {r["window_start"]: (r["n_messages"], r["n_training"])
           for r in streams.topic_rate_per_minute(spark, sf0001).collect()}
    flagged = topic.topic_training_flag(spark.read.parquet(f"{sf0001}/feed_messages.parquet"))
    want = {r["w"]: (r["n"], r["t"]) for r in flagged.groupBy(F.window("timestamp", "1 minute").start.alias("w"))
            .agg(F.count("*").alias("n"), F.sum(F.col("training").cast("long")).alias("t")).collect()}
    assert got == want
    vol = streams.request_volume_by_hour(spark, sf0001).collect()
    assert sum(r["n_requests"] for r in vol) == spark.read.parquet(f"{sf0001}/score_requests.parquet").count()
    assert all(r["n_valid"] + r["n_invalid"] == r["n_requests"] for r in vol)


def test_pinned_scorer_refuses_an_empty_store(spark):
    empty = ModelStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")
    with pytest.raises(RuntimeError):
        PinnedScorer(empty.read)


def test_pinned_stream_equals_batch_scoring(spark, sf0001):
    got = {(r["partition"], r["offset"]): r["prediction"]
           for r in streams.score_topic_stream_pinned(spark, sf0001).collect()}
    scorer = PinnedScorer(lambda: spark.read.parquet(f"{sf0001}/model_versions.parquet"))
    want = {(r["partition"], r["offset"]): r["prediction"]
            for r in scorer.score_topic(spark.read.parquet(f"{sf0001}/feed_messages.parquet")).collect()}
    assert got == want


def test_refreshing_scores_equal_pinned_on_a_fixed_store(spark, sf0001):
    got = {(r["partition"], r["offset"]): r["prediction"]
           for r in streams.score_topic_stream_refreshing(spark, sf0001).collect()}
    want = {(r["partition"], r["offset"]): r["prediction"]
            for r in streams.score_topic_stream_pinned(spark, sf0001).collect()}
    assert got == want


def test_landing_over_several_batches_then_a_full_replay(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/topic")
    msgs = _split_topic(spark, sf0001, work)
    table = f"{work}/landed"
    land_stream(read_topic_table(spark, f"{work}/topic", streaming=True, max_files_per_trigger=1),
                table, f"{work}/ckpt1")
    fs_names = sorted(n for n in os.listdir(table) if n.startswith("commit="))
    assert len(fs_names) == 3
    n = read_landed(spark, table).count()
    land_stream(read_topic_table(spark, f"{work}/topic", streaming=True), table, f"{work}/ckpt2")
    again = read_landed(spark, table)
    assert again.count() == n == training_rows(decode_messages(msgs, ("partition", "offset"))).count()
    assert again.select("partition", "offset").distinct().count() == n
