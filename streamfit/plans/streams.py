"""Streaming jobs over the stored topic and requests, each run until caught up.

Every job reads its table as a file stream with a checkpoint in a fresh
folder under the shared checkpoint root, runs with an available-now trigger
and returns the final result it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.operators.requests import validated
from streamfit.operators.sgd import SGDSettings
from streamfit.operators.store import ModelStore
from streamfit.plans.requests import REQUESTS_TABLE, STORE_TABLE, score_requests
from streamfit.plans.topic import TOPIC_TABLE, archive_lines, topic_training_flag
from streamfit.session import work_path
from streamfit.sources.kafka import read_topic_table
from streamfit.sources.tables import read_table, read_table_stream, table_path
from streamfit.streaming.landing import land_stream, read_landed
from streamfit.streaming.monitors import messages_per_window, requests_per_window
from streamfit.streaming.runner import read_latest_complete, run_available, write_complete_table
from streamfit.streaming.scoring import PinnedScorer, ScoringSink
from streamfit.streaming.trainer import train_stream


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_table(spark, table_path(root, TOPIC_TABLE), streaming=True)


def topic_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and training rows per one-minute window of message time, late ones included."""
    counts = messages_per_window(topic_training_flag(topic_stream(spark, root)), "1 minute")
    base = work_path(spark, "topic-rate")
    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_complete_table(f"{base}/out")),
                  f"{base}/checkpoint")
    return read_latest_complete(spark, f"{base}/out")


def request_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests per one-hour window of submission time, valid and invalid."""
    stream = read_table_stream(spark, table_path(root, "score_requests"))
    counts = requests_per_window(validated(stream, keep=("request_id", "submitted_at")), "1 hour")
    base = work_path(spark, "request-volume")
    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_complete_table(f"{base}/out")),
                  f"{base}/checkpoint")
    return read_latest_complete(spark, f"{base}/out")


def score_topic_stream_pinned(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic's training rows as a stream with the model pinned at start."""
    scorer = PinnedScorer(lambda: read_table(spark, root, "model_versions"))
    base = work_path(spark, "pinned-scores")
    run_available(topic_stream(spark, root).writeStream.foreachBatch(ScoringSink(scorer, f"{base}/out")), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out/batch=*")


#: Keeps the microseconds of message times.
_ARCHIVE = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_topic(messages: DataFrame, out: str, checkpoint: str):
    """Archive raw message text with its offset and time as JSON lines, in a folder per partition.

    The file sink's commit log makes the archive exactly-once: a restart from
    the checkpoint resumes without writing a line twice. Line breaks inside a
    message are escaped, so each message stays one line.
    """
    return run_available(archive_lines(messages).writeStream.format("json").options(**_ARCHIVE).partitionBy("partition")
                         .option("path", out), checkpoint)


def archive_topic_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Archive the topic as JSON lines per partition; returns the rows read back from the archive."""
    base = work_path(spark, "topic-archive")
    archive_topic(topic_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    columns = archive_lines(read_topic_table(spark, table_path(root, TOPIC_TABLE)))
    return spark.read.schema(columns.schema).options(**_ARCHIVE).json(f"{base}/out").select(columns.columns)


def land_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic's training rows in a day-partitioned table, idempotently."""
    base = work_path(spark, "landed")
    land_stream(topic_stream(spark, root), f"{base}/table", f"{base}/checkpoint")
    return read_landed(spark, f"{base}/table")


def train_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Train on the topic as a stream, one committed version per non-empty micro-batch."""
    from streamfit.operators.records import decode_messages
    base = work_path(spark, "topic-training")
    store = ModelStore(spark, f"{base}/store")
    records = decode_messages(topic_stream(spark, root), ("partition", "offset"))
    train_stream(records, store, f"{base}/checkpoint", order_cols=("partition", "offset"),
                 settings=SGDSettings())
    return store.read().select("version", "batch", "n_rows", "rows_seen", "rmse", "weights", "intercept")


def score_topic_stream_refreshing(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic stream with the newest stored version at every micro-batch.

    A serving process that reloads its model picks up each new commit at the
    next micro-batch; with an unchanging store this equals the pinned scorer.
    Refuses to start when the store is empty.
    """
    base = work_path(spark, "refreshing-scores")
    sink = ScoringSink(PinnedScorer(lambda: read_table(spark, root, "model_versions")), f"{base}/out", refresh=True)
    run_available(topic_stream(spark, root).writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out/batch=*")


def score_requests_stream_refreshing(spark: SparkSession, root: str) -> DataFrame:
    """Score the request stream with the newest stored version at every micro-batch.

    Invalid requests keep their violations and get no prediction. Refuses to
    start when the store is empty.
    """
    base = work_path(spark, "request-scores")
    scorer = PinnedScorer(lambda: read_table(spark, root, STORE_TABLE))
    sink = ScoringSink(scorer, f"{base}/out", refresh=True, score=score_requests)
    stream = read_table_stream(spark, table_path(root, REQUESTS_TABLE))
    run_available(stream.writeStream.foreachBatch(sink), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out/batch=*")
