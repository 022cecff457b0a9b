"""Training on a topic in batches that are fixed ranges of offsets, however the messages arrive.

Micro-batches depend on how files or fetches happen to be cut, and so would a model trained on each one.
Here micro-batches only fill a buffer. A batch is the same range of offsets in every partition; it is
trained once all its messages are there, after all lower ranges. Another file layout, a restart or a
replay therefore gives the same models.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from streamfit.functions.linalg import feature_array
from streamfit.operators.records import decode_messages, is_training_row
from streamfit.operators.sgd import LinearState, SGDSettings, fit_ordered
from streamfit.operators.store import ModelStore, is_complete_table
from streamfit.spec import VEHICLE, FeatureSpec
from streamfit.streaming.runner import checkpoint_query_id, run_available


def fill_buffer(path: str, spec: FeatureSpec = VEHICLE):
    """A foreachBatch sink that keeps each message's place and, if it can be trained on, its features and label."""
    def sink(messages: DataFrame, batch_id: int) -> None:
        out = f"{path}/part={batch_id:012d}"
        if not is_complete_table(messages.sparkSession, out):
            usable = is_training_row(spec)
            decode_messages(messages, ("partition", "offset"), spec).select(
                "partition", "offset", F.when(usable, feature_array(spec)).alias("features"),
                F.when(usable, F.col(spec.label)).alias("label")).write.mode("overwrite").parquet(out)
    return sink


def train_offset_ranges(messages: DataFrame, store: ModelStore, base: str, *, size: int = 500, ended: bool = False,
                        settings: SGDSettings = SGDSettings(), spec: FeatureSpec = VEHICLE) -> int:
    """Take in all messages that are available and train on every range of `size` offsets that is complete.

    `messages` is a stream of Kafka columns; the buffer and the checkpoint lie under `base`, so a later call
    continues where this one ended. A range is complete when every partition seen has gone past it.
    `ended` says that no more messages will come, and trains on the rest too. Commits one version for each
    range with training rows and returns their number. Messages that arrive for a range already trained are an error.
    """
    spark = messages.sparkSession
    run_available(messages.writeStream.foreachBatch(fill_buffer(f"{base}/buffer", spec)), f"{base}/checkpoint")
    if not is_complete_table(spark, f"{base}/buffer/part={0:012d}"):
        return 0
    rows = spark.read.parquet(f"{base}/buffer/part=*").withColumn("range", F.floor(F.col("offset") / size))
    latest = store.latest_row()
    last = -1 if latest is None else int(latest["batch"])
    state = None if latest is None else LinearState(np.array(latest["weights"]), latest["intercept"], int(latest["rows_seen"]))
    if latest is not None and rows.where((F.col("range") <= last) & F.col("label").isNotNull()).count() > latest["rows_seen"]:
        raise ValueError(f"messages arrived for ranges up to {last}, which are already trained")
    wanted = F.col("range") > last
    if not ended:
        reached = rows.groupBy("partition").agg(F.max("offset").alias("offset")).agg(F.min(F.floor((F.col("offset") + 1) / size))).first()[0]
        wanted &= F.col("range") < F.lit(reached)
    fit = fit_ordered(rows.where(wanted & F.col("label").isNotNull()), batch_col="range", order_cols=("partition", "offset"),
                      n_features=spec.n_features, settings=settings, start=state)
    committed = store.commit_fit(fit, query_id=checkpoint_query_id(spark, f"{base}/checkpoint"))
    fit.release()
    return committed
