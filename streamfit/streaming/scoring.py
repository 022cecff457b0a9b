"""Scoring streams with a stored model: pinned at start, or refreshed on request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfit.operators.models import StoredModel, require_latest
from streamfit.operators.records import decode_messages, training_rows
from streamfit.operators.store import is_complete_table
from streamfit.spec import VEHICLE, FeatureSpec


class PinnedScorer:
    """Holds one model version, loaded when created; `reload()` takes the newest one.

    Creating it fails when the store has no version, so a stream never runs
    without a model.
    """

    def __init__(self, versions_loader, spec: FeatureSpec = VEHICLE):
        self._load = versions_loader
        self.spec = spec
        self.model: StoredModel = require_latest(self._load())

    def reload(self) -> StoredModel:
        self.model = require_latest(self._load())
        return self.model

    def score_topic(self, messages: DataFrame) -> DataFrame:
        """partition, offset, model_version, prediction for each training row (stream or table)."""
        rows = training_rows(decode_messages(messages, ("partition", "offset"), self.spec), self.spec)
        m = self.model
        return rows.select("partition", "offset", F.lit(m.version).cast("long").alias("model_version"),
                           m.predict(self.spec).alias("prediction"))


class ScoringSink:
    """A foreachBatch sink that scores each micro-batch with the scorer's model of that moment.

    A micro-batch that a crash replays keeps the rows already written for it.
    `scorer.reload()` thus changes the model of a running stream from its next
    micro-batch on; with `refresh` the sink reloads before every one. `score`
    takes a micro-batch and the model; without it batches are topic messages.
    """

    def __init__(self, scorer: PinnedScorer, out: str, refresh: bool = False,
                 score: Callable[[DataFrame, StoredModel], DataFrame] | None = None):
        self.score = score
        self.scorer = scorer
        self.out = out.rstrip("/")
        self.refresh = refresh

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.out}/batch={batch_id:012d}"
        if is_complete_table(batch.sparkSession, path):
            return
        if self.refresh:
            self.scorer.reload()
        scored = self.score(batch, self.scorer.model) if self.score else self.scorer.score_topic(batch)
        scored.write.mode("overwrite").parquet(path)
