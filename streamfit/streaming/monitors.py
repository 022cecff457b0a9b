"""Streaming monitors: message and request volumes per event-time window.

No watermark is set, so a late row still updates its own window and nothing
is dropped; the state holds one small row per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages_per_window(flagged: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Windows of `timestamp`: all messages and training rows (column `training`)."""
    return (flagged.groupBy(F.window("timestamp", duration).alias("w"))
            .agg(F.count("*").alias("n_messages"), F.sum(F.col("training").cast("long")).alias("n_training"))
            .select(F.col("w.start").alias("window_start"), "n_messages", "n_training"))


def requests_per_window(validated: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Windows of `submitted_at`: requests, valid and invalid (column `valid`)."""
    return (validated.groupBy(F.window("submitted_at", duration).alias("w"))
            .agg(F.count("*").alias("n_requests"), F.sum(F.col("valid").cast("long")).alias("n_valid"))
            .select(F.col("w.start").alias("window_start"), "n_requests", "n_valid",
                    (F.col("n_requests") - F.col("n_valid")).alias("n_invalid")))
