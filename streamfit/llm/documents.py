"""The columns of a table of documents that text operators work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def identified(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` alone; rows without a `doc_id` are left out, as no result can name them."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
