"""From raw documents to training tokens, one stage after the other.

Each stage takes the documents that the one before kept, and its result is written as Parquet before
the next begins, so a failed run loses one stage at most.

Documents need the columns `doc_id`, `text` and `source`; others are carried along. Null and empty texts pass
all stages, as do documents without an id until the last one, whose result can't name them. Rows that repeat
an id share its fate. An empty table stays empty.

    spark-submit corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from streamfit.llm.contamination import benchmark_overlap
from streamfit.llm.mixing import mix
from streamfit.llm.near_duplicates import near_duplicates
from streamfit.llm.token_files import tokenized
from streamfit.llm.toxicity import label_grades, toxicity
from streamfit.session import checkpoint_root, work_path
from streamfit.sources.tables import read_table

#: Texts go to Python tasks in batches of at most so many bytes, which bounds the memory of workers and executors.
BATCH_BYTES = "8m"
#: Tables of ids with at most this many rows (16 bytes each) are broadcast; longer ones are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _bounded(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _sized(ids: DataFrame) -> DataFrame:
    checkpoint_root(ids.sparkSession)
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likelier fine than toxic, judged by a model of the labelled ones."""
    _bounded(spark)
    found = toxicity(docs, label_grades(read_table(spark, root, "labels")))
    return docs.join(_sized(found.where("toxic").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    _bounded(spark)
    found = near_duplicates(docs)
    return docs.join(_sized(found.where("NOT kept").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    _bounded(spark)
    found = benchmark_overlap(docs, read_table(spark, root, "benchmark"))
    return docs.join(_sized(found.where("n_hit > 0").select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of smaller sources repeated until the sources reach their weights."""
    _bounded(spark)
    rates = mix(docs, docs.select("doc_id", F.col("source").alias("domain")))
    times = _sized(rates.where("copies <> 1").select("doc_id", F.col("copies").cast("int").alias("times")))
    rows = docs.select(F.col("doc_id"), F.struct(*docs.columns).alias("doc")).join(times, "doc_id", "left")
    return rows.select(F.inline(F.array_repeat("doc", F.coalesce("times", F.lit(1)))))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the documents, and where each one stands in them."""
    _bounded(spark)
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; intermediate tables go to the shared work folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1])
