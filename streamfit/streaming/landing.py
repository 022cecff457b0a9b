"""Idempotent landing of clean topic records into a day-partitioned table.

Each micro-batch is written to a staging folder together with its progress:
for each partition the offsets it holds (`low` to `high`) and the `highest`
landed so far. The folder is then renamed to
`commit=<sequence>-<query id>-<batch id>`, which publishes data and progress
at once. A replayed micro-batch finds its commit folder and does nothing. A
batch whose offsets all lie above the highest ones reads only the latest
progress. Otherwise, as when an older file arrives late or a topic is replayed,
it is compared with the commits whose offsets overlap its own, so every message
lands exactly once in whatever order the offsets come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.timefn import utc_day
from streamfit.operators.records import decode_messages, training_rows
from streamfit.spec import VEHICLE, FeatureSpec


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class TopicLander:
    """foreachBatch callback landing training rows of raw topic messages."""

    def __init__(self, table: str, checkpoint: str, spec: FeatureSpec = VEHICLE):
        self.table = table.rstrip("/")
        self.checkpoint = checkpoint
        self.spec = spec

    def commits(self, spark: SparkSession) -> list[str]:
        """Names of the published commit folders, in commit order."""
        fs, root, _ = _fs(spark, self.table)
        if not fs.exists(root):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(root)
                      if st.isDirectory() and st.getPath().getName().startswith("commit="))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from streamfit.streaming.runner import checkpoint_query_id
        spark = batch.sparkSession
        qid = checkpoint_query_id(spark, self.checkpoint)
        suffix = f"-{qid}-{batch_id:012d}"
        names = self.commits(spark)
        if any(n.endswith(suffix) for n in names):
            return
        seq = int(names[-1].split("=", 1)[1].split("-", 1)[0]) + 1 if names else 0
        rows = training_rows(decode_messages(batch, ("partition", "offset", "timestamp"), self.spec), self.spec)
        rows = rows.dropDuplicates(["partition", "offset"]).withColumn("day", utc_day(F.col("timestamp"))).persist()
        fresh = self._not_landed(rows, names) if names else rows
        staging = f"{self.table}/_staging-{qid}-{batch_id:012d}"
        # A day's rows go to few files, and a large day is split.
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(staging)
        progress = fresh.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        if names:
            before = spark.read.parquet(f"{self.table}/{names[-1]}/_progress").select("partition", "highest")
            progress = progress.join(before, "partition", "full")
        else:
            progress = progress.withColumn("highest", F.lit(None).cast("long"))
        progress = progress.withColumn("highest", F.greatest("high", "highest"))
        progress.write.mode("overwrite").parquet(f"{staging}/_progress")
        rows.unpersist()
        fs, target, jvm = _fs(spark, f"{self.table}/commit={seq:012d}{suffix}")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
            raise OSError(f"could not publish commit {seq}")


    def _not_landed(self, rows: DataFrame, names: list[str]) -> DataFrame:
        """The rows that no earlier commit holds."""
        spark = rows.sparkSession
        own = rows.groupBy("partition").agg(F.min("offset").alias("own_low"), F.max("offset").alias("own_high"))
        latest = spark.read.parquet(f"{self.table}/{names[-1]}/_progress").select("partition", "highest")
        behind = own.join(latest, "partition").where("own_low <= highest").drop("highest")
        if behind.isEmpty():
            return rows
        held = spark.read.option("basePath", self.table).parquet(*[f"{self.table}/{n}/_progress" for n in names])
        overlapping = (held.join(behind, "partition").where("low <= own_high AND high >= own_low")
                       .select("commit").distinct().collect())
        if not overlapping:
            return rows
        landed = _read_commits(spark, self.table, [f"commit={r['commit']}" for r in overlapping], self.spec)
        return rows.join(landed.select("partition", "offset"), ["partition", "offset"], "left_anti")


def _read_commits(spark: SparkSession, table: str, names: list[str], spec: FeatureSpec) -> DataFrame:
    fields = [f"`{n}` double" for n in spec.measures] + [f"`{n}` boolean" for n in spec.flags]
    schema = ", ".join(["partition int", "offset long", "timestamp timestamp", *fields, "day date"])
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/{n}" for n in names])


def read_landed(spark: SparkSession, table: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """The landed table: partition, offset, timestamp, day and the record fields."""
    df = _read_commits(spark, table.rstrip("/"), TopicLander(table, "").commits(spark), spec)
    return df.select("partition", "offset", "timestamp", "day", *spec.fields)


def land_stream(messages: DataFrame, table: str, checkpoint: str, spec: FeatureSpec = VEHICLE):
    """Land a stream of raw topic messages until caught up."""
    from streamfit.streaming.runner import run_available
    return run_available(messages.writeStream.foreachBatch(TopicLander(table, checkpoint, spec)), checkpoint)
