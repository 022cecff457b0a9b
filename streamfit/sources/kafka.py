"""Message topics: a Kafka broker, or a table holding Spark's Kafka columns.

Both give the same columns (key, value, topic, partition, offset, timestamp,
timestampType), so every topic job runs unchanged on a live topic, a dump of
one, a batch read or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Kafka source schema.
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, *,
               starting_offsets: str = "earliest", streaming: bool = True,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to `topic`, from the earliest offsets unless told otherwise.

    (partition, offset) is the order key of the result.
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets)
         .option("failOnDataLoss", "true"))
    if streaming and max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return r.load()


def read_topic_table(spark: SparkSession, path: str, *, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic (Parquet with the Kafka columns), as a batch or a stream."""
    if not streaming:
        from streamfit.sources.tables import spread_narrow
        return spread_narrow(spark.read.parquet(path))
    from streamfit.sources.tables import read_table_stream
    return read_table_stream(spark, path, KAFKA_SCHEMA, max_files_per_trigger)


def as_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Keyless Kafka records: `value` as UTF-8 bytes, every other column dropped."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.col(value_col).cast("binary").alias("value"))


def write_kafka(values: DataFrame, bootstrap_servers: str, topic: str, *,
                checkpoint: str | None = None, retries: int = 3, linger_ms: int = 10):
    """Publish each row's `value` as a keyless message.

    The producer retries a failed send; if it still fails the task fails and
    Spark retries it, so no record is silently lost. Streams need a checkpoint.
    """
    msgs = as_messages(values)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
            "kafka.retries": str(retries), "kafka.linger.ms": str(linger_ms), "kafka.acks": "all"}
    if values.isStreaming:
        w = msgs.writeStream.format("kafka").options(**opts)
        if checkpoint:
            w = w.option("checkpointLocation", checkpoint)
        return w.start()
    msgs.write.format("kafka").options(**opts).save()
    return None
