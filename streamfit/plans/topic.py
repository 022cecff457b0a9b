"""Jobs over the message topic: decoding, quality, profiles and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfit.functions.json_codec import binary_to_text, encode_record
from streamfit.functions.timefn import seconds_between, utc_day
from streamfit.operators.records import (
    decode_messages, decode_outcome, fuel_type_of_flags, is_complete,
    is_training_row, normalized_fields, to_examples, training_rows)
from streamfit.operators.ordered import running_max_before
from streamfit.session import work_path
from streamfit.sources.kafka import read_topic_table
from streamfit.sources.tables import table_path
from streamfit.spec import VEHICLE, FeatureSpec

TOPIC_TABLE = "feed_messages"


def topic(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic, read from its earliest offsets."""
    return read_topic_table(spark, table_path(root, TOPIC_TABLE))


def topic_training_rows(spark: SparkSession, root: str,
                        keep=("partition", "offset", "timestamp"), spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Decoded topic records with no null field and six finite numbers."""
    return training_rows(decode_messages(topic(spark, root), keep, spec), spec)


def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into the eleven typed fields (nulls when unreadable)."""
    return decode_messages(topic(spark, root), ("partition", "offset"))


def clean_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Complete decoded records: no field null, no number NaN (infinities kept)."""
    decoded = decode_messages(topic(spark, root), ("partition", "offset", "timestamp"))
    return decoded.filter(is_complete())


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Topic training rows as dense feature arrays and labels."""
    return to_examples(topic_training_rows(spark, root, ("partition", "offset")), ("partition", "offset"))


def assemble_training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Store the topic's training examples as a Parquet table and return it."""
    path = work_path(spark, "training-examples")
    training_examples(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def encode_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded message re-encoded as one JSON object with all eleven keys."""
    decoded = decode_messages(topic(spark, root), ("partition", "offset"))
    return decoded.select("partition", "offset", encode_record().alias("value"))


def classified_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its decode outcome and its raw text."""
    decoded = decode_messages(topic(spark, root), ("partition", "offset", "timestamp"), keep_text=True)
    return decoded.withColumn("outcome", decode_outcome(F.col("__text")))


def message_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages per decode outcome and their share of all messages."""
    counts = classified_messages(spark, root).groupBy("outcome").agg(F.count("*").alias("n_messages"))
    # The grouped result has at most five rows, so the total is a tiny window.
    total = F.sum("n_messages").over(Window.partitionBy())
    return counts.select("outcome", "n_messages", (F.col("n_messages") / total).alias("share"))


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be trained on, with the reason and the raw text."""
    return (classified_messages(spark, root).filter(F.col("outcome") != "training")
            .select("partition", "offset", "timestamp", F.col("outcome").alias("reason"),
                    F.col("__text").alias("value")))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table and return it; training reads only training rows."""
    path = work_path(spark, "quarantine")
    quarantined_messages(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def partition_offset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: messages, offset range, offset gaps and time range."""
    return (topic(spark, root).groupBy("partition")
            .agg(F.count("*").alias("n_messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp"))
            .select("partition", "n_messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("offset_gaps"),
                    "min_timestamp", "max_timestamp"))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: messages stamped earlier than a lower offset, and the worst lateness."""
    msgs = topic(spark, root).select("partition", "offset", "timestamp")
    # Offsets are cut into bounded chunks, so a partition holding most messages stays balanced.
    marked = running_max_before(msgs, "partition", "offset", "timestamp")
    late = F.col("prior_max").isNotNull() & (F.col("timestamp") < F.col("prior_max"))
    lateness = F.when(late, seconds_between(F.col("prior_max"), F.col("timestamp")))
    return (marked.groupBy("partition")
            .agg(F.count("*").alias("n_messages"), F.sum(late.cast("long")).alias("n_late"),
                 F.coalesce(F.max(lateness), F.lit(0.0)).alias("max_lateness_seconds")))


def daily_feature_profile(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Per UTC day and numeric field: count, mean, population stddev, min and max."""
    rows = topic_training_rows(spark, root, ("timestamp",), spec).withColumn("day", utc_day(F.col("timestamp")))
    aggs = [F.count("*").alias("n_rows")]
    for n in spec.measures:
        aggs += [F.avg(n).alias(f"{n}__mean"), F.stddev_pop(n).alias(f"{n}__std"),
                 F.min(n).alias(f"{n}__min"), F.max(n).alias(f"{n}__max")]
    wide = rows.groupBy("day").agg(*aggs)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"{n}__mean").alias("mean"),
                 F.col(f"{n}__std").alias("stddev"), F.col(f"{n}__min").alias("min_value"),
                 F.col(f"{n}__max").alias("max_value")) for n in spec.measures]))
    return (wide.select("day", "n_rows", per_field.alias("s"))
            .select("day", F.col("s.field").alias("field"), "n_rows", "s.mean", "s.stddev",
                    "s.min_value", "s.max_value"))


def first_day_bounds(rows: DataFrame):
    """The earliest UTC day among `rows` (one scalar), or None when empty."""
    first = rows.agg(F.min(utc_day(F.col("timestamp"))).alias("d")).first()
    return None if first is None else first["d"]


def standardization_stats(rows: DataFrame, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Mean and population stddev (1.0 when zero) of each numeric feature over `rows`."""
    aggs = [F.count("*").alias("n_rows")]
    for n in spec.numeric:
        aggs += [F.avg(n).alias(f"{n}__c"), F.stddev_pop(n).alias(f"{n}__s")]
    wide = rows.agg(*aggs)
    items = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"),
                 F.col(f"{n}__c").alias("center"),
                 F.when(F.col(f"{n}__s") == 0, F.lit(1.0)).otherwise(F.col(f"{n}__s")).alias("scale"))
        for i, n in enumerate(spec.numeric)]))
    return (wide.select("n_rows", items.alias("s"))
            .select(F.col("s.position").cast("int").alias("position"), "s.feature", "n_rows",
                    "s.center", "s.scale"))


def first_day_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows stamped on the earliest UTC day that has any.

    The day becomes a [midnight, next midnight) timestamp range, which the
    Parquet scan can use to skip row groups.
    """
    import datetime
    rows = topic_training_rows(spark, root, ("timestamp",))
    day = first_day_bounds(rows)
    if day is None:
        return rows.limit(0)
    start = datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc)
    end = start + datetime.timedelta(days=1)
    return rows.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def feature_standardization_stats(spark: SparkSession, root: str) -> DataFrame:
    """Standardization statistics of the five numeric features over the topic's first day."""
    return standardization_stats(first_day_training_rows(spark, root))


# Relative accuracy of the quantile sketches: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def label_quantiles_by_fuel_type(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Per fuel type: exact count and approximate 10th, 50th and 90th CO2 percentiles."""
    rows = topic_training_rows(spark, root, (), spec).withColumn("fuel_type", fuel_type_of_flags(spec))
    q = F.percentile_approx(spec.label, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("fuel_type").agg(F.count("*").alias("n_rows"), q.alias("q"))
            .select("fuel_type", "n_rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def distinct_payload_estimate(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Exact training-row count and a HyperLogLog estimate (1% rsd) of distinct records."""
    rows = topic_training_rows(spark, root, (), spec)
    key = F.struct(*normalized_fields(spec))
    return rows.agg(F.count("*").alias("n_rows"),
                    F.approx_count_distinct(key, 0.01).cast("long").alias("distinct_records"))


def record_replay_counts(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Per distinct record: deliveries, distinct partitions, first and last delivery time.

    Partial aggregation runs before the shuffle, so a record delivered very
    often is combined map-side instead of landing whole in one task.
    """
    rows = topic_training_rows(spark, root, ("partition", "timestamp"), spec)
    keyed = rows.select(*normalized_fields(spec), "partition", "timestamp")
    return (keyed.groupBy(*spec.fields)
            .agg(F.count("*").alias("n_messages"), F.countDistinct("partition").alias("n_partitions"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")))


def archive_lines(messages: DataFrame) -> DataFrame:
    """Raw message text, stripped of white space, one row per non-blank value."""
    from streamfit.functions.json_codec import strip_json_whitespace
    line = strip_json_whitespace(binary_to_text(F.col("value")))
    return (messages.select("partition", "offset", "timestamp", line.alias("line"))
            .filter(F.col("line").isNotNull() & (F.length("line") > 0)))


def topic_training_flag(messages: DataFrame) -> DataFrame:
    """Every message with `training`: whether it decodes to a training row."""
    decoded = decode_messages(messages, ("partition", "offset", "timestamp"))
    return decoded.select("partition", "offset", "timestamp", is_training_row().alias("training"))




# DuckDB: per-partition offsets and times.
PARTITION_OFFSET_SUMMARY_SQL = (
    'SELECT "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset, '
    'max("offset") - min("offset") + 1 - count(*) AS offset_gaps, min("timestamp") AS min_timestamp, '
    'max("timestamp") AS max_timestamp FROM feed_messages GROUP BY "partition"')

# DuckDB: late messages per partition.
LATE_MESSAGE_REPORT_SQL = (
    'WITH m AS (SELECT "partition", "timestamp", max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" '
    'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM feed_messages) '
    'SELECT "partition", count(*) AS n_messages, sum(CASE WHEN "timestamp" < pm THEN 1 ELSE 0 END) AS n_late, '
    "coalesce(max(CASE WHEN \"timestamp\" < pm THEN epoch_us(pm) - epoch_us(\"timestamp\") END) / 1e6, 0e0) "
    'AS max_lateness_seconds FROM m GROUP BY "partition"')
