"""Jobs over the NDJSON feed lines received from the HTTP feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.functions.json_codec import parse_object
from streamfit.operators.records import decode_text_column, is_training_row, normalized_fields
from streamfit.plans.topic import topic_training_rows
from streamfit.session import work_path
from streamfit.sources.tables import read_table
from streamfit.spec import VEHICLE, FeatureSpec

FEED_TABLE = "feed_lines"
_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_TABLE, spread=True)


def non_empty_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop lines of length zero; everything else is kept unchanged."""
    return lines.filter(F.length(F.col(line_col)) > 0)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines with at least one character, as stored."""
    return non_empty_lines(feed_lines(spark, root)).select("connection_id", "line_no", "received_at", "line")


def read_ndjson_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited text files (or a text stream of them) as non-empty `line` rows."""
    from streamfit.sources.text import read_ndjson
    return read_ndjson(spark, path, streaming=streaming)


def decode_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line decoded exactly as a topic value, with its training flag."""
    decoded = decode_text_column(feed_lines(spark, root), F.col("line"),
                                 ("connection_id", "line_no", "received_at"))
    return decoded.withColumn("training", is_training_row())


def readable_object(line: F.Column) -> F.Column:
    """The line parsed as one JSON object of any keys (NaN and infinities allowed), else null."""
    return parse_object(line, _ANY_OBJECT)


def classified_lines(lines: DataFrame) -> DataFrame:
    obj = readable_object(F.col("line"))
    return lines.select("*", obj.alias("__obj")).select(
        "*", (F.length("line") == 0).alias("empty"),
        ((F.length("line") > 0) & F.col("__obj").isNull()).alias("unreadable"),
        F.coalesce(F.map_contains_key(F.col("__obj"), "error"), F.lit(False)).alias("error"))


def connection_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per connection: lines, empty, unreadable and error lines, time span, error at the end."""
    c = classified_lines(feed_lines(spark, root))
    return (c.groupBy("connection_id")
            .agg(F.count("*").alias("n_lines"), F.sum(F.col("empty").cast("long")).alias("n_empty"),
                 F.sum(F.col("unreadable").cast("long")).alias("n_unreadable"),
                 F.sum(F.col("error").cast("long")).alias("n_error"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.max_by("error", "line_no").alias("ends_with_error")))


def relay_feed_to_topic(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Relay every non-empty JSON-object line as a message; quarantine unreadable lines.

    The value is the line itself, so keys and values (NaN included) pass
    through untouched. Unreadable lines go to a quarantine table and never stop
    the relay. Returns connection_id, line_no, value of the relayed lines.
    """
    c = classified_lines(feed_lines(spark, root)).filter(~F.col("empty"))
    path = quarantine or work_path(spark, "feed-quarantine")
    (c.filter(F.col("unreadable")).select("connection_id", "line_no", "received_at", "line")
     .write.mode("errorifexists").parquet(path))
    return c.filter(~F.col("unreadable")).select("connection_id", "line_no", F.col("line").alias("value"))


def find_lost_feed_records(spark: SparkSession, root: str, spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Records that the feed delivered more often than the topic holds them.

    A failed send loses its record, so the topic then lacks copies. Both sides
    are counted in one aggregation, which combines repeats before the shuffle.
    """
    lines = decode_feed_lines(spark, root).filter("training").select(
        *normalized_fields(spec), F.lit(1).alias("line"), F.lit(0).alias("message"), "received_at")
    messages = topic_training_rows(spark, root, (), spec).select(
        *normalized_fields(spec), F.lit(0).alias("line"), F.lit(1).alias("message"), F.lit(None).cast("timestamp").alias("received_at"))
    counts = lines.unionAll(messages).groupBy(*spec.fields).agg(
        F.sum("line").alias("n_lines"), F.sum("message").alias("n_messages"), F.max("received_at").alias("last_received_at"))
    return counts.filter("n_lines > n_messages").select(
        *spec.fields, "n_lines", "n_messages", (F.col("n_lines") - F.col("n_messages")).alias("n_missing"), "last_received_at")


# DuckDB: non-empty feed lines as stored.
READ_FEED_LINES_SQL = ("SELECT connection_id, line_no, received_at, line FROM feed_lines "
                       "WHERE length(line) > 0")
