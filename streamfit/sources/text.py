"""Newline-delimited JSON text: one record object per line, written and read as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfit.functions.json_codec import encode_record
from streamfit.spec import VEHICLE, FeatureSpec


def to_ndjson_lines(records: DataFrame, keep: Sequence[str] = (), spec: FeatureSpec = VEHICLE) -> DataFrame:
    """`keep` plus `line`: each record as one JSON object holding no line break."""
    return records.select(*keep, encode_record(spec).alias("line"))


def write_ndjson(lines: DataFrame, path: str, *, order: Sequence[str] = (), partition_by: Sequence[str] = (),
                 checkpoint: str | None = None):
    """Write the `line` column as text files, in `order` when given.

    Batch input is range-partitioned on `order`, so every task writes one
    contiguous, sorted run and the part files read back in name order give the
    whole order; no value of a partition column is sent whole to one task.
    Streaming input goes to the exactly-once file sink and needs a checkpoint.
    """
    cols = [*partition_by, "line"]
    if lines.isStreaming:
        w = lines.select(*cols).writeStream.format("text").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.option("checkpointLocation", checkpoint).start()
    out = lines
    if order:
        n = lines.sparkSession.sparkContext.defaultParallelism
        out = lines.repartitionByRange(n, *order).sortWithinPartitions(*order)
    writer = out.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return None


def read_ndjson(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Text lines of NDJSON files (or a stream of them), empty lines skipped.

    Columns: any partition columns found in the folder names, `source_file`
    (the name of the file read) and `line`.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.text(path)
    partitions = [c for c in df.columns if c != "value"]
    return (df.select(*partitions,
                      F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
                      F.col("value").alias("line"))
            .filter(F.length("line") > 0))
