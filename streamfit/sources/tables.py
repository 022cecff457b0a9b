"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read the table `name` stored as `<root>/<name>.parquet`.

    With `spread`, a scan that yields fewer splits than the cluster has cores
    (a small table written as one row group) is redistributed round-robin so
    that per-row work such as JSON decoding uses every core. Large tables
    already have many splits and are left untouched, adding no shuffle.
    """
    df = spark.read.parquet(table_path(root, name))
    return spread_narrow(df) if spread else df


def spread_narrow(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the default parallelism when its scan is narrower than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table; a single-file table streams its folder filtered to that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = schema or spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)
