"""CSV exports: headed files whose cells are typed by header name."""

from __future__ import annotations

import csv
import re
import time
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.functions.cells import flag_cell, number_cell
from streamfit.spec import VEHICLE, FeatureSpec


def typed_cells(spec: FeatureSpec = VEHICLE, prefix: str = "") -> list[Column]:
    """The record fields typed from text cells of the same names (see `functions.cells`)."""
    return ([number_cell(F.col(prefix + n)).alias(n) for n in spec.measures]
            + [flag_cell(F.col(prefix + n)).alias(n) for n in spec.flags])


#: Columns that a streamed file may have; further ones make it an error. Batch reads take any number.
MOST_COLUMNS = 200


def _header(spark: SparkSession, file: str) -> list[str]:
    """The names in a CSV file's first line; `file` is escaped as in `_metadata.file_path`."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stream, codec = path.getFileSystem(conf).open(path), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = codec.createInputStream(stream) if codec else stream
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return next(csv.reader([(line or "").removeprefix("\ufeff")]), [])


def _numbered_cells(reader, n: int):
    """A CSV reader whose columns are numbered, not named; it skips each file's header.

    It has one column more than the `n` that `_with_places` takes. A line with fewer cells than columns is an error to Spark,
    slow to raise and to catch, unless only some of the columns are asked for.
    """
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(n + 1)])
    return reader.options(header="true", enforceSchema="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", mode="PERMISSIVE").schema(schema)


def _with_places(raw: DataFrame) -> DataFrame:
    cells = F.array(*raw.columns[:-1])
    return raw.select(F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("__file"), F.col("_metadata.file_block_start").alias("__split"), cells.alias("__cells"))


def bind_cells(lines: DataFrame, files: Sequence[str], keep: Sequence[str] = (), spec: FeatureSpec = VEHICLE) -> DataFrame:
    """`file_name`, `keep` and one text column for each record field, read from the place that each file's own header gives it.

    `lines` comes from `stream_csv_lines` and `files` are those it holds. A field that a header lacks is null.
    """
    spark = lines.sparkSession
    places: dict[tuple[int, ...], list[str]] = {}
    for file in files:
        names = _header(spark, file)
        if len(names) > MOST_COLUMNS and lines.isStreaming:
            raise ValueError(f"{file} has {len(names)} columns; at most {MOST_COLUMNS} can be streamed")
        places.setdefault(tuple(names.index(n) if n in names else -1 for n in spec.fields), []).append(file)
    name = F.url_decode(F.regexp_replace(F.element_at(F.split("__file", "/"), -1), r"\+", "%2B")).alias("file_name")
    if len(places) < 2:
        at = next(iter(places), (-1,) * len(spec.fields))
        return lines.select(name, *keep, *[(F.get("__cells", F.lit(i)) if i >= 0 else F.lit(None).cast("string")).alias(n) for n, i in zip(spec.fields, at)])
    # Local files come with one slash behind the scheme or with three.
    known = spark.createDataFrame([(re.sub("^file:/+", "file:/", f), list(at)) for at, of in places.items() for f in of], "__file string, __at array<int>")
    return lines.join(known, "__file").select(name, *keep, *[F.get("__cells", F.get("__at", F.lit(i))).alias(n) for i, n in enumerate(spec.fields)])


def read_csv_cells(spark: SparkSession, paths: str | Sequence[str], spec: FeatureSpec = VEHICLE) -> DataFrame:
    """Read headed CSV files as text cells, each file by its own header: `file_name` and one column for each record field.

    Files may order their columns differently. Nothing is inferred; every cell
    stays text, spaces included, a field missing from a header becomes null, and a missing file raises.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.text(paths).inputFiles()
    widest = max((len(_header(spark, f)) for f in files), default=1)
    return bind_cells(_with_places(_numbered_cells(spark.read, max(widest, 1)).csv(paths)), files, spec=spec)


def stream_csv_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of headed CSV files, for `bind_cells` to name within each micro-batch."""
    reader = _numbered_cells(spark.readStream, MOST_COLUMNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_places(reader.csv(folder))


def write_csv_exports(cells: DataFrame, folder: str, order_cols: Sequence[str], spec: FeatureSpec = VEHICLE) -> list[str]:
    """Write one headed CSV file into `folder` for each `file_name` of `cells`, with its lines in order; returns the names.

    Spark writes each file in one task, which sorts on disk where memory runs short, and the files are then renamed.
    Modification times rise with the names, so that a file stream takes them in name order.
    """
    spark = cells.sparkSession
    staging = f"{folder.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    (cells.repartition("file_name").sortWithinPartitions("file_name", *order_cols).select("file_name", *spec.fields)
     .write.partitionBy("file_name").options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue="", nullValue="").csv(staging))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    parts = {unquote(s.getPath().getParent().getName().removeprefix("file_name=")): s.getPath() for s in fs.globStatus(path(f"{staging}/file_name=*/part-*"))}
    now = int(time.time() * 1000)
    for i, name in enumerate(sorted(parts)):
        target = path(f"{folder.rstrip('/')}/{name}")
        if not fs.rename(parts[name], target):
            raise FileExistsError(f"{folder}/{name}")
        fs.setTimes(target, now - 10_000 * (len(parts) - i), -1)
    fs.delete(path(staging), True)
    return sorted(parts)
