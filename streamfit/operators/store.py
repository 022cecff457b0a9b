"""The model store: one row per committed version, each written atomically.

Model and metric live in the same row, so they can never disagree. A commit
writes the row to a staging folder and renames it to `version=N`; the rename
is atomic on HDFS-like file systems with a single writer (an object store
would need a commit marker instead). The latest version comes from the folder
listing, so a warm start never scans the whole history.

`compact()` merges the small files into tables under `compacted/`. Each table starts after the one before
and is named by the version it starts after, so two compactions at once can't both publish the same range. The
folders of merged versions stay: they keep their numbers taken for any writer that still holds an old listing.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.operators.models import StoredModel
from streamfit.operators.sgd import FitResult, batch_rmse
from streamfit.spec import VEHICLE, FeatureSpec

VERSION_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("rows_seen", T.LongType()),
    T.StructField("eta0", T.DoubleType()),
    T.StructField("power_t", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_label", T.StringType()),
])
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "timestamp": pa.timestamp("us", "UTC"),
                "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64())}
NUMBERED_SCHEMA = T.StructType([*VERSION_SCHEMA.fields, T.StructField("version", T.LongType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_atomically(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to a staging folder beside `path`, then rename it into place.

    Fails if `path` already exists, so a published table is never half-written
    or silently replaced.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").format(fmt).save(staging)
    _rename_new(spark, _fs(spark, staging)[1], path)


def _rename_new(spark: SparkSession, written, path: str) -> None:
    """Rename `written` (a Hadoop path) to `path`; an error if that exists, even if it came up just now."""
    fs, target, jvm = _fs(spark, path)
    fs.mkdirs(target.getParent())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(written), fs.makeQualified(target), spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if fs.exists(target):
            raise FileExistsError(path) from error
        raise


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` has ended: its success marker is the last file written."""
    fs, marker, _ = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _rename_over(spark: SparkSession, written, path: str) -> None:
    """Rename the file `written` (a Hadoop path) to `path`, replacing what is there."""
    fs, target, jvm = _fs(spark, path)
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(written), fs.makeQualified(target), options)


def replace_text_file(spark: SparkSession, text: str, path: str) -> None:
    """Write a short text and rename it over `path`, so readers see the old or the new file."""
    fs, staging, _ = _fs(spark, f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}")
    out = fs.create(staging)
    out.write(bytearray(text.encode()))
    out.close()
    _rename_over(spark, staging, path)


def replace_json_file(df: DataFrame, path: str) -> None:
    """Write `df` as one JSON file and rename it over `path`, so readers see the old or the new file."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.json(staging)
    fs, folder, jvm = _fs(spark, staging)
    part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    _rename_over(spark, part, path)
    fs.delete(folder, True)


class ModelStore:
    """A folder of committed model versions (`<path>/version=N/`)."""

    def __init__(self, spark: SparkSession, path: str, spec: FeatureSpec = VEHICLE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        # Versions are numbered after this one (to continue the numbering of another store).
        self.base_version = 0
        # The newest version row that this object has read or written; later versions are looked up from there.
        self._newest: dict | None = None

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        fs, root, _ = _fs(self.spark, folder)
        if not fs.exists(root):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix))

    def version_numbers(self) -> list[int]:
        return self._numbers(self.path, "version=")

    def compacted_to(self) -> int:
        """The highest version that a merged table holds, 0 without any."""
        starts = self._numbers(f"{self.path}/compacted", "after=")
        return self._numbers(f"{self.path}/compacted/after={starts[-1]}", "upto=")[-1] if starts else 0

    def _latest_after(self, known: int) -> int:
        """The highest version, given one that exists; versions follow without gaps, so a few lookups find it."""
        fs, _, jvm = _fs(self.spark, self.path)

        def exists(n: int) -> bool:
            return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/version={n}"))

        step = 1
        while exists(known + step):
            known, step = known + step, step * 2
        while step > 1:
            step //= 2
            if exists(known + step):
                known += step
        return known

    def latest_number(self) -> int:
        if self._newest:
            return self._latest_after(self._newest["version"])
        merged = self.compacted_to()
        if merged:
            return self._latest_after(merged)
        nums = self.version_numbers()
        return nums[-1] if nums else 0

    def next_version(self) -> int:
        return (self.latest_number() or self.base_version) + 1

    def read(self) -> DataFrame:
        """Every committed version, with `version` as a long column."""
        merged = self.compacted_to()
        if not merged:
            return self._single_versions(self.version_numbers())
        tables = self.spark.read.schema(NUMBERED_SCHEMA).parquet(f"{self.path}/compacted/after=*/upto=*")
        newer = range(merged + 1, self._latest_after(merged) + 1)
        return tables.unionByName(self._single_versions(newer)) if newer else tables

    def _single_versions(self, numbers: Sequence[int]) -> DataFrame:
        if not numbers:
            return self.spark.createDataFrame([], NUMBERED_SCHEMA)
        paths = [f"{self.path}/version={n}" for n in numbers]
        return self.spark.read.schema(NUMBERED_SCHEMA).option("basePath", self.path).parquet(*paths)

    def compact(self) -> int:
        """Merge all versions committed since the last compaction into one table; returns their number.

        Readers take the table's rows from the moment it is renamed into place, and single files only for
        later versions. An attempt that was interrupted leaves the store as it was. Raises `FileExistsError` if
        another compaction has merged these versions meanwhile.
        """
        merged = self.compacted_to()
        numbers = range(merged + 1, self._latest_after(merged) + 1) if merged else self.version_numbers()
        if not numbers:
            return 0
        rows = self._single_versions(numbers).repartition(1).sortWithinPartitions("version").withColumn("upto", F.lit(numbers[-1]))
        staging = f"{self.path}.staging-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy("upto").parquet(staging)
        _rename_new(self.spark, _fs(self.spark, staging)[1], f"{self.path}/compacted/after={merged}")
        return len(numbers)

    def latest(self) -> StoredModel | None:
        n = self.latest_number()
        if n == 0:
            return None
        row = self.spark.read.parquet(f"{self.path}/version={n}").first()
        d = row.asDict()
        d["version"] = n
        return StoredModel.from_row(T.Row(**d))

    def latest_row(self) -> dict | None:
        n = self.latest_number()
        if n == 0:
            return None
        if not self._newest or self._newest["version"] != n:
            self._newest = self.spark.read.parquet(f"{self.path}/version={n}").first().asDict() | {"version": n}
        return dict(self._newest)

    def commit_fit(self, fit: FitResult, *, query_id: str | None, source: str | None = None, first_batch: int | None = None,
                   after_each: Callable[[dict], None] | None = None) -> int:
        """Append one version for each batch of a pass, in order; returns how many.

        One job writes all rows. They are then renamed into place one by one, so a
        reader or a crash in between finds a store that ends with some batch. Batches named by text are
        numbered from `first_batch`. `after_each` is called with every version row once it is committed.
        """
        rows, version = [], self.next_version()
        now, s = datetime.now(timezone.utc), fit.settings
        center, scale = fit.scaling or (None, None)
        for i, r in enumerate(batch_rmse(fit).orderBy("batch").collect()):
            if not all(map(math.isfinite, [*r["weights"], r["intercept"]])):
                raise ValueError(f"non-finite weights after batch {r['batch']}; nothing is committed")
            named = isinstance(r["batch"], str)
            rows.append((query_id, first_batch + i if named else r["batch"], r["n_rows"], r["rmse"], list(self.spec.features), r["weights"],
                         r["intercept"], r["rows_seen"], s.eta0, s.power_t, s.alpha, center, scale, now, source, r["batch"] if named else None, version + i))
        if not rows:
            return 0
        staging = f"{self.path}.staging-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame(rows, NUMBERED_SCHEMA).repartition(min(len(rows), self.spark.sparkContext.defaultParallelism), "version").write.partitionBy("version").parquet(staging)
        fs, folder, jvm = _fs(self.spark, staging)
        for row in rows:
            _rename_new(self.spark, jvm.org.apache.hadoop.fs.Path(f"{staging}/version={row[-1]}"), f"{self.path}/version={row[-1]}")
            if after_each:
                after_each(dict(zip(NUMBERED_SCHEMA.names, row)))
        fs.delete(folder, True)
        return len(rows)

    def commit(self, *, query_id: str | None, batch: int, n_rows: int, rmse: float,
               weights, intercept: float, rows_seen: int, eta0: float, power_t: float, alpha: float,
               center=None, scale=None) -> int:
        """Append one version row atomically; returns its version number."""
        version = self.next_version()
        row = (query_id, int(batch), int(n_rows), float(rmse), list(self.spec.features),
               [float(w) for w in weights], float(intercept), int(rows_seen), float(eta0),
               float(power_t), float(alpha), None if center is None else [float(c) for c in center],
               None if scale is None else [float(s) for s in scale], datetime.now(timezone.utc), None, None)
        self._write_row(row, f"{self.path}/version={version}")
        self._newest = dict(zip(VERSION_SCHEMA.names, row)) | {"version": version}
        return version

    def _write_row(self, row: tuple, path: str) -> None:
        """Write one version row as a Parquet file in a staging folder, then rename that to `path`; no Spark job for a single row."""
        kinds = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in VERSION_SCHEMA])
        data = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([dict(zip(VERSION_SCHEMA.names, row))], kinds), data)
        fs, staging, jvm = _fs(self.spark, f"{self.path}.staging-{uuid.uuid4().hex[:12]}")
        out = fs.create(jvm.org.apache.hadoop.fs.Path(staging, "part-00000.parquet"))
        out.write(bytearray(data.getvalue().to_pybytes()))
        out.close()
        _rename_new(self.spark, staging, path)
