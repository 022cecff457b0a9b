"""Incremental linear regression (sequential SGD) computed on executors.

The regressor makes one pass over the rows in a fixed order. With t counting
rows from 1 across all batches, each row applies

    eta = eta0 / t ** power_t,   g = w . x + b - y
    w <- (1 - alpha * eta) * w - eta * g * x,   b <- b - eta * g

Every step is affine in theta = (w, b): theta <- A_t theta + c_t, with
A_t = D_t - eta x~ x~^T and c_t = eta y x~, where x~ = (x, 1) and D_t scales
the weights (not the intercept) by 1 - alpha * eta. A run of rows therefore
reduces to one affine map that does not depend on the incoming theta, so
contiguous chunks are summarized in parallel and the summaries are composed in
order (Maleki, Musuvathi and Mytkowicz, "Parallel Stochastic Gradient Descent
with Sound Combiners", 2017). The result equals the sequential loop up to
floating-point rounding, whatever the chunking. Composition does not commute,
so summaries are folded in order, never with an unordered reduce.

Plan: range-partition the rows on (batch, order) into bounded contiguous
chunks and checkpoint them, count rows per (chunk, batch) segment, give every
chunk its first t, summarize each segment in `mapInArrow`, then fold the
summaries in order (on the driver when there are few, otherwise as an ordered
tree scan in Spark). Only counts and fixed-size summaries leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfit.functions.linalg import linear_prediction
from streamfit.session import checkpoint_root
from streamfit.spec import DEFAULT_ALPHA, DEFAULT_ETA0, DEFAULT_POWER_T

# Rows per chunk: bounds the memory of one summarizing task.
DEFAULT_CHUNK_ROWS = 50_000
# Smallest chunk worth a task when chunks are split further to use every core.
MIN_CHUNK_ROWS = 2_000
# Most chunks per pass: beyond this, chunks grow instead. Bounds the range partitions,
# the per-segment counts gathered on the driver and the per-chunk broadcast tables.
MAX_CHUNKS = 100_000
# Segment summaries folded on the driver at most; beyond, an ordered tree scan runs in Spark.
LOCAL_FOLD_LIMIT = 4096
# Summaries composed per group at each level of the tree scan.
TREE_FAN = 64


@dataclass(frozen=True)
class SGDSettings:
    """Step schedule and penalty of the incremental regressor."""

    eta0: float = DEFAULT_ETA0
    power_t: float = DEFAULT_POWER_T
    alpha: float = DEFAULT_ALPHA


@dataclass
class LinearState:
    """Weights, intercept and the number of rows trained on so far."""

    weights: np.ndarray
    intercept: float
    rows_seen: int

    @classmethod
    def zero(cls, n_features: int) -> LinearState:
        return cls(np.zeros(n_features), 0.0, 0)

    @property
    def theta(self) -> np.ndarray:
        return np.append(np.asarray(self.weights, dtype=float), float(self.intercept))

    def is_finite(self) -> bool:
        return bool(np.all(np.isfinite(self.theta)))


def sequential_fit(x: np.ndarray, y: np.ndarray, theta: np.ndarray, t0: int,
                   settings: SGDSettings) -> np.ndarray:
    """The plain per-row loop, from state `theta` with the first row at t = t0 + 1."""
    theta = np.array(theta, dtype=float)
    k = theta.shape[0]
    for i in range(x.shape[0]):
        eta = settings.eta0 / float(t0 + i + 1) ** settings.power_t
        xt = np.append(x[i], 1.0)
        g = float(theta @ xt) - y[i]
        shrink = np.full(k, 1.0 - settings.alpha * eta)
        shrink[-1] = 1.0
        theta = shrink * theta - eta * g * xt
    return theta


def _runs(x: np.ndarray, y: np.ndarray, t0: int, settings: SGDSettings):
    """Rows as runs of equal length that can be stepped through side by side.

    Returns inputs (run, step, k), labels, step sizes and shrink factors (run,
    step). The last run is filled up with rows of step size 0, which change nothing.
    """
    n, d = x.shape
    length = max(1, math.isqrt(n) * 4 // 5)
    runs = -(-n // length)
    xt = np.zeros((runs * length, d + 1))
    xt[:n, :d], xt[:n, d] = x, 1.0
    labels, etas = np.zeros(runs * length), np.zeros(runs * length)
    labels[:n] = y
    etas[:n] = settings.eta0 / (t0 + 1 + np.arange(n, dtype=float)) ** settings.power_t
    shape = (runs, length)
    return xt.reshape(*shape, d + 1), labels.reshape(shape), etas.reshape(shape), 1.0 - settings.alpha * etas.reshape(shape)


def _run_maps(xt: np.ndarray, y: np.ndarray, etas: np.ndarray, shrinks: np.ndarray) -> np.ndarray:
    """The affine map of each run, computed for all runs at once."""
    runs, length, k = xt.shape
    m = np.zeros((runs, k, k + 1))
    m[:, :, :k] = np.eye(k)
    for i in range(length):
        x = xt[:, i]
        r = np.einsum("rk,rkj->rj", x, m)
        r[:, k] -= y[:, i]
        m[:, :-1] *= shrinks[:, i, None, None]
        m -= (etas[:, i, None] * x)[:, :, None] * r[:, None, :]
    return m


def chunk_map(x: np.ndarray, y: np.ndarray, t0: int, settings: SGDSettings) -> np.ndarray:
    """The affine map of a run of rows as a k x (k+1) matrix [A | c] (k = d + 1).

    The first row is trained at t = t0 + 1; theta_out = A theta_in + c. The rows
    are cut into some hundred runs whose maps are computed side by side and then composed in order.
    """
    maps = _run_maps(*_runs(x, y, t0, settings))
    total = maps[0]
    for m in maps[1:]:
        total = compose(total, m)
    return total


def squared_errors_before_update(x: np.ndarray, y: np.ndarray, t0: int, theta: np.ndarray,
                                 settings: SGDSettings) -> tuple[float, np.ndarray]:
    """The sum of squared errors of each row under the state just before its update, and the state after all rows."""
    xt, labels, etas, shrinks = _runs(x, y, t0, settings)
    starts = []
    for m in _run_maps(xt, labels, etas, shrinks):
        starts.append(theta)
        theta = apply_map(m, theta)
    state, total = np.array(starts), 0.0
    for i in range(xt.shape[1]):
        g = np.einsum("rk,rk->r", state, xt[:, i]) - labels[:, i]
        total += float((g * g)[etas[:, i] > 0].sum())
        state[:, :-1] *= shrinks[:, i, None]
        state -= (etas[:, i] * g)[:, None] * xt[:, i]
    return total, theta


def compose(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The map of applying `first`, then `then` (both k x (k+1))."""
    k = first.shape[0]
    out = then[:, :k] @ first
    out[:, k] += then[:, k]
    return out


def apply_map(m: np.ndarray, theta: np.ndarray) -> np.ndarray:
    k = m.shape[0]
    return m[:, :k] @ theta + m[:, k]


@dataclass
class FitResult:
    """Models after each batch of one ordered pass.

    `batches` has one row per batch: batch, n_rows, rows_seen, weights,
    intercept. `rows` holds the checkpointed training rows; with the first t
    and the starting state of every chunk it lets the pass be replayed, for
    instance to measure test-then-train error. `scaling` (centers and scales of
    the leading features) is applied to every row before it is used.
    """

    batches: DataFrame
    final: LinearState
    rows: DataFrame | None
    chunk_first_t: list[int]
    chunk_start_theta: list[list[float]]
    settings: SGDSettings
    n_features: int
    batch_col: str
    order_cols: tuple[str, ...]
    scaling: tuple[list[float], list[float]] | None = None
    checkpoint: DataFrame | None = None

    def release(self) -> None:
        """Delete the checkpointed rows once nothing reads them any more."""
        if self.checkpoint is not None:
            delete_checkpoint(self.checkpoint)


@dataclass
class OrderedRows:
    """Training rows cut into bounded, checkpointed chunks in (batch, order) order.

    `segments` lists (chunk, batch, rows) in pass order. One preparation serves
    any number of passes with different settings.
    """

    rows: DataFrame
    segments: list[tuple[int, int | str, int]]
    n_parts: int
    batch_col: str
    order_cols: tuple[str, ...]
    checkpoint: DataFrame


_BATCH_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("rows_seen", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])


def _in_order(df: DataFrame, first: Column, order_cols: tuple[str, ...], features_col: str, label_col: str,
              chunk_rows: int, keep: Column | None) -> DataFrame | None:
    """`df` sorted by `first` (as `__batch`) and `order_cols` and checkpointed in bounded chunks; None without rows."""
    spark = df.sparkSession
    # Persisted so that counting, sampling the range bounds and checkpointing
    # compute (decode, parse) the input once; the checkpoint then cuts the lineage.
    cols = [first.alias("__batch"), *[F.col(c) for c in order_cols],
            F.col(features_col).alias("__x"), F.col(label_col).cast("double").alias("__y")]
    if keep is not None:
        cols.append(F.coalesce(keep, F.lit(False)).alias("__keep"))
    materialized = df.select(*cols).persist()
    keyed = materialized if keep is None else materialized.filter("__keep").drop("__keep")
    n = keyed.count()
    if n == 0:
        materialized.unpersist()
        return None
    n_chunks = min(MAX_CHUNKS, max(1, math.ceil(n / chunk_rows),
                                   min(2 * spark.sparkContext.defaultParallelism, math.ceil(n / MIN_CHUNK_ROWS))))
    checkpoint_root(spark)
    ranged = (keyed.repartitionByRange(n_chunks, "__batch", *order_cols)
              .sortWithinPartitions("__batch", *order_cols)
              .checkpoint(eager=True))
    materialized.unpersist()
    return ranged


def delete_checkpoint(checkpointed: DataFrame) -> None:
    """Delete the files behind a DataFrame that `checkpoint()` returned; it can't be read afterwards."""
    spark = checkpointed.sparkSession
    written = checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if written.isDefined():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.get())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def prepare_ordered(df: DataFrame, *, batch_col: str, order_cols: Sequence[str],
                    features_col: str = "features", label_col: str = "label",
                    chunk_rows: int = DEFAULT_CHUNK_ROWS, keep=None) -> OrderedRows | None:
    """Cut `df` into chunks for an ordered pass; None when no row is kept.

    Batches run in ascending `batch_col`, a whole number or a text such as a file name; within a batch rows are taken
    in `order_cols` order (unique keys give a fully determined order).
    `keep`, a boolean column over `df`, selects the rows to train on. It is
    computed alongside the other columns and applied to the materialized rows,
    so the optimizer cannot push it into a derivation of `df` where shared
    subexpressions would be evaluated again for every row.
    """
    order_cols = tuple(order_cols)
    named = isinstance(df.schema[batch_col].dataType, T.StringType)
    laid = _in_order(df, F.col(batch_col) if named else F.col(batch_col).cast("long"), order_cols, features_col, label_col, chunk_rows, keep)
    if laid is None:
        return None
    ranged = laid.withColumn("__chunk", F.spark_partition_id())
    seg_counts = (ranged.groupBy("__chunk", "__batch").count()
                  .orderBy("__batch", "__chunk").collect())
    segments = [(int(r["__chunk"]), r["__batch"], int(r["count"])) for r in seg_counts]
    return OrderedRows(ranged, segments, ranged.rdd.getNumPartitions(), batch_col, order_cols, laid)


def fit_ordered(df: DataFrame, *, batch_col: str, order_cols: Sequence[str],
                n_features: int, features_col: str = "features", label_col: str = "label",
                settings: SGDSettings = SGDSettings(), start: LinearState | None = None,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, check_finite: bool = True,
                keep=None) -> FitResult:
    """One sequential SGD pass over `df` (see `prepare_ordered` for the order).

    Returns the model after every batch. Raises ValueError when a model turns
    non-finite, so nothing non-finite is ever committed.
    """
    prepared = prepare_ordered(df, batch_col=batch_col, order_cols=order_cols, features_col=features_col,
                               label_col=label_col, chunk_rows=chunk_rows, keep=keep)
    return fold_ordered(prepared, df.sparkSession, n_features=n_features, settings=settings, start=start,
                        check_finite=check_finite, batch_col=batch_col, order_cols=tuple(order_cols))


def fold_ordered(prepared: OrderedRows | None, spark: SparkSession, *, n_features: int,
                 settings: SGDSettings = SGDSettings(), start: LinearState | None = None,
                 check_finite: bool = True, scaling: tuple[Sequence[float], Sequence[float]] | None = None,
                 batch_col: str = "batch", order_cols: tuple[str, ...] = ()) -> FitResult:
    """Run one pass over prepared rows with the given settings and optional feature scaling.

    `scaling` = (centers, scales) replaces each of the leading features by
    (x - center) / scale before it is used.
    """
    start = start or LinearState.zero(n_features)
    scaling = None if scaling is None else ([float(v) for v in scaling[0]], [float(v) for v in scaling[1]])
    if prepared is None:
        return FitResult(spark.createDataFrame([], _BATCH_SCHEMA), start, None, [], [],
                         settings, n_features, batch_col, order_cols, scaling)
    ranged, order_cols = prepared.rows, prepared.order_cols
    # First t of each chunk: rows before it in (batch, chunk) order, plus the warm start.
    chunk_first_t: dict[int, int] = {}
    t = int(start.rows_seen)
    segments = []
    for c, b, cnt in prepared.segments:
        chunk_first_t.setdefault(c, t)
        segments.append((c, b, t, cnt))
        t += cnt
    n_parts = prepared.n_parts
    first_t = [chunk_first_t.get(i, 0) for i in range(n_parts)]

    first_t_bc = spark.sparkContext.broadcast(first_t)
    summaries = _segment_summaries(ranged, first_t_bc, settings, n_features, order_cols, scaling)
    k = n_features + 1
    seg_index = {(c, b): i for i, (c, b, _, _) in enumerate(segments)}

    if len(segments) <= LOCAL_FOLD_LIMIT:
        maps: dict[int, np.ndarray] = {}
        for r in summaries.collect():
            maps[seg_index[(r["chunk"], r["batch"])]] = np.asarray(r["m"], dtype=float).reshape(k, k + 1)
        theta = start.theta
        after = []
        for i in range(len(segments)):
            theta = apply_map(maps[i], theta)
            after.append(theta)
    else:
        after = _tree_scan(spark, summaries, segments, seg_index, start.theta, k)

    # State before each chunk's first segment (for replays), and per-batch models.
    chunk_start_theta = [list(start.theta) for _ in range(n_parts)]
    prev = start.theta
    for i, (c, _, _, _) in enumerate(segments):
        if i == 0 or segments[i - 1][0] != c:
            chunk_start_theta[c] = [float(v) for v in prev]
        prev = after[i]
    rows_out = []
    n_b = 0
    for i, (c, b, t0, cnt) in enumerate(segments):
        n_b += cnt
        last_of_batch = i + 1 == len(segments) or segments[i + 1][1] != b
        if last_of_batch:
            th = after[i]
            if check_finite and not np.all(np.isfinite(th)):
                raise ValueError(f"model turned non-finite after batch {b}; nothing is committed")
            rows_out.append((b, n_b, t0 + cnt, [float(v) for v in th[:-1]], float(th[-1])))
            n_b = 0
    final_theta = after[-1]
    final = LinearState(np.asarray(final_theta[:-1]), float(final_theta[-1]), int(segments[-1][2] + segments[-1][3]))
    named = isinstance(rows_out[0][0], str)
    batches = spark.createDataFrame(rows_out, T.StructType([T.StructField("batch", T.StringType()), *_BATCH_SCHEMA[1:]]) if named else _BATCH_SCHEMA)
    return FitResult(batches, final, ranged, first_t, chunk_start_theta, settings, n_features,
                     prepared.batch_col, order_cols, scaling, prepared.checkpoint)


def _scale_rows(x: np.ndarray, scaling) -> np.ndarray:
    if scaling is None:
        return x
    c, s = scaling
    x = x.copy()
    p = len(c)
    x[:, :p] = (x[:, :p] - np.asarray(c)) / np.asarray(s)
    return x


def _scaled_features(scaling, n: int):
    """The `__x` column with the leading features scaled, as a native expression."""
    if scaling is None:
        return F.col("__x")
    c, s = scaling
    return F.array(*[((F.col("__x").getItem(i) - F.lit(c[i])) / F.lit(s[i])) if i < len(c)
                     else F.col("__x").getItem(i) for i in range(n)])


def _ordered_segments(batches, order_cols):
    """Yield (batch, rows) runs of a partition whose rows arrive sorted by (batch, order).

    Arrow batches are consumed one at a time, so memory stays bounded by one
    batch however large the chunk. The order is checked as rows stream by; a
    partition that arrives out of order fails rather than training wrongly.
    """
    keys = ["__batch", *order_cols]
    last_key = None
    for batch in batches:
        if not len(batch):
            continue
        pdf = batch.select(keys).to_pandas()
        if len(keys) == 1:
            ok = pdf["__batch"].is_monotonic_increasing
        else:
            ok = pd.MultiIndex.from_frame(pdf).is_monotonic_increasing
        first_key = tuple(pdf.iloc[0])
        if not ok or (last_key is not None and first_key < last_key):
            raise RuntimeError("training rows arrived out of order within a chunk")
        last_key = tuple(pdf.iloc[-1])
        b = pdf["__batch"].to_numpy()
        x = batch["__x"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)
        y = batch["__y"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(b[1:] != b[:-1]) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(b)]):
            yield b[lo], x[lo:hi], y[lo:hi]


def _segment_summaries(ranged: DataFrame, first_t_bc, settings: SGDSettings,
                       n_features: int, order_cols: tuple[str, ...], scaling=None, by_key: bool = False) -> DataFrame:
    """The map of each (chunk, batch) segment; with `by_key`, t starts anew with every batch within a chunk."""
    from pyspark import TaskContext

    kind = ranged.schema["__batch"].dataType.simpleString()
    arrow_kind = pa.string() if kind == "string" else pa.int64()

    def summarize(batches):
        part = TaskContext.get().partitionId()
        t = first_t_bc.value[part]
        current, m, n = None, None, 0
        out = []
        for b, x, y in _ordered_segments(batches, order_cols):
            x = _scale_rows(x, scaling)
            if b != current:
                if current is not None:
                    out.append((part, current, n, m.ravel().tolist()))
                    t = 0 if by_key else t
                current, m, n = b, None, 0
            piece = chunk_map(x, y, t, settings)
            m = piece if m is None else compose(m, piece)
            n += len(y)
            t += len(y)
        if current is not None:
            out.append((part, current, n, m.ravel().tolist()))
        if out:
            chunks, keys, counts, maps = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array(keys, arrow_kind),
                                              pa.array(counts, pa.int64()), pa.array(maps, pa.list_(pa.float64()))], ["chunk", "batch", "n", "m"])

    return ranged.select("__batch", *order_cols, "__x", "__y").mapInArrow(summarize, f"chunk int, batch {kind}, n long, m array<double>")


def _tree_scan(spark: SparkSession, summaries: DataFrame, segments, seg_index, theta0, k):
    """States after every segment, by an ordered tree scan over segment maps in Spark."""
    index_rows = [(c, b, i) for (c, b), i in seg_index.items()]
    idx = spark.createDataFrame(index_rows, f"chunk int, {summaries.schema['batch'].simpleString().replace(':', ' ')}, idx long")
    maps = summaries.join(idx, ["chunk", "batch"]).select("idx", "m").checkpoint(eager=True)
    states = _scan_maps(spark, maps, np.asarray(theta0, dtype=float), k)
    got = {int(r["idx"]): np.asarray(r["state"], dtype=float) for r in states.collect()}
    return [got[i] for i in range(len(segments))]


def _scan_maps(spark: SparkSession, maps: DataFrame, theta0: np.ndarray, k: int) -> DataFrame:
    """For maps indexed 0..n-1 by `idx`, the state after applying maps 0..idx to theta0."""
    n = maps.count()
    if n <= LOCAL_FOLD_LIMIT:
        theta = theta0
        rows = []
        for r in maps.orderBy("idx").collect():
            theta = apply_map(np.asarray(r["m"], dtype=float).reshape(k, k + 1), theta)
            rows.append((int(r["idx"]), [float(v) for v in theta]))
        return spark.createDataFrame(rows, "idx long, state array<double>")
    fan = TREE_FAN
    grouped = maps.withColumn("g", F.floor(F.col("idx") / fan).cast("long"))

    def compose_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        total = None
        for m in pdf["m"]:
            mm = np.asarray(m, dtype=float).reshape(k, k + 1)
            total = mm if total is None else compose(total, mm)
        return pd.DataFrame({"idx": [int(pdf["g"].iloc[0])], "m": [total.ravel().tolist()]})

    group_maps = grouped.groupBy("g").applyInPandas(compose_group, "idx long, m array<double>")
    group_maps = group_maps.checkpoint(eager=True)
    group_after = _scan_maps(spark, group_maps, theta0, k)
    starts = group_after.select((F.col("idx") + 1).alias("g"), F.col("state").alias("start"))
    starts = starts.unionByName(spark.createDataFrame([(0, [float(v) for v in theta0])],
                                                      "g long, start array<double>"))

    def apply_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        theta = np.asarray(pdf["start"].iloc[0], dtype=float)
        out = []
        for i, m in zip(pdf["idx"], pdf["m"]):
            theta = apply_map(np.asarray(m, dtype=float).reshape(k, k + 1), theta)
            out.append((int(i), theta.tolist()))
        return pd.DataFrame(out, columns=["idx", "state"])

    return (grouped.join(starts, "g").groupBy("g")
            .applyInPandas(apply_group, "idx long, state array<double>"))


def batch_rmse(fit: FitResult) -> DataFrame:
    """In-sample error of each batch's model on that batch's rows (after the update).

    Broadcasts the models, one row for each batch the driver has just fitted, so
    the checkpointed rows stay where they are, and aggregates natively: batch,
    n_rows, rows_seen, rmse, weights, intercept.
    """
    if fit.rows is None:
        return fit.batches.withColumn("rmse", F.lit(None).cast("double"))
    models = fit.batches.withColumnRenamed("batch", "__batch")
    x = _scaled_features(fit.scaling, fit.n_features)
    pred = linear_prediction(x, F.col("weights"), F.col("intercept"), fit.n_features)
    err = (fit.rows.join(F.broadcast(models.select("__batch", "weights", "intercept")), "__batch")
           .groupBy("__batch")
           .agg(F.sqrt(F.avg(F.pow(pred - F.col("__y"), 2))).alias("rmse")))
    return (fit.batches.join(err.withColumnRenamed("__batch", "batch"), "batch")
            .select("batch", "n_rows", "rows_seen", "rmse", "weights", "intercept"))


def prequential_errors(fit: FitResult) -> DataFrame:
    """Test-then-train error: each row predicted by the state just before its own update.

    Replays the pass chunk by chunk from the known chunk start states and
    returns, per batch, n_rows and the root mean squared prequential error.
    """
    spark_schema = "batch long, n long, sse double"
    if fit.rows is None:
        return fit.batches.sparkSession.createDataFrame([], "batch long, n_rows long, prequential_rmse double")
    first_t = fit.chunk_first_t
    starts = fit.chunk_start_theta
    settings = fit.settings
    order_cols = fit.order_cols
    scaling = fit.scaling
    from pyspark import TaskContext

    first_t_bc = fit.rows.sparkSession.sparkContext.broadcast(first_t)
    starts_bc = fit.rows.sparkSession.sparkContext.broadcast(starts)

    def replay(batches):
        part = TaskContext.get().partitionId()
        t = first_t_bc.value[part]
        theta = np.asarray(starts_bc.value[part], dtype=float)
        totals: dict[int, list] = {}
        for b, x, y in _ordered_segments(batches, order_cols):
            acc = totals.setdefault(int(b), [0, 0.0])
            sse, theta = squared_errors_before_update(_scale_rows(x, scaling), y, t, theta, settings)
            acc[0] += len(y)
            acc[1] += sse
            t += len(y)
        if totals:
            batch, n, sse = zip(*((b, n, e) for b, (n, e) in totals.items()))
            yield pa.RecordBatch.from_arrays([pa.array(batch, pa.int64()), pa.array(n, pa.int64()), pa.array(sse, pa.float64())], ["batch", "n", "sse"])

    per_seg = fit.rows.select("__batch", *order_cols, "__x", "__y").mapInArrow(replay, spark_schema)
    return (per_seg.groupBy("batch")
            .agg(F.sum("n").alias("n_rows"), F.sqrt(F.sum("sse") / F.sum("n")).alias("prequential_rmse")))


def partial_fit(examples: DataFrame, state: LinearState, order_by: Sequence[str], *,
                settings: SGDSettings = SGDSettings(), features_col: str = "features",
                label_col: str = "label", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> LinearState:
    """One pass over `examples` in `order_by` order, continuing from `state`.

    The incremental regressor's single-batch update, run on executors.
    """
    rows = examples.withColumn("__one", F.lit(0).cast("long"))
    fit = fit_ordered(rows, batch_col="__one", order_cols=order_by, n_features=len(state.weights),
                      features_col=features_col, label_col=label_col, settings=settings, start=state,
                      chunk_rows=chunk_rows)
    return fit.final


def fit_partition(df: DataFrame, *, n_features: int, order_cols: Sequence[str], settings: SGDSettings = SGDSettings(),
                  start: LinearState | None = None) -> tuple[LinearState, int, float] | None:
    """One pass over the few rows of `df`, in `order_cols` order in one task: the model after them, their number and its error on them.

    `df` has the columns `features` and `label`; without rows the result is None. A single job returns the rows' affine map
    and the triangular factor R of their matrix (x, 1, y). The error of any linear model on these rows is the length
    of R (w, b, -1), so they needn't be read again once the model is known.
    """
    start = start or LinearState.zero(n_features)
    first_t, k = int(start.rows_seen), n_features + 1

    def summarize(batches):
        m, factor, n = None, np.zeros((0, k + 1)), 0
        for batch in batches:
            if not len(batch):
                continue
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)
            y = batch["label"].to_numpy(zero_copy_only=False)
            piece = chunk_map(x, y, first_t + n, settings)
            m = piece if m is None else compose(m, piece)
            factor = np.linalg.qr(np.vstack([factor, np.column_stack([x, np.ones(len(y)), y])]), mode="r")
            n += len(y)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "m": [m.ravel().tolist()], "factor": [factor.ravel().tolist()]})

    ordered = df.coalesce(1).sortWithinPartitions(*order_cols).select("features", "label")
    found = ordered.mapInArrow(summarize, "n long, m array<double>, factor array<double>").collect()
    if not found:
        return None
    n, theta = found[0]["n"], apply_map(np.array(found[0]["m"]).reshape(k, k + 1), start.theta)
    error = np.array(found[0]["factor"]).reshape(-1, k + 1) @ np.append(theta, -1.0)
    return LinearState(theta[:-1], float(theta[-1]), first_t + n), n, float(np.linalg.norm(error) / math.sqrt(n))


#: Keys whose models are broadcast to measure their errors; more of them are joined by a shuffle.
BROADCAST_KEYS = 100_000


def fit_by_key(df: DataFrame, *, key_col: str, order_cols: Sequence[str], n_features: int, features_col: str = "features",
               label_col: str = "label", settings: SGDSettings = SGDSettings(), chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame | None:
    """One model for each value of `key_col`, every one trained in `order_cols` order from zero in a single pass.

    Rows are laid out by key, so a common key spans several chunks and rare ones share a chunk. A chunk can
    only continue its first key; it is told how many rows of that key came before, and counts all others
    from 1. Returns key, n_rows, weights, intercept and rmse, the model's error on its own rows. Rows with a
    null key are left out; without rows the result is None.
    """
    order_cols = tuple(order_cols)
    laid = _in_order(df, F.col(key_col).cast("string"), order_cols, features_col, label_col, chunk_rows, F.col(key_col).isNotNull())
    if laid is None:
        return None
    spark = df.sparkSession
    counts = laid.groupBy(F.spark_partition_id().alias("chunk"), F.col("__batch").alias("key")).count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first_t = [0] * laid.rdd.getNumPartitions()
    for r in counts.withColumn("before", before).groupBy("chunk").agg(F.min_by("before", "key").alias("t")).collect():
        first_t[r["chunk"]] = int(r["t"])
    maps = _segment_summaries(laid, spark.sparkContext.broadcast(first_t), settings, n_features, order_cols, by_key=True)
    k = n_features + 1

    def fold(segments: pd.DataFrame) -> pd.DataFrame:
        theta = np.zeros(k)
        for m in segments.sort_values("chunk")["m"]:
            theta = apply_map(np.asarray(m).reshape(k, k + 1), theta)
        return pd.DataFrame({"key": [segments["batch"].iloc[0]], "n_rows": [segments["n"].sum()], "weights": [theta[:-1].tolist()], "intercept": [theta[-1]]})

    models = maps.groupBy("batch").applyInPandas(fold, "key string, n_rows long, weights array<double>, intercept double").checkpoint()
    wrong = models.filter(~F.forall(F.concat("weights", F.array("intercept")), lambda v: F.abs(v) < float("inf"))).select("key").first()
    if wrong is not None:
        raise ValueError(f"the model of {wrong['key']} turned non-finite; nothing is returned")
    small = models.count() <= BROADCAST_KEYS
    rows = laid.withColumnRenamed("__batch", "key").join(F.broadcast(models) if small else models, "key")
    error = F.pow(linear_prediction(F.col("__x"), F.col("weights"), F.col("intercept"), n_features) - F.col("__y"), 2)
    return models.join(rows.groupBy("key").agg(F.sqrt(F.avg(error)).alias("rmse")), "key")
