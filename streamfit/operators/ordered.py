"""Per-key ordered lookbacks that stay balanced when one key holds most rows.

A window partitioned by key sends a hot key whole to one task. These
operators cut each key's rows into bounded chunks of the order column
(`order // chunk`); the window runs inside chunks, and what a chunk needs from
earlier chunks comes from a small per-chunk table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def running_max_before(df: DataFrame, key: str, order: str, value: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `prior_max`: the largest `value` among rows of the same `key` with lower `order`."""
    with_chunk = df.withColumn("__chunk", F.floor(F.col(order) / chunk))
    per_chunk = with_chunk.groupBy(key, "__chunk").agg(F.max(value).alias("__chunk_max"))
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(key, "__chunk", F.max("__chunk_max").over(before).alias("__carried"))
    inner = Window.partitionBy(key, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn("__local", F.max(value).over(inner))
    return (local.join(carried, [key, "__chunk"])
            .withColumn("prior_max", F.greatest("__local", "__carried"))
            .drop("__chunk", "__local", "__carried"))


def previous_row(df: DataFrame, key: str, order: str, cols: Sequence[str], prefix: str = "prev_",
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `prefix + c` for `order` and each of `cols`: the values of the row of the same
    `key` with the next lower `order` (null for a key's first row). `order` must be
    unique within a key.
    """
    names = [order, *cols]
    with_chunk = df.withColumn("__chunk", F.floor(F.col(order) / chunk))
    inner = Window.partitionBy(key, "__chunk").orderBy(order)
    lagged = with_chunk.withColumn("__lag", F.lag(F.struct(*names)).over(inner))
    last = with_chunk.groupBy(key, "__chunk").agg(F.max_by(F.struct(*names), order).alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__chunk")
    carried = last.select(key, "__chunk", F.lag("__last").over(earlier).alias("__carry"))
    joined = lagged.join(carried, [key, "__chunk"])
    prev = F.coalesce("__lag", "__carry")
    return joined.select(*[F.col(c) for c in df.columns],
                         *[prev.getField(n).alias(prefix + n) for n in names])
