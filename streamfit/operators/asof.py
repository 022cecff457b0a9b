"""As-of lookup: for each left row, the right row current at its time.

Both sides are merged into one time-ordered sequence and cut into balanced,
contiguous ranges by range partitioning. Left rows at one time are spread by a
hash of their columns, so a burst does not overload a task. Inside a range a window carries the latest right key
forward; across ranges a small per-range table carries the latest key of all
earlier ranges. No pairs of rows are formed and nothing is broadcast blindly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfit.session import checkpoint_root

DEFAULT_RANGE_ROWS = 200_000


def asof_key(left: DataFrame, left_time: str, right: DataFrame, right_time: str, right_key: str,
             out_col: str = "asof_key", range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Add `out_col`: the `right_key` of the right row with the latest `right_time` at or
    before the left row's `left_time` (ties: the highest key); null when none.

    `right_key` must be a long such as a version number.
    """
    spark = left.sparkSession
    row_type = left.schema
    lrows = left.select(F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
                        F.lit(None).cast("long").alias("__key"), F.struct(*left.columns).alias("__row"))
    rrows = right.select(F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
                         F.col(right_key).cast("long").alias("__key"),
                         F.lit(None).cast(row_type).alias("__row"))
    events = lrows.unionByName(rrows).filter(F.col("__t").isNotNull() | (F.col("__side") == 1))
    n = events.count()
    n_ranges = max(1, math.ceil(n / range_rows), min(2 * spark.sparkContext.defaultParallelism,
                                                       math.ceil(n / 5_000)))
    checkpoint_root(spark)
    ranged = (events.repartitionByRange(n_ranges, "__t", "__side", "__key", F.xxhash64("__row"))
              .withColumn("__range", F.spark_partition_id()).checkpoint(eager=True))
    inside = Window.partitionBy("__range").orderBy("__t", "__side", "__key").rowsBetween(
        Window.unboundedPreceding, 0)
    filled = ranged.withColumn("__found", F.last("__key", ignorenulls=True).over(inside))
    ranges = ranged.select("__range").distinct()
    last_right = (ranged.filter(F.col("__side") == 0).groupBy("__range")
                  .agg(F.max(F.struct("__t", "__key")).alias("__last")))
    # One row per range: small enough for an unpartitioned running maximum.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carry = (ranges.join(last_right, "__range", "left")
             .select("__range", F.max("__last").over(earlier).getField("__key").alias("__carry")))
    result = (filled.filter(F.col("__side") == 1).join(carry, "__range", "left")
              .select("__row.*", F.coalesce("__found", "__carry").alias(out_col)))
    return result
