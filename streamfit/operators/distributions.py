"""Exact comparison of feature distributions between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfit.session import checkpoint_root


def compare_distributions(left: DataFrame, right: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compare the arrays `features` of two tables place by place.

    Returns, for each of `names`: position (from 1), feature, n_left, n_right,
    left_mean, right_mean and distance, the largest difference between the
    shares of rows with at most some value (the Kolmogorov-Smirnov statistic).
    An empty table has count 0 and null means, and makes the distance null.

    Equal values are counted before they are shuffled. Running counts are taken
    inside ranges of values, so a feature with many values is never in one task;
    what a range needs from earlier ones comes from a small table of totals.
    """
    spark = left.sparkSession
    checkpoint_root(spark)
    rows = (left.select(F.posexplode("features"), F.lit(1).alias("l"), F.lit(0).alias("r"))
            .unionAll(right.select(F.posexplode("features"), F.lit(0).alias("l"), F.lit(1).alias("r"))))
    counts = (rows.groupBy("pos", "col").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
              .repartitionByRange("pos", "col").checkpoint().withColumn("range", F.spark_partition_id()))
    totals = counts.groupBy("pos", "range").agg(
        F.sum("l").alias("range_l"), F.sum("r").alias("range_r"),
        F.sum(F.col("col") * F.col("l")).alias("sum_l"), F.sum(F.col("col") * F.col("r")).alias("sum_r"))
    feature = Window.partitionBy("pos")
    earlier = feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("pos", "range", *[c for s in "lr" for c in (
        F.coalesce(F.sum(f"range_{s}").over(earlier), F.lit(0)).alias(f"before_{s}"),
        F.sum(f"range_{s}").over(feature).alias(f"n_{s}"),
        F.sum(f"sum_{s}").over(feature).alias(f"total_{s}"))])
    so_far = Window.partitionBy("pos", "range").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("pos", "range", F.sum("l").over(so_far).alias("l"), F.sum("r").over(so_far).alias("r"))
    share = {s: F.try_divide(F.col(s) + F.col(f"before_{s}"), F.col(f"n_{s}")) for s in "lr"}
    found = running.join(carried, ["pos", "range"]).groupBy("pos").agg(
        F.first("n_l").alias("n_left"), F.first("n_r").alias("n_right"),
        F.first(F.try_divide("total_l", "n_l")).alias("left_mean"), F.first(F.try_divide("total_r", "n_r")).alias("right_mean"),
        F.max(F.abs(share["l"] - share["r"])).alias("distance"))
    features = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return features.join(found, "pos", "left").select(
        (F.col("pos") + 1).alias("position"), "feature", F.coalesce("n_left", F.lit(0)).alias("n_left"),
        F.coalesce("n_right", F.lit(0)).alias("n_right"), "left_mean", "right_mean", "distance")
