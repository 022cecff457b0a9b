"""Error metrics as native aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error (and the row count) overall or per group of `by`.

    Partial aggregation runs map-side, so no group is ever gathered in one task.
    """
    err = F.col(prediction_col) - F.col(label_col)
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
