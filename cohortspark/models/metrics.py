"""Regression metrics computed as one aggregation over a scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n, R-squared (``1 - SSE / SST``, NULL for constant labels) and the largest absolute error."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("_var"), F.max(F.abs(y - p)).alias("max_error"))
    sst = F.col("_var") * F.col("n")
    return agg.select("n", F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"), "max_error")


def measured_vs_predicted(df: DataFrame, label: str, prediction: str = "prediction", bins: int = 20) -> DataFrame:
    """The scatter plot's data: equal-width bins of the measured value with counts and means,
    and the measured range that the identity line spans."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    rows = df.where(y.isNotNull() & p.isNotNull()).select(y.alias("measured"), p.alias("predicted"))
    rng = rows.agg(F.min("measured").alias("label_min"), F.max("measured").alias("label_max")).withColumn(
        "_k", F.lit(0))
    width = (F.col("label_max") - F.col("label_min")) / bins
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("measured") - F.col("label_min")) / width) + 1, F.lit(bins)))
    binned = rows.withColumn("_k", F.lit(0)).join(F.broadcast(rng), "_k").withColumn("bin", b.cast("int"))
    return binned.groupBy("bin", "label_min", "label_max").agg(
        F.count(F.lit(1)).alias("points"), F.avg("measured").alias("mean_measured"),
        F.avg("predicted").alias("mean_predicted"), F.min("predicted").alias("min_predicted"),
        F.max("predicted").alias("max_predicted"),
    ).select("bin", "points", "mean_measured", "mean_predicted", "min_predicted", "max_predicted",
             "label_min", "label_max")
