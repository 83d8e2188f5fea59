"""Model evaluation: RMSE on held-out rows and ranking of methods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(scored: DataFrame, label: str = "stars", prediction: str = "prediction") -> DataFrame:
    """One row: n (rows scored) and the root mean squared error."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def compare_models(scored: dict[str, DataFrame], label: str = "stars",
                   prediction: str = "prediction") -> DataFrame:
    """model, rmse, n per method, best first; every frame scores the same rows."""
    parts = [rmse(df, label, prediction).select(F.lit(name).alias("model"), "rmse", "n")
             for name, df in scored.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("rmse")
