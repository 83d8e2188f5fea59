"""How much boosted trees rely on each feature."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.models.gbt import fit_gbt, predict_gbt
from ratewise.operators.indexing import sequential_index
from ratewise.plans.predict import SEED, ten_feature_rows
from ratewise.session import checkpointed


def scrambled(rows: DataFrame, features: list[str], seed: int = SEED) -> DataFrame:
    """Each row of ``rows`` once per feature, whose value comes from another row; ``scrambled`` names it.

    Rows stand in a random circle, and each takes the value of the row some
    random number of places on.  So a feature keeps exactly its values, and the rows meet
    in one join, wherever they are stored.
    """
    circle = checkpointed(sequential_index(rows.withColumn("__order", F.xxhash64(F.lit(seed), *rows.columns)),
                                           ["__order"], "__place").drop("__order"), "circle")
    count = circle.count()
    steps = np.random.default_rng(seed).integers(min(1, count - 1), max(1, count), len(features)).tolist()
    moved = circle.select(F.explode(F.array(*[
        F.struct(F.pmod(F.col("__place") - step, F.lit(count)).alias("__place"), F.lit(name).alias("scrambled"),
                 F.col(name).alias("__value")) for name, step in zip(features, steps)])).alias("m")).select("m.*")
    joined = circle.join(moved, "__place")
    return joined.select("scrambled", *[c for c in rows.columns if c not in features], *[
        F.when(F.col("scrambled") == name, F.col("__value")).otherwise(F.col(name)).alias(name) for name in features])


def _mean_error() -> Column:
    """Root mean squared error over exact decimals, so that the order of rows can't change it."""
    error = F.pow(F.col("stars") - F.col("prediction"), 2)
    return F.sqrt(F.sum(error.cast("decimal(28,12)")).cast("double") / F.count("*"))


def feature_importance(model: PipelineModel, rows: DataFrame, features: list[str]) -> DataFrame:
    """``feature, n, rmse, scrambled_rmse, increase, place`` of each feature over ``rows``."""
    whole = predict_gbt(model, rows).agg(F.count("*").alias("n"), _mean_error().alias("rmse")).first()
    worse = predict_gbt(model, scrambled(rows, features)).groupBy("scrambled").agg(
        _mean_error().alias("scrambled_rmse"))
    number = F.array_position(F.array(*map(F.lit, features)), F.col("feature"))
    increase = F.col("scrambled_rmse") - F.col("rmse")
    return worse.select(F.col("scrambled").alias("feature"), F.lit(whole["n"]).cast("bigint").alias("n"),
                        F.lit(whole["rmse"]).alias("rmse"), "scrambled_rmse").withColumn(
        "increase", increase).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("increase"), number)))  # one row per feature


def boosted_trees_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the validation error of boosted trees grows when one feature is scrambled."""
    rows = ten_feature_rows(spark, data_dir)
    model = fit_gbt(rows.train, rows.features, "stars", seed=SEED)
    return feature_importance(model, rows.val.select("stars", *rows.features), rows.features)
