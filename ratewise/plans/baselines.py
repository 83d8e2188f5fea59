"""Baselines the models must beat, and the rendered prediction file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import format_double
from ratewise.operators.joins import lookup_join
from ratewise.plans import dimensions as dims
from ratewise.sources.text import pair_lines

PREDICTION_HEADER = "user_id, business_id, prediction"


def read_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line of the rating files with its rating parsed."""
    return pair_lines(spark, data_dir).select("user_id", "business_id", "stars", "split")


def validation_rmse_training_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on validation lines of always predicting the mean training rating.

    One pass over the pair lines: Σ(s - m)² = Σs² - 2mΣs + n·m², so the
    training mean and the validation sums come from the same aggregation.
    """
    lines = pair_lines(spark, data_dir)
    is_train = F.col("split") == "train"
    is_val = F.col("split") == "val"
    s = F.col("stars")
    sums = lines.agg(
        F.avg(F.when(is_train, s)).alias("train_mean"),
        F.count(F.when(is_val, s)).alias("n"),
        F.sum(F.when(is_val, s)).alias("s1"),
        F.sum(F.when(is_val, s * s)).alias("s2"))
    m = F.col("train_mean")
    sq = F.col("s2") - F.lit(2.0) * m * F.col("s1") + F.col("n") * m * m
    return sums.select("train_mean", F.col("n").cast("bigint").alias("n"),
                       F.sqrt(F.greatest(sq, F.lit(0.0)) / F.col("n")).alias("rmse"))


def _val_with_business_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    biz = dims.businesses(spark, data_dir).select("business_id", F.col("stars").alias("prediction"))
    rows = biz.count()
    val = pair_lines(spark, data_dir, split="val")
    return lookup_join(val, biz, "business_id", rows, missing_message="unknown business")


def validation_rmse_business_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on validation lines of predicting the business's star rating."""
    scored = _val_with_business_stars(spark, data_dir)
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("stars") - F.col("prediction"), 2))).alias("rmse"))


def prediction_lines(predictions: DataFrame) -> DataFrame:
    """Rendered output lines: the header, then 'user,business,prediction' per row.

    No quoting, no spaces, no clipping.  The header rides in its own single
    partition placed first, so part files written in order start with it.
    """
    spark = predictions.sparkSession
    header = spark.range(0, 1, 1, numPartitions=1).select(F.lit(PREDICTION_HEADER).alias("value"))
    body = predictions.select(F.concat_ws(",", "user_id", "business_id",
                                          format_double("prediction")).alias("value"))
    return header.union(body)


def format_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction file lines for validation pairs, with business stars as the prediction."""
    return prediction_lines(_val_with_business_stars(spark, data_dir))
