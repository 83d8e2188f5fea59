"""Where each rating method wins: validation error by how popular businesses are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators.indexing import sequential_index
from ratewise.operators.joins import lookup_join
from ratewise.plans.predict import scored_by_model
from ratewise.session import checkpointed
from ratewise.sources.text import pair_lines

SEGMENTS = 10


def popularity_deciles(lines: DataFrame) -> DataFrame:
    """``business_id, decile`` of each business with validation lines, 10 the most rated in training."""
    counts = lines.groupBy("business_id").agg(F.count_if(F.col("split") == "train").alias("popularity"),
                                              F.count_if(F.col("split") == "val").alias("judged")).where("judged > 0")
    placed = checkpointed(sequential_index(counts, ["popularity", "business_id"], "place"), "popularity")
    return placed.select("business_id", (F.floor(SEGMENTS * F.col("place") / F.lit(max(1, placed.count()))) + 1)
                         .cast("int").alias("decile"))


def prediction_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of every method in each popularity decile, and its place among the methods there."""
    deciles = popularity_deciles(pair_lines(spark, data_dir))
    businesses = deciles.groupBy("decile").agg(F.count("*").alias("businesses"))
    size = deciles.count()
    error = F.pow(F.col("stars") - F.col("prediction"), 2)
    scored = reduce(DataFrame.union, [
        lookup_join(rows.select("business_id", "stars", "prediction"), deciles, "business_id", size)
        .groupBy("decile").agg(F.count("*").alias("n"), F.sqrt(F.avg(error)).alias("rmse"))
        .select("decile", F.lit(model).alias("model"), "n", "rmse")
        for model, rows in scored_by_model(spark, data_dir).items()])
    place = F.row_number().over(Window.partitionBy("decile").orderBy("rmse", "model"))
    return scored.join(businesses, "decile").select("decile", "model", "businesses", "n", "rmse", place.alias("place"))
