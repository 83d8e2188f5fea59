"""Item-based collaborative filtering jobs over the rating pair files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models import item_cf
from ratewise.models.evaluation import rmse
from ratewise.operators.indexing import sequential_index
from ratewise.operators.joins import lookup_join
from ratewise.session import checkpointed
from ratewise.sources.text import pair_lines


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """r(u, i): training lines averaged per (user, business).

    Checkpointed: the similarity self-join reads it on both sides, and the
    heavy-rater count, the neighbour candidates and the fallback means read
    it again.
    """
    return checkpointed(item_cf.average_ratings(pair_lines(spark, data_dir, split="train")))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson similarity of every business pair rated by at least two common users."""
    sims = item_cf.similarities(training_ratings(spark, data_dir))
    return sims.select(F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"),
                       "sim", "n")


def item_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, its twenty most similar businesses with positive similarity."""
    top = item_cf.top_neighbours(item_cf.similarities(training_ratings(spark, data_dir)))
    return top.select(F.col("item").alias("business_id"), F.col("neighbour").alias("neighbour_id"),
                      "sim", F.col("rank").cast("int").alias("rank"))


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation line with its CF prediction and true stars."""
    ratings = training_ratings(spark, data_dir)
    sims = item_cf.similarities(ratings)
    val = pair_lines(spark, data_dir, split="val").withColumnRenamed("business_id", "item")
    predicted = item_cf.predict(ratings, sims, val)
    return (val.join(predicted, ["user_id", "item"], "left")
               .select("user_id", F.col("item").alias("business_id"), "stars", "prediction"))


def predict_ratings_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CF prediction per validation line, repeats kept."""
    return item_cf_predictions(spark, data_dir).select("user_id", "business_id", "prediction")


def item_cf_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the CF predictions: n, rmse."""
    return rmse(item_cf_predictions(spark, data_dir))


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user the ten unrated businesses that people with their taste like best."""
    ratings = training_ratings(spark, data_dir)
    top = item_cf.top_neighbours(item_cf.similarities(ratings))
    return item_cf.recommend(ratings, top).withColumnRenamed("item", "business_id")


def evaluate_recommendations(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """How many businesses that users later liked the recommendations hold, beside the most popular ones.

    Users who gave a business they had not rated before four stars or more in
    the validation lines are judged.  One row per kind of list and length k:
    ``precision`` is the share of listed businesses that are liked, ``recall`` the
    share of liked ones that are listed.
    """
    ratings = training_ratings(spark, data_dir)
    later = item_cf.average_ratings(pair_lines(spark, data_dir, split="val"))
    liked = checkpointed(later.where("r >= 4").join(ratings, ["user_id", "item"], "left_anti")
                         .select("user_id", "item"), "liked")
    judged = checkpointed(liked.select("user_id").distinct(), "judged-users")
    cf = item_cf.recommend(ratings, item_cf.top_neighbours(item_cf.similarities(ratings)), length)
    lists = cf.select(F.lit("item_cf").alias("model"), "user_id", "item", "rank").union(
        _most_popular(ratings, judged, length).select(F.lit("most_popular"), "user_id", "item", "rank"))
    entries = lists.join(judged, "user_id", "left_semi").join(
        liked.withColumn("hit", F.lit(1)), ["user_id", "item"], "left")
    by_rank = entries.groupBy("model", "rank").agg(F.count("*").alias("entries"), F.count("hit").alias("hit"))
    every = spark.range(1, length + 1).select(F.col("id").cast("int").alias("k"), F.explode(F.array(
        F.lit("item_cf"), F.lit("most_popular"))).alias("model"))
    upto = every.join(by_rank.withColumnRenamed("model", "of"), (F.col("of") == F.col("model"))
                      & (F.col("rank") <= F.col("k")), "left").groupBy("model", "k").agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("recommended"), F.coalesce(F.sum("hit"), F.lit(0)).alias("hits"))
    users, n_liked = judged.count(), liked.count()
    return upto.select(
        "model", "k", F.lit(users).cast("bigint").alias("users"), F.lit(n_liked).cast("bigint").alias("liked"),
        "recommended", "hits", F.try_divide("hits", "recommended").alias("precision"),
        F.try_divide("hits", F.lit(n_liked)).alias("recall"))


def _most_popular(ratings: DataFrame, users: DataFrame, length: int) -> DataFrame:
    """Per user the unrated items with the most raters.

    Someone who rated m items finds theirs among the first m + length of all;
    so ranks are looked up only as far as a user's own ratings reach into the chart.
    """
    raters = ratings.groupBy("item").agg(F.count("*").alias("raters"))
    chart = checkpointed(sequential_index(
        raters.withColumn("fewer", -F.col("raters")), ["fewer", "item"], "place").select("item", "place"), "chart")
    rated = ratings.join(users, "user_id", "left_semi").join(chart, "item").groupBy("user_id").agg(
        F.sort_array(F.collect_list("place")).alias("rated"))
    # The j-th place on a user's list moves down by one for each rated item above it.
    own = users.join(rated, "user_id", "left").withColumn("rated", F.coalesce("rated", F.array().cast("array<bigint>")))
    passed = F.size(F.filter("rated", lambda p, i: p - i <= F.col("free")))
    places = own.select("*", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("free")).select(
        "user_id", (F.col("free") + 1).alias("rank"), (F.col("free") + passed).cast("bigint").alias("place"))
    return lookup_join(places, chart, "place", chart.count()).where("item is not null")
