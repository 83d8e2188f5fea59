"""Per-key summaries of reviews, tips and check-ins, and exact word counts.

Every aggregation here reduces on the map side first (partial aggregation),
so a hot business or reviewer costs one partial row per task, not a hot
reduce task; joins to profiles happen after the reduction, one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.tokens import exploded_tokens
from ratewise.operators.joins import lookup_join
from ratewise.sources.tables import table_path, load


def distinct_reviews(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Reviews with re-delivered copies collapsed (one row per review_id)."""
    cols = ["review_id"] + [c for c in columns if c != "review_id"]
    return load(spark, data_dir, "reviews", cols)


def user_rating_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewing user: n reviews and Σ(stars - profile average)² / (n - 1).

    Centred on the profile average_stars, not on the mean of the reviews;
    NULL for a single review.  Reviews are first reduced to one row per
    (user, star value) with its count, so the profile lookup sees at most a
    handful of rows per user (the hot reviewer included), and the squares
    are still taken on each star value exactly, without cancellation.  A user
    absent from reviewers fails the job.
    """
    reviews = distinct_reviews(spark, data_dir, ["user_id", "stars"])
    per_value = reviews.groupBy("user_id", "stars").agg(F.count(F.lit(1)).alias("c"))
    profiles = load(spark, data_dir, "reviewers", ["user_id", "average_stars"])
    joined = lookup_join(per_value, profiles, "user_id", None,
                         missing_message="review by a user missing from reviewers")
    dev = F.col("stars") - F.col("average_stars")
    sums = joined.groupBy("user_id").agg(F.sum("c").cast("bigint").alias("n"),
                                         F.sum(F.col("c") * dev * dev).alias("ss"))
    return sums.select(
        "user_id", "n",
        F.try_divide(F.col("ss"), F.col("n") - 1).cast("double").alias("variance"))


def business_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed business: review count, mean stars, first/last date, declared values."""
    reviews = distinct_reviews(spark, data_dir, ["business_id", "stars", "date"])
    summary = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("mean_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    declared = load(spark, data_dir, "businesses", ["business_id", "stars", "review_count"]) \
        .select("business_id", F.col("stars").alias("declared_stars"),
                F.col("review_count").alias("declared_review_count"))
    return summary.join(declared, "business_id", "left")


def checkin_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday-hour slot: businesses listing it and their total check-ins."""
    records = load(spark, data_dir, "checkins", ["business_id", "time"])
    slots = records.select(F.explode("time").alias("slot", "checkins"))
    return slots.groupBy("slot").agg(F.count(F.lit(1)).alias("businesses"),
                                     F.sum("checkins").cast("bigint").alias("checkins"))


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Exact occurrences of each token of ``text_col`` over all rows: word, n."""
    return (df.select(exploded_tokens(text_col, "word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of review text, every delivered row counted."""
    reviews = load(spark, data_dir, "reviews", ["text"], dedupe=False)
    return word_count(reviews)


def tip_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of tip text, identical rows each counted."""
    tips = load(spark, data_dir, "tips", ["text"], dedupe=False)
    return word_count(tips)


def text_file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of a plain text file (one line per row)."""
    return word_count(spark.read.text(path), "value")


def stored_text_word_count(spark: SparkSession, data_dir: str, file: str = "sample.txt") -> DataFrame:
    """Token counts of one text file whose lines are stored as rows of ``file_lines``."""
    lines = spark.read.parquet(table_path(data_dir, "file_lines"))
    return word_count(lines.where(F.col("file") == file), "value")


def user_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewing user: review count, mean stars, first/last date, profile values.

    Puts the stars a user actually gave beside the profile's declared
    average and review count, the values the predictor scales as features,
    to show how far profiles drift from the reviews at hand.  Reduced per
    user before the profile lookup, so the hot reviewer is one row by then.
    """
    reviews = distinct_reviews(spark, data_dir, ["user_id", "stars", "date"])
    summary = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("mean_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    profiles = load(spark, data_dir, "reviewers", ["user_id", "average_stars", "review_count"]) \
        .select("user_id", F.col("average_stars").alias("profile_average_stars"),
                F.col("review_count").alias("declared_review_count"))
    return summary.join(profiles, "user_id", "left")
