"""Business and user dimensions: one row per entity with its raw features.

Raw features (before scaling), in the order the predictor uses them:

* businesses: stars, declared review_count, photo_count (photo rows),
  tip_count (tip rows, identical rows each counted), checkin_slots (number of
  keys of the check-in time map, not the sum of counts), hours_count (days
  listed in the opening hours);
* users: average_stars (profile value), vote_total (useful + funny + cool),
  declared review_count, join_year (first four characters of yelping_since),
  tip_count (tip rows of the user, defined only for users with a review).

Activity is aggregated per key before it is joined (partial aggregation on
the map side absorbs hot keys), and activity naming keys outside the
dimension is dropped by the left join.  Repeated records of businesses,
reviewers and check-ins are collapsed to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import collection_size, year_prefix
from ratewise.operators.joins import attach_counts
from ratewise.sources.tables import load

BUSINESS_FEATURES = ["stars", "review_count", "photo_count", "tip_count", "checkin_slots",
                     "hours_count"]
USER_FEATURES = ["average_stars", "vote_total", "review_count", "join_year"]


def businesses(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distinct business records: business_id, stars, review_count, hours_count."""
    biz = load(spark, data_dir, "businesses", ["business_id", "stars", "review_count", "hours"], fmt)
    return biz.select("business_id", "stars", "review_count",
                      collection_size("hours").alias("hours_count"))


def photo_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Photo rows per business_id (any business_id, known or not)."""
    photos = load(spark, data_dir, "photos", ["business_id"], fmt, dedupe=False)
    return photos.groupBy("business_id").agg(F.count(F.lit(1)).alias("photo_count"))


def business_tip_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Tip rows per business_id; identical tip rows each count (tips have no id)."""
    tips = load(spark, data_dir, "tips", ["business_id"], fmt, dedupe=False)
    return tips.groupBy("business_id").agg(F.count(F.lit(1)).alias("tip_count"))


def checkin_slots(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per check-in record (copies collapsed): the number of weekday-hour slots."""
    checkins = load(spark, data_dir, "checkins", ["business_id", "time"], fmt)
    return checkins.select("business_id", collection_size("time").alias("checkin_slots"))


def business_dimension(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per distinct business with all six raw business features."""
    dim = businesses(spark, data_dir, fmt)
    dim = attach_counts(dim, photo_counts(spark, data_dir, fmt), "business_id", "photo_count")
    dim = attach_counts(dim, business_tip_counts(spark, data_dir, fmt), "business_id", "tip_count")
    dim = attach_counts(dim, checkin_slots(spark, data_dir, fmt), "business_id", "checkin_slots")
    return dim.select("business_id", *BUSINESS_FEATURES)


def reviewers(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distinct reviewer profiles with the four profile features."""
    rev = load(spark, data_dir, "reviewers",
               ["user_id", "average_stars", "review_count", "useful", "funny", "cool",
                "yelping_since"], fmt)
    return rev.select(
        "user_id", "average_stars",
        (F.col("useful") + F.col("funny") + F.col("cool")).alias("vote_total"),
        "review_count",
        year_prefix("yelping_since").alias("join_year"))


def review_users(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Distinct user_ids occurring in reviews (whether or not profiled)."""
    rev = load(spark, data_dir, "reviews", ["user_id"], fmt, dedupe=False)
    return rev.select("user_id").distinct()


def user_tip_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Tip rows per user_id, over every user with a review (0 if none).

    Tips by users without a review are dropped; repeat reviews do not
    multiply the count because reviewers are made distinct first.
    """
    tips = load(spark, data_dir, "tips", ["user_id"], fmt, dedupe=False)
    counts = tips.groupBy("user_id").agg(F.count(F.lit(1)).alias("tip_count"))
    return attach_counts(review_users(spark, data_dir, fmt), counts, "user_id", "tip_count")


def user_dimension(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per distinct reviewer with the raw user features.

    tip_count is NULL for reviewers without a review: the tip feature is
    defined only for users occurring in reviews.
    """
    dim = reviewers(spark, data_dir, fmt).join(user_tip_counts(spark, data_dir, fmt),
                                               "user_id", "left")
    return dim.select("user_id", "average_stars", "vote_total", "review_count", "join_year",
                      "tip_count")
