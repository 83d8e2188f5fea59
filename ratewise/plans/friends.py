"""What a user's friends thought of a business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models.item_cf import average_ratings
from ratewise.operators.joins import lookup_join
from ratewise.session import checkpointed
from ratewise.sources.tables import load
from ratewise.sources.text import pair_lines


def friend_lists(reviewers: DataFrame) -> DataFrame:
    """``user_id, listed``: the distinct friends each profile lists, without the user."""
    listed = F.filter(F.array_distinct(F.split(F.coalesce("friends", F.lit("")), ", ")),
                      lambda f: ~f.isin("", "None") & (f != F.col("user_id")))
    return reviewers.select("user_id", listed.alias("listed"))


def friend_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair line the user's friends, how many of them rated the business in training, and how well.

    Each distinct pair asks its user's friends, so the work follows the lists, not
    the number of people who rated a popular business.
    """
    lines = pair_lines(spark, data_dir).select("user_id", "business_id", "split")
    ratings = average_ratings(pair_lines(spark, data_dir, split="train"))
    lists = checkpointed(friend_lists(load(spark, data_dir, "reviewers", ["user_id", "friends"])), "friend-lists")
    size = lists.count()
    asked = lookup_join(lines.select("user_id", "business_id").distinct(), lists, "user_id", size).select(
        "user_id", "business_id", F.explode("listed").alias("friend"))
    theirs = ratings.select(F.col("user_id").alias("friend"), F.col("item").alias("business_id"), "r")
    found = asked.join(theirs, ["friend", "business_id"]).groupBy("user_id", "business_id").agg(
        F.count("*").alias("friend_ratings"), F.avg("r").alias("friend_mean_stars"))
    counts = lists.select("user_id", F.size("listed").cast("bigint").alias("friends"))
    return lookup_join(lines, counts, "user_id", size).join(found, ["user_id", "business_id"], "left").select(
        "user_id", "business_id", "split", F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
        F.coalesce("friend_ratings", F.lit(0)).cast("bigint").alias("friend_ratings"), "friend_mean_stars")
