"""What was known when a review was written, and forecasts that use nothing else.

Profile averages and declared counts already contain the ratings that a model is
meant to predict.  The features here count only earlier activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models.gbt import fit_gbt, predict_gbt
from ratewise.operators.running import DEFAULT_ROWS_PER_RANGE, totals_before
from ratewise.session import checkpointed
from ratewise.sources.tables import latest_per_key, load

HISTORY_FEATURES = ["user_reviews", "user_mean_stars", "business_reviews", "business_mean_stars",
                    "user_tips", "business_tips"]
# Reviews from this instant on (UTC) are forecast; earlier ones train the model.
FORECAST_FROM = "2021-01-01 00:00:00+00:00"


def activity_before(reviews: DataFrame, tips: DataFrame,
                    rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """``review_id, stars, date`` and the six history features of every review.

    Reviews (``review_id, user_id, business_id, stars, date``) and tips
    (``user_id, business_id, date``) form one stream of events, which is
    totalled once along users and once along businesses.
    """
    moment = F.unix_micros("date").alias("moment")
    events = reviews.select("review_id", "user_id", "business_id", "stars", "date", moment,
                            F.lit(1).alias("review"), F.lit(0).alias("tip")).unionByName(
        tips.select(F.lit(None).cast("string").alias("review_id"), "user_id", "business_id",
                    F.lit(0.0).alias("stars"), "date", moment, F.lit(0).alias("review"), F.lit(1).alias("tip")))
    for side in ("user", "business"):
        events = totals_before(events, f"{side}_id", "moment", {
            f"{side}_reviews": "review", f"{side}_stars": "stars", f"{side}_tips": "tip"}, rows_per_range)
    means = [F.when(F.col(f"{side}_reviews") > 0, F.col(f"{side}_stars") / F.col(f"{side}_reviews"))
             .alias(f"{side}_mean_stars") for side in ("user", "business")]
    return events.where("review = 1").select("*", *means).select("review_id", "stars", "date", *HISTORY_FEATURES)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load(spark, data_dir, "reviews", ["review_id", "user_id", "business_id", "stars", "date"])
    return activity_before(reviews, load(spark, data_dir, "tips", ["user_id", "business_id", "date"]))


def past_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, what its user and its business had done before it was written."""
    return _history(spark, data_dir).select("review_id", "stars", *HISTORY_FEATURES)


def forecast_later_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars of the reviews since 2021, forecast from what was known when each was written.

    Boosted trees learn from earlier reviews only.  Where a user or business has
    no review yet, the mean of all training stars stands in for its own.
    """
    rows = checkpointed(_history(spark, data_dir), "history")
    later = F.col("date") >= F.lit(FORECAST_FROM).cast("timestamp")
    mean = rows.where(~later).agg(F.avg("stars")).first()[0]
    rows = rows.fillna(3.0 if mean is None else mean, ["user_mean_stars", "business_mean_stars"])
    model = fit_gbt(rows.where(~later), HISTORY_FEATURES, "stars")
    return predict_gbt(model, rows.where(later)).select("review_id", "stars", "prediction")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest review of each business, and how many they wrote about it.

    Dates decide, not the order of delivery; of reviews at the same instant the
    greatest id counts.  One aggregation, reduced before the shuffle.
    """
    reviews = load(spark, data_dir, "reviews", ["review_id", "user_id", "business_id", "stars", "date"])
    return latest_per_key(reviews, ["user_id", "business_id"], ["date", "review_id"], "reviews").select(
        "user_id", "business_id", "review_id", "stars", "date", "reviews")
