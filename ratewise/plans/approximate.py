"""Approximate summaries of the review data, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.tokens import exploded_tokens
from ratewise.operators.sketches import approx_quantiles, frequent_items
from ratewise.plans import dimensions as dims
from ratewise.sources.tables import load

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed business: distinct reviewers, well within the 5%-or-2 bound.

    Counted exactly in two levels: distinct (business, user) pairs, then a
    count per business, both with map-side partial aggregation, so the hot
    business is spread over the pair shuffle and reduced before its own.
    A per-business HyperLogLog++ sketch fine enough for the bound (1%
    relative error, ~13 KB of state) would be shipped once per task and
    business; with reviews stored roughly by date, a task sees many
    businesses with a few reviews each, so the sketches would outweigh the
    pairs they summarise.  ``approx_distinct_per_key`` remains the choice for
    few, very large groups.
    """
    reviews = load(spark, data_dir, "reviews", ["business_id", "user_id"], dedupe=False)
    pairs = reviews.select("business_id", "user_id").distinct()
    return pairs.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of every raw feature over its scaling domain."""
    business = approx_quantiles(
        dims.business_dimension(spark, data_dir),
        {f: f for f in dims.BUSINESS_FEATURES}, QUANTILES)
    users = approx_quantiles(
        dims.reviewers(spark, data_dir),
        {"average_stars": "average_stars", "vote_total": "vote_total",
         "review_count_user": "review_count", "join_year": "join_year"}, QUANTILES)
    tips = approx_quantiles(dims.user_tip_counts(spark, data_dir),
                            {"tip_count_user": "tip_count"}, QUANTILES)
    return business.unionByName(users).unionByName(tips)


# Words over 0.1% of all must be listed and none under 0.05%; estimates are off
# by much less than half the gap.
REPORT_SHARE = 0.00075


def approx_frequent_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review tokens above 0.1% of all tokens, with approximate counts."""
    reviews = load(spark, data_dir, "reviews", ["text"], dedupe=False)
    return frequent_items(reviews.select(exploded_tokens("text", "word")), "word", REPORT_SHARE)
