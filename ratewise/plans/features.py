"""Scaled features: per-entity feature tables and per-pair feature rows.

Each raw feature is min-max scaled over its own domain: every distinct
business for f2, f3, f4, f8, f10 (and the optional f11, f12), every distinct
reviewer for f1, f5, f6, f7, and every distinct user occurring in reviews for
f9.  Entities nobody rated still set the ranges, so the statistics are fitted
on the dimensions before any join to rating pairs, and a constant feature
scales to 0.0.

Pair rows are built by two many-to-one lookups (user, then business) that keep
every pair line, repeats included, and fail the job on an unknown user, an
unknown business, or a user without a review -- unless cold-start imputation
is asked for, in which case each missing feature takes the mean of its
scaled values over its domain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.indexing import sequential_index
from ratewise.operators.joins import fail_if, lookup_join
from ratewise.operators.joins import attach_counts
from ratewise.operators.scaling import Ranges, fit_ranges, materialize_with_ranges, scaled
from ratewise.plans import dimensions as dims
from ratewise.session import checkpointed
from ratewise.sources.text import pair_lines

# Feature-vector order of the predictor and where each feature comes from.
PAIR_FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "f10"]
BUSINESS_SCALED = {"f2": "stars", "f3": "review_count", "f4": "photo_count",
                   "f8": "tip_count", "f10": "checkin_slots"}
USER_SCALED = {"f1": "average_stars", "f5": "vote_total", "f6": "review_count",
               "f7": "join_year"}
TWO_BUSINESS_FEATURES = ["f2", "f3"]


# ---------------------------------------------------------------- one feature

def _feature_table(df: DataFrame, key: str, raw) -> DataFrame:
    """(key, raw, scaled) with raw scaled over all rows of ``df``."""
    table = df.select(key, raw.alias("raw"))
    ranges = fit_ranges(table, ["raw"])
    return table.select(key, "raw", scaled("raw", ranges).alias("scaled"))


def user_avg_stars_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: profile average_stars and its scaled value."""
    return _feature_table(dims.reviewers(spark, data_dir), "user_id", F.col("average_stars"))


def user_vote_total_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: useful + funny + cool votes and the scaled value."""
    return _feature_table(dims.reviewers(spark, data_dir), "user_id", F.col("vote_total"))


def user_review_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: declared review_count and the scaled value."""
    return _feature_table(dims.reviewers(spark, data_dir), "user_id", F.col("review_count"))


def user_join_year_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: join year (first four characters of yelping_since), scaled."""
    return _feature_table(dims.reviewers(spark, data_dir), "user_id", F.col("join_year"))


def user_tip_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a review: tip rows they wrote (0 if none), scaled over those users."""
    return _feature_table(dims.user_tip_counts(spark, data_dir), "user_id", F.col("tip_count"))


def business_stars_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: stars and the scaled value."""
    return _feature_table(dims.businesses(spark, data_dir), "business_id", F.col("stars"))


def business_review_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: declared review_count and the scaled value."""
    return _feature_table(dims.businesses(spark, data_dir), "business_id", F.col("review_count"))


def business_hours_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: days listed in its opening hours (0 if unknown), scaled."""
    return _feature_table(dims.businesses(spark, data_dir), "business_id", F.col("hours_count"))


def business_photo_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: photo rows (0 if none), scaled over all businesses."""
    df = attach_counts(dims.businesses(spark, data_dir).select("business_id"),
                       dims.photo_counts(spark, data_dir), "business_id", "photo_count")
    return _feature_table(df, "business_id", F.col("photo_count"))


def business_tip_count_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: tip rows about it (0 if none), scaled over all businesses."""
    df = attach_counts(dims.businesses(spark, data_dir).select("business_id"),
                       dims.business_tip_counts(spark, data_dir), "business_id", "tip_count")
    return _feature_table(df, "business_id", F.col("tip_count"))


def business_checkin_slots_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: keys of its check-in time map (0 if none), scaled."""
    df = attach_counts(dims.businesses(spark, data_dir).select("business_id"),
                       dims.checkin_slots(spark, data_dir), "business_id", "checkin_slots")
    return _feature_table(df, "business_id", F.col("checkin_slots"))


def business_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of every distinct business_id in ascending byte order."""
    ids = dims.businesses(spark, data_dir).select("business_id")
    return sequential_index(ids, order_by=["business_id"], index_col="idx")


def _id_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """business_id and raw = idx / largest idx (0.0 with a single business)."""
    indexed = business_id_index(spark, data_dir)
    last = indexed.agg(F.max("idx")).first()[0]
    raw = (F.col("idx") / F.lit(float(last))) if last else F.lit(0.0)
    return indexed.select("business_id", raw.cast("double").alias("raw"))


def business_id_position_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: its position in id order divided by the last position, scaled."""
    return _feature_table(_id_positions(spark, data_dir), "business_id", F.col("raw"))


# ----------------------------------------------------------- whole dimensions

def business_feature_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business with all raw business features."""
    return dims.business_dimension(spark, data_dir)


def user_feature_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reviewer with all raw user features (tip_count NULL without a review)."""
    return dims.user_dimension(spark, data_dir)


def _stacked_ranges(df: DataFrame, features: list[tuple[str, str]]) -> DataFrame:
    """feature, min, max, spread of each column in one global aggregation."""
    aggs = []
    for i, (_, c) in enumerate(features):
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                 F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(label).alias("feature"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"))
                     for i, (label, _) in enumerate(features)])
    out = stats.select(F.inline(rows))
    return out.withColumn("spread", F.col("max") - F.col("min"))


def business_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and spread of every raw business feature over all businesses."""
    return _stacked_ranges(dims.business_dimension(spark, data_dir),
                           [(f, f) for f in dims.BUSINESS_FEATURES])


def user_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and spread of every raw user feature over its scaling domain."""
    profile = _stacked_ranges(dims.reviewers(spark, data_dir),
                              [(f, f) for f in dims.USER_FEATURES])
    tips = _stacked_ranges(dims.user_tip_counts(spark, data_dir), [("tip_count", "tip_count")])
    return profile.unionByName(tips)


# -------------------------------------------------------- scaled dimensions

@dataclass
class ScaledDimensions:
    """Scaled business and user feature tables plus the statistics behind them."""

    business: DataFrame          # business_id, f2, f3, f4, f8, f10, f11
    business_rows: int
    business_ranges: Ranges
    users: DataFrame             # user_id, f1, f5, f6, f7, f9 (NULL without a review)
    user_rows: int
    user_ranges: Ranges
    review_users: DataFrame      # user_id, f9 for every user occurring in reviews
    tip_ranges: Ranges

    def stats(self) -> dict:
        """Everything needed to rebuild the scaling elsewhere (JSON-friendly)."""
        return {"business": self.business_ranges.as_dict(), "user": self.user_ranges.as_dict(),
                "tips": self.tip_ranges.as_dict()}


def scaled_dimensions(spark: SparkSession, data_dir: str, materialize: bool = True,
                      business_only: bool = False,
                      fitted: dict[str, Ranges] | None = None) -> ScaledDimensions:
    """Build, fit and scale both dimensions.

    With ``materialize`` each raw dimension is written once into the shared
    work folder, its statistics observed during that same write, and the
    later joins read the files instead of re-aggregating the activity
    tables.  ``fitted`` (keys business, user, tips) reuses saved statistics
    instead of fitting.
    """
    def keep_and_fit(name, df, columns):
        """The dimension (written once when materializing) and its statistics."""
        if fitted:
            return (checkpointed(df) if materialize else df), fitted[name]
        if materialize:
            return materialize_with_ranges(df, columns, f"dimension-{name}")
        return df, fit_ranges(df, columns)

    if business_only:
        biz, b_ranges = keep_and_fit("business", dims.businesses(spark, data_dir),
                                     ["stars", "review_count", "hours_count"])
        business = biz.select(
            "business_id",
            scaled("stars", b_ranges).alias("f2"),
            scaled("review_count", b_ranges).alias("f3"))
        return ScaledDimensions(business, b_ranges.rows, b_ranges, None, 0, None, None, None)

    biz, b_ranges = keep_and_fit("business", dims.business_dimension(spark, data_dir),
                                 dims.BUSINESS_FEATURES)
    business = biz.select(
        "business_id",
        *[scaled(src, b_ranges).alias(out) for out, src in BUSINESS_SCALED.items()],
        scaled("hours_count", b_ranges).alias("f11"))

    profiles, u_ranges = keep_and_fit("user", dims.reviewers(spark, data_dir),
                                      dims.USER_FEATURES)
    tips, t_ranges = keep_and_fit("tips", dims.user_tip_counts(spark, data_dir), ["tip_count"])
    review_users = tips.select("user_id", scaled("tip_count", t_ranges).alias("f9"))
    users = profiles.select(
        "user_id", *[scaled(src, u_ranges).alias(out) for out, src in USER_SCALED.items()]
    ).join(review_users, "user_id", "left")
    return ScaledDimensions(business, b_ranges.rows, b_ranges, users, u_ranges.rows, u_ranges,
                            review_users, t_ranges)


# ----------------------------------------------------------------- pair rows

def attach_pair_features(pairs: DataFrame, sd: ScaledDimensions, extra: list[str] | None = None,
                         count_on: DataFrame | None = None) -> DataFrame:
    """Pair lines with f1..f10 (and ``extra`` business columns); fails on a miss.

    Should a dimension be too large to broadcast, both lookups count their hot keys
    on the raw lines, not on rows that the lookup before has joined.  A stream
    can't be counted; ``count_on`` gives stored lines that stand for it.
    """
    counted = pairs if count_on is None else count_on
    joined = lookup_join(pairs, sd.users, "user_id", sd.user_rows, missing_message="unknown user",
                         count_on=counted)
    joined = joined.withColumn(
        "f9", fail_if(F.col("f9").isNull(),
                      F.concat(F.lit("user without a review: "), F.col("user_id")), F.col("f9")))
    business = sd.business.select("business_id", *BUSINESS_SCALED, *(extra or []))
    return lookup_join(joined, business, "business_id", sd.business_rows, missing_message="unknown business",
                       count_on=counted)


def pair_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled ten-feature row for every rating pair line of both splits."""
    sd = scaled_dimensions(spark, data_dir)
    rows = attach_pair_features(pair_lines(spark, data_dir), sd)
    return rows.select("user_id", "business_id", "split", *PAIR_FEATURES)


def business_pair_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled business stars (f2) and review count (f3) for every pair line."""
    sd = scaled_dimensions(spark, data_dir, business_only=True)
    rows = lookup_join(pair_lines(spark, data_dir), sd.business, "business_id", sd.business_rows,
                       missing_message="unknown business")
    return rows.select("user_id", "business_id", "split", "f2", "f3")


def _domain_means(df: DataFrame, columns: list[str]) -> dict[str, float]:
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def pair_feature_rows_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair feature rows where unknown entities get the mean scaled value.

    Known users and businesses keep their own values; each missing feature
    takes the mean of its scaled values over its domain, and ``cold`` marks
    every line with at least one imputed feature.  No line fails.
    """
    rows = cold_start_rows(pair_lines(spark, data_dir), scaled_dimensions(spark, data_dir))
    return rows.select("user_id", "business_id", "split", *PAIR_FEATURES, "cold")


def cold_start_rows(lines: DataFrame, sd: ScaledDimensions) -> DataFrame:
    """``lines`` plus f1..f10, imputing domain means for unknown entities, and ``cold``."""
    means = _domain_means(sd.business, list(BUSINESS_SCALED))
    means.update(_domain_means(sd.users.drop("f9"), list(USER_SCALED)))
    means.update(_domain_means(sd.review_users, ["f9"]))
    rows = lookup_join(lines, sd.users, "user_id", sd.user_rows, found_column="__user_known")
    rows = lookup_join(rows, sd.business.select("business_id", *BUSINESS_SCALED),
                       "business_id", sd.business_rows, found_column="__biz_known")
    cold = F.lit(False)
    out = []
    for f in PAIR_FEATURES:
        cold = cold | F.col(f).isNull()
        out.append(F.coalesce(F.col(f), F.lit(means[f])).alias(f))
    return rows.select(*lines.columns, *out, cold.alias("cold"))


def extended_pair_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """f1..f10 plus f11 (hours count), f12 (id position) and f13 (rating variance)."""
    from ratewise.plans.aggregates import user_rating_variance
    sd = scaled_dimensions(spark, data_dir)
    positions = business_id_position_feature(spark, data_dir).select(
        "business_id", F.col("scaled").alias("f12"))
    business = sd.business.join(positions, "business_id", "left")
    sd = ScaledDimensions(business, sd.business_rows, sd.business_ranges, sd.users, sd.user_rows,
                          sd.user_ranges, sd.review_users, sd.tip_ranges)
    variance, v_ranges = materialize_with_ranges(
        user_rating_variance(spark, data_dir).select("user_id", "variance"), ["variance"],
        "dimension-variance")
    variance = variance.select("user_id", scaled("variance", v_ranges).alias("f13"))
    rows = attach_pair_features(pair_lines(spark, data_dir), sd, extra=["f11", "f12"])
    rows = lookup_join(rows, variance, "user_id", v_ranges.rows)
    return rows.select("user_id", "business_id", "split", *PAIR_FEATURES, "f11", "f12", "f13")


def business_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: the scaled business features f2, f3, f4, f8, f10."""
    sd = scaled_dimensions(spark, data_dir, materialize=False)
    return sd.business.select("business_id", *BUSINESS_SCALED)


def user_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: f1, f5, f6, f7 and f9 (NULL for a reviewer without a review)."""
    sd = scaled_dimensions(spark, data_dir, materialize=False)
    return sd.users.select("user_id", "f1", "f5", "f6", "f7", "f9")
