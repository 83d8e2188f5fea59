"""Declared schemas of every input table.  Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()

BUSINESSES = T.StructType([
    T.StructField("business_id", _S),
    T.StructField("name", _S),
    T.StructField("address", _S),
    T.StructField("city", _S),
    T.StructField("state", _S),
    T.StructField("postal_code", _S),
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
    T.StructField("stars", _D),
    T.StructField("review_count", _L),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.MapType(_S, _S, True)),
    T.StructField("categories", _S),
    T.StructField("hours", T.MapType(_S, _S, True)),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("name", _S),
    T.StructField("review_count", _L),
    T.StructField("yelping_since", _S),
    T.StructField("useful", _L),
    T.StructField("funny", _L),
    T.StructField("cool", _L),
    T.StructField("elite", _S),
    T.StructField("friends", _S),
    T.StructField("fans", _L),
    T.StructField("average_stars", _D),
    T.StructField("compliment_hot", _L),
    T.StructField("compliment_note", _L),
])

REVIEWS = T.StructType([
    T.StructField("review_id", _S),
    T.StructField("user_id", _S),
    T.StructField("business_id", _S),
    T.StructField("stars", _D),
    T.StructField("useful", _L),
    T.StructField("funny", _L),
    T.StructField("cool", _L),
    T.StructField("text", _S),
    T.StructField("date", T.TimestampType()),
])

TIPS = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("business_id", _S),
    T.StructField("text", _S),
    T.StructField("date", T.TimestampType()),
    T.StructField("compliment_count", _L),
])

PHOTOS = T.StructType([
    T.StructField("photo_id", _S),
    T.StructField("business_id", _S),
    T.StructField("caption", _S),
    T.StructField("label", _S),
])

CHECKINS = T.StructType([
    T.StructField("business_id", _S),
    T.StructField("time", T.MapType(_S, _L, True)),
])

# Raw lines of the training and validation rating files.  The rating stays
# text here: header lines carry the word 'stars' in that column.
RATING_PAIRS = T.StructType([
    T.StructField("user_id", _S),
    T.StructField("business_id", _S),
    T.StructField("stars", _S),
    T.StructField("split", _S),
])

# Raw lines of the precomputed feature and label files.
MATRIX_LINES = T.StructType([
    T.StructField("line_id", _L),
    T.StructField("source", _S),
    T.StructField("line_no", _L),
    T.StructField("value", _S),
])

# Lines of several raw text files, stored in one table.
FILE_LINES = T.StructType([
    T.StructField("line_id", _L),
    T.StructField("file", _S),
    T.StructField("line_no", _L),
    T.StructField("value", _S),
])

# Saved dense networks, one row per unit with a weight for each of its inputs.
NETWORK_WEIGHTS = T.StructType([
    T.StructField("unit_id", _L),
    T.StructField("network", _L),
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("bias", _D),
    T.StructField("weights", T.ArrayType(_D)),
])

TABLES: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "tips": TIPS,
    "photos": PHOTOS,
    "checkins": CHECKINS,
    "rating_pairs": RATING_PAIRS,
    "matrix_lines": MATRIX_LINES,
    "file_lines": FILE_LINES,
    "network_weights": NETWORK_WEIGHTS,
}

# Fields without which a record cannot be used; a NULL fails the job.
REQUIRED: dict[str, tuple[str, ...]] = {
    "businesses": ("business_id", "stars", "review_count"),
    "reviewers": ("user_id", "average_stars", "review_count", "useful", "funny",
                  "cool", "yelping_since"),
    "reviews": ("review_id", "user_id", "business_id", "stars"),
    "tips": ("user_id", "business_id"),
    "photos": ("business_id",),
    "checkins": ("business_id",),
    "rating_pairs": ("user_id", "business_id", "stars", "split"),
    "matrix_lines": ("source", "line_no", "value"),
    "file_lines": ("file", "line_no", "value"),
    "network_weights": ("network", "layer", "unit", "bias", "weights"),
}

# The key that identifies a record; rows equal in it are delivered copies.
RECORD_KEY: dict[str, str] = {
    "businesses": "business_id",
    "reviewers": "user_id",
    "reviews": "review_id",
    "checkins": "business_id",
}
