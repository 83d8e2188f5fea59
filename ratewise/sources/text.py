"""Line-oriented inputs: rating-pair files, precomputed matrix lines, text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import parse_double, required, split_fields
from ratewise.sources.tables import checked, read_table

HEADER_FIELD = "user_id"


def drop_header_lines(df: DataFrame, column: str = "user_id") -> DataFrame:
    """Drop every header line, wherever it sits: its first field is exactly 'user_id'.

    Rating exports are concatenated, so header lines also occur mid-file.  A
    NULL first field is not a header and is kept (the required-field check
    then fails on it).
    """
    return df.where(~F.col(column).eqNullSafe(F.lit(HEADER_FIELD)))


def parse_pair_lines(raw: DataFrame) -> DataFrame:
    """Header-free pair lines with the rating text parsed as a double."""
    lines = checked(drop_header_lines(raw), "rating_pairs")
    return lines.select(
        "user_id", "business_id",
        parse_double("stars", "rating").alias("stars"),
        "split")


def pair_lines(spark: SparkSession, data_dir: str, split: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Rating pair lines of the training and validation files, repeats kept.

    Columns: user_id, business_id, stars (double), split.  With ``split``
    only the lines of that file are returned; the filter reaches the scan.
    """
    raw = read_table(spark, data_dir, "rating_pairs", fmt)
    if split is not None:
        raw = raw.where(F.col("split") == F.lit(split))
    return parse_pair_lines(raw)


def parse_rating_lines(lines: DataFrame, split: str, rated: bool = True) -> DataFrame:
    """Pair lines from the ``value`` of rating-file lines (user_id,business_id,stars).

    Fields are split at commas, quotes being ordinary characters; header lines
    are dropped by value anywhere in the file.  A file that is only scored may
    lack the rating or leave it empty; with ``rated`` false whatever stands in its place
    is ignored, as are fields after the third.
    """
    fields = split_fields("value", ",")
    raw = lines.where("value <> ''").select(*[
        F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(name)
        for i, name in enumerate(("user_id", "business_id", "stars"))])
    raw = drop_header_lines(raw)
    stars = F.when(F.col("stars").isNull(), F.lit(None).cast("double")).otherwise(parse_double("stars", "rating"))
    return raw.select(
        required("user_id", "rating file: user_id is missing").alias("user_id"),
        required("business_id", "rating file: business_id is missing").alias("business_id"),
        (stars if rated else F.lit(None).cast("double")).alias("stars"),
        F.lit(split).alias("split"))


def read_rating_file(spark: SparkSession, path: str, split: str) -> DataFrame:
    """The pair lines of a rating CSV file (see ``parse_rating_lines``)."""
    return parse_rating_lines(spark.read.text(path), split)


def stored_lines(spark: SparkSession, data_dir: str, file: str) -> DataFrame:
    """``line_no, value`` of one file of the ``file_lines`` table; the scan reads no other file's lines."""
    lines = read_table(spark, data_dir, "file_lines").where(F.col("file") == file)
    return checked(lines, "file_lines").select("line_no", "value")


def matrix_source(spark: SparkSession, data_dir: str, sources: list[str],
                  fmt: str = "parquet") -> DataFrame:
    """Raw precomputed-matrix lines of the given sources (train_x, test_y, ...)."""
    raw = read_table(spark, data_dir, "matrix_lines", fmt)
    raw = raw.where(F.col("source").isin(sources))
    return checked(raw.select("source", "line_no", "value"), "matrix_lines")
