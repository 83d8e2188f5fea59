"""Ingest jobs: read raw records with a declared schema, check, deduplicate, write.

Each ``load_<table>`` returns the cleaned table; ``ingest`` also writes it
(Parquet, replacing earlier output).  Keyed tables (businesses, reviewers,
reviews, check-ins) collapse re-delivered copies to one row per key; tips
have no id and photos are unique, so both are kept as delivered.  Values are
never trimmed, case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.sources import schemas
from ratewise.sources.sinks import replace_output
from ratewise.sources.tables import checked, collapse_copies_wide, read_table


def clean_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """All columns of table ``name``, required fields checked, copies collapsed."""
    df = checked(read_table(spark, data_dir, name, fmt), name)
    key = schemas.RECORD_KEY.get(name)
    return collapse_copies_wide(df, key) if key else df


def ingest(spark: SparkSession, data_dir: str, name: str, out_path: str,
           fmt: str = "parquet") -> DataFrame:
    """Clean table ``name`` and write it to ``out_path``; a previous run's table moves aside."""
    replace_output(spark, out_path, clean_table(spark, data_dir, name, fmt).write.parquet)
    return spark.read.schema(schemas.TABLES[name]).parquet(out_path)


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records, one per business_id."""
    return clean_table(spark, data_dir, "businesses")


def load_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer profiles, one per user_id; yelping_since and friends stay raw text."""
    return clean_table(spark, data_dir, "reviewers")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, one per review_id, late ones and repeat reviews of a business kept."""
    return clean_table(spark, data_dir, "reviews")


def load_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as delivered (no id, so identical rows are all kept)."""
    return clean_table(spark, data_dir, "tips")


def load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo metadata as delivered."""
    return clean_table(spark, data_dir, "photos")


def load_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in records, one per business_id; maps kept as they are (never summed)."""
    return clean_table(spark, data_dir, "checkins")
