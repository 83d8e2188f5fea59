"""Incremental versions of the review, tip and scoring jobs.

Each ``*_stream`` function builds the streaming plan from a source stream;
each job function runs it over a table folder with a checkpoint, and the
``(spark, data_dir)`` entry points run a fresh job over the whole table and
return the final result table.

Re-delivered reviews are dropped by review_id, however late they come: a
backfill may bring reviews years older than the newest one.  The ids of all
reviews seen are kept as state, spread over the partitions and held in
RocksDB; aggregations are keyed by business or day, which are bounded, and
emit only changed keys per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import required
from ratewise.functions.tokens import exploded_tokens
from ratewise.streaming.common import (DEFAULT_SNAPSHOT_EVERY, StreamRun, all_rows, latest_rows,
                                       read_stream, run_to_end, stream_path)

BUSINESS_REVIEW_STATS = "business_id string, reviews bigint, mean_stars double"
DAILY_REVIEW_COUNTS = "day date, reviews bigint, mean_stars double"
BUSINESS_TIP_COUNTS = "business_id string, tips bigint, last_tip timestamp"
WORD_COUNTS = "word string, n bigint"
PAIR_SCORES = "user_id string, business_id string, prediction double"


def distinct_review_stream(reviews: DataFrame) -> DataFrame:
    """Reviews with re-delivered copies (same review_id) dropped across batches."""
    checked = reviews.select(
        required("review_id", "reviews: required field review_id is NULL").alias("review_id"),
        required("business_id", "reviews: required field business_id is NULL").alias("business_id"),
        required("stars", "reviews: required field stars is NULL").alias("stars"),
        "date")
    return checked.dropDuplicates(["review_id"])


def business_review_stats_stream(reviews: DataFrame) -> DataFrame:
    """Per business: distinct reviews so far and their mean stars."""
    return (distinct_review_stream(reviews).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))


def daily_review_counts_stream(reviews: DataFrame) -> DataFrame:
    """Per UTC calendar day of the review date: distinct reviews and mean stars."""
    # The UTC day from epoch microseconds, whatever the session time zone.
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros("date") / F.lit(86_400_000_000)).cast("int"))
    return (distinct_review_stream(reviews)
            .groupBy(utc_day.alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))


def business_tip_counts_stream(tips: DataFrame) -> DataFrame:
    """Per business: every delivered tip row counted, and the latest tip date."""
    checked = tips.select(required("business_id", "tips: required field business_id is NULL")
                          .alias("business_id"), "date")
    return checked.groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"),
                                              F.max("date").alias("last_tip"))


def review_word_count_stream(reviews: DataFrame) -> DataFrame:
    """Exact token counts of review text, every delivered row counted."""
    return (reviews.select(exploded_tokens("text", "word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


JOBS = {
    "business_review_stats": ("reviews", business_review_stats_stream, ["business_id"],
                              BUSINESS_REVIEW_STATS),
    "daily_review_counts": ("reviews", daily_review_counts_stream, ["day"], DAILY_REVIEW_COUNTS),
    "business_tip_counts": ("tips", business_tip_counts_stream, ["business_id"],
                            BUSINESS_TIP_COUNTS),
    "review_word_count": ("reviews", review_word_count_stream, ["word"], WORD_COUNTS),
}


def run_job(spark: SparkSession, name: str, source_path: str, run: StreamRun,
            max_files_per_trigger: int | None = None,
            snapshot_every: int | None = DEFAULT_SNAPSHOT_EVERY) -> DataFrame:
    """Run job ``name`` over what ``source_path`` holds now; return its current table.

    Calling it again with the same ``run`` resumes from the checkpoint and
    processes only files that arrived since.
    """
    table, build, keys, schema = JOBS[name]
    stream = read_stream(spark, source_path, table, max_files_per_trigger)
    run_to_end(build(stream), run, "update", keys=keys, schema=schema,
               snapshot_every=snapshot_every)
    return latest_rows(spark, run.table, keys, schema)


def _whole_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = JOBS[name][0]
    run = StreamRun.fresh(spark, f"stream-{name}")
    return run_job(spark, name, stream_path(data_dir, table), run)


def streaming_business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business review count and mean stars, maintained as reviews arrive."""
    return _whole_table(spark, data_dir, "business_review_stats")


def streaming_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day review count and mean stars, late reviews included."""
    return _whole_table(spark, data_dir, "daily_review_counts")


def streaming_business_tip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business tip count and latest tip, maintained as tips arrive."""
    return _whole_table(spark, data_dir, "business_tip_counts")


def streaming_review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of review text, maintained as reviews arrive."""
    return _whole_table(spark, data_dir, "review_word_count")


# ------------------------------------------------------------- pair scoring

def pair_scoring_stream(spark: SparkSession, data_dir: str, pairs: DataFrame, model_path: str
                        ) -> DataFrame:
    """Score arriving validation pair lines with a saved network and saved scaling.

    The static feature tables are rebuilt from the saved statistics (not
    refitted), so scores do not drift while the stream runs.
    """
    import json

    from ratewise.models.mlp import MLPModel
    from ratewise.operators.scaling import Ranges
    from ratewise.plans.features import PAIR_FEATURES, attach_pair_features, scaled_dimensions
    from ratewise.sources.text import pair_lines, parse_pair_lines

    model = MLPModel.load(spark, f"{model_path}/network")
    stats = json.loads(spark.read.parquet(f"{model_path}/scaling").first()["stats"])
    ranges = {k: Ranges.from_dict(v) for k, v in stats.items()}
    sd = scaled_dimensions(spark, data_dir, materialize=True, fitted=ranges)
    lines = parse_pair_lines(pairs).where(F.col("split") == "val")
    rows = attach_pair_features(lines, sd, count_on=pair_lines(spark, data_dir))
    scored = model.transform(rows.select("user_id", "business_id", *PAIR_FEATURES))
    return scored.select("user_id", "business_id", "prediction")


def streaming_pair_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the main network, then score validation lines as a stream."""
    from ratewise.plans.predict import fit_ten_feature_model
    from ratewise.session import new_run_dir

    model_path = new_run_dir(spark, "pair-model")
    fit_ten_feature_model(spark, data_dir, model_path)
    run = StreamRun.fresh(spark, "stream-pair-scoring")
    pairs = read_stream(spark, stream_path(data_dir, "rating_pairs"), "rating_pairs")
    run_to_end(pair_scoring_stream(spark, data_dir, pairs, model_path), run, "append")
    return all_rows(spark, run.table, PAIR_SCORES)
