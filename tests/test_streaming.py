"""Streaming jobs: final results equal the batch aggregates, across stops and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, rows_of_spark, sf_dir
from ratewise.plans.aggregates import review_word_count
from ratewise.sources.tables import read_table
from ratewise.streaming import jobs
from ratewise.streaming import jobs_sql
from ratewise.streaming.common import StreamRun

CASES = [
    (jobs.streaming_business_review_stats, jobs_sql.STREAMING_BUSINESS_REVIEW_STATS),
    (jobs.streaming_daily_review_counts, jobs_sql.STREAMING_DAILY_REVIEW_COUNTS),
    (jobs.streaming_business_tip_counts, jobs_sql.STREAMING_BUSINESS_TIP_COUNTS),
    (jobs.streaming_review_word_count, jobs_sql.STREAMING_REVIEW_WORD_COUNT),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, duck, job, sql):
    assert_same_rows(job(spark, sf_dir()), duck, sql)


def test_resume_after_stop_counts_each_review_once(spark):
    """Files arrive in three deliveries in file order; copies span deliveries."""
    reviews = read_table(spark, sf_dir("0.001"), "reviews")
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    positioned = reviews.coalesce(1).withColumn("pos", F.monotonically_increasing_id())
    n = positioned.count()
    parts = [positioned.where((F.col("pos") >= n * k // 3) & (F.col("pos") < n * (k + 1) // 3))
             .drop("pos") for k in range(3)]
    # Re-deliver the tail of the second delivery inside the third one.
    parts[2] = parts[2].unionByName(
        positioned.where(F.col("pos") >= 2 * n // 3 - 25).where(F.col("pos") < 2 * n // 3).drop("pos"))
    run = StreamRun(f"{source}-cp", f"{source}-table")
    parts[0].write.parquet(f"{source}/d0")
    first = jobs.run_job(spark, "business_review_stats", f"{source}/*", run)
    assert first.count() > 0
    parts[1].write.parquet(f"{source}/d1")
    parts[2].write.parquet(f"{source}/d2")
    final = jobs.run_job(spark, "business_review_stats", f"{source}/*", run,
                         max_files_per_trigger=1)
    expected = (reviews.dropDuplicates(["review_id"]).groupBy("business_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
    got = {r.business_id: (r.reviews, round(r.mean_stars, 9)) for r in final.collect()}
    want = {r.business_id: (r.reviews, round(r.mean_stars, 9)) for r in expected.collect()}
    assert got == want


def test_word_count_stream_equals_batch(spark):
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    reviews = read_table(spark, sf_dir("0.001"), "reviews")
    reviews.repartition(3).write.parquet(f"{source}/d0")
    run = StreamRun(f"{source}-cp", f"{source}-table")
    streamed = jobs.run_job(spark, "review_word_count", f"{source}/*", run, max_files_per_trigger=1)
    assert rows_of_spark(streamed) == rows_of_spark(review_word_count(spark, sf_dir("0.001")))


def test_pair_scoring_stream_scores_each_line_once(spark):
    """Validation lines arrive in two deliveries, with a header line in each."""
    import os
    from ratewise.plans.predict import fit_ten_feature_model
    from ratewise.session import new_run_dir
    from ratewise.streaming.common import read_stream, run_to_end, all_rows
    data = sf_dir("0.001")
    model_path = new_run_dir(spark, "test-model")
    fit_ten_feature_model(spark, data, model_path)
    pairs = read_table(spark, data, "rating_pairs")
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    header = spark.createDataFrame([("user_id", "business_id", "stars", "val")], pairs.schema)
    halves = pairs.randomSplit([1.0, 1.0], seed=3)
    run = StreamRun(f"{source}-cp", f"{source}-table")
    for i, half in enumerate(halves):
        half.unionByName(header).write.parquet(os.path.join(source, f"d{i}"))
        stream = read_stream(spark, f"{source}/*", "rating_pairs")
        run_to_end(jobs.pair_scoring_stream(spark, data, stream, model_path), run, "append")
    scored = all_rows(spark, run.table, jobs.PAIR_SCORES)
    val = pairs.where("split = 'val' AND user_id <> 'user_id'")
    assert scored.count() == val.count()
    assert sorted((r.user_id, r.business_id) for r in scored.collect()) == \
        sorted((r.user_id, r.business_id) for r in val.collect())


def test_snapshots_bound_what_readers_scan_and_keep_results(spark):
    """Five deliveries, a snapshot every two batches, one copy across deliveries."""
    import glob
    reviews = read_table(spark, sf_dir("0.001"), "reviews")
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    positioned = reviews.coalesce(1).withColumn("pos", F.monotonically_increasing_id())
    n = positioned.count()
    run = StreamRun(f"{source}-cp", f"{source}-table")
    for k in range(5):
        part = positioned.where((F.col("pos") >= n * k // 5) & (F.col("pos") < n * (k + 1) // 5))
        part.drop("pos").write.parquet(f"{source}/d{k}")
    final = jobs.run_job(spark, "business_review_stats", f"{source}/*", run,
                         max_files_per_trigger=1, snapshot_every=2)
    assert glob.glob(f"{source}-table_snapshots/upto=*")
    assert glob.glob(f"{source}-table_snapshots_done/upto=*")
    expected = (reviews.dropDuplicates(["review_id"]).groupBy("business_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))
    got = {r.business_id: (r.reviews, round(r.mean_stars, 9)) for r in final.collect()}
    want = {r.business_id: (r.reviews, round(r.mean_stars, 9)) for r in expected.collect()}
    assert got == want


def test_tables_stored_as_folders_of_part_files(spark):
    from ratewise.plans.aggregates import review_word_count
    folder = tempfile.mkdtemp(prefix="run-dir-", dir="/tmp")
    read_table(spark, sf_dir("0.001"), "reviews").repartition(3) \
        .write.parquet(f"{folder}/reviews.parquet")
    batch = rows_of_spark(review_word_count(spark, folder))
    assert batch == rows_of_spark(review_word_count(spark, sf_dir("0.001")))
    assert rows_of_spark(jobs.streaming_review_word_count(spark, folder)) == batch


def test_reviews_years_older_in_a_later_delivery_count(spark):
    """Made-up reviews: a backfill five years older, with copies of itself and of the first delivery."""
    source = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    schema = read_table(spark, sf_dir("0.001"), "reviews").schema

    def reviews(first, year):
        rows = spark.range(first, first + 10).select(
            F.concat(F.lit("r"), "id").alias("review_id"), F.lit("u").alias("user_id"),
            F.lit("b").alias("business_id"), F.lit(4.0).alias("stars"),
            F.make_timestamp(F.lit(year), F.lit(6), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("date"))
        return rows.select(*[F.col(f.name) if f.name in rows.columns else
                             F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    run = StreamRun(f"{source}-cp", f"{source}-table")
    reviews(0, 2021).write.parquet(f"{source}/d0")
    jobs.run_job(spark, "business_review_stats", f"{source}/*", run)
    old = reviews(10, 2016)
    old.union(old.limit(3)).union(reviews(0, 2021).limit(4)).write.parquet(f"{source}/d1")
    final = jobs.run_job(spark, "business_review_stats", f"{source}/*", run)
    assert [(r.business_id, r.reviews) for r in final.collect()] == [("b", 20)]
