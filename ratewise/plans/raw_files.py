"""The main job from raw files: JSON records, a rated training file and a file of pairs to score."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.columns import format_double
from ratewise.plans.predict import mlp_scores, ten_feature_rows
from ratewise.session import new_run_dir
from ratewise.sources import schemas
from ratewise.sources.sinks import write_predictions
from ratewise.sources.tables import checked
from ratewise.sources.text import parse_rating_lines, stored_lines

RECORD_FILES = {
    "businesses": "business.json",
    "reviewers": "user.json",
    "reviews": "review_train.json",
    "photos": "photo.json",
    "tips": "tip.json",
    "checkins": "checkin.json",
}
TRAINING_FILE = "train.csv"
SCORE_FILE = "score.csv"
# Fields that features use although a record may lack them.
OPTIONAL = ("hours", "time")


def parse_records(lines: DataFrame, name: str) -> DataFrame:
    """Records of table ``name`` from JSON objects, one per line, in ``value``.

    The fields that features need are read by their declared types, in any order, and
    others are passed over.  A malformed object or a missing required field fails the job.
    """
    wanted = [f for f in schemas.TABLES[name] if f.name in schemas.REQUIRED[name] + OPTIONAL]
    record = F.from_json("value", T.StructType(wanted), {"mode": "FAILFAST"})
    return checked(lines.select(record.alias("record")).select("record.*"), name)


def predict_from_lines(spark: SparkSession, lines: Callable[[str], DataFrame], score: DataFrame) -> DataFrame:
    """Predict the pairs in the lines of ``score``; ``lines`` gives the ``value`` lines of a named file.

    The records are parsed once, into tables in the shared work folder, and the
    main job runs on these.
    """
    folder = new_run_dir(spark, "raw-tables")
    for name, file in RECORD_FILES.items():
        parse_records(lines(file), name).write.parquet(f"{folder}/{name}.parquet")
    rated = parse_rating_lines(lines(TRAINING_FILE), "train")
    rated.withColumn("stars", format_double("stars")).write.parquet(f"{folder}/rating_pairs.parquet")
    pairs = parse_rating_lines(score, "val", rated=False)
    return mlp_scores(ten_feature_rows(spark, folder, pairs)).select("user_id", "business_id", "prediction")


def predict_raw_files(spark: SparkSession, input_dir: str, score_path: str, output_path: str) -> None:
    """Predict every pair of ``score_path`` from the files in ``input_dir``, and write the predictions."""
    predictions = predict_from_lines(
        spark, lambda file: spark.read.text(f"{input_dir.rstrip('/')}/{file}"), spark.read.text(score_path))
    write_predictions(predictions, output_path)


def predict_unrated_pair_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job where the lines of all files are stored in the table ``file_lines``."""
    return predict_from_lines(
        spark, lambda file: stored_lines(spark, data_dir, file), stored_lines(spark, data_dir, SCORE_FILE))
