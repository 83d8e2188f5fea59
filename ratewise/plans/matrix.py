"""Precomputed feature and label files: parsing and positional alignment.

Four text files hold a training and a test matrix: ``train_x``/``test_x``
lines of comma-separated features (a line may be wrapped in single quotes
and may carry extra fields, which are ignored) and ``train_y``/``test_y``
lines of one label.  The k-th x line of a set goes with its k-th y line, k
being the line's rank by line number within its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import parse_double, split_fields, strip_quotes
from ratewise.operators.indexing import sequential_index
from ratewise.sources.text import matrix_source, stored_lines

WIDTH = 10
SETS = {"train": ("train_x", "train_y"), "test": ("test_x", "test_y")}


def _number(x):
    return parse_double(x, "number")


def parse_feature_line(value, width: int = WIDTH):
    """Quotes at both ends removed, first ``width`` comma-separated doubles."""
    fields = split_fields(strip_quotes(value), ",")
    short = F.size(fields) < width
    parsed = F.transform(F.slice(fields, 1, width), _number)
    return F.when(short, F.raise_error(F.concat(F.lit(f"feature line with fewer than {width} fields: "),
                                                F.coalesce(value, F.lit("NULL"))))).otherwise(parsed)


def parse_label_line(value):
    """One decimal label per line."""
    return _number(value)


def feature_lines(spark: SparkSession, data_dir: str, sources=("train_x", "test_x")) -> DataFrame:
    raw = matrix_source(spark, data_dir, list(sources))
    return raw.select("source", "line_no", parse_feature_line(F.col("value")).alias("features"))


def label_lines(spark: SparkSession, data_dir: str, sources=("train_y", "test_y")) -> DataFrame:
    raw = matrix_source(spark, data_dir, list(sources))
    return raw.select("source", "line_no", parse_label_line(F.col("value")).alias("label"))


def read_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of train_x and test_x: source, line_no, features (ten doubles)."""
    return feature_lines(spark, data_dir)


def read_matrix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows of train_y and test_y: source, line_no, label."""
    return label_lines(spark, data_dir)


def aligned(spark: SparkSession, data_dir: str, sets=("train", "test")) -> DataFrame:
    """set, position, features, label; fails when an x file and its y file differ in length."""
    sources = [s for name in sets for s in SETS[name]]
    counts = {r["source"]: r["count"] for r in
              matrix_source(spark, data_dir, sources).groupBy("source").count().collect()}
    for name in sets:
        x, y = SETS[name]
        if counts.get(x, 0) != counts.get(y, 0):
            raise ValueError(f"{name} set: {counts.get(x, 0)} feature lines but "
                             f"{counts.get(y, 0)} label lines")
    set_of = F.when(F.col("source").endswith("_x") | F.col("source").endswith("_y"),
                    F.regexp_extract("source", "^(.*)_[xy]$", 1))
    xs = sequential_index(feature_lines(spark, data_dir, [SETS[s][0] for s in sets]),
                          order_by=["line_no"], partition_by=["source"], index_col="position")
    ys = sequential_index(label_lines(spark, data_dir, [SETS[s][1] for s in sets]),
                          order_by=["line_no"], partition_by=["source"], index_col="position")
    xs = xs.select(set_of.alias("set"), "position", "features")
    ys = ys.select(set_of.alias("set"), "position", "label")
    return xs.join(ys, ["set", "position"], "inner")


def rated_test_lines(spark: SparkSession, data_dir: str, file: str = "matrix_val.csv") -> DataFrame:
    """position, features, label: the test feature lines with the ratings of a rating file, by position.

    Header lines anywhere in the rating file don't count; different numbers of lines or a rating
    that is missing or no number fail the job.
    """
    xs = sequential_index(feature_lines(spark, data_dir, ["test_x"]), order_by=["line_no"], index_col="position")
    fields = split_fields("value", ",")
    rated = stored_lines(spark, data_dir, file).where(~F.get(fields, F.lit(0)).eqNullSafe(F.lit("user_id")))
    ys = sequential_index(rated.select("line_no", _number(F.get(fields, F.lit(2))).alias("label")),
                          order_by=["line_no"], index_col="position")
    nx, ny = xs.count(), ys.count()
    if nx != ny:
        raise ValueError(f"{nx} test feature lines but {ny} ratings in {file}")
    return xs.select("position", "features").join(ys.select("position", "label"), "position")


def align_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature line paired with the label line at the same position of its set."""
    return aligned(spark, data_dir).select("set", "position", "features", "label")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (or folder of files) with their 0-based position.

    Positions follow file order: files by path, then splits by their start
    offset, then lines in the order a split yields them.  Numbering is done
    with range-partitioned offsets, not a single-task window.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"))
    indexed = sequential_index(lines, order_by=["__file", "__block", "__seq"], index_col="position")
    return indexed.select("position", "value")


def read_matrix_files(spark: SparkSession, features_path: str, labels_path: str,
                      width: int = WIDTH) -> DataFrame:
    """position, features, label from a feature text file and its label text file.

    Line k of one file goes with line k of the other; different line counts
    fail the job.
    """
    xs = numbered_lines(spark, features_path)
    ys = numbered_lines(spark, labels_path)
    nx, ny = xs.count(), ys.count()
    if nx != ny:
        raise ValueError(f"{nx} feature lines but {ny} label lines")
    return (xs.select("position", parse_feature_line(F.col("value"), width).alias("features"))
              .join(ys.select("position", parse_label_line(F.col("value")).alias("label")),
                    "position", "inner"))
