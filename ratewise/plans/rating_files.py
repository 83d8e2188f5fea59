"""Training and validation rating files from review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import format_double
from ratewise.operators.joins import lookup_join
from ratewise.sources.sinks import write_lines
from ratewise.sources.tables import load

VALIDATION_ONE_IN = 5
SEED = 7
HEADER = "user_id,business_id,stars"


def split_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review of a known user and business, dealt to 'train' or 'val' by its pair.

    A seeded hash of user and business decides, so all reviews of a pair go to one
    file, and neither row order nor further copies change the split.
    """
    rows = load(spark, data_dir, "reviews", ["review_id", "user_id", "business_id", "stars"])
    for table, key in (("reviewers", "user_id"), ("businesses", "business_id")):
        known = load(spark, data_dir, table, [key])
        rows = lookup_join(rows, known, key, known.count(), found_column="known").where("known").drop("known")
    drawn = F.pmod(F.xxhash64(F.lit(SEED), "user_id", "business_id"), F.lit(VALIDATION_ONE_IN)) == 0
    return rows.select("review_id", "user_id", "business_id", "stars",
                       F.when(drawn, "val").otherwise("train").alias("split"))


def write_rating_files(rows: DataFrame, folder: str) -> None:
    """Write ``train.csv`` and ``val.csv`` in ``folder``, each one file that starts with a header line."""
    spark = rows.sparkSession
    for split in ("train", "val"):
        header = spark.range(0, 1, 1, numPartitions=1).select(F.lit(HEADER).alias("value"))
        lines = rows.where(F.col("split") == split).select(
            F.concat_ws(",", "user_id", "business_id", format_double("stars")).alias("value"))
        write_lines(header.union(lines), f"{folder.rstrip('/')}/{split}.csv", single_file=True)
