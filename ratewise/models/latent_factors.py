"""Latent factor model of ratings (after Koren, Bell and Volinsky, Computer 2009).

A rating is the mean of all, plus an offset of the user and one of the item, plus the
product of two short vectors that say what the user likes and what the item has.
Offsets are damped means of what is left of the ratings; the vectors are fitted to
the rest by Spark ML's alternating least squares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.indexing import sequential_index
from ratewise.operators.joins import lookup_join
from ratewise.session import checkpointed, work_dir

RANK = 8
PENALTY = 0.2
# An offset counts as if so many more ratings had none.
DAMPING = 5.0


@dataclass
class LatentFactors:
    """The fitted mean, and per user and item its offset and vector."""

    mean: float
    users: DataFrame
    items: DataFrame

    def transform(self, pairs: DataFrame) -> DataFrame:
        """``pairs(user_id, item)`` with a prediction; whoever was never rated adds nothing."""
        rows = lookup_join(pairs, self.users, "user_id", self.users.count())
        rows = lookup_join(rows, self.items, "item", self.items.count(), count_on=pairs)
        shared = F.aggregate(F.zip_with("likes", "has", lambda p, q: (p * q).cast("double")), F.lit(0.0),
                             lambda total, x: total + x)
        parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("user_offset"), F.col("item_offset"), shared)]
        return rows.withColumn("prediction", sum(parts, F.lit(self.mean))).select(*pairs.columns, "prediction")


def _offsets(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """The damped mean of what is ``left`` of each key's ratings, and a dense number for the key."""
    means = ratings.groupBy(key).agg((F.sum("left") / (F.count("*") + DAMPING)).alias(name))
    return checkpointed(sequential_index(means, [key], f"{key}_number"), name)


def fit_latent_factors(ratings: DataFrame, seed: int = 42) -> LatentFactors:
    """Fit to ``ratings(user_id, item, stars)``, each row counting."""
    work_dir(ratings.sparkSession)  # alternating least squares cuts its lineage by checkpoints
    mean = ratings.agg(F.avg("stars")).first()[0]
    if mean is None:
        raise ValueError("no training rows")
    left = ratings.select("user_id", "item", (F.col("stars") - mean).alias("left"))
    items = _offsets(left, "item", "item_offset")
    left = lookup_join(left, items, "item", items.count()).withColumn("left", F.col("left") - F.col("item_offset"))
    users = _offsets(left, "user_id", "user_offset")
    left = lookup_join(left, users, "user_id", users.count(), count_on=ratings)
    rest = left.select(F.col("user_id_number").cast("int").alias("user"), F.col("item_number").cast("int")
                       .alias("item"), (F.col("left") - F.col("user_offset")).cast("float").alias("rating"))
    fitted = ALS(rank=RANK, regParam=PENALTY, seed=seed).fit(rest)

    def with_vectors(offsets: DataFrame, key: str, vectors: DataFrame, name: str) -> DataFrame:
        named = vectors.select(F.col("id").cast("bigint").alias(f"{key}_number"), F.col("features").alias(name))
        return checkpointed(offsets.join(named, f"{key}_number", "left").drop(f"{key}_number"), name)

    return LatentFactors(mean, with_vectors(users, "user_id", fitted.userFactors, "likes"),
                         with_vectors(items, "item", fitted.itemFactors, "has"))
