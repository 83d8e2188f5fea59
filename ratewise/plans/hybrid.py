"""Ratings predicted by item-based collaborative filtering and boosted trees together.

How good collaborative filtering is depends on how many ratings of similar
businesses it can draw on, its support.  So each support has a weight of its
own, learned from training pairs that neither method was fitted on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models import item_cf
from ratewise.models.gbt import fit_gbt, predict_gbt
from ratewise.plans.predict import SEED, FeatureRows, ten_feature_rows
from ratewise.session import checkpointed

# One pair in so many is held back to learn the weights.
HELD_BACK = 5
# The weight of a support starts as the overall one, which counts like this many lines.
PRIOR_LINES = 200


def both_predictions(train: DataFrame, lines: DataFrame, features: list[str]) -> DataFrame:
    """``lines`` with ``item_cf``, its ``support``, and ``boosted_trees``, both fitted on ``train``."""
    ratings = checkpointed(item_cf.average_ratings(train), "ratings")
    pairs = lines.select("user_id", F.col("business_id").alias("item"))
    cf = item_cf.predict(ratings, item_cf.similarities(ratings), pairs).select(
        "user_id", F.col("item").alias("business_id"), F.col("prediction").alias("item_cf"), "support")
    trees = predict_gbt(fit_gbt(train, features, "stars", seed=SEED), lines)
    return trees.join(cf, ["user_id", "business_id"], "left").select(
        "user_id", "business_id", "stars", "item_cf", "support", F.col("prediction").alias("boosted_trees"))


def learned_weights(judged: DataFrame) -> dict[int | None, float]:
    """For each support the weight of ``item_cf`` with the least squared error; under None the overall one.

    With no line to learn from, the trees get all the weight.
    """
    apart = F.col("item_cf") - F.col("boosted_trees")
    sums = judged.groupBy("support").agg(
        F.count("*").alias("n"), F.sum(apart * (F.col("stars") - F.col("boosted_trees"))).alias("gain"),
        F.sum(apart * apart).alias("spread")).collect()  # one row for each support, at most 21
    n, gain, spread = (sum(r[c] for r in sums) for c in ("n", "gain", "spread"))

    def weight(own_gain: float, own_spread: float) -> float:
        prior = PRIOR_LINES / n
        total = own_spread + prior * spread
        return min(1.0, max(0.0, (own_gain + prior * gain) / total)) if total > 0 else 0.0

    if not n:
        return {None: 0.0}
    return {None: weight(0.0, 0.0)} | {r["support"]: weight(r["gain"], r["spread"]) for r in sums}


def weight_of(support: str, weights: dict[int | None, float]) -> Column:
    """The weight that belongs to a support, or the overall one if none was learned for it."""
    found = F.lit(weights[None])
    for value, weight in weights.items():
        if value is not None:
            found = F.when(F.col(support) == value, F.lit(weight)).otherwise(found)
    return found


def hybrid_scores(rows: FeatureRows) -> DataFrame:
    """Validation lines with both predictions, the weight of ``item_cf`` and the ``prediction`` they make.

    All lines of a pair are held back together, so that none is known in advance.
    """
    held = F.pmod(F.xxhash64("user_id", "business_id", F.lit(SEED)), F.lit(HELD_BACK)) == 0
    known, judged = rows.train.where(~held), rows.train.where(held)
    weights = {None: 0.0}
    if not known.isEmpty() and not judged.isEmpty():
        weights = learned_weights(both_predictions(known, judged, rows.features))
    scored = both_predictions(rows.train, rows.val, rows.features)
    weight = weight_of("support", weights)
    return scored.select("user_id", "business_id", "item_cf", "boosted_trees", weight.alias("weight"),
                         (weight * F.col("item_cf") + (1 - weight) * F.col("boosted_trees")).alias("prediction"))


def predict_ratings_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both methods in one prediction per validation line, each trusted as far as it proved right."""
    return hybrid_scores(ten_feature_rows(spark, data_dir))
