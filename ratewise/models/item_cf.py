"""Item-based collaborative filtering (after Sarwar et al., WWW 2001).

* Ratings r(u, i): training lines, stars averaged per (user, item).
* Similarity of two items over the n users who rated both: the Pearson
  form (nΣxy - ΣxΣy) / sqrt((nΣx² - (Σx)²)(nΣy² - (Σy)²)); undefined when
  n < ``min_overlap`` or either factor is not positive.
* Prediction for (u, i): among items j != i that u rated with sim(i, j) > 0,
  the ``k`` largest by sim rounded to 9 decimals (ties by ascending item
  id); Σ sim·r(u, j) / Σ sim.  Without neighbours: the item's mean rating,
  else the user's mean, else the global mean.

Co-rating pairs come from the histories of ordinary users.  A heavy rater's
history has far more pairs than other users share, so it is only looked up for
pairs that someone else rated too (see ``similarities``); every user counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.joins import lookup_join
from ratewise.operators.pairs import DEFAULT_BLOCK_ROWS, blocked_pairs_join, blocked_self_pairs
from ratewise.operators.topk import top_k_per_group
from ratewise.session import checkpointed

DEFAULT_NEIGHBOURS = 20
DEFAULT_MIN_OVERLAP = 2
SIM_DECIMALS = 9
# Users with more ratings than this are heavy raters.
HEAVY_RATINGS = 2_000


def average_ratings(lines: DataFrame, user: str = "user_id", item: str = "business_id",
                    rating: str = "stars") -> DataFrame:
    """One rating per (user, item): the mean of its lines."""
    return (lines.groupBy(user, item).agg(F.avg(rating).alias("r"))
                 .withColumnRenamed(user, "user_id").withColumnRenamed(item, "item"))


def pair_sums(pairs: DataFrame) -> DataFrame:
    """The sums that a similarity needs, per (item_a, item_b) of ``pairs`` with ratings x and y."""
    x, y = F.col("x"), F.col("y")
    return pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"))


def pairs_of_two(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(item_a, item_b) that at least two of the users rated, from what each two have in common."""
    left = ratings.select("item", F.col("user_id").alias("one"), "r")
    right = ratings.select("item", F.col("user_id").alias("other"))
    both = left.join(right, "item").where("one < other").select(F.struct("one", "other").alias("two"), "item", "r")
    return blocked_self_pairs(both, "two", "item", "r", block_rows).select("item_a", "item_b").distinct()


def rated_by_both(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """``item_a, item_b, x, y`` for each user of ``ratings`` who rated both items of a pair."""
    first = ratings.select(F.col("item").alias("item_a"), "user_id", F.col("r").alias("x"))
    second = ratings.select(F.col("item").alias("item_b"), "user_id", F.col("r").alias("y"))
    return pairs.join(first, "item_a").join(second, ["user_id", "item_b"]).select("item_a", "item_b", "x", "y")


def co_rating_sums(ratings: DataFrame, heavy_ratings: int = HEAVY_RATINGS,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``pair_sums`` of every item pair that two users or more rated; pairs of one user may be missing.

    Ordinary users' histories are paired in full.  Heavy raters add to the pairs
    found there, and to those that two heavy raters share.
    """
    heavy = ratings.groupBy("user_id").count().where(F.col("count") > heavy_ratings).select("user_id")
    heavy = checkpointed(heavy, "heavy-raters")  # at most one for every heavy_ratings rows
    if heavy.isEmpty():
        return pair_sums(blocked_self_pairs(ratings, "user_id", "item", "r", block_rows))
    ordinary = ratings.join(heavy, "user_id", "left_anti")
    theirs = checkpointed(ratings.join(heavy, "user_id", "left_semi"), "heavy-ratings")
    sums = checkpointed(pair_sums(blocked_self_pairs(ordinary, "user_id", "item", "r", block_rows)), "pair-sums")
    pairs = sums.select("item_a", "item_b").union(pairs_of_two(theirs, block_rows)).distinct()
    added = pair_sums(rated_by_both(pairs, theirs))
    return sums.unionByName(added).groupBy("item_a", "item_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxy", "sxx", "syy")])


def similarities(ratings: DataFrame, min_overlap: int = DEFAULT_MIN_OVERLAP,
                 block_rows: int = DEFAULT_BLOCK_ROWS, heavy_ratings: int = HEAVY_RATINGS) -> DataFrame:
    """item_a < item_b, sim, n for every item pair with a defined similarity.

    A similarity needs two raters, so pairs that only one user rated don't matter.
    """
    sums = co_rating_sums(ratings, heavy_ratings, block_rows)
    n = F.col("n").cast("double")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    defined = (F.col("n") >= min_overlap) & (vx > 0) & (vy > 0)
    return (sums.where(defined)
                .select("item_a", "item_b", F.greatest(F.lit(-1.0), F.least(
                            F.lit(1.0), cov / F.sqrt(vx * vy))).alias("sim"),
                        F.col("n").cast("bigint").alias("n")))


def both_directions(sims: DataFrame) -> DataFrame:
    """(item, neighbour, sim) with each unordered pair listed from both ends.

    One pass over ``sims``: each row yields its two orientations.
    """
    ends = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("neighbour"), "sim"),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("neighbour"), "sim"))
    return sims.select(F.explode(ends).alias("e")).select("e.item", "e.neighbour", "e.sim")


def neighbour_order():
    return [F.round(F.col("sim"), SIM_DECIMALS).desc(), F.col("neighbour").asc()]


def top_neighbours(sims: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Per item, its ``k`` most similar items with positive similarity, ranked from 1."""
    positive = both_directions(sims).where(F.col("sim") > 0)
    return top_k_per_group(positive, ["item"], neighbour_order(), k, "rank")


def predict(ratings: DataFrame, sims: DataFrame, pairs: DataFrame, k: int = DEFAULT_NEIGHBOURS,
            block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Predictions for the distinct (user_id, item) of ``pairs``: user_id, item, prediction, support.

    ``support`` counts the ratings of similar items that a prediction draws on; a fallback has 0.
    """
    targets = pairs.select("user_id", "item").distinct()
    history = ratings.select("user_id", F.col("item").alias("neighbour"), "r")
    candidates = blocked_pairs_join(targets, history, "user_id", "item", "neighbour", block_rows)
    candidates = candidates.where(F.col("item") != F.col("neighbour"))
    lookup = candidates.withColumn("item_a", F.least("item", "neighbour")) \
                       .withColumn("item_b", F.greatest("item", "neighbour"))
    scored = lookup.join(sims.select("item_a", "item_b", "sim"), ["item_a", "item_b"], "inner") \
                   .where(F.col("sim") > 0)
    kept = top_k_per_group(scored, ["user_id", "item"], neighbour_order(), k, "__rank")
    weighted = kept.groupBy("user_id", "item").agg(
        (F.sum(F.col("sim") * F.col("r")) / F.sum("sim")).alias("cf"), F.count("*").alias("support"))

    item_mean = ratings.groupBy("item").agg(F.avg("r").alias("item_mean"))
    user_mean = ratings.groupBy("user_id").agg(F.avg("r").alias("user_mean"))
    sizes = ratings.agg(F.avg("r").alias("mean"), F.countDistinct("item").alias("items"),
                        F.countDistinct("user_id").alias("users")).first()
    global_mean = sizes["mean"]
    # The hot item and the hot user hold many targets: size-checked lookups
    # broadcast the means or split off the hot keys instead of a skewed join.
    out = targets.join(weighted, ["user_id", "item"], "left")
    out = lookup_join(out, item_mean, "item", sizes["items"])
    out = lookup_join(out, user_mean, "user_id", sizes["users"])
    fallback = F.coalesce(F.col("cf"), F.col("item_mean"), F.col("user_mean"),
                          F.lit(global_mean).cast("double"))
    return out.select("user_id", "item", fallback.alias("prediction"),
                      F.coalesce("support", F.lit(0)).cast("int").alias("support"))


def recommend(ratings: DataFrame, neighbours: DataFrame, count: int = 10) -> DataFrame:
    """``user_id, rank, item, prediction, support`` of the best unrated items of every user.

    ``neighbours`` is the result of ``top_neighbours``.  Each rating leads to the
    neighbours of its item, so the work is at most that many rows per rating
    and no pair of user and item is tried without a reason.  ``support`` sums the
    similarities, and ``prediction`` is the mean of the user's ratings weighted by them.
    """
    lists = checkpointed(neighbours.groupBy("item").agg(
        F.collect_list(F.struct("neighbour", "sim")).alias("near")), "neighbour-lists")
    reached = lookup_join(ratings, lists, "item", lists.count()).select(
        "user_id", "r", F.explode("near").alias("near")).select(
        "user_id", F.col("near.neighbour").alias("item"), F.col("near.sim").alias("sim"), "r")
    # Rated items go by in the same aggregation, marked, instead of in a join.
    rated = ratings.select("user_id", "item", F.lit(None).cast("double").alias("sim"), "r")
    scored = reached.union(rated).groupBy("user_id", "item").agg(
        F.sum("sim").alias("support"), F.sum(F.col("sim") * F.col("r")).alias("weighted"),
        F.count_if(F.col("sim").isNull()).alias("rated"))
    open_items = scored.where("rated = 0").withColumn("prediction", F.col("weighted") / F.col("support"))
    order = [F.round("prediction", SIM_DECIMALS).desc(), F.round("support", SIM_DECIMALS).desc(), F.asc("item")]
    best = top_k_per_group(open_items, ["user_id"], order, count)
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "item", "prediction", "support")
