"""Mixing a corpus to target weights along a tree of domains, languages and sources.

A token budget goes down the tree by weight.  A node that can't use its share,
even by repeating its documents for the allowed number of epochs, is filled and
the rest goes to its siblings; only what they can't use either goes up a level.
Each source then gives whole epochs and a prefix, by tokens, of one more epoch
in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_side, whole_text
from ratewise.session import checkpointed

LEVELS = ["domain", "language", "source"]
BUCKET_BITS = 12

# What the corpus should hold.  Sources and languages that are not listed weigh 1.
DOMAIN_WEIGHTS = {"web": 3.0, "edited": 2.0}
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0}
EDITED_SOURCES = [f"src{i}" for i in range(10, 20)]


def source_domain() -> Column:
    return F.when(F.col("source").isin(EDITED_SOURCES), "edited").otherwise("web")


def token_count(column: str = "text") -> Column:
    """White-space separated words, one at least."""
    return F.size(F.split(whole_text(column), r"[\x20\x09-\x0D]+")).cast("double")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    listed = weights.get(level, {})
    if any(w <= 0 for w in listed.values()):
        raise ValueError(f"weights of {level} must be positive")
    found = F.lit(1.0)
    for name, weight in listed.items():
        found = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(found)
    return found


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among ``nodes`` by ``weight``, none over its ``capacity``.

    In the order of capacity per weight a node is full if its share of what
    earlier ones left over would exceed its capacity; the others divide the
    rest by weight.  The result is in ``amount``.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *LEVELS)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    ruled = nodes.withColumn("full", F.col("capacity") * F.sum("weight").over(onwards)
                             <= F.col("weight") * left)
    whole = Window.partitionBy(*parent)
    used = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(whole)
    others = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    part = F.try_divide(F.col("weight") * (F.col("budget") - used), others)
    return ruled.withColumn("amount", F.when(F.col("full"), F.col("capacity")).otherwise(part))


def leaf_budgets(supply: DataFrame, weights: Mapping[str, Mapping[str, float]], epochs: int,
                 budget: float | None) -> DataFrame:
    """``amount`` of tokens that each leaf of ``supply(domain, language, source, tokens)`` gives."""
    total = supply.agg(F.sum("tokens")).first()[0] or 0.0
    above = supply.sparkSession.createDataFrame(
        [(0, min(float(budget if budget is not None else total), total * epochs))],
        "root int, budget double")
    parent = ["root"]
    for depth, level in enumerate(LEVELS, 1):
        at = LEVELS[:depth]
        nodes = supply.groupBy(*at).agg((F.sum("tokens") * epochs).alias("capacity"),
                                        F.sum("tokens").alias("tokens"))
        nodes = nodes.select(F.lit(0).alias("root"), *at, *[F.lit("").alias(c) for c in LEVELS[depth:]],
                             "capacity", "tokens", _weight(level, weights).alias("weight"))
        given = share_out(nodes.join(above, parent), parent)
        above = given.select("root", *at, F.col("amount").alias("budget"))
        parent = ["root", *at]
    return given.select(*LEVELS, "tokens", "amount")


def copies_in_mix(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]],
                  epochs: int = 2, budget: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``__copies``, how often each row is in the mix (0: not at all).

    ``budget`` is in tokens and as large as the corpus by default.  Missing
    languages and sources are groups of their own.  Rows with the same id in
    one source stay or go together, as do rows without an id.
    """
    keys = [domain.alias("domain"), F.coalesce("lang", F.lit("")).alias("language"),
            F.coalesce("source", F.lit("")).alias("source")]
    rows = checkpointed(docs.select(*keys, "doc_id", token_count().alias("tokens")), "mix-rows")
    supply = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(supply, weights, epochs, budget)
    whole = F.floor(F.col("amount") / F.col("tokens") + 1e-9)
    leaves = checkpointed(leaves.select(*LEVELS, whole.alias("epochs"),
                                        (F.col("amount") - whole * F.col("tokens")).alias("rest")),
                          "mix-leaves")

    def place() -> Column:
        return F.xxhash64("doc_id", F.col("epochs") + seed)

    # The prefix of the last epoch ends in one of a leaf's buckets; only that one is read by row.
    placed = rows.join(small_side(leaves), LEVELS).withColumn("place", place()).withColumn(
        "bucket", F.shiftright("place", 64 - BUCKET_BITS))
    before = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*LEVELS, "bucket").agg(F.sum("tokens").alias("held"),
                                                    F.first("rest").alias("rest"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0.0)))
    last = buckets.where("before <= rest and before + held > rest").select(*LEVELS, "bucket", "before")
    within = Window.partitionBy(*LEVELS).orderBy("place")
    cut = (placed.join(last, [*LEVELS, "bucket"])
           .withColumn("reached", F.col("before") + F.sum("tokens").over(within))
           .groupBy(*LEVELS).agg(F.min(F.when(F.col("reached") > F.col("rest"), F.col("place")))
                                 .alias("cut")))
    plan = checkpointed(leaves.drop("rest").join(cut, LEVELS, "left"), "mix-plan")

    packed = docs.select(F.struct(*docs.columns).alias("row"), *keys, "doc_id")
    more = F.coalesce((place() < F.col("cut")).cast("int"), F.lit(0))
    return packed.join(small_side(plan), LEVELS).select(
        *[F.col("row")[c].alias(c) for c in docs.columns],
        (F.col("epochs") + more).cast("int").alias("__copies"))


def mix_sources(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]],
                epochs: int = 2, budget: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of the mix, repeated rows once for each epoch, with the columns of ``docs``."""
    counted = copies_in_mix(docs, domain, weights, epochs, budget, seed).where("__copies > 0")
    copies = counted.withColumn("__epoch", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return copies.select(*docs.columns)


PRODUCTION_WEIGHTS = {"domain": DOMAIN_WEIGHTS, "language": LANGUAGE_WEIGHTS}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of 3 parts web text and 2 parts edited text."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    mixed = copies_in_mix(docs, source_domain(), PRODUCTION_WEIGHTS)
    return mixed.select("doc_id", source_domain().alias("domain"), "lang", "source",
                        F.col("__copies").alias("copies"))
