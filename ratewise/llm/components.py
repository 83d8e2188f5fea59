"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` of every id in ``links(a long, b long)``.

    ``component_id`` is the smallest id that can be reached.  In each round
    every node joins the neighbour that comes first in a random order, and the
    links between merged nodes vanish; a star, however large, takes one round,
    and a chain a number of rounds that grows with the logarithm of its length.
    Only link tables are written and read; nothing is gathered on the driver.
    """
    def ranked(node: str):
        return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("id"))

    edges = checkpointed(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = checkpointed(edges.select("a").union(edges.select("b")).distinct()
                          .select(F.col("a").alias("doc_id"), F.col("a").alias("label")), "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = (both.groupBy("a").agg(F.min(ranked("b")).alias("other"))
                  .select(F.col("a").alias("node"),
                          F.least(ranked("a"), F.col("other"))["id"].alias("parent")))
        parent = checkpointed(parent, "parents")
        labels = checkpointed(
            labels.join(parent, labels["label"] == parent["node"], "left")
            .select("doc_id", F.coalesce("parent", "label").alias("label")), "labels")
        for end in ("a", "b"):
            edges = (edges.join(parent, edges[end] == parent["node"])
                     .withColumn(end, F.col("parent")).select("a", "b"))
        edges = checkpointed(edges.where("a <> b")
                             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                             .distinct(), "links")
    smallest = labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labels.join(smallest, "label").select("doc_id", "component_id")
