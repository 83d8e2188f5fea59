"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Every query first searches one shard; the k-th score found there goes with it
to the others, where subtrees that cannot beat it are not entered.  Queries
meet shards in blocks of bounded size.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.topk import top_k_per_group
from ratewise.session import checkpointed

LEAF_ROWS = 512
SHARD_ROWS = 32_768
BLOCK_ROWS = 4_096
EXACT_FLOATS = 2.0**53
FOUND = "query_id long, query_key long, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct ``vec_id, vector, dims``, each component x as floor(64 * x).

    Rows without an id, without a vector, or with a null or non-finite
    component take no part.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & good).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"),
        F.size("embedding").alias("dims")).distinct()


class KDTree:
    """Median splits with tight boxes; node 0 is the root, leaves have no children."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(np.arange(len(ids)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node, held = len(self.rows), points[rows]
            if parent >= 0:
                pair = self.children[parent] or (0, 0)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            low.append(held.min(axis=0))
            high.append(held.max(axis=0))
            self.rows.append(rows)
            self.children.append(None)
            if len(rows) > LEAF_ROWS and (high[-1] > low[-1]).any():
                widest = int(np.argmax(high[-1] - low[-1]))
                order = np.argpartition(held[:, widest], len(rows) // 2)
                for side, part in enumerate(np.array_split(order, 2)):
                    waiting.append((rows[part], node, side))
        self.low, self.high = np.array(low), np.array(high)
        self.leaves = {n: (ids[r], points[r]) for n, r in enumerate(self.rows)
                       if self.children[n] is None}

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No point in a node's box has a larger inner product with the query."""
        return (np.maximum(queries, 0) @ self.high.T) + (np.minimum(queries, 0) @ self.low.T)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int,
               least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best points but the query's own, none under ``least``."""
        ids, scores = np.empty(0, np.int64), np.empty(0, bounds.dtype)
        open_nodes = [(-bounds[0], 0)]
        while open_nodes and -open_nodes[0][0] >= least:
            node = heappop(open_nodes)[1]
            if self.children[node] is not None:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heappush(open_nodes, (-bounds[child], child))
                continue
            leaf_ids, points = self.leaves[node]
            found = points @ query
            better = np.flatnonzero((found >= least) & (leaf_ids != own))
            if len(better):
                ids = np.concatenate([ids, leaf_ids[better]])
                scores = np.concatenate([scores, found[better]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(np.int64)


def search_block(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Best matches of a block of queries in one shard."""
    schema = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()),
                        ("vec_id", pa.int64()), ("score", pa.int64())])
    if not queries.num_rows or not shard.num_rows:
        return schema.empty_table()
    wanted, points = _matrix(queries), _matrix(shard)
    largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(points).max(initial=0))
    if largest * max(1, points.shape[1]) < EXACT_FLOATS:
        # Sums of whole numbers under 2**53 are exact in floating point, and much faster.
        wanted, points = wanted.astype(float), points.astype(float)
    tree = KDTree(shard["vec_id"].to_numpy(), points)
    own = queries["vec_id"].to_numpy()
    found = [tree.search(i, q, b, k, -np.inf if t is None else t) for i, q, b, t in
             zip(own, wanted, tree.bounds(wanted), queries["least"].to_pylist())]
    counts = [len(ids) for ids, _ in found]
    return pa.table([np.repeat(own, counts), np.repeat(queries["query_key"].to_numpy(), counts),
                     np.concatenate([ids for ids, _ in found]),
                     np.concatenate([s for _, s in found]).astype(np.int64)], schema=schema)


def top_k_matches(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Ties go to the smaller ``vec_id``; a query never finds its own
    id.  Wholly repeated rows count once; vectors of different lengths are not
    compared.  Other columns are ignored, and an empty table gives no rows.
    """
    points = checkpointed(whole_vectors(vectors), "vectors")
    n = points.count()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-n // (BLOCK_ROWS * 20)))
    key = F.xxhash64("vec_id", "vector")
    points = points.withColumn("shard", F.pmod(key, F.lit(shards)).cast("int"))
    queries = (points.where(is_query).withColumn("query_key", key).withColumnRenamed("shard", "home")
               .withColumn("block", F.pmod(F.xxhash64("query_key"), F.lit(blocks)).cast("int")))
    every_block = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(some: DataFrame) -> DataFrame:
        # Both sides come from one table; new column names tell Spark which is which.
        cell = ["dims", "shard", "block"]
        asked, shard = (side.select(*[F.col(c).alias(c) for c in side.columns])
                        for side in (some, every_block))
        return asked.groupBy(*cell).cogroup(shard.groupBy(*cell)).applyInArrow(
            partial(search_block, k=k), FOUND)

    at_home = queries.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double"))
    found = search(at_home)
    if shards > 1:
        found = checkpointed(found, "home-matches")
        least = found.groupBy(F.col("query_key").alias("key")).agg(
            F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
        away = (queries.join(least, queries["query_key"] == least["key"], "left").drop("key")
                .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                .where("shard <> home"))
        found = found.union(search(away))
    best = top_k_per_group(found, ["query_id", "query_key"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return top_k_matches(vectors, F.col("vec_id") % 20 == 0, 20)
