"""Approximate nearest vectors along space-filling curves.

Vectors are projected to a few directions, and a Hilbert curve through these
gives each a place in line; neighbours in space are mostly neighbours on the
curve, and several curves, each with its own directions and shift, make up for
the places where one of them parts neighbours.  Each curve is cut into ranges; a
query is compared in full with the vectors in its own range and the two next to
it.  How wide ranges must be is measured: a sample of queries is
also searched exactly, and ranges get just wide enough to find the wanted share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.topk import top_k_per_group
from ratewise.session import checkpointed

CURVES = 4
DIRECTIONS = 8
BITS = 7
# Places along a curve; a place is a rank among the sampled vectors.
PLACES = 1 << 14
# Vectors that fit the curves, and queries searched exactly to fit the range width, at most.
SAMPLE_ROWS = 8_192
SAMPLE_QUERIES = 256
# The share of true neighbours that the sampled queries must find.
RECALL = 0.95
# Vectors on each side of one comparison, about.
BLOCK_ROWS = 16_384


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole numbers under 2**bits.

    After J. Skilling, "Programming the Hilbert curve" (2004): the axes are
    turned back level by level, and their Gray code is read across.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            turned = (axis >> level & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level & 1)
    return key


class Curves:
    """Curves through vectors of one length, fitted to a sample of them."""

    def __init__(self, sample: np.ndarray):
        random = np.random.default_rng(13)
        size = sample.shape[1]
        few = min(size, DIRECTIONS)
        self.axes = [np.linalg.qr(random.normal(size=(size, few)))[0] for _ in range(CURVES)]
        self.shifts = random.uniform(0, 1, (CURVES, few))
        self.centre = sample.mean(axis=0)
        self.spread = [max(1e-300, float(((sample - self.centre) @ a).std())) for a in self.axes]
        self.marks = [np.sort(k) for k in self._keys(sample)]

    def _keys(self, points: np.ndarray) -> list[np.ndarray]:
        keys = []
        for axes, shift, spread in zip(self.axes, self.shifts, self.spread):
            # Cells reach four deviations to both sides; the few points beyond share the outer ones.
            cells = ((points - self.centre) @ axes / spread + 4 + shift) / 9 * (1 << BITS)
            keys.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))
        return keys

    def places(self, points: np.ndarray) -> np.ndarray:
        """The place of each point on each curve, from 0 to PLACES - 1."""
        ranks = [np.searchsorted(m, k) * PLACES // (len(m) + 1) for m, k in zip(self.marks, self._keys(points))]
        return np.stack(ranks, axis=1)


def matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def by_size(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    sizes = rows["dims"].to_numpy()
    for size in np.unique(sizes):
        yield int(size), rows.take(pa.array((sizes == size).nonzero()[0]))


def fit_curves(sample: pa.Table) -> dict[int, Curves]:
    return {size: Curves(matrix(rows["vector"], size)) for size, rows in by_size(sample)}


def _placed(batches: Iterator[pa.RecordBatch], curves: dict[int, Curves]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, rows in by_size(batch):
            # A length that the sample missed is rare; its vectors all share one range.
            places = (curves[size].places(matrix(rows["vector"], size)) if size in curves
                      else np.zeros((rows.num_rows, CURVES)))
            ends = pa.array(np.arange(rows.num_rows + 1) * CURVES, pa.int32())
            yield rows.append_column("places", pa.ListArray.from_arrays(
                ends, pa.array(places.ravel(), pa.int32())))


def best_matches(queries: np.ndarray, points: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query and point numbers of the k best inner products of each query, and these products."""
    found = []
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ points.T
        if k < len(points):
            # Products that differ by rounding alone count as ties until computed singly.
            limit = np.partition(rough, -k, axis=1)[:, -k:].min(axis=1)
            query, point = (rough >= (limit - 1e-9 * np.abs(limit) - 1e-12)[:, None]).nonzero()
        else:
            query, point = np.ones(rough.shape, bool).nonzero()
        score = (queries[start + query] * points[point]).sum(axis=1)
        order = np.lexsort((ids[point], -score, query))
        query, point, score = query[order], point[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((start + query[rank < k], point[rank < k], score[rank < k]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _searched_exactly(batches: Iterator[pa.RecordBatch], queries: pa.Table,
                      k: int) -> Iterator[pa.RecordBatch]:
    asked = dict(by_size(queries))
    for batch in batches:
        for size, rows in by_size(batch):
            if size in asked:
                query, point, score = best_matches(
                    matrix(asked[size]["vector"], size), matrix(rows["vector"], size), rows["id"].to_numpy(), k)
                yield pa.record_batch([
                    asked[size]["places"].combine_chunks().take(pa.array(query)),
                    rows["places"].take(pa.array(point)), pa.array(asked[size]["id"].to_numpy()[query]),
                    rows["id"].take(pa.array(point)), pa.array(score)],
                    ["asked_places", "places", "asked", "id", "score"])


def range_width(placed: DataFrame, k: int, recall: float) -> int:
    """The least width, in places, at which sampled queries find the wanted share of their neighbours."""
    sample = placed.where("asked").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toArrow()
    found = placed.mapInArrow(
        partial(_searched_exactly, queries=sample, k=k),
        "asked_places array<int>, places array<int>, asked long, id long, score double")
    pairs = top_k_per_group(found, ["asked"], [F.desc("score"), F.asc("id")], k).toArrow()
    ours, theirs = (matrix(pairs[c], CURVES) for c in ("asked_places", "places"))
    width = PLACES >> 10
    while width < PLACES and len(ours):
        if (np.abs(ours // width - theirs // width) <= 1).any(axis=1).mean() >= recall:
            break
        width = width * 5 // 4
    return min(width, PLACES)


def search_ranges(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """The k best matches of each query within one range of a curve."""
    if not queries.num_rows or not points.num_rows:
        queries, points = queries.slice(0, 0), points.slice(0, 0)
        query = point = score = np.empty(0, np.int64)
    else:
        size = points["dims"][0].as_py()
        query, point, score = best_matches(
            matrix(queries["vector"], size), matrix(points["vector"], size), points["id"].to_numpy(), k)
    return pa.table([queries["id"].take(pa.array(query)), points["id"].take(pa.array(point)),
                     points["ids"].take(pa.array(point)), pa.array(score, pa.float64())],
                    ["asked", "id", "ids", "score"])


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k largest inner products found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Ties go to the smaller ``vec_id``; a query never finds its own
    id.  Rows without an id or vector, vectors of zeros, and those with a null or
    non-finite component take no part; vectors of different lengths are not
    compared.  Wholly repeated rows count once, other columns are ignored, and
    an empty table gives no rows.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = vectors.where(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector")).distinct()
    # Equal vectors are searched once, under their smallest id.  No query needs more than
    # k + 1 of their ids, so a vector with many copies is as light as any other.
    first = top_k_per_group(whole, ["vector"], [F.asc("vec_id")], k + 1).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = whole.where(is_query).select("vector").distinct().withColumn("asked", F.lit(True))
    distinct = checkpointed(first.join(asked, "vector", "left").select(
        "id", "ids", "vector", F.size("vector").alias("dims"), F.coalesce("asked", F.lit(False)).alias("asked")),
        "vectors")
    sample = distinct.select("id", "vector", "dims").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    placed = checkpointed(distinct.mapInArrow(
        partial(_placed, curves=fit_curves(sample)),
        "id long, ids array<long>, vector array<double>, dims int, asked boolean, places array<int>"), "places")
    width = range_width(placed, k, recall)

    sizes = placed.agg(F.count("*").alias("points"), F.count_if("asked").alias("queries")).first()
    parts, blocks = (max(1, -(-n * width // (PLACES * BLOCK_ROWS))) for n in (sizes["points"], 3 * sizes["queries"]))
    ranged = placed.select("id", "ids", "vector", "dims", "asked", F.posexplode("places").alias("curve", "place")
                           ).withColumn("range", F.floor(F.col("place") / width))

    def dealt(column: str, count: int):
        return F.pmod(F.xxhash64(F.col("id"), F.lit(column)), F.lit(count)).cast("int").alias(column)

    def each(column: str, count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(column)

    meeting = ["dims", "curve", "range", "part", "block"]
    points = ranged.select("*", dealt("part", parts)).select("*", each("block", blocks))
    queries = (ranged.where("asked").select("*", dealt("block", blocks)).select("*", each("part", parts))
               .withColumn("range", F.explode(F.expr("sequence(range - 1, range + 1)"))))
    # Both sides come from one table; new column names tell Spark which is which.
    queries, points = (side.select(*[F.col(c).alias(c) for c in ("id", "ids", "vector", *meeting)])
                       for side in (queries, points))
    found = queries.groupBy(*meeting).cogroup(points.groupBy(*meeting)).applyInArrow(
        partial(search_ranges, k=k + 1), "asked long, id long, ids array<long>, score double")
    best = top_k_per_group(found.dropDuplicates(["asked", "id"]), ["asked"], [F.desc("score"), F.asc("id")], k + 1)

    named = whole.where(is_query).withColumnRenamed("vec_id", "query_id").join(
        distinct.where("asked").select("vector", F.col("id").alias("asked")), "vector").select("query_id", "asked")
    matches = named.join(best, "asked").select("query_id", F.explode("ids").alias("vec_id"), "score").where(
        "vec_id <> query_id")
    ranked = top_k_per_group(matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
