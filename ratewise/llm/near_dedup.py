"""Near-duplicate documents by min-max hashing.

Each text becomes the set of its word shingles.  Under each permutation both
the smallest and the largest value are kept, so a signature of 160 values
costs 80 permutations.  Signatures are cut into 32 bands of 5: two sets with a
similarity of 0.8 share no band once in 300,000 pairs.

Texts that share a band are candidates, and candidates are confirmed on their
full shingle sets.  A bucket is never expanded into all pairs: its members are
first compared with one of them, the pivot, and again with another pivot where
they are still apart.  Only members that are then not yet connected are paired
with each other, so no link between components is lost.

Most texts that stay apart just share a passage.  A text linked with one of
another component has most of its shingles in common with it, so those with too
many shingles of their own take no part in these comparisons.  The rest are
told apart inside the join, by a few bits of each signature value and by the
parities of their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ratewise.llm.components import connected_components
from ratewise.llm.corpus import drop_ids, read_documents, small_batches, small_side, whole_text
from ratewise.session import checkpointed

PERMUTATIONS, ROWS_PER_BAND = 80, 5
BANDS = 2 * PERMUTATIONS // ROWS_PER_BAND
PIVOT_ROUNDS = 2
# The sketch holds some bits of each signature value, the first bits of all values
# first.  Sets with similarity s agree in s of the values, and by chance in one of
# 2 ** SKETCH_BITS others; six standard deviations less are allowed.
SKETCH_BITS = 3
SKETCH_LONGS = -(-2 * PERMUTATIONS // 64)
SKETCH_DEVIATIONS = 6
# Each shingle flips one of so many bits: two sets differ in at least as many
# shingles as bits.
PARITY_BITS = 512
BLOCK = 8192
KNOWN_WORDS = 150_000

_random = np.random.default_rng(20)
_factors = _random.integers(0, 2**32, PERMUTATIONS, np.uint32) | np.uint32(1)
_offsets = _random.integers(0, 2**32, PERMUTATIONS, np.uint32)
_weights = _random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (each value keeps its own image)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class WordHashes(dict):
    """Hashes of words seen so far; forgets them all when there are very many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one none.

    ``bytes`` methods treat exactly A-Z as upper case and [\\x20\\x09-\\x0D] as
    white space.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    count = max(1, len(found) - words + 1)
    total = np.full(count, min(words, len(found)), np.uint64)
    for i in range(min(words, len(found))):
        total += values[i:i + count] * _weights[i]
    return np.unique(mixed(total))


def min_max(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of the set under each permutation."""
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), BLOCK):
        values = _factors[:, None] * short[None, at:at + BLOCK]
        values += _offsets[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high]).astype(np.uint64)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    bands = values.reshape(BANDS, ROWS_PER_BAND)
    keys = (bands * _weights[:ROWS_PER_BAND]).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64) * _weights[-1]).view(np.int64)


def sketch(values: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits of each signature value, packed into longs."""
    bits = np.zeros((SKETCH_BITS, 64 * SKETCH_LONGS), bool)
    places = np.arange(63, 63 - SKETCH_BITS, -1, dtype=np.uint64)
    bits[:, :len(values)] = (mixed(values * _weights[0]) >> places[:, None]) & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each group of hashes whether it holds an odd number of shingles, packed into longs."""
    groups = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(groups, minlength=PARITY_BITS) & 1).astype(bool)).view(np.int64)


def _each_text(batches: Iterator[pa.RecordBatch], words: int):
    hashes = WordHashes()
    for batch in small_batches(batches):
        yield batch["doc_id"], [shingle_set(t.as_buffer().to_pybytes(), words, hashes)
                                for t in batch["text"]]


def signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _each_text(batches, words):
        digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        values = [min_max(s) if len(s) else None for s in sets]
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
             pa.array([None if v is None else band_keys(v) for v in values], longs),
             pa.array([None if v is None else sketch(v) for v in values], longs),
             pa.array([parities(s) if len(s) else None for s in sets], longs)],
            ["doc_id", "n_shingles", "set_key", "bands", "sketch", "parities"])


def full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _each_text(batches, words):
        yield pa.record_batch([ids, pa.array([s.view(np.int64) for s in sets],
                                             pa.list_(pa.int64()))], ["id", "shingles"])


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    joined = pairs.join(right, "b").join(left, "a").select(
        "a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sizes"))
    return joined.where(_enough_in_common(F.col("shared"), F.col("sizes"), percent)).select("a", "b")


def _close_in_size(n: str, m: str, percent: int):
    """Sets whose sizes differ more than this can't be similar enough."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _enough_in_common(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with these sizes, added up, are similar if they share so many shingles."""
    return shared * 100 >= (sizes - shared) * percent


def _few_differences(a: str, b: str, sizes: Column, percent: int) -> Column:
    """Similar sets with these sizes, added up, never differ in more parities."""
    differ = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_BITS // 64)]
    return sum(differ, F.lit(0)) * (100 + percent) <= sizes * (100 - percent)


def _alike(a: str, b: str, percent: int):
    """Sketches of similar sets agree in so many values, but for a chance of one in a billion."""
    values, similar = 2 * PERMUTATIONS, percent / 100
    share = similar + (1 - similar) / 2**SKETCH_BITS
    most = values * (1 - share) + SKETCH_DEVIATIONS * math.sqrt(values * share * (1 - share))
    bits = [F.col(a)[i].bitwiseXOR(F.col(b)[i]) for i in range(SKETCH_BITS * SKETCH_LONGS)]
    differ = [F.bit_count(reduce(Column.bitwiseOR, bits[i::SKETCH_LONGS])) for i in range(SKETCH_LONGS)]
    return sum(differ, F.lit(0)) <= math.ceil(most)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``.

    ``doc_id, n_shingles, component_id, kept``: documents are linked if their
    shingle sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id that links lead to.  A text without
    words is linked with nothing.  A row without an id is linked with nothing
    and kept, its ``component_id`` null.  Rows that share an id are judged each
    by its own text.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    described = checkpointed(texts.mapInArrow(
        partial(signatures, words=words),
        "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>, "
        "parities array<long>"),
        "signatures")

    linked = described.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands", "sketch", "parities")).alias("first"),
        F.count("*").alias("rows"))
    classes = checkpointed(classes.select("set_key", "first.*", "rows"), "shingle-classes")

    entries = classes.select(F.explode("bands").alias("band"), "doc_id", "n_shingles")
    buckets = entries.groupBy("band").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("pivot"), F.count("*").alias("rows"))
    buckets = buckets.where("rows > 1").select("band", "pivot")
    members = checkpointed(entries.join(buckets, "band"), "band-members")
    pairs = checkpointed(
        members.where((F.col("doc_id") != F.col("pivot.doc_id"))
                      & _close_in_size("n_shingles", "pivot.n_shingles", percent))
        .select(F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")

    needed = members.select("doc_id").distinct()
    sets = checkpointed(texts.join(small_side(needed), "doc_id", "left_semi").mapInArrow(
        partial(full_sets, words=words), "id long, shingles array<long>"), "shingle-sets")
    links = checkpointed(confirmed_links(pairs, sets, percent), "links")
    components = checkpointed(connected_components(links), "components")

    members = members.select("band", "doc_id", "n_shingles").join(
        classes.select("doc_id", "sketch", "parities"), "doc_id")
    compared = ["doc_id", "n_shingles", "component_id", "common", "sketch", "parities"]
    for turn in range(PIVOT_ROUNDS):
        apart = _linkable(_still_apart(members, components), sets, percent)
        if apart.isEmpty():
            break
        if turn < PIVOT_ROUNDS - 1:
            order = F.struct(F.xxhash64("doc_id").alias("order"), *compared)
            other = apart.groupBy("band").agg(F.min(order).alias("other")).select("band", "other.*")
            once = F.lit(True)
        else:
            other = apart
            once = F.col("doc_id") < F.col("other_doc_id")
        other = other.select("band", *[F.col(c).alias(f"other_{c}") for c in compared])
        met = (apart.join(other, "band")
               .where(once & (F.col("component_id") != F.col("other_component_id"))
                      & _enough_in_common(F.least("common", "other_common"), F.col("n_shingles")
                                          + F.col("other_n_shingles"), percent)
                      & _close_in_size("n_shingles", "other_n_shingles", percent)
                      & _few_differences("parities", "other_parities", F.col("n_shingles")
                                         + F.col("other_n_shingles"), percent)
                      & _alike("sketch", "other_sketch", percent))
               .select(F.least("doc_id", "other_doc_id").alias("a"),
                       F.greatest("doc_id", "other_doc_id").alias("b")).distinct())
        met = checkpointed(met.join(pairs, ["a", "b"], "left_anti"), "pairs")
        pairs = pairs.union(met)
        found = checkpointed(confirmed_links(met, sets, percent), "links")
        if not found.isEmpty():
            links = links.union(found)
            components = checkpointed(connected_components(links), "components")

    copies = classes.where("rows > 1").select("set_key", F.col("doc_id").alias("class_id"))
    whole = (described.drop("bands", "sketch", "parities").join(copies, "set_key", "left")
             .withColumn("class_id", F.coalesce("class_id", "doc_id"))
             .join(components.withColumnRenamed("doc_id", "class_id"), "class_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "class_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _still_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component."""
    placed = members.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id"))
    several = (placed.groupBy("band").agg(F.min("component_id").alias("least"),
                                          F.max("component_id").alias("most"))
               .where("least < most").select("band"))
    return checkpointed(placed.join(several, "band", "left_semi"), "apart")


def _linkable(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``apart`` that can have a link to another component.

    ``common`` counts the shingles of a text that other components have too:
    no text of another component shares more.
    """
    owners = apart.select(F.col("doc_id").alias("id"), "component_id").distinct()
    shingles = sets.join(owners, "id").select("id", "component_id", F.explode("shingles").alias("shingle"))
    common = checkpointed(
        shingles.groupBy("shingle").agg(F.min("component_id").alias("least"),
                                        F.max("component_id").alias("most"))
        .where("least < most").select("shingle"), "common-shingles")
    counts = (shingles.join(small_side(common), "shingle")
              .groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("common")))
    able = counts.join(apart, "doc_id").where(F.col("common") * 100 >= F.col("n_shingles") * percent)
    return checkpointed(able, "linkable")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns as they were.

    An id goes if none of its rows is kept.
    """
    found = checkpointed(near_duplicates(docs, words, percent), "near-duplicates")
    gone = found.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return drop_ids(docs, gone)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), words=4, percent=80)
