"""Shards of near-equal bytes that keep equal texts together.

Groups of equal texts are put in the order of a hash of their text.  The
smallest capacity for which a greedy walk along that order needs no more than
the wanted number of shards is found by binary search, and the order is cut
where that walk cuts it.  The walk needs only sums over stretches of the
order: it starts from a few thousand stretches and splits just those in which
a cut may fall, until the cuts are known to the single group.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, whole_text
from ratewise.session import checkpointed

KEY_BITS = 63
SPLIT_BITS = 10
# Rows numbered by one task.
SLOT_ROWS = 100_000


@dataclass(frozen=True)
class Stretch:
    """The groups whose key starts with ``prefix``, the first ``bits`` bits of a key."""
    prefix: int
    bits: int
    size: int
    groups: int

    @property
    def start(self) -> int:
        return self.prefix << (KEY_BITS - self.bits)


def order_key(text: str = "text") -> Column:
    """A text's place in the order: equal for equal texts, not negative."""
    return F.xxhash64(whole_text(text)).bitwiseAND(F.lit(2**KEY_BITS - 1))


def cut_greedily(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Indices at which shards after the first start, or None if ``shards`` are too few.

    ``ends`` are the running totals of the sizes.
    """
    cuts, at, done = [], 0, 0
    while True:
        at = bisect_right(ends, done + capacity, lo=at)
        if at == len(ends):
            return cuts
        if len(cuts) == shards - 1 or (ends[at - 1] if at else 0) == done:
            return None
        cuts.append(at)
        done = ends[at - 1]


def smallest_capacity(ends: list[int], shards: int) -> int:
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if cut_greedily(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return high


def _doubtful(stretches: list[Stretch], ends: list[int], shards: int) -> set[int]:
    """Indices of stretches of several groups in which a cut may still fall.

    No capacity under the even share is feasible, and the one found for whole
    stretches is; each cut lies between the two walks' places for it.
    """
    high = smallest_capacity(ends, shards)
    least = max(-(-ends[-1] // shards), max((s.size for s in stretches if s.groups == 1), default=0))
    doubtful: set[int] = set()
    early = late = 0
    for _ in range(shards - 1):
        first = bisect_right(ends, early + least)
        early = ends[first - 1] if first else 0
        late = min(late + high, ends[-1])
        last = min(bisect_right(ends, late), len(ends) - 1)
        doubtful.update(i for i in range(first, last + 1) if stretches[i].groups > 1)
        if early == ends[-1]:
            break
    return doubtful


def _split(groups: DataFrame, within: list[Stretch], bits: int) -> list[Stretch]:
    """Sums over the stretches of ``bits`` bits inside ``within`` (everything, if empty)."""
    prefix = F.shiftright("key", KEY_BITS - bits).alias("prefix")
    if within:
        outer = F.shiftright("key", KEY_BITS - within[0].bits)
        groups = groups.where(outer.isin([s.prefix for s in within]))
    sums = groups.groupBy(prefix).agg(F.sum("size").alias("size"), F.count("*").alias("groups"))
    return [Stretch(r["prefix"], bits, r["size"], r["groups"]) for r in sums.collect()]


def find_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Keys at which the shards after the first start; ``groups(key, size)`` has a row per key.

    The driver holds sums of a few thousand stretches, however many groups there are.
    """
    if shards == 1:
        return []
    stretches = sorted(_split(groups, [], SPLIT_BITS + 2), key=lambda s: s.start)
    while stretches:
        ends = list(accumulate(s.size for s in stretches))
        doubtful = _doubtful(stretches, ends, shards)
        if not doubtful:
            cuts = cut_greedily(ends, smallest_capacity(ends, shards), shards)
            return [stretches[i].start for i in cuts]
        coarsest = min(stretches[i].bits for i in doubtful)
        parts = {i for i in doubtful if stretches[i].bits == coarsest}
        finer = _split(groups, [stretches[i] for i in sorted(parts)],
                       min(coarsest + SPLIT_BITS, KEY_BITS))
        stretches = sorted([s for i, s in enumerate(stretches) if i not in parts] + finer,
                           key=lambda s: s.start)
    return []


def shard_of(groups: DataFrame, shards: int) -> Column:
    """The shard of a row as an expression of its ``key``.

    A group larger than an even share of what is left gets a shard of its
    own; the others share the remaining shards, in order.
    """
    left, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards).collect():
        if row["size"] * (shards - len(alone)) <= left or len(alone) == shards - 1:
            break
        alone.append(row["key"])
        left -= row["size"]
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    shard = F.lit(len(alone))
    for start in find_cuts(rest, shards - len(alone)):
        shard = shard + (F.col("key") >= start).cast("int")
    for place, key in enumerate(alone):
        shard = F.when(F.col("key") == key, F.lit(place)).otherwise(shard)
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard and slot of every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none) and
    ``text_crc32`` its checksum.  Equal texts share a shard; slots count from 0
    in each shard without gaps.  Repeated rows and null ids get slots of their
    own.  An empty table gives an empty result; other columns are ignored.
    """
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32"), order_key().alias("key")),
        "shard-rows")
    groups = checkpointed(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    parts = max(1, rows.count() // SLOT_ROWS)
    placed = (rows.withColumn("shard", shard_of(groups, shards))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "key")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` under ``path``, a folder ``shard=N`` for each shard.

    If the table has a column of that name, the folders take the next free one of
    ``shard_``, ``shard__`` and so on.
    """
    folder = "shard"
    while folder in {c.lower() for c in docs.columns}:
        folder += "_"
    keyed = docs.select(order_key().alias("key"),
                        (F.octet_length(whole_text()) + 1).cast("long").alias("size"))
    groups = checkpointed(keyed.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    place = shard_of(groups, shards)
    columns = [F.col(f"row.{c}").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("row"), order_key().alias("key"))
    rows.select(*columns, place.alias(folder)).write.partitionBy(folder).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of the corpus of near-equal bytes, equal texts together."""
    return assign_shards(read_documents(spark, data_dir), 8)
