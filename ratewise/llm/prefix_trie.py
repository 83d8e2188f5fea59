"""The trie of conversations by shared beginnings, for counting what a prefix cache saves.

A node is a distinct sequence of first turns.  The top of the trie is burst:
nodes with many turns below them become heads, and what goes on below a head
is parted by the next turn into containers of bounded size.  Each container is
sorted, and one sweep over it makes its nodes, counts included; heads get theirs
from the containers and heads below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.corpus import small_side
from ratewise.session import checkpointed

# A node is burst when more turns than this lie below it.
CONTAINER_TURNS = 16_384
ROOT = b""
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SWEPT = pa.schema([(c, pa.int64()) for c in NODE_COLUMNS] + [("node", pa.binary()), ("head", pa.binary())])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each turn's node by a digest of all turns up to it."""
    for batch in batches:
        paths = []
        for turns in batch["turns"]:
            nodes, last = [], ROOT
            for turn in turns:
                last = md5(last + turn["key"].as_py()).digest()
                nodes.append(last)
            paths.append(nodes)
        yield pa.record_batch([
            batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["sizes"],
            pa.array([p[-1] if p else ROOT for p in paths], pa.binary())], ["conv_id", "nodes", "sizes", "last"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the nodes it passes, the length of each one's last text, and its last node."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    spoken = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), key.alias("key"), F.length(text).alias("size")))).alias("turns"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        spoken = named.join(spoken, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array()))
    return spoken.select("conv_id", "turns", F.transform("turns", lambda t: t["size"]).alias("sizes")).mapInArrow(
        _chained, "conv_id long, nodes array<binary>, sizes array<int>, last binary")


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per last node the conversations that end there; rows come sorted, and only a digest is held."""
    node, first, count, digest = None, None, 0, None
    for batch in batches:
        done = []
        for last, conv in zip(batch["last"].to_pylist(), batch["conv_id"].to_pylist()):
            if last != node:
                if node is not None:
                    done.append((node, first, count, digest.hexdigest()))
                node, first, count, digest = last, conv, 0, sha256()
            digest.update(b",%d" % conv if count else b"%d" % conv)
            count += 1
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), ["last", "conv_id", "copies", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([[node], [first], [count], [digest.hexdigest()]],
                              ["last", "conv_id", "copies", "ends_sha256"])


def sweep(container: list[dict]) -> pa.RecordBatch:
    """The nodes of one container, given its sorted paths."""
    up, size, name, convs, first = [], [], [], [], []
    opened: list[int] = []
    before: list[bytes] = []
    for row in container:
        path = row["nodes"]
        shared = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
        del opened[shared:]
        for node, length in zip(path[shared:], row["sizes"][shared:]):
            up.append(opened[-1] if opened else -1)
            opened.append(len(name))
            name.append(node)
            size.append(length)
            convs.append(0)
            first.append(row["conv_id"])
        convs[opened[-1]] += row["copies"]
        first[opened[-1]] = min(first[opened[-1]], row["conv_id"])
        before = path
    count, depth = len(name), [0] * len(name)
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for i in reversed(range(count)):  # children follow their parents
        leaves[i] = leaves[i] or 1
        saved[i] += (convs[i] - 1) * size[i]
        if up[i] >= 0:
            children[up[i]] += 1
            for total in (leaves, saved, convs):
                total[up[i]] += total[i]
            first[up[i]] = min(first[up[i]], first[i])
    for i in range(count):
        depth[i] = depth[up[i]] + 1 if up[i] >= 0 else container[0]["above"] + 1
    parents = [first[u] if u >= 0 else None for u in up]
    heads = [None if u >= 0 else container[0]["head"] for u in up]
    return pa.record_batch([first, depth, parents, convs, children, leaves, saved, name, heads], schema=SWEPT)


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    container: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch[c][i].as_py() for c in batch.schema.names}
            if container and container[0]["nodes"][0] != row["nodes"][0]:
                yield sweep(container)
                container = []
            container.append(row)
    if container:
        yield sweep(container)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id, turn, role, text``; turns come by ``turn``, null
    first, and equal numbers by their content.  Two turns are equal if role and text
    are; a null one counts as empty.  ``conversations`` may name conversations
    without turns.  Rows without a ``conv_id`` take no part, repeated rows
    are turns of their own, and other columns are ignored.  Without any conversation
    there are no rows.

    ``conv_id`` is the smallest member, ``n_convs`` counts members, and ``depth``
    turns.  ``n_leaves`` counts nodes without children in the subtree, the node itself
    included.  ``saved_tokens`` sums over the subtree what sharing each node's last text
    saves, in characters.  ``ends_sha256`` digests the ids of the members that
    end here, ascending; they are read in order but never held together.
    """
    paths = checkpointed(conversation_paths(turns, conversations), "paths")
    ended = checkpointed(paths.select("last", "conv_id").repartition("last").sortWithinPartitions("last", "conv_id")
                         .mapInArrow(_ended, "last binary, conv_id long, copies long, ends_sha256 string"), "ends")
    # Equal conversations are searched once.
    distinct = checkpointed(paths.drop("last").join(ended.select("conv_id", "copies"), "conv_id"), "distinct-paths")

    steps = distinct.select("conv_id", "copies", "nodes", "sizes", F.posexplode("nodes").alias("place", "node"))
    burst = checkpointed(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.min(F.col("place") + 1).alias("depth"),
        F.min(F.get("sizes", F.col("place"))).alias("size"),
        F.min(F.when(F.col("place") > 0, F.get("nodes", F.col("place") - 1)).otherwise(F.lit(ROOT))).alias("parent"),
        F.count("*").alias("paths"), F.sum(F.size("nodes") - F.col("place")).alias("below"),
    ).where((F.col("below") > CONTAINER_TURNS) & (F.col("paths") > 1)).drop("paths", "below"), "burst-nodes")
    root = ended.agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs")).where(
        "n_convs is not null").select(F.lit(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).alias("depth"),
                                      F.lit(0).alias("size"), F.lit(None).cast("binary").alias("parent"))
    heads = checkpointed(burst.unionByName(root), "trie-heads")

    passed = steps.join(small_side(burst.select("node")), "node", "left_semi").groupBy("conv_id").agg(
        F.count("*").cast("int").alias("above"))
    below = distinct.join(passed, "conv_id", "left").withColumn("above", F.coalesce("above", F.lit(0))).where(
        F.size("nodes") > F.col("above"))
    rest = [F.slice(c, F.col("above") + 1, F.size(c)).alias(c) for c in ("nodes", "sizes")]
    head = F.when(F.col("above") > 0, F.get("nodes", F.col("above") - 1)).otherwise(F.lit(ROOT)).alias("head")
    swept = checkpointed(below.select("conv_id", "copies", "above", head, *rest)
                         .repartition(F.get("nodes", F.lit(0))).sortWithinPartitions("nodes")
                         .mapInArrow(_swept, ", ".join(f"{c} long" for c in NODE_COLUMNS)
                                     + ", node binary, head binary"), "trie-nodes")

    tops = swept.where("head is not null").groupBy("head").agg(
        F.count("*").alias("containers"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    under = heads.where("parent is not null").groupBy(F.col("parent").alias("head")).agg(F.count("*").alias("heads"))
    own = (heads.withColumnRenamed("node", "head").join(tops, "head", "left").join(under, "head", "left")
           .fillna(0, ["containers", "leaves", "saved", "heads"])
           .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("size")))
    # What lies under a head counts for all heads above it, which any path through it names.
    above = own.join(distinct.select("conv_id", "nodes"), "conv_id").select("head", "leaves", "saved", F.explode(
        F.concat(F.array(F.lit(ROOT)), F.slice("nodes", F.lit(1), F.col("depth")))).alias("node"))
    totals = above.groupBy(F.col("node").alias("head")).agg(
        F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top_rows = own.join(totals, "head").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        (F.col("containers") + F.col("heads")).alias("n_children"), "n_leaves", "saved_tokens",
        F.col("head").alias("node"))
    named = swept.join(small_side(heads.select(F.col("node").alias("head"), F.col("conv_id").alias("head_conv_id"))),
                       "head", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "head_conv_id"))
    nodes = named.select(*NODE_COLUMNS, "node").unionByName(top_rows)
    ends = ended.select(F.col("last").alias("node"), "ends_sha256")
    return nodes.join(ends, "node", "left").select(
        *NODE_COLUMNS, F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
