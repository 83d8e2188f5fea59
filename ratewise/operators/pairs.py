"""All-pairs joins within a key, with hot keys cut into bounded blocks.

Pairing the rows that share a key (the items one user rated, or one user's
validation pairs with their ratings) costs ``left_rows x right_rows`` per
key.  A plain equi-join puts all of it into the one task that owns the key,
and AQE cannot see the blow-up because it measures skew by input size.

``blocked_pairs_join`` cuts every key with more than ``block_rows`` rows on a
side into hash blocks: left rows of block ``a`` meet right rows of block
``b`` in the join group ``(key, a, b)``, each left row being copied once per
right block and each right row once per left block.  Every pair is formed
exactly once and no join group exceeds ``block_rows^2`` pairs.  Keys under
the limit keep a single block and are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2_000


# A block table longer than this is joined by shuffle instead of broadcast.
BROADCAST_MAX_KEYS = 1_000_000


def _hot_blocks(df: DataFrame, key: str, block_rows: int) -> tuple[DataFrame, int]:
    """(key, __blocks) for keys over ``block_rows`` rows, and how many such keys."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    hot = (counts.where(F.col("__rows") > block_rows)
                 .select(key, F.ceil(F.col("__rows") / F.lit(block_rows)).cast("int")
                         .alias("__blocks")))
    return hot, hot.count()


def _with_blocks(df: DataFrame, key: str, hot: DataFrame, n_hot: int, name: str) -> DataFrame:
    if n_hot == 0:
        return df.withColumn(name, F.lit(1))
    table = hot.withColumnRenamed("__blocks", name)
    if n_hot <= BROADCAST_MAX_KEYS:
        table = F.broadcast(table)
    return (df.join(table, key, "left")
              .withColumn(name, F.coalesce(F.col(name), F.lit(1))))


def blocked_pairs_join(left: DataFrame, right: DataFrame, key: str, left_block_on: str,
                       right_block_on: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                       same_rows: bool = False) -> DataFrame:
    """Inner equi-join on ``key`` whose hot keys are split into block pairs.

    ``left_block_on``/``right_block_on`` name the columns hashed into blocks
    (the item of each side).  The result has the columns of both inputs;
    right-side columns other than ``key`` must not collide with the left's.
    ``same_rows`` says both sides hold the same rows per key (a self-join),
    so the per-key sizes are counted once.
    """
    hot_l, n_l = _hot_blocks(left, key, block_rows)
    hot_r, n_r = (hot_l, n_l) if same_rows else _hot_blocks(right, key, block_rows)
    if n_l == 0 and n_r == 0:
        return left.join(right, key, "inner")
    l = _with_blocks(_with_blocks(left, key, hot_l, n_l, "__bl"), key, hot_r, n_r, "__br")
    r = _with_blocks(_with_blocks(right, key, hot_l, n_l, "__bl"), key, hot_r, n_r, "__br")
    l = (l.withColumn("__a", F.pmod(F.xxhash64(left_block_on), F.col("__bl")).cast("int"))
          .withColumn("__b", F.explode(F.sequence(F.lit(0), F.col("__br") - 1))))
    r = (r.withColumn("__b", F.pmod(F.xxhash64(right_block_on), F.col("__br")).cast("int"))
          .withColumn("__a", F.explode(F.sequence(F.lit(0), F.col("__bl") - 1))))
    joined = l.drop("__bl", "__br").join(r.drop("__bl", "__br"), [key, "__a", "__b"], "inner")
    return joined.drop("__a", "__b")


def blocked_self_pairs(df: DataFrame, key: str, item: str, value: str,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(key, item_a, item_b, x, y): every pair of items sharing a key, item_a < item_b.

    A self-join that forms each unordered pair once: a hot key's items are
    hashed into blocks, and only block pairs (a, b) with a <= b meet (left
    rows copied to blocks b >= a, right rows to blocks a <= b), which halves
    the pairing work of a blocked self-join.  ``x`` is the value of item_a
    and ``y`` that of item_b.
    """
    hot, n_hot = _hot_blocks(df, key, block_rows)
    base = df.select(key, F.col(item).alias("__i"), F.col(value).alias("__v"))
    if n_hot == 0:
        left = base.select(key, F.col("__i").alias("item_a"), F.col("__v").alias("x"))
        right = base.select(key, F.col("__i").alias("item_b"), F.col("__v").alias("y"))
        return (left.join(right, key, "inner").where(F.col("item_a") < F.col("item_b"))
                    .select(key, "item_a", "item_b", "x", "y"))
    blocked = _with_blocks(base, key, hot, n_hot, "__n")
    blocked = blocked.withColumn("__blk", F.pmod(F.xxhash64("__i"), F.col("__n")).cast("int"))
    left = blocked.select(key, F.col("__blk").alias("__a"),
                          F.explode(F.sequence(F.col("__blk"), F.col("__n") - 1)).alias("__b"),
                          F.col("__i").alias("__li"), F.col("__v").alias("__lv"))
    right = blocked.select(key, F.explode(F.sequence(F.lit(0), F.col("__blk"))).alias("__a"),
                           F.col("__blk").alias("__b"),
                           F.col("__i").alias("__ri"), F.col("__v").alias("__rv"))
    joined = left.join(right, [key, "__a", "__b"], "inner").where(
        (F.col("__a") < F.col("__b")) | (F.col("__li") < F.col("__ri")))
    first = F.col("__li") < F.col("__ri")
    return joined.select(
        key,
        F.when(first, F.col("__li")).otherwise(F.col("__ri")).alias("item_a"),
        F.when(first, F.col("__ri")).otherwise(F.col("__li")).alias("item_b"),
        F.when(first, F.col("__lv")).otherwise(F.col("__rv")).alias("x"),
        F.when(first, F.col("__rv")).otherwise(F.col("__lv")).alias("y"))
