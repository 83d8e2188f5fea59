"""Joins that enrich fact rows (rating pairs, activity) with dimension rows.

``lookup_join`` is a many-to-one left join that never loses or multiplies a
fact row and fails the job on a fact whose key is missing from the dimension.
Its physical strategy depends on measured sizes:

* a dimension with a counted row total under ``broadcast_max_rows`` is
  broadcast (no shuffle of the facts at all);
* otherwise the facts are shuffled, but keys that are hot among the facts
  (one business may hold a tenth or a third of all pairs) are split off
  first: their few dimension rows are broadcast to the hot facts, which are
  therefore never funnelled into a single reduce task.  The hot-key table is
  bounded by ``fact_rows / hot_key_min_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import checkpointed

DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_HOT_KEY_MIN_ROWS = 1_000_000


def hot_key_table(facts: DataFrame, key: str, min_rows: int) -> tuple[DataFrame, int]:
    """Keys holding at least ``min_rows`` fact rows, and how many there are.

    There can be at most ``fact_rows / min_rows`` of them, so the table is
    small enough to broadcast; it stays a DataFrame (never a driver list).  It is
    stored, so that the facts are read for it once, however often it is joined.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    hot = checkpointed(counts.where(F.col("__n") >= min_rows).select(key), "hot-keys")
    return hot, hot.count()


def skew_split_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                    hot_key_min_rows: int = DEFAULT_HOT_KEY_MIN_ROWS,
                    count_on: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``key`` whose hot fact keys are joined by broadcast.

    The dimension must hold at most one row per key.  Facts of hot keys meet
    the (few) dimension rows of those keys in a broadcast join; all other
    facts take a shuffle join with the rest of the dimension.  The two parts
    are disjoint, so their union is exactly the plain join.  Hot keys are counted
    on ``count_on`` if given: the raw lines of facts that earlier joins have widened, or
    stored rows that stand for a stream.  A wrong guess costs time, not rows.
    """
    hot, n_hot = hot_key_table(facts if count_on is None else count_on, key, hot_key_min_rows)
    if n_hot == 0:
        return facts.join(dim, key, how)
    if n_hot > DEFAULT_BROADCAST_MAX_ROWS:
        # Too many hot keys to ship everywhere; leave the split to AQE's
        # skew-join handling of the shuffle join.
        return facts.join(dim, key, how)
    marks = F.broadcast(hot.withColumn("__hot", F.lit(True)))
    marked = facts.join(marks, key, "left")
    hot_dim = dim.join(F.broadcast(hot), key, "left_semi")
    cold_dim = dim.join(F.broadcast(hot), key, "left_anti")
    hot_part = marked.where(F.col("__hot")).drop("__hot").join(F.broadcast(hot_dim), key, how)
    cold_part = marked.where(F.col("__hot").isNull()).drop("__hot").join(cold_dim, key, how)
    return hot_part.unionByName(cold_part)


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, dim_rows: int | None,
                missing_message: str | None = None,
                broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                hot_key_min_rows: int = DEFAULT_HOT_KEY_MIN_ROWS,
                found_column: str | None = None, count_on: DataFrame | None = None) -> DataFrame:
    """Left join of every fact row to the one dimension row with its key.

    ``dim_rows`` is the counted size of ``dim`` (for example from the same
    aggregation that fitted its scaling statistics); it is what proves a
    broadcast safe.  ``None`` means both sides are already aggregated to one
    row per key, so there is no hot key and a plain shuffle join (which AQE
    may still turn into a broadcast at run time) is right.  With ``missing_message`` the job fails on the first fact
    whose key is absent; otherwise the dimension columns stay NULL and
    ``found_column`` (if named) tells which rows matched.  ``count_on`` is where hot
    keys are counted (see ``skew_split_join``).
    """
    marker = found_column or f"__found_{key}"
    d = dim.withColumn(marker, F.lit(True))
    if dim_rows is None:
        joined = facts.join(d, key, "left")
    elif dim_rows <= broadcast_max_rows:
        joined = facts.join(F.broadcast(d), key, "left")
    else:
        joined = skew_split_join(facts, d, key, "left", hot_key_min_rows, count_on)
    if missing_message is not None:
        # The check rides on the key column itself, which every caller keeps,
        # so column pruning can never drop it.
        message = F.concat(F.lit(missing_message + ": "), F.coalesce(F.col(key), F.lit("NULL")))
        joined = joined.withColumn(key, fail_if(F.col(marker).isNull(), message, F.col(key)))
    if found_column is None:
        return joined.drop(marker)
    return joined


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, but the job fails with ``message`` where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def attach_counts(domain: DataFrame, counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Every domain key with its activity count, 0 where it has none.

    Activity for keys outside the domain is dropped by the left join.  Both
    sides hold one row per key (counts are aggregated first), so the join
    can reuse the aggregation's hash partitioning on ``key``.
    """
    return (domain.join(counts, key, "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")))
