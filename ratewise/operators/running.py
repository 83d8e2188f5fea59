"""Running totals per key, with a busy key's rows shared out among tasks.

A window over the key alone gives one task all rows of the busiest key.  Here
rows are sorted into ranges of (key, time) instead: each range adds up its own
rows, and a small table, one row per range and key, carries the totals of
earlier ranges over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import checkpointed

DEFAULT_ROWS_PER_RANGE = 1_000_000
_RANGE = "__range"


def totals_before(events: DataFrame, key: str, time: str, totals: dict[str, str],
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """``events`` plus, per ``{new column: column}``, its sum over earlier rows of the same key.

    Earlier means a smaller ``time`` (a long), so rows of the same instant don't
    count for one another.  A sum over nothing is 0; sums of whole or half
    numbers don't depend on row order.
    """
    n_ranges = max(1, -(-events.count() // rows_per_range))
    # Rows that tie on key and time always share a range.
    ranged = checkpointed(events.repartitionByRange(n_ranges, key, time)
                          .withColumn(_RANGE, F.spark_partition_id()), "time-ranges")
    carried = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(key, _RANGE).agg(*[F.sum(c).alias(c) for c in totals.values()])
    # Only a key that several ranges hold has anything to carry over.
    over = F.count("*").over(Window.partitionBy(key))
    offsets = checkpointed(sums.withColumn("__ranges", over).select(
        key, _RANGE, "__ranges", *[F.sum(c).over(carried).alias(f"__{new}") for new, c in totals.items()])
        .where("__ranges > 1").drop("__ranges"), "carried-totals")
    before = Window.partitionBy(_RANGE, key).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.sum(c).over(before).alias(new) for new, c in totals.items()])
    # At most two keys of a range also lie in others, so there are few offsets.
    joined = within.join(F.broadcast(offsets), [key, _RANGE], "left")
    return joined.select(*events.columns, *[
        (F.coalesce(new, F.lit(0)) + F.coalesce(f"__{new}", F.lit(0))).alias(new) for new in totals])
