"""Sequential row numbers without funnelling all rows through one task.

A global ``row_number()`` window has no partitioning, so Spark moves every
row into a single task.  ``sequential_index`` instead range-partitions the
rows on the ordering key into bounded ranges, counts each range, turns the
counts into starting offsets on the driver (one number per range and group),
and numbers rows inside each range with a window that is partitioned by the
range.  The range-partitioned rows are checkpointed first: range boundaries
come from sampling, and the counts and the numbering must see the same ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import checkpointed

DEFAULT_ROWS_PER_RANGE = 1_000_000
# Up to this many (range, group) counts are turned into offsets on the driver;
# beyond it (numbering within very many groups) a window over the counts
# table, partitioned by group, computes them in Spark.
MAX_DRIVER_OFFSETS = 100_000
_RANGE = "__range"


def sequential_index(df: DataFrame, order_by: list[str], index_col: str = "idx",
                     partition_by: list[str] | None = None,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ascending ``order_by``.

    With ``partition_by`` numbering restarts at 0 in every group.  Ordering is
    Spark's ascending sort: strings compare byte for byte ('Z' before 'a').
    Rows that tie on ``order_by`` get distinct but arbitrary positions.
    """
    groups = list(partition_by or [])
    spark = df.sparkSession
    total = df.count()
    n_ranges = max(1, math.ceil(total / rows_per_range))
    ranged = checkpointed(
        df.repartitionByRange(n_ranges, *[F.col(c).asc() for c in groups + order_by])
          .withColumn(_RANGE, F.spark_partition_id()))

    pieces = ranged.groupBy(_RANGE, *groups).count()
    n_pieces = pieces.count()
    if groups and n_pieces > MAX_DRIVER_OFFSETS:
        before = (Window.partitionBy(*groups).orderBy(_RANGE)
                  .rowsBetween(Window.unboundedPreceding, -1))
        offset_df = pieces.select(_RANGE, *groups, F.coalesce(F.sum("count").over(before),
                                                               F.lit(0)).alias("__offset"))
        numbered = ranged.join(offset_df, [_RANGE, *groups], "inner")
    else:
        running: dict[tuple, int] = {}
        offsets = []
        for row in sorted(pieces.collect(), key=lambda r: r[_RANGE]):
            group = tuple(row[g] for g in groups)
            start = running.get(group, 0)
            offsets.append((row[_RANGE], *group, start))
            running[group] = start + row["count"]
        schema = ", ".join([f"{_RANGE} int"] + [
            f"`{g}` {ranged.schema[g].dataType.simpleString()}" for g in groups] + ["__offset bigint"])
        offset_df = spark.createDataFrame(offsets, schema)
        numbered = ranged.join(F.broadcast(offset_df), [_RANGE, *groups], "inner")

    window = Window.partitionBy(_RANGE, *groups).orderBy(*[F.col(c).asc() for c in order_by])
    return (numbered
            .withColumn(index_col, (F.row_number().over(window) - 1 + F.col("__offset")).cast("bigint"))
            .drop(_RANGE, "__offset"))
