"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a partial
WindowGroupLimit before the shuffle, so each map task forwards at most ``k``
rows per group: a hot group costs ``k x map tasks`` rows in its final task,
not the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: list[str], order_by: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered from 1."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= k))
