"""Approximate aggregates: distinct counts, quantiles and frequent items.

* ``approx_distinct_per_key`` -- HyperLogLog++ (Spark's
  ``approx_count_distinct``): bounded state per group, merged map-side, so a
  hot key costs one sketch per task instead of a large distinct set.
* ``approx_quantiles`` -- Spark's ``percentile_approx`` (Greenwald-Khanna):
  each result is an element of the data with rank error at most N/accuracy.
* ``frequent_items`` -- Spark's ``approx_top_k``, a frequent-items sketch of
  bounded size per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, rsd: float = 0.01,
                            alias: str = "distinct") -> DataFrame:
    """Per ``key``: estimated distinct ``value`` count (relative std. error ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, columns: dict[str, str], qs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """feature, q, value for each ``{label: column}``, all in one aggregation pass."""
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [F.percentile_approx(F.col(c).cast("double"), q_array, accuracy).alias(f"__p{i}")
            for i, c in enumerate(columns.values())]
    row = df.agg(*aggs)
    per_feature = F.array(*[
        F.struct(F.lit(label).alias("feature"), F.col(f"__p{i}").alias("values"))
        for i, label in enumerate(columns)])
    exploded = row.select(F.explode(per_feature).alias("f")).select("f.feature", "f.values")
    return exploded.select(
        "feature",
        F.posexplode("values").alias("__i", "value")
    ).select("feature", q_array[F.col("__i")].alias("q"), F.col("value").cast("double"))


def frequent_items(items: DataFrame, column: str, share: float,
                   tracked: int = 50_000) -> DataFrame:
    """word, n of the items that make up more than ``share`` of all, by estimate.

    One aggregation; estimates are within about 3.5 / ``tracked`` of the total.
    """
    most = int(2 / share)
    top = items.agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"),
                    F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("t"), "total")
               .where(F.col("t.count") > F.col("total") * share)
               .select(F.col("t.item").alias("word"), F.col("t.count").alias("n")))
