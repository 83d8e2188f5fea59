"""Min-max scaling with statistics fitted once and reused for every row.

The statistics of all features of one dimension come from a single
aggregation (partial min/max per task, one tiny final merge), and only that
one row reaches the driver.  They are applied as literals, so the scaled
columns are plain arithmetic inside whole-stage codegen, and the same
statistics serve training and scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import min_max


@dataclass(frozen=True)
class Ranges:
    """Fitted statistics: per feature (min, max), plus the domain size."""

    bounds: dict[str, tuple[float | None, float | None]]
    rows: int
    non_null: dict[str, int] = field(default_factory=dict)

    def lo(self, name: str) -> float | None:
        return self.bounds[name][0]

    def hi(self, name: str) -> float | None:
        return self.bounds[name][1]

    def spread(self, name: str) -> float | None:
        lo, hi = self.bounds[name]
        return None if lo is None else float(hi) - float(lo)

    def as_dict(self) -> dict:
        return {"bounds": {k: list(v) for k, v in self.bounds.items()}, "rows": self.rows,
                "non_null": dict(self.non_null)}

    @staticmethod
    def from_dict(d: dict) -> "Ranges":
        return Ranges({k: (v[0], v[1]) for k, v in d["bounds"].items()}, int(d["rows"]),
                      {k: int(v) for k, v in d.get("non_null", {}).items()})


def fit_ranges(df: DataFrame, columns: list[str]) -> Ranges:
    """Min and max of each column (NULLs ignored) and the row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.min(F.col(c).cast("double")).alias(f"__lo{i}"),
                 F.max(F.col(c).cast("double")).alias(f"__hi{i}"),
                 F.count(F.col(c)).alias(f"__nn{i}")]
    row = df.agg(*aggs).first()
    bounds = {c: (row[f"__lo{i}"], row[f"__hi{i}"]) for i, c in enumerate(columns)}
    non_null = {c: int(row[f"__nn{i}"]) for i, c in enumerate(columns)}
    return Ranges(bounds, int(row["__rows"]), non_null)


def materialize_with_ranges(df: DataFrame, columns: list[str], purpose: str = "dimension"
                            ) -> tuple[DataFrame, Ranges]:
    """Write ``df`` once into the shared work folder and fit its ranges in the same job.

    The statistics are observed metrics of the write (``Dataset.observe``),
    so the dimension is computed and scanned once for both.  Minimum and
    maximum are unaffected by re-run tasks; the row count only guides the
    choice of join strategy.
    """
    from pyspark.sql import Observation

    from ratewise.session import new_run_dir
    spark = df.sparkSession
    observation = Observation(f"ranges-{purpose}")
    metrics = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        metrics += [F.min(F.col(c).cast("double")).alias(f"__lo{i}"),
                    F.max(F.col(c).cast("double")).alias(f"__hi{i}"),
                    F.count(F.col(c)).alias(f"__nn{i}")]
    path = new_run_dir(spark, purpose)
    df.observe(observation, *metrics).write.parquet(path)
    row = observation.get
    bounds = {c: (row[f"__lo{i}"], row[f"__hi{i}"]) for i, c in enumerate(columns)}
    non_null = {c: int(row[f"__nn{i}"]) for i, c in enumerate(columns)}
    return spark.read.parquet(path), Ranges(bounds, int(row["__rows"]), non_null)


def scaled(column: str, ranges: Ranges, source: str | None = None):
    """The scaled value of feature ``column`` (read from ``source`` if given)."""
    lo, hi = ranges.bounds[column]
    src = source or column
    if lo is None:
        return F.lit(None).cast("double")
    return min_max(src, lo, hi)
