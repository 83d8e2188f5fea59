"""Readers for the input tables, always with a declared schema.

A data folder holds one dataset per table, named after the table
(``businesses.parquet``, ``reviews.parquet``, ...).  Parquet is the default
format; JSON lines (``businesses.json``) are read in FAILFAST mode, so a
malformed record fails the job.  In both formats a missing field reads as
NULL, which is why required fields are checked separately (``checked``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import required
from ratewise.sources import schemas

_EXTENSIONS = {"parquet": "parquet", "json": "json"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (columns in declared order)."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    path = table_path(data_dir, name, fmt)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def checked(df: DataFrame, name: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Fail the job on a NULL in any required field of table ``name``.

    Only the required fields present in ``df`` are checked, so a caller that
    has already projected away a field does not pay for its check.
    """
    fields = schemas.REQUIRED[name] if fields is None else fields
    present = [f for f in fields if f in df.columns]
    if not present:
        return df
    return df.select(*[
        required(F.col(c), f"{name}: required field {c} is NULL").alias(c) if c in present
        else F.col(c)
        for c in df.columns
    ])


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are copies.

    A hash aggregate on the key with partial aggregation before the shuffle,
    so repeated deliveries are dropped on the map side first.
    """
    return df.dropDuplicates([key])


# Up to this many repeated keys are broadcast when splitting off the copies.
BROADCAST_MAX_KEYS = 1_000_000


def collapse_copies_wide(df: DataFrame, key: str) -> DataFrame:
    """``collapse_copies`` for wide rows: only rows whose key repeats are shuffled.

    The keys are counted first (a narrow shuffle of the key column); rows
    with a unique key pass through where they are, and only the few keys
    that repeat (re-delivered copies) go through ``dropDuplicates``.  When
    very many keys repeat this falls back to a plain ``dropDuplicates``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = counts.where(F.col("__n") > 1).select(key)
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df
    if n_repeated > BROADCAST_MAX_KEYS:
        return df.dropDuplicates([key])
    repeated = F.broadcast(repeated)
    single = df.join(repeated, key, "left_anti")
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return single.unionByName(copies)


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str | list[str] | None = None,
                   count_column: str | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` value or values.

    Without ``order_by`` the greatest whole row wins, so the choice never depends on delivery
    order; nor does it where ``order_by`` has no ties.  ``count_column`` adds how many rows the key had.
    One aggregation with partial reduction per task; for delivered copies, which are
    identical, ``collapse_copies`` is the cheaper equivalent.
    """
    keys, order = ([c] if isinstance(c, str) else list(c or []) for c in (key, order_by))
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    row = F.struct(*others)
    pick = F.max_by(row, F.struct(*order)) if order else F.max(row)
    counted = [F.count("*").alias(count_column)] if count_column else []
    latest = df.groupBy(*keys).agg(pick.alias("__row"), *counted)
    return latest.select(*keys, "__row.*", *([count_column] if counted else []))


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
         fmt: str = "parquet", dedupe: bool = True) -> DataFrame:
    """Read, project, check required fields and (for keyed tables) collapse copies.

    Projection comes first so that the Parquet scan reads only ``columns``.
    """
    df = read_table(spark, data_dir, name, fmt)
    if columns is not None:
        df = df.select(*columns)
    df = checked(df, name)
    key = schemas.RECORD_KEY.get(name)
    if dedupe and key is not None and key in df.columns:
        df = collapse_copies(df, key)
    return df
