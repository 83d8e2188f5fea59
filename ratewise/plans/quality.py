"""Data-quality reports: repeated rows, orphan activity and unscorable pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.joins import lookup_join
from ratewise.sources.tables import load, read_table
from ratewise.sources.text import pair_lines

REPORTED_TABLES = ["businesses", "reviewers", "reviews", "tips", "photos", "checkins",
                   "rating_pairs", "matrix_lines"]
ACTIVITY_TABLES = ["reviews", "tips", "photos", "checkins"]


def _comparable(field: T.StructField):
    """Maps become sorted entry arrays, so equal key-value sets group together."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.MapType):
        return F.array_sort(F.map_entries(c)).alias(field.name)
    return c


# Up to this many repeated row hashes are broadcast to pick out candidate copies.
BROADCAST_MAX_HASHES = 1_000_000
# Tables with fewer rows are grouped on all columns in one pass: shuffling
# their full rows costs less than the extra stages of the hash-first pass.
HASH_FIRST_MIN_ROWS = 10_000_000


def _one_pass(source: str, df: DataFrame) -> DataFrame:
    """Totals of one table from a single grouping on all (comparable) columns."""
    rows = df.select(*[_comparable(f) for f in df.schema.fields])
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def _hashed(df: DataFrame) -> DataFrame:
    rows = df.select(*[_comparable(f) for f in df.schema.fields])
    return rows.withColumn("__h", F.xxhash64(*rows.columns))


def _per_hash(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))


def _report(source: str, hashed: DataFrame, per_hash: DataFrame, n_repeated: int) -> DataFrame:
    """Totals of one table from its hash counts and an exact pass over repeated hashes."""
    cols = [c for c in hashed.columns if c != "__h"]
    repeated = per_hash.where(F.col("__n") > 1).select("__h")
    if n_repeated <= BROADCAST_MAX_HASHES:
        repeated = F.broadcast(repeated)
    exact_groups = hashed.join(repeated, "__h", "left_semi").select(*cols).distinct()
    unique_part = per_hash.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("__n") == 1, 1).otherwise(0)), F.lit(0))
         .cast("bigint").alias("distinct_rows"))
    suspect_part = exact_groups.agg(F.lit(0).cast("bigint").alias("total_rows"),
                                    F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    both = unique_part.unionByName(suspect_part).agg(
        F.sum("total_rows").cast("bigint").alias("total_rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"))
    return both.select(F.lit(source).alias("source"), "total_rows", "distinct_rows",
                       (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))


def repeated_rows(df: DataFrame, source: str) -> DataFrame:
    """One row: source, total_rows, distinct_rows, repeated_rows (exact).

    Two passes instead of shuffling every full row: first a 64-bit hash of
    each row is counted (a few bytes per row cross the shuffle); a row whose
    hash occurs once is certainly distinct.  Only rows whose hash repeats
    (true copies, plus any hash collisions) are then grouped on all their
    columns, so collisions are resolved exactly.  NULLs group with NULLs.
    """
    hashed = _hashed(df)
    per_hash = _per_hash(hashed)
    n_repeated = per_hash.where(F.col("__n") > 1).count()
    return _report(source, hashed, per_hash, n_repeated)


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table: total, distinct and repeated row counts.

    One job counts the rows of every table; small tables are then grouped on
    all columns in one pass, large ones take the hash-first pass of
    ``repeated_rows``.
    """
    tables = {t: read_table(spark, data_dir, t) for t in REPORTED_TABLES}
    # Row counts read no column data, so sizing all tables is one cheap job.
    tagged = [df.select(F.lit(t).alias("source")) for t, df in tables.items()]
    rows = {r["source"]: r["count"]
            for r in reduce(DataFrame.unionByName, tagged).groupBy("source").count().collect()}
    parts = []
    for t in REPORTED_TABLES:
        if rows.get(t, 0) < HASH_FIRST_MIN_ROWS:
            parts.append(_one_pass(t, tables[t]))
        else:
            parts.append(repeated_rows(tables[t], t))
    return reduce(DataFrame.unionByName, parts)


def activity_unknown_business_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity table: rows and distinct ids naming a business not in businesses.

    Activity is counted per business_id first, so the anti-join compares one
    row per key on each side whatever the skew of the activity.
    """
    known = load(spark, data_dir, "businesses", ["business_id"])
    parts = []
    for table in ACTIVITY_TABLES:
        rows = load(spark, data_dir, table, ["business_id"], dedupe=False)
        per_key = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("__n"))
        orphans = per_key.join(known, "business_id", "left_anti")
        parts.append(orphans.agg(
            F.lit(table).alias("source"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_businesses")))
    return reduce(DataFrame.unionByName, parts)


def pair_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines that would fail feature lookup, one row per failed check.

    Reasons: 'unknown_user' (not in reviewers), 'unknown_business' (not in
    businesses), 'no_review' (user in no reviews row).  Empty means every
    pair line can be scored.
    """
    users = load(spark, data_dir, "reviewers", ["user_id"])
    biz = load(spark, data_dir, "businesses", ["business_id"])
    reviewed = load(spark, data_dir, "reviews", ["user_id"], dedupe=False).distinct()
    lines = pair_lines(spark, data_dir)
    # Counted key tables: broadcast when small, hot-key split join otherwise.
    lines = lookup_join(lines, users, "user_id", users.count(), found_column="__profiled")
    lines = lookup_join(lines, reviewed, "user_id", reviewed.count(), found_column="__reviewed")
    lines = lookup_join(lines, biz, "business_id", biz.count(), found_column="__listed")
    reasons = F.array_compact(F.array(
        F.when(F.col("__profiled").isNull(), F.lit("unknown_user")),
        F.when(F.col("__listed").isNull(), F.lit("unknown_business")),
        F.when(F.col("__reviewed").isNull(), F.lit("no_review"))))
    return lines.select("user_id", "business_id", "split",
                        F.explode(reasons).alias("reason"))
