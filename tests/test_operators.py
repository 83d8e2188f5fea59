"""Operators whose large-data paths are forced here with tiny thresholds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators.indexing import sequential_index
from ratewise.operators.joins import lookup_join
from ratewise.operators.topk import top_k_per_group


def _facts_and_dim(spark):
    # One key holds most fact rows; one fact names a key missing from the dimension.
    facts = spark.range(0, 500).select(
        F.when(F.col("id") < 300, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 9).cast("string"))).alias("key"),
        F.col("id"))
    dim = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(9)],
                                "key string, v double")
    return facts, dim


def test_hot_key_split_join_equals_broadcast_join(spark):
    facts, dim = _facts_and_dim(spark)
    plain = lookup_join(facts, dim, "key", 10, missing_message="missing")
    split = lookup_join(facts, dim, "key", 10, missing_message="missing", broadcast_max_rows=0,
                        hot_key_min_rows=50)
    assert sorted(plain.collect()) == sorted(split.collect())
    assert split.count() == 500


def test_lookup_join_fails_on_missing_key(spark):
    facts, dim = _facts_and_dim(spark)
    with pytest.raises(Exception, match="missing: k8"):
        lookup_join(facts, dim.where("key <> 'k8'"), "key", 9, missing_message="missing",
                    broadcast_max_rows=0, hot_key_min_rows=50).collect()


def test_sequential_index_across_many_ranges(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).cast("string").alias("k"),
                                     (F.col("id") % 3).alias("g"))
    out = sequential_index(df, order_by=["k"], partition_by=["g"], index_col="idx",
                           rows_per_range=37)
    for g in range(3):
        rows = sorted((r.k, r.idx) for r in out.where(F.col("g") == g).collect())
        assert [i for _, i in rows] == list(range(len(rows)))


def test_top_k_keeps_first_k_with_ties_broken(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 1.0), ("a", "z", 0.5), ("b", "x", 2.0)],
                               "g string, item string, s double")
    out = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("item").asc()], 2)
    assert sorted((r.g, r.item, r["rank"]) for r in out.collect()) == [
        ("a", "x", 1), ("a", "y", 2), ("b", "x", 1)]


def test_sequential_index_offsets_computed_in_spark_for_many_groups(spark, monkeypatch):
    from ratewise.operators import indexing
    monkeypatch.setattr(indexing, "MAX_DRIVER_OFFSETS", 2)
    df = spark.range(0, 600).select((F.col("id") * 7 % 600).alias("k"), (F.col("id") % 4).alias("g"))
    out = sequential_index(df, order_by=["k"], partition_by=["g"], index_col="idx", rows_per_range=50)
    for g in range(4):
        rows = sorted((r.k, r.idx) for r in out.where(F.col("g") == g).collect())
        assert [i for _, i in rows] == list(range(len(rows)))


def test_repeated_rows_resolve_hash_collisions_exactly(spark):
    from ratewise.plans.quality import repeated_rows
    # NULLs are skipped by the row hash, so the first two rows collide while
    # differing; the third is a true copy of the first.
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("b", "c")],
                               "x string, y string")
    row = repeated_rows(df, "t").first()
    assert (row.total_rows, row.distinct_rows, row.repeated_rows) == (4, 3, 1)


def test_repeated_rows_compare_maps_as_sets(spark):
    from ratewise.plans.quality import repeated_rows
    df = spark.createDataFrame([("a", {"k": 1, "j": 2}), ("a", {"j": 2, "k": 1}), ("a", None),
                                ("a", None)], "x string, m map<string,bigint>")
    row = repeated_rows(df, "t").first()
    assert (row.total_rows, row.distinct_rows) == (4, 2)


def test_repeated_row_report_paths_agree(spark, monkeypatch):
    from support import sf_dir
    from ratewise.plans import quality
    small = sorted(tuple(r) for r in quality.repeated_row_report(spark, sf_dir("0.001")).collect())
    monkeypatch.setattr(quality, "HASH_FIRST_MIN_ROWS", 0)
    large = sorted(tuple(r) for r in quality.repeated_row_report(spark, sf_dir("0.001")).collect())
    assert small == large
