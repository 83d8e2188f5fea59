"""Item CF and matrix plans against SQL, plus small hand-made cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, sf_dir
from ratewise.models import item_cf
from ratewise.operators.pairs import blocked_pairs_join
from ratewise.plans import item_cf as cf_plans
from ratewise.plans import item_cf_sql, matrix, matrix_sql

CASES = [
    (cf_plans.item_similarity, item_cf_sql.ITEM_SIMILARITY),
    (cf_plans.item_top_neighbours, item_cf_sql.ITEM_TOP_NEIGHBOURS),
    (cf_plans.predict_ratings_item_cf, item_cf_sql.PREDICT_RATINGS_ITEM_CF),
    (cf_plans.item_cf_rmse, item_cf_sql.ITEM_CF_RMSE),
    (matrix.read_feature_matrix, matrix_sql.READ_FEATURE_MATRIX),
    (matrix.read_matrix_labels, matrix_sql.READ_MATRIX_LABELS),
    (matrix.align_matrix_rows, matrix_sql.ALIGN_MATRIX_ROWS),
]


@pytest.mark.parametrize("plan, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir()), duck, sql)


def _ratings(spark):
    # A small hand-made rating matrix: users A-D, items i1-i3 (D has not rated i1).
    rows = [("A", "i1", 5.0), ("A", "i2", 4.0), ("A", "i3", 1.0),
            ("B", "i1", 3.0), ("B", "i2", 3.0), ("B", "i3", 3.0),
            ("C", "i1", 1.0), ("C", "i2", 2.0), ("C", "i3", 5.0),
            ("D", "i2", 4.0), ("D", "i3", 2.0)]
    lines = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    return item_cf.average_ratings(lines)


def test_similarity_golden_case(spark):
    sims = {(r.item_a, r.item_b): r.sim for r in item_cf.similarities(_ratings(spark)).collect()}
    assert math.isclose(sims[("i1", "i2")], 1.0, abs_tol=1e-9)
    assert math.isclose(sims[("i1", "i3")], -1.0, abs_tol=1e-9)
    assert math.isclose(sims[("i2", "i3")], -0.968330, abs_tol=1e-6)


def test_prediction_golden_case(spark):
    ratings = _ratings(spark)
    sims = item_cf.similarities(ratings)
    pairs = spark.createDataFrame([("D", "i1"), ("E", "i1"), ("A", "i9"), ("E", "i9")],
                                  "user_id string, item string")
    got = {(r.user_id, r.item): r.prediction
           for r in item_cf.predict(ratings, sims, pairs).collect()}
    assert math.isclose(got[("D", "i1")], 4.0)
    assert math.isclose(got[("E", "i1")], 3.0)
    assert math.isclose(got[("A", "i9")], 10.0 / 3.0)
    assert math.isclose(got[("E", "i9")], 3.0)


def test_blocked_pairs_join_equals_plain_join(spark):
    # One hot key with many rows on both sides, plus ordinary keys.
    left = spark.range(0, 300).select(
        F.when(F.col("id") < 250, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("key"),
        F.col("id").cast("string").alias("a"))
    right = spark.range(0, 200).select(
        F.when(F.col("id") < 150, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5).cast("string"))).alias("key"),
        (F.col("id") * 10).cast("string").alias("b"))
    blocked = blocked_pairs_join(left, right, "key", "a", "b", block_rows=16)
    plain = left.join(right, "key")
    assert sorted(blocked.collect()) == sorted(plain.collect())


def test_similarity_independent_of_blocking(spark):
    ratings = item_cf.average_ratings(
        cf_plans.pair_lines(spark, sf_dir(), split="train"))
    small = {(r.item_a, r.item_b): r.sim for r in item_cf.similarities(ratings, block_rows=3).collect()}
    big = {(r.item_a, r.item_b): r.sim for r in item_cf.similarities(ratings).collect()}
    assert small.keys() == big.keys()
    assert all(math.isclose(small[k], big[k], abs_tol=1e-9) for k in big)


def test_short_feature_line_fails(spark):
    df = spark.createDataFrame([("'0.1,0.2'",)], "value string")
    with pytest.raises(Exception, match="fewer than 10"):
        df.select(matrix.parse_feature_line(F.col("value"))).collect()


def test_matrix_text_files_keep_line_order_across_splits(spark):
    import os
    import tempfile
    from ratewise.plans.matrix import read_matrix_files
    folder = tempfile.mkdtemp(prefix="run-matrix-", dir="/tmp")
    n = 3000
    with open(os.path.join(folder, "x.txt"), "w") as fx, open(os.path.join(folder, "y.txt"), "w") as fy:
        for k in range(n):
            quote = "'" if k % 3 == 0 else ""
            extra = ",0.5" if k % 7 == 0 else ""
            fx.write(quote + ",".join(f"{(k + j) % 10 / 10:.1f}" for j in range(10)) + extra + quote + "\n")
            fy.write(f"{k}\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_matrix_files(spark, f"{folder}/x.txt", f"{folder}/y.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == n
    for r in rows:
        assert r.label == float(r.position)
        assert r.features[0] == (r.position % 10) / 10


def test_matrix_files_of_different_length_fail(spark):
    import os
    import tempfile
    from ratewise.plans.matrix import read_matrix_files
    folder = tempfile.mkdtemp(prefix="run-matrix-", dir="/tmp")
    with open(os.path.join(folder, "x.txt"), "w") as f:
        f.write(",".join(["0.1"] * 10) + "\n")
    with open(os.path.join(folder, "y.txt"), "w") as f:
        f.write("1\n2\n")
    with pytest.raises(ValueError, match="1 feature lines but 2 label lines"):
        read_matrix_files(spark, f"{folder}/x.txt", f"{folder}/y.txt")


def test_blocked_self_pairs_form_each_pair_once(spark):
    from ratewise.operators.pairs import blocked_self_pairs
    # One heavy key with 120 items, several light keys.
    rows = [("hot", f"i{k:03d}", float(k % 5)) for k in range(120)]
    rows += [(f"u{u}", f"i{(u * 7 + k) % 50:03d}", float(k)) for u in range(10) for k in range(4)]
    df = spark.createDataFrame(rows, "key string, item string, v double").dropDuplicates(["key", "item"])
    got = sorted(tuple(r) for r in blocked_self_pairs(df, "key", "item", "v", block_rows=16).collect())
    want = sorted(tuple(r) for r in blocked_self_pairs(df, "key", "item", "v", block_rows=10**9).collect())
    assert got == want
    by_key = {}
    for key, a, b, x, y in got:
        assert a < b
        by_key.setdefault(key, set()).add((a, b))
    assert len(by_key["hot"]) == 120 * 119 // 2


def test_predictions_independent_of_blocking(spark):
    ratings = item_cf.average_ratings(cf_plans.pair_lines(spark, sf_dir(), split="train"))
    sims = item_cf.similarities(ratings)
    targets = cf_plans.pair_lines(spark, sf_dir(), split="val").withColumnRenamed("business_id", "item")
    small = {(r.user_id, r.item): r.prediction
             for r in item_cf.predict(ratings, sims, targets, block_rows=2).collect()}
    big = {(r.user_id, r.item): r.prediction for r in item_cf.predict(ratings, sims, targets).collect()}
    assert small.keys() == big.keys()
    assert all(math.isclose(small[k], big[k], abs_tol=1e-9) for k in big)
