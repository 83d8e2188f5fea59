"""Feature importance, and errors by popularity."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratewise.models.gbt import fit_gbt
from ratewise.plans import importance, segments
from support import sf_dir


def test_scrambling_moves_one_feature_only(spark):
    rows = spark.range(500).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"),
                                   F.lit(1.5).alias("c"), F.col("id").alias("key"))
    moved = importance.scrambled(rows, ["a", "b", "c"]).toPandas()
    assert len(moved) == 1500
    for name, part in moved.groupby("scrambled"):
        values = {"a": part.a, "b": part.b / 2, "c": part.key}
        assert sorted(values[name]) == list(range(500)) and (part.c == 1.5).all()
        for other in {"a", "b"} - {name}:
            assert (values[other] == part.key).all()
        assert name == "c" or (values[name] != part.key).all()


def test_a_constant_feature_has_no_importance(spark):
    rows = spark.range(2000).select((F.rand(1) * 5).alias("f1"), F.lit(2.0).alias("f2"), F.rand(2).alias("f3"))
    rows = rows.withColumn("stars", F.col("f1")).cache()
    model = fit_gbt(rows, ["f1", "f2", "f3"])
    first, *others = importance.feature_importance(model, rows, ["f1", "f2", "f3"]).orderBy("place").collect()
    assert (first.feature, first.place, first.n) == ("f1", 1, 2000) and first.increase > 1
    assert [r.increase for r in others if r.feature == "f2"] == [0.0]
    assert len({r.rmse for r in (first, *others)}) == 1


def test_segments_add_up_to_the_whole(spark):
    from ratewise.plans.predict import compare_rating_models
    rows = segments.prediction_error_by_segment(spark, sf_dir()).collect()
    whole = {r.model: r for r in compare_rating_models(spark, sf_dir()).collect()}
    assert {r.decile for r in rows} == set(range(1, 11)) and len(rows) == 40
    for model, total in whole.items():
        own = [r for r in rows if r.model == model]
        assert sum(r.n for r in own) == total.n
        assert math.sqrt(sum(r.n * r.rmse ** 2 for r in own) / total.n) == pytest.approx(total.rmse)
    for decile in range(1, 11):
        own = sorted((r for r in rows if r.decile == decile), key=lambda r: r.place)
        assert [r.place for r in own] == [1, 2, 3, 4] and own == sorted(own, key=lambda r: (r.rmse, r.model))
        assert len({(r.businesses, r.n) for r in own}) == 1
