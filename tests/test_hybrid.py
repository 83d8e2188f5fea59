"""Two methods joined into one rating prediction."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.cli import predictions
from ratewise.plans import hybrid
from ratewise.plans.baselines import PREDICTION_HEADER
from ratewise.plans.item_cf import predict_ratings_item_cf
from ratewise.plans.predict import ten_feature_rows
from ratewise.sources.sinks import write_predictions
from ratewise.sources.text import pair_lines
from support import sf_dir


def test_weights_have_the_least_squared_error(spark, monkeypatch):
    monkeypatch.setattr(hybrid, "PRIOR_LINES", 0)
    draw = np.random.default_rng(5)
    rows = [(int(s), float(y), float(y + draw.normal() * (3 - s)), float(y + draw.normal()))
            for s, y in zip(draw.integers(0, 3, 600), draw.integers(1, 6, 600))]
    weights = hybrid.learned_weights(spark.createDataFrame(rows, "support int, stars double, item_cf double, boosted_trees double"))
    for support in range(3):
        y, a, b = np.array([r[1:] for r in rows if r[0] == support]).T
        errors = [((w * a + (1 - w) * b - y) ** 2).sum() for w in np.linspace(0, 1, 1001)]
        assert weights[support] == pytest.approx(np.argmin(errors) / 1000, abs=0.001)
    assert weights[0] < weights[1] < weights[2]


def test_weights_without_anything_to_learn_from(spark):
    schema = "support int, stars double, item_cf double, boosted_trees double"
    assert hybrid.learned_weights(spark.createDataFrame([], schema)) == {None: 0.0}
    same = spark.createDataFrame([(1, 4.0, 3.0, 3.0)], schema)
    assert hybrid.learned_weights(same) == {None: 0.0, 1: 0.0}


def test_rare_supports_stay_near_the_overall_weight(spark):
    rows = [(1, 4.0, 4.0, 2.0)] * 1000 + [(2, 4.0, 2.0, 4.0)]
    weights = hybrid.learned_weights(spark.createDataFrame(
        rows, "support int, stars double, item_cf double, boosted_trees double"))
    assert weights[1] > 0.99 and 0.98 < weights[2] < weights[None]


def test_hybrid_is_as_good_as_the_better_method(spark):
    rows = ten_feature_rows(spark, sf_dir("0.1"))
    scored = hybrid.hybrid_scores(rows).cache()
    lines = pair_lines(spark, sf_dir("0.1"), split="val")
    assert scored.count() == lines.count() >= 1000
    assert scored.where("weight between 0 and 1 and abs(weight * item_cf + (1 - weight) * boosted_trees "
                        "- prediction) < 1e-9").count() == scored.count()
    cf = predict_ratings_item_cf(spark, sf_dir("0.1")).distinct()
    together = scored.select("user_id", "business_id", "item_cf").distinct().join(cf, ["user_id", "business_id"])
    assert together.where(F.abs(F.col("item_cf") - F.col("prediction")) > 1e-9).isEmpty()
    stars = lines.groupBy("user_id", "business_id").agg(F.collect_list("stars").alias("all"))
    judged = scored.distinct().join(stars, ["user_id", "business_id"]).withColumn("stars", F.explode("all"))
    errors = judged.agg(*[F.avg(F.pow(F.col(c) - F.col("stars"), 2)).alias(c)
                          for c in ("item_cf", "boosted_trees", "prediction")]).first()
    assert math.sqrt(errors.prediction) <= 1.01 * math.sqrt(min(errors.item_cf, errors.boosted_trees))


def test_validation_stars_change_nothing(spark):
    lines = pair_lines(spark, sf_dir(), split="val")
    scored = [{tuple(r) for r in hybrid.hybrid_scores(ten_feature_rows(spark, sf_dir(), some)).collect()}
              for some in (lines, lines.withColumn("stars", F.lit(1.0)))]
    assert scored[0] == scored[1]


def test_hybrid_predictions_are_written_as_a_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-hybrid-", dir="/tmp"), "predictions")
    write_predictions(predictions(spark, sf_dir(), None, "hybrid"), path, single_file=True)
    with open(path) as file:
        header, *lines = file.read().splitlines()
    assert header == PREDICTION_HEADER and len(lines) == pair_lines(spark, sf_dir(), split="val").count()
    assert all(0 < float(line.split(",")[2]) < 6 for line in lines)
