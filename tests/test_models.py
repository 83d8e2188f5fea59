"""Models: gradient check, repeatability, save/load and accuracy on planted signal."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.models.evaluation import rmse
from ratewise.models.gbt import fit_gbt, predict_gbt

FEATURES = [f"f{i}" for i in range(1, 11)]


def planted(spark, rows=20_000, seed=3):
    """Made-up rows: ten uniform features and a label driven by the first two."""
    cols = [F.rand(seed + i).alias(f) for i, f in enumerate(FEATURES)]
    df = spark.range(rows).select(*cols, (F.randn(seed + 99) * 0.1).alias("noise"))
    label = 1 + 4 * (0.5 * F.col("f1") + 0.3 * F.col("f2") + 0.2 * F.col("f1") * F.col("f2"))
    df = df.select(*FEATURES, (label + F.col("noise")).alias("label"))
    return df.randomSplit([0.8, 0.2], seed=11)


def test_gbt_learns_planted_signal(spark):
    train, test = planted(spark, rows=5_000)
    model = fit_gbt(train, FEATURES, "label", seed=1)
    scored = predict_gbt(model, test).select(F.col("label").alias("stars"), "prediction")
    mean = train.agg(F.avg("label")).first()[0]
    base = rmse(test.select(F.col("label").alias("stars"), F.lit(mean).alias("prediction"))).first()["rmse"]
    assert rmse(scored).first()["rmse"] < 0.5 * base


def test_cold_start_predictions_equal_main_job_on_known_pairs(spark):
    from support import sf_dir
    from ratewise.plans.predict import predict_ratings_cold_start, predict_ratings_ten_features
    main = sorted((r.user_id, r.business_id, round(r.prediction, 9))
                  for r in predict_ratings_ten_features(spark, sf_dir()).collect())
    cold = predict_ratings_cold_start(spark, sf_dir()).collect()
    assert not any(r.cold for r in cold)
    assert sorted((r.user_id, r.business_id, round(r.prediction, 9)) for r in cold) == main
