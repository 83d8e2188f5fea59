"""Networks stored as units, and latent factors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.models.latent_factors import fit_latent_factors
from ratewise.plans import predict
from ratewise.plans.features import PAIR_FEATURES, pair_feature_rows
from ratewise.sources.text import pair_lines
from support import sf_dir


def test_scores_equal_a_forward_pass_over_the_stored_units(spark):
    units = spark.read.parquet(f"{sf_dir()}/network_weights.parquet").toPandas()
    units = units[units.network == units.network.max()]
    rows = pair_feature_rows(spark, sf_dir()).orderBy("user_id", "business_id", "split").toPandas()
    values = rows[list(PAIR_FEATURES)].to_numpy(float)
    for layer in range(1, 5):
        own = units[units.layer == layer].sort_values("unit")
        values = values @ np.stack(own.weights).T + own.bias.to_numpy()
        values = np.maximum(values, 0) if layer < 4 else values
    want = sorted(zip(rows.user_id, rows.business_id, rows.split, values[:, 0]))
    found = sorted(tuple(r) for r in predict.score_pairs_with_stored_network(spark, sf_dir()).collect())
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in found], [r[3] for r in want])


def test_latent_factors_learn_tastes_and_know_strangers(spark):
    """Made-up ratings: half the users like the even items, the other half the odd ones."""
    random = np.random.default_rng(3)
    rows = [(f"u{u}", f"i{i}", 4.5 if (u + i) % 2 else 1.5) for u in range(60) for i in range(40)
            if random.random() < 0.5]
    ratings = spark.createDataFrame(rows, "user_id string, item string, stars double")
    pairs = spark.createDataFrame([("u0", "i1"), ("u0", "i2"), ("new", "new")], "user_id string, item string")
    model = fit_latent_factors(ratings)
    liked, disliked, unknown = [r.prediction for r in model.transform(pairs).orderBy(F.desc("user_id"), "item").collect()]
    assert liked > 3.7 and disliked < 2.3 and unknown == model.mean


def test_latent_factors_beat_the_mean(spark):
    folder = sf_dir("0.1")
    val = pair_lines(spark, folder, split="val")
    found = predict.predict_ratings_latent_factors(spark, folder)
    assert found.count() == val.count()
    mean = pair_lines(spark, folder, split="train").agg(F.avg("stars")).first()[0]
    joined = val.select("user_id", "business_id", "stars").join(found.distinct(), ["user_id", "business_id"])
    errors = joined.agg(F.avg(F.pow(F.col("stars") - F.col("prediction"), 2)),
                        F.avg(F.pow(F.col("stars") - mean, 2))).first()
    assert joined.count() == val.count() and math.sqrt(errors[0]) < 0.9 * math.sqrt(errors[1])
