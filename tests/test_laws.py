"""Laws the outputs must satisfy whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from support import sf_dir
from ratewise.plans import features, predict
from ratewise.sources.text import pair_lines


def test_two_feature_network_scores_a_business_the_same_for_every_user(spark):
    scored = predict.predict_ratings_business_features(spark, sf_dir())
    per_business = scored.groupBy("business_id").agg(
        F.countDistinct(F.round("prediction", 12)).alias("k"))
    assert per_business.where("k > 1").count() == 0
    val = pair_lines(spark, sf_dir(), split="val")
    assert scored.count() == val.count()


def test_pair_features_one_row_per_line_and_scaled_to_unit_interval(spark):
    rows = features.pair_feature_rows(spark, sf_dir())
    assert rows.count() == pair_lines(spark, sf_dir()).count()
    bounds = rows.agg(*[F.min(f).alias(f"lo_{f}") for f in features.PAIR_FEATURES],
                      *[F.max(f).alias(f"hi_{f}") for f in features.PAIR_FEATURES]).first()
    for f in features.PAIR_FEATURES:
        assert 0.0 <= bounds[f"lo_{f}"] <= bounds[f"hi_{f}"] <= 1.0


def test_business_pair_features_equal_for_equal_business(spark):
    rows = features.business_pair_feature_rows(spark, sf_dir())
    spread = rows.groupBy("business_id").agg(F.countDistinct("f2", "f3").alias("k"))
    assert spread.where("k > 1").count() == 0


def test_predictions_are_finite_and_one_per_validation_line(spark):
    scored = predict.predict_ratings_boosted_trees(spark, sf_dir())
    assert scored.count() == pair_lines(spark, sf_dir(), split="val").count()
    assert scored.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0


def test_model_comparison_ranks_models_against_exact_baselines(spark, duck):
    import math

    from ratewise.plans import item_cf_sql, tables_sql
    rows = {r.model: r for r in predict.compare_rating_models(spark, sf_dir()).collect()}
    assert set(rows) == {"train_mean", "neural_network", "boosted_trees", "item_cf"}
    assert len({r.n for r in rows.values()}) == 1
    mean_rmse = duck.execute(f"SELECT rmse FROM ({tables_sql.VALIDATION_RMSE_TRAINING_MEAN})").fetchone()[0]
    cf_rmse = duck.execute(f"SELECT rmse FROM ({item_cf_sql.ITEM_CF_RMSE})").fetchone()[0]
    assert math.isclose(rows["train_mean"].rmse, mean_rmse, rel_tol=1e-9)
    assert math.isclose(rows["item_cf"].rmse, cf_rmse, rel_tol=1e-9)
    assert rows["neural_network"].rmse < mean_rmse
    assert rows["boosted_trees"].rmse < mean_rmse
