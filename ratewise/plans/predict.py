"""Rating prediction jobs: features, fit on training lines, score validation lines.

The jobs share one plan shape: fit scaling statistics on the whole
dimensions, attach features to every pair line with two lookups, checkpoint
those rows once (training reads them once per epoch plus a counting pass),
fit on ``split = 'train'`` and score ``split = 'val'``.  Only statistics and
model parameters reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import format_double
from ratewise.models.evaluation import compare_models, rmse
from ratewise.models.gbt import array_features, fit_gbt, predict_gbt
from ratewise.models.latent_factors import fit_latent_factors
from ratewise.models.mlp import MLPModel, MLPRegressor, network_from_units
from ratewise.operators.joins import lookup_join
from ratewise.plans.features import (PAIR_FEATURES, TWO_BUSINESS_FEATURES, ScaledDimensions,
                                     attach_pair_features, scaled_dimensions)
from ratewise.session import checkpointed
from ratewise.sources.tables import checked, read_table
from ratewise.sources.text import pair_lines

SEED = 42


@dataclass
class FeatureRows:
    """Pair lines with scaled features, split into training and validation rows."""

    train: DataFrame
    val: DataFrame
    features: list[str]
    dimensions: ScaledDimensions


def ten_feature_rows(spark: SparkSession, data_dir: str, val_lines: DataFrame | None = None
                     ) -> FeatureRows:
    """f1..f10 for training lines and for validation lines (the table's or given ones)."""
    sd = scaled_dimensions(spark, data_dir)
    lines = pair_lines(spark, data_dir)
    if val_lines is not None:
        lines = lines.where(F.col("split") == "train").unionByName(
            val_lines.select("user_id", "business_id", "stars", F.lit("val").alias("split")))
    rows = checkpointed(attach_pair_features(lines, sd).select(
        "user_id", "business_id", "split", "stars", *PAIR_FEATURES))
    return FeatureRows(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "val"),
                       list(PAIR_FEATURES), sd)


def two_feature_rows(spark: SparkSession, data_dir: str, val_lines: DataFrame | None = None
                     ) -> FeatureRows:
    """f2, f3 (business stars and review count) for training and validation lines."""
    sd = scaled_dimensions(spark, data_dir, business_only=True)
    lines = pair_lines(spark, data_dir)
    if val_lines is not None:
        lines = lines.where(F.col("split") == "train").unionByName(
            val_lines.select("user_id", "business_id", "stars", F.lit("val").alias("split")))
    rows = lookup_join(lines, sd.business, "business_id", sd.business_rows,
                       missing_message="unknown business")
    rows = checkpointed(rows.select("user_id", "business_id", "split", "stars",
                                    *TWO_BUSINESS_FEATURES))
    return FeatureRows(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "val"),
                       list(TWO_BUSINESS_FEATURES), sd)


def mlp_scores(rows: FeatureRows, epochs: int = 1, hidden=(128, 64, 32),
               learning_rate: float = 1e-3) -> DataFrame:
    """Validation rows with a prediction of a freshly trained dense network."""
    model = MLPRegressor(rows.features, "stars", tuple(hidden), epochs=epochs,
                         learning_rate=learning_rate, seed=SEED).fit(rows.train)
    return model.transform(rows.val)


def gbt_scores(rows: FeatureRows) -> DataFrame:
    model = fit_gbt(rows.train, rows.features, "stars", seed=SEED)
    return predict_gbt(model, rows.val)


def _output(scored: DataFrame) -> DataFrame:
    return scored.select("user_id", "business_id", F.col("prediction").cast("double"))


def predict_ratings_ten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: 10-128-64-32-1 network, one epoch, on the ten scaled features."""
    return _output(mlp_scores(ten_feature_rows(spark, data_dir)))


def predict_ratings_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant: 2-128-64-32-1 network, two epochs, on business stars and review count."""
    return _output(mlp_scores(two_feature_rows(spark, data_dir), epochs=2))


def predict_ratings_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main network for every validation line, unknown users or businesses included.

    The network trains on the training lines whose user and business are
    known (exactly the main job's training set); validation lines with an
    unknown side get that side's mean scaled features and are flagged
    ``cold`` instead of failing the job.
    """
    from ratewise.plans.features import cold_start_rows
    rows = checkpointed(cold_start_rows(pair_lines(spark, data_dir), scaled_dimensions(spark, data_dir)))
    train = rows.where((F.col("split") == "train") & ~F.col("cold"))
    val = rows.where(F.col("split") == "val")
    model = MLPRegressor(list(PAIR_FEATURES), "stars", seed=SEED).fit(train)
    return model.transform(val).select("user_id", "business_id",
                                       F.col("prediction").cast("double"), "cold")


def predict_ratings_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression trees on the ten scaled features."""
    return _output(gbt_scores(ten_feature_rows(spark, data_dir)))


def scored_by_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Validation lines with the prediction of each method."""
    from ratewise.plans.item_cf import item_cf_predictions
    rows = ten_feature_rows(spark, data_dir)
    train_mean = rows.train.agg(F.avg("stars")).first()[0]
    return {
        "train_mean": rows.val.withColumn("prediction", F.lit(train_mean)),
        "neural_network": mlp_scores(rows),
        "boosted_trees": gbt_scores(rows),
        "item_cf": item_cf_predictions(spark, data_dir),
    }


def compare_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the training mean, the network, boosted trees and item CF."""
    return compare_models(scored_by_model(spark, data_dir)).select("model", "rmse", "n")


TUNING_VARIANTS = {
    "base": {"hidden": (128, 64, 32), "learning_rate": 1e-3},
    "extra_layer": {"hidden": (128, 64, 32, 16), "learning_rate": 1e-3},
    "lr_0_01": {"hidden": (128, 64, 32), "learning_rate": 1e-2},
}


def mlp_tuning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the base network, an extra 16-unit layer and learning rate 0.01."""
    rows = ten_feature_rows(spark, data_dir)
    scored = {name: mlp_scores(rows, **cfg) for name, cfg in TUNING_VARIANTS.items()}
    return compare_models(scored).select(F.col("model").alias("variant"), "n", "rmse")


def export_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines as feature arrays [f1..f10] with their label."""
    rows = ten_feature_rows(spark, data_dir)
    return rows.train.select("user_id", "business_id",
                             F.array(*PAIR_FEATURES).alias("features"),
                             F.col("stars").alias("label"))


def write_training_matrix(matrix: DataFrame, features_path: str, labels_path: str) -> None:
    """Write feature lines (ten comma-separated numbers) and label lines in matching order.

    Both outputs come from one checkpointed, numbered copy of the rows and
    are written sorted by that number, so line k of one goes with line k of
    the other (part files in name order).
    """
    from ratewise.operators.indexing import sequential_index
    numbered = sequential_index(matrix.withColumn("__key", F.xxhash64(*matrix.columns)),
                                order_by=["__key"], index_col="__line")
    numbered = checkpointed(numbered)
    (numbered.repartitionByRange("__line").sortWithinPartitions("__line")
             .select(F.array_join(F.transform("features", format_double), ",").alias("value"))
             .write.mode("overwrite").text(features_path))
    (numbered.repartitionByRange("__line").sortWithinPartitions("__line")
             .select(format_double("label").alias("value"))
             .write.mode("overwrite").text(labels_path))


def _matrix_sets(spark: SparkSession, data_dir: str):
    from ratewise.plans.matrix import WIDTH, aligned
    rows = checkpointed(aligned(spark, data_dir))
    rows, names = array_features(rows, "features", WIDTH)
    return rows.where(F.col("set") == "train"), rows.where(F.col("set") == "test"), names


def evaluate_precomputed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network on the precomputed training lines; RMSE on the test lines."""
    train, test, names = _matrix_sets(spark, data_dir)
    model = MLPRegressor(names, "label", seed=SEED).fit(train)
    return rmse(model.transform(test), label="label").select("rmse", "n")


def evaluate_matrix_against_rating_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network on the precomputed training lines; RMSE against the validation rating file."""
    from ratewise.plans.matrix import WIDTH, aligned, rated_test_lines
    train, names = array_features(checkpointed(aligned(spark, data_dir, ("train",))), "features", WIDTH)
    test, _ = array_features(checkpointed(rated_test_lines(spark, data_dir)), "features", WIDTH)
    model = MLPRegressor(names, "label", seed=SEED).fit(train)
    return rmse(model.transform(test), label="label").select("n", "rmse")


def evaluate_precomputed_matrix_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the precomputed training lines; RMSE on the test lines."""
    train, test, names = _matrix_sets(spark, data_dir)
    model = fit_gbt(train, names, "label", seed=SEED)
    return rmse(predict_gbt(model, test), label="label").select("n", "rmse")


def fit_ten_feature_model(spark: SparkSession, data_dir: str, model_path: str) -> MLPModel:
    """Train the main network and save it with the scaling statistics it needs."""
    import json
    rows = ten_feature_rows(spark, data_dir)
    model = MLPRegressor(rows.features, "stars", seed=SEED).fit(rows.train)
    model.save(spark, f"{model_path}/network")
    stats = json.dumps(rows.dimensions.stats())
    spark.createDataFrame([(stats,)], "stats string").coalesce(1).write.mode("overwrite") \
         .parquet(f"{model_path}/scaling")
    return model


def score_pairs_with_saved_model(spark: SparkSession, data_dir: str, model_path: str
                                 ) -> DataFrame:
    """Score every pair line with a saved network and its saved scaling statistics.

    Nothing is refitted: the feature tables are rebuilt from the data with
    the stored minimum and maximum of each feature, and the stored weights
    score the rows.
    """
    import json

    from ratewise.operators.scaling import Ranges
    model = MLPModel.load(spark, f"{model_path}/network")
    stats = json.loads(spark.read.parquet(f"{model_path}/scaling").first()["stats"])
    sd = scaled_dimensions(spark, data_dir,
                           fitted={k: Ranges.from_dict(v) for k, v in stats.items()})
    rows = attach_pair_features(pair_lines(spark, data_dir), sd)
    scored = model.transform(rows.select("user_id", "business_id", "split", *PAIR_FEATURES))
    return scored.select("user_id", "business_id", "split", "prediction")


def score_pairs_with_stored_network(spark: SparkSession, data_dir: str, network: int | None = None) -> DataFrame:
    """Score every pair line with a network of the ``network_weights`` table, by default the newest."""
    units = read_table(spark, data_dir, "network_weights")
    if network is None:
        network = units.agg(F.max("network")).first()[0]
    model = network_from_units(checked(units.where(F.col("network") == network), "network_weights"),
                               list(PAIR_FEATURES))
    rows = attach_pair_features(pair_lines(spark, data_dir), scaled_dimensions(spark, data_dir))
    return model.transform(rows.select("user_id", "business_id", "split", *PAIR_FEATURES)).select(
        "user_id", "business_id", "split", "prediction")


def predict_ratings_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors learned from the training lines alone, for every validation line."""
    lines = pair_lines(spark, data_dir).withColumnRenamed("business_id", "item")
    train = checkpointed(lines.where(F.col("split") == "train").select("user_id", "item", "stars"), "ratings")
    val = lines.where(F.col("split") == "val").select("user_id", "item")
    return fit_latent_factors(train, SEED).transform(val).withColumnRenamed("item", "business_id")
