"""Gradient-boosted regression trees (Spark ML, Friedman's squared-error boosting).

Spark's defaults stand in for "default settings": 20 trees of depth 5 and
step size 0.1, with a fixed seed.  Training and scoring are distributed by
Spark ML; features are assembled into a vector only at the model boundary.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def fit_gbt(train: DataFrame, features: list[str], label: str = "stars",
            seed: int = DEFAULT_SEED, **params) -> PipelineModel:
    """Fit boosted trees on ``features`` columns against ``label``."""
    assembler = VectorAssembler(inputCols=features, outputCol="__features")
    gbt = GBTRegressor(featuresCol="__features", labelCol=label, predictionCol="prediction",
                       seed=seed, **params)
    # Every boosting iteration re-reads the training rows: keep them cached
    # (spilling to disk) for the duration of the fit only.
    cached = train.select(*features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[assembler, gbt]).fit(cached)
    finally:
        cached.unpersist()


def predict_gbt(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction``."""
    return model.transform(df).drop("__features")


def array_features(df: DataFrame, column: str, width: int, prefix: str = "x") -> tuple[DataFrame, list[str]]:
    """Split an array<double> column into ``width`` named columns."""
    names = [f"{prefix}{i}" for i in range(width)]
    return df.select("*", *[F.col(column)[i].alias(n) for i, n in enumerate(names)]), names
