"""The quality classifier against labels that it never sees."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ratewise.llm.quality import FEATURES, SAMPLE_ROWS, document_quality, score_quality, train


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_quality(spark, folder).join(labels.withColumnRenamed("quality", "good"), "doc_id")
    right = judged.where("kept = (good = 1)").count()
    assert right / judged.count() > 0.95


def test_clean_texts_in_other_scripts_are_kept(spark):
    """A third of the rows are made-up Russian and Chinese texts of ordinary words."""
    random = np.random.default_rng(6)
    russian = ("утром старый рыбак вышел к реке и долго смотрел на воду потом сосед принёс свежий хлеб они "
               "говорили о погоде урожае детях которые учились в городском университете вечером начался "
               "тёплый дождь дорога опустела только собака бежала домой через широкое поле").split()
    chinese = list("早上老人走到河边看着水面邻居带来新鲜的面包他们谈天气收成和在城里读书的孩子晚上下起了小雨路上没有人")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    count, rows = docs.count() // 4, []
    for i in range(count):
        for first, words, gap, stop in ((10**9, russian, " ", ". "), (2 * 10**9, chinese, "", "。 ")):
            rows.append((first + i, "".join(gap.join(random.choice(words, random.integers(8, 16))) + stop
                                            for _ in range(random.integers(5, 30)))))
    scored = score_quality(docs.union(spark.createDataFrame(rows, docs.schema))).where("quality >= 0.5")
    kept = [r.doc_id for r in scored.collect()]
    assert sum(10**9 <= i < 2 * 10**9 for i in kept) > 0.95 * count
    assert sum(i >= 2 * 10**9 for i in kept) > 0.95 * count
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = labels.where((labels.quality == 1) == labels.doc_id.isin(kept)).count()
    assert right / labels.count() > 0.95


def test_training_holds_the_sample_packed(spark):
    """A full sample of made-up texts, unpacked as a whole, would take over 60 MB for each copy."""
    docs = spark.range(SAMPLE_ROWS).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", *[F.left(F.md5(F.concat_ws(" ", "id", F.lit(i))), F.lit(6)) for i in range(40)]).alias("text"))
    tracemalloc.start()
    try:
        weights = train(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(weights) == FEATURES + 1 and weights.any()
    assert peak < 90e6
