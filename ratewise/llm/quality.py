"""A quality classifier trained without labels.

Nine rough rules may object to a text, and overlap in what they catch.  Expectation-maximisation over
all texts estimates how reliable each rule is from how the rules agree, and
gives each pattern of votes a probability.  These probabilities, on a bounded
sample of texts, train a linear scorer of hashed features, which then scores
every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_batches, small_side, whole_text
from ratewise.session import checkpointed

SYMBOLS = b"#$%&*|<>{}[]^~_=+@\\"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# In UTF-8: all but the first byte of a character, all bytes of characters outside
# ASCII, and first bytes of letters in scripts that mostly don't part words by spaces.
FURTHER = bytes(range(0x80, 0xC0))
NOT_ASCII = bytes(range(0x80, 0x100))
UNSPACED = bytes([0xE0, 0xE1, *range(0xE3, 0xEA)])
RULES = 9
# The rules are meant to object to no more than this share of good texts; without
# a limit, a kind of bad text that only few rules catch would pass for good.
GOOD_TEXT_OBJECTIONS = 0.02

FEATURES = 1024
# Texts that train the scorer, at most.
SAMPLE_ROWS = 8192
# Of these, so many are unpacked at once.
PORTION_SAMPLE = 1024
RIDGE = 1.0
STEPS = 8


def traits(text: bytes) -> dict[str, float]:
    """What the rules judge, each as a rate, so that long and short texts compare.

    Sizes are in characters.  Where words aren't parted by spaces, two
    characters count as a word.  Word length leaves out characters beyond ASCII:
    how long words usually are differs between scripts, and keys, addresses and
    the like are in ASCII.
    """
    words = text.split()
    size, count = max(1, len(text.translate(None, FURTHER))), max(1, len(words))
    spoken = max(count, (len(text) - len(text.translate(None, UNSPACED))) / 2)
    sentences = [s.strip() for s in text.replace(b"!", b".").split(b".")]
    sentences = [s for s in sentences if s]
    return {
        "symbols": (len(text) - len(text.translate(None, SYMBOLS))) / size,
        "symbol_runs": sum(text.count(2 * SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS))) / spoken,
        "lone_symbols": sum(w in SYMBOLS for w in words) / count,
        "capitals": (len(text) - len(text.translate(None, CAPITALS))) / size,
        "shouts": text.count(b"!") / spoken,
        "variety": len(set(words)) / count ** 0.5,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / count,
        "same_sentences": 1 - len(set(sentences)) / max(1, len(sentences)),
        "word_length": len(text.translate(None, NOT_ASCII)) / spoken,
        "words": len(words),
    }


def votes(t: dict[str, float]) -> list[bool]:
    """Whether each rule objects to the text; most judge only texts of some length."""
    long_enough = t["words"] >= 12
    return [t["symbols"] >= 0.025,
            t["symbol_runs"] >= 0.1,
            long_enough and t["lone_symbols"] >= 0.1,
            long_enough and t["word_length"] >= 7.3,
            long_enough and t["capitals"] >= 0.2,
            t["shouts"] >= 0.3,
            long_enough and t["repeats"] >= 0.12,
            long_enough and t["variety"] <= 2.5,
            long_enough and t["same_sentences"] >= 0.35]


def vote_pattern(text: bytes) -> int:
    return sum(v << i for i, v in enumerate(votes(traits(text))))


def learn_from_agreement(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good.

    Each rule has a chance of objecting to good texts and one of objecting to
    bad texts; both are estimated from the current probabilities, which follow
    from them in turn.  At the start every objection is believed.
    """
    cast = (patterns[:, None] >> np.arange(RULES) & 1).astype(float)
    good = np.where(cast.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for share, most in ((good, GOOD_TEXT_OBJECTIONS), (1 - good, 1.0)):
            weight = share * counts
            chance = np.minimum((weight @ cast + 1) / (weight.sum() + 2), most)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.log(prior) + cast @ np.log(chance) + (1 - cast) @ np.log(1 - chance))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def features(text: bytes) -> np.ndarray:
    """Hashed pairs of neighbouring bytes by frequency, and hashed ranges of the traits."""
    codes = np.frombuffer(text, np.uint8).astype(np.int32)
    found = np.bincount((codes[:-1] * 257 + codes[1:]) % FEATURES, minlength=FEATURES)
    vector = np.sqrt(found / max(1, found.sum()))
    for name, value in traits(text).items():
        step = int(np.floor(2 * np.log2(value + 1 / 64)))
        vector[crc32(f"{name} {step}".encode()) % FEATURES] += 1
    return vector.astype(np.float32)


def fit_scorer(packed: list[bytes], good: np.ndarray) -> np.ndarray:
    """Weights, the constant last, of a ridge logistic regression on probabilities.

    ``packed`` holds compressed features.  Each step adds them up portion by portion, so the
    sample is never held unpacked as a whole.
    """
    weights = np.zeros(FEATURES + 1)
    for _ in range(STEPS):
        slope, curve = -RIDGE * weights, RIDGE * np.eye(len(weights))
        for start in range(0, len(packed), PORTION_SAMPLE):
            portion = packed[start:start + PORTION_SAMPLE]
            x = np.ones((len(portion), len(weights)))
            for row, vector in zip(x, portion):
                row[:-1] = np.frombuffer(decompress(vector), np.float32)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (good[start:start + PORTION_SAMPLE] - p)
            curve += (x * (p * (1 - p))[:, None]).T @ x
        weights += np.linalg.solve(curve, slope)
    return weights


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t.as_buffer().to_pybytes() for t in batch["text"]]


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        yield pa.record_batch([pa.array([vote_pattern(t) for t in _texts(batch)], pa.int64())],
                              ["pattern"])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = _texts(batch)
        yield pa.record_batch([pa.array([vote_pattern(t) for t in texts], pa.int64()),
                               pa.array([compress(features(t).tobytes(), 1) for t in texts], pa.binary())],
                              ["pattern", "features"])


def _scored(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        scores = [1 / (1 + np.exp(-float(np.clip(features(t) @ weights[:-1] + weights[-1], -30, 30))))
                  if t.strip() else 0.0 for t in _texts(batch)]
        yield batch.drop_columns(["text"]).append_column("quality", pa.array(scores, pa.float64()))


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the scorer; the vote counts cover every text, the sample at most SAMPLE_ROWS."""
    texts = docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    counted = texts.select("text").mapInArrow(_patterns, "pattern long").groupBy("pattern").count()
    rows = counted.collect()  # at most 2 ** RULES patterns
    if not rows:
        return np.zeros(FEATURES + 1)
    patterns = np.array([r["pattern"] for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    good = dict(zip(patterns.tolist(), learn_from_agreement(patterns, counts)))
    share = min(1.0, SAMPLE_ROWS / counts.sum())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))
    sample = texts.where(chosen).select("text").mapInArrow(
        _sampled, "pattern long, features binary").limit(SAMPLE_ROWS).collect()
    if not sample:
        return np.zeros(FEATURES + 1)
    return fit_scorer([r["features"] for r in sample],
                      np.array([good.get(r["pattern"], 0.5) for r in sample]))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality``, the probability that the text is good, of every row.

    A null text, or one without words, scores 0.  Repeated rows score alike;
    other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text"))
    return texts.mapInArrow(partial(_scored, weights=train(docs)), "doc_id long, quality double")


def keep_good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with their columns.

    Only texts go through Python workers.  Those rejected come back as digests, by which
    Spark drops their rows; so equal texts share their fate, whatever their ids.  A null
    text, or one without words, goes; an empty table stays empty.
    """
    digest = F.unhex(F.md5(whole_text()))
    scored = docs.select(digest.alias("digest"), F.encode(whole_text(), "UTF-8").alias("text")).mapInArrow(
        partial(_scored, weights=train(docs)), "digest binary, quality double")
    rejected = checkpointed(scored.where(F.col("quality") < least).select("digest").distinct(), "rejected")
    return docs.join(small_side(rejected), digest == rejected["digest"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether it is kept."""
    scored = score_quality(read_documents(spark, data_dir))
    return scored.withColumn("kept", F.col("quality") >= 0.5)
