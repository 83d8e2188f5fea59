"""From raw documents to token ids: filter, deduplicate twice, mix, encode.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns piece ids.  Between stages
the documents are written to the shared work folder and read again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.content_dedup import drop_exact_duplicates
from ratewise.llm.corpus import read_documents
from ratewise.llm.mixing import PRODUCTION_WEIGHTS, mix_sources, source_domain
from ratewise.llm.near_dedup import drop_near_duplicates
from ratewise.llm.pieces import encode_pieces, read_model
from ratewise.llm.quality import keep_good_documents
from ratewise.session import checkpointed


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that the quality classifier accepts."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal content."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights; a source in short supply repeats some of its own."""
    return mix_sources(docs, source_domain(), PRODUCTION_WEIGHTS)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, round_trip`` of each document in the mix."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("quality", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of the documents in ``sf_dir`` that pass every stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
