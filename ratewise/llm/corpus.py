"""Reading the corpus tables and keeping or dropping their rows by document id."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters of [\x20\x09-\x0D], which separate words and do not count in
# comparisons of content.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Id lists up to this many rows (8 MB of ids) are sent to every executor.
BROADCAST_MAX_IDS = 1_000_000

# Rows that Python workers handle at once, and the bytes at which they take fewer.
PORTION_ROWS = 256
PORTION_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with a missing one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def without_white_space(column: str = "text") -> Column:
    return F.translate(whole_text(column), WHITE_SPACE, "")


def small_side(ids: DataFrame) -> DataFrame:
    """``ids``, marked for broadcast if its counted rows are few; else left to a shuffle join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_MAX_IDS else ids


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay."""
    return docs.join(small_side(ids.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small portions, so that results and copies of texts stay small."""
    for batch in batches:
        rows = max(1, min(PORTION_ROWS, PORTION_BYTES * batch.num_rows // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
