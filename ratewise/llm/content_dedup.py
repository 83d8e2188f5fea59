"""Exact deduplication by a content sort.

Texts are compared without white space.  Rows are range-partitioned at sampled
splitters by the start of that content and sorted on disk, so equal texts lie
next to each other; each row is then compared in full with its neighbour.  The
sort goes on by length and id, so the first row of a run of equals is the one
to keep, and a text that fills a large part of the corpus spreads over as many
ranges as it needs.  The few runs that touch the end of a range are joined up
afterwards from one summary row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.corpus import read_documents, small_side, whole_text, without_white_space
from ratewise.session import checkpointed

# Splitters and sort keys hold this many characters of the content, then its
# digest: enough to spread the corpus, and small however long the texts are.
KEY_CHARS = 24
ROWS_OUT = 50_000

RUN_ROWS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()),
                      ("keep_chars", pa.int64()), ("group_size", pa.int64()), ("first", pa.bool_()),
                      ("edge", pa.int64())])
RUN_COLUMNS = ("doc_id long, text_sha256 string, keep_id long, keep_chars long, group_size long, "
               "first boolean, edge long")


def _runs(rows: pa.Table, starts: np.ndarray, edge: int | None) -> Iterator[pa.RecordBatch]:
    """Rows of complete runs of equal texts; ``starts`` are the runs' first rows."""
    sizes = np.diff(np.append(starts, rows.num_rows))
    at = np.repeat(starts, sizes)
    head = rows.take(pa.array(at))
    out = pa.table([rows["doc_id"], rows["sha"], head["doc_id"], head["chars"],
                    pa.array(np.repeat(sizes, sizes)), pa.array(at == np.arange(rows.num_rows)),
                    pa.array([edge] * rows.num_rows, pa.int64())], schema=RUN_ROWS)
    yield from out.combine_chunks().to_batches(max_chunksize=ROWS_OUT)


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours of one sorted range and describe the runs of equal texts.

    Only ids, lengths and digests of an open run are held, never its texts.
    The first and last run of a range are numbered in ``edge``.
    """
    part = TaskContext.get().partitionId()
    open_run: list[pa.RecordBatch] = []
    before, edge = None, 2 * part
    for batch in batches:
        if not batch.num_rows:
            continue
        content, narrow = batch["content"], batch.select(["doc_id", "chars", "sha"])
        new = np.empty(batch.num_rows, bool)
        new[0] = before is None or content[0].as_py() != before
        new[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        before = content[-1].as_py()
        starts = np.flatnonzero(new)
        if not len(starts):
            open_run.append(narrow)
            continue
        if open_run or starts[0]:
            open_run.append(narrow[:starts[0]])
            yield from _runs(pa.Table.from_batches(open_run), np.array([0]), edge)
            edge = None
        if starts[-1] > starts[0]:
            if edge is not None:
                yield from _runs(pa.Table.from_batches([narrow[starts[0]:starts[1]]]),
                                 np.array([0]), edge)
                starts, edge = starts[1:], None
            if starts[-1] > starts[0]:
                yield from _runs(pa.Table.from_batches([narrow[starts[0]:starts[-1]]]),
                                 starts[:-1] - starts[0], None)
        open_run = [narrow[starts[-1]:]]
    if open_run:
        yield from _runs(pa.Table.from_batches(open_run), np.array([0]), 2 * part + 1)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``, dropped ones too.

    ``doc_id, keep_id, group_size, kept, text_sha256``: of the texts that are
    equal without white space, the one with the most characters stays, then
    the smallest id.  A null text is an empty one; all empty texts are equal.
    A null id sorts before all others.  Of wholly repeated rows exactly one is
    ``kept``.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.length(whole_text()).cast("long").alias("chars"),
                       without_white_space().alias("content"))
    rows = rows.withColumn("sha", F.sha2("content", 256))
    order = [F.substring("content", 1, KEY_CHARS), F.col("sha"), F.col("chars").desc(),
             F.col("doc_id").asc_nulls_first()]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = checkpointed(ranged.mapInArrow(find_runs, RUN_COLUMNS), "content-runs")

    # At most two runs of each range are edges: as many rows as twice the partitions.
    ends = (found.where("edge is not null and first")
            .select("edge", "text_sha256", "group_size",
                    F.struct((-F.col("keep_chars")).alias("longest"), F.col("keep_id").alias("id"),
                             F.col("edge").alias("edge")).alias("head")))
    joined = ends.groupBy("text_sha256").agg(F.min("head").alias("head"),
                                             F.sum("group_size").alias("total"))
    ends = (ends.select("edge", "text_sha256").join(joined, "text_sha256")
            .select("edge", "head", "total"))
    whole = found.join(small_side(ends), "edge", "left")
    inner = F.col("edge").isNull()
    return whole.select(
        "doc_id", F.when(inner, F.col("keep_id")).otherwise(F.col("head.id")).alias("keep_id"),
        F.when(inner, F.col("group_size")).otherwise(F.col("total")).alias("group_size"),
        (F.col("first") & (inner | (F.col("edge") == F.col("head.edge")))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Where rows share an id, those of them whose text is kept stay once each.
    """
    rows = checkpointed(exact_duplicates(docs), "exact-duplicates")
    counts = rows.groupBy("doc_id").agg(F.count_if("kept").alias("stay"), F.count("*").alias("n"))
    touched = checkpointed(counts.where("stay < n").withColumnRenamed("doc_id", "id"), "touched-ids")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    others = docs.join(small_side(touched.select("id")), same_id, "left_anti")
    both = touched.where("stay > 0").select("id")
    if both.isEmpty():
        return others
    stay = (rows.where("kept").join(small_side(both), same_id, "left_semi")
            .select(F.col("doc_id").alias("id"), "text_sha256"))
    content = F.sha2(without_white_space(), 256)
    again = docs.join(stay, same_id & (content == F.col("text_sha256")), "left_semi")
    again = again.withColumn("__content", content).dropDuplicates(["doc_id", "__content"])
    return others.unionByName(again.drop("__content"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's content, and which row of each group stays."""
    return exact_duplicates(read_documents(spark, data_dir))
