"""Shared pieces of the streaming jobs: sources, idempotent sinks, result tables.

Sources read a table folder (or file) as a stream of arriving Parquet files
with its declared schema.  Sinks are ``foreachBatch`` writers that store each
micro-batch's output under ``<table>/batch_id=<n>`` with overwrite, so a batch
replayed after a failure replaces its own earlier attempt: together with the
checkpoint this gives exactly-once results.  Aggregating jobs emit only the
keys a batch changed (update mode); the current table is the latest row per
key across batches.

So that readers of a long-running job do not scan every batch folder, the
writer compacts every ``snapshot_every`` batches: the current table is
written to a new folder ``<table>_snapshots/upto=<n>`` (nothing is ever
overwritten while being read), and readers take the newest snapshot plus
only the batch folders after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.session import new_run_dir
from ratewise.sources import schemas

BATCH_COLUMN = "batch_id"


def stream_path(data_dir: str, table: str) -> str:
    """Stream source path of a table; the one-character glob matches a file or a folder."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


DEFAULT_SNAPSHOT_EVERY = 20


def snapshot_root(table_path: str) -> str:
    return f"{table_path}_snapshots"


def snapshot_done_root(table_path: str) -> str:
    """One small marker table per snapshot, written only after the snapshot is complete."""
    return f"{table_path}_snapshots_done"


def batch_writer(table_path: str, keys: list[str] | None = None, schema: str | None = None,
                 snapshot_every: int | None = None):
    """foreachBatch function writing each batch to its own, replaceable folder.

    With ``keys`` (an upserting result) the current table is also compacted
    into a snapshot every ``snapshot_every`` batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH_COLUMN}={batch_id}")
        if keys and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            # Built from earlier snapshots only, so a replayed batch can
            # rewrite its own snapshot without reading it.
            current = latest_rows(spark, table_path, keys, schema, before=batch_id)
            current.write.mode("overwrite").parquet(f"{snapshot_root(table_path)}/upto={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(
                f"{snapshot_done_root(table_path)}/upto={batch_id}")
    return write


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    table: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamRun":
        base = new_run_dir(spark, name)
        return StreamRun(f"{base}/checkpoint", f"{base}/table")


def start(result: DataFrame, run: StreamRun, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None,
          keys: list[str] | None = None, schema: str | None = None,
          snapshot_every: int | None = DEFAULT_SNAPSHOT_EVERY) -> StreamingQuery:
    """Start writing ``result`` batch by batch into ``run.table``."""
    writer = (result.writeStream.outputMode(output_mode)
              .foreachBatch(batch_writer(run.table, keys, schema, snapshot_every))
              .option("checkpointLocation", run.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(result: DataFrame, run: StreamRun, output_mode: str = "update",
               keys: list[str] | None = None, schema: str | None = None,
               snapshot_every: int | None = DEFAULT_SNAPSHOT_EVERY) -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    query = start(result, run, output_mode, keys=keys, schema=schema,
                  snapshot_every=snapshot_every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _newest_snapshot(spark: SparkSession, table_path: str, before: int | None = None
                     ) -> int | None:
    """Batch id of the newest completed snapshot (older than ``before`` if given)."""
    import re
    try:
        files = spark.read.parquet(snapshot_done_root(table_path)).inputFiles()
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    found = [int(m.group(1)) for f in files for m in [re.search(r"/upto=(\d+)/", f)] if m]
    if before is not None:
        found = [n for n in found if n < before]
    return max(found) if found else None


def latest_rows(spark: SparkSession, table_path: str, keys: list[str], schema: str,
                before: int | None = None) -> DataFrame:
    """The current result: for each key, its row from the latest batch that emitted it.

    Reads the newest completed snapshot (as of batch ``n``) and the batch
    folders after ``n`` only; without a snapshot, every batch folder.
    ``before`` ignores snapshots of that batch or later.
    """
    fields = [f.split()[0] for f in schema.split(",")]
    upto = _newest_snapshot(spark, table_path, before)
    try:
        rows = spark.read.parquet(table_path)
    except Exception as err:  # no batch has produced output yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    rows = rows.select(*fields, BATCH_COLUMN)
    if upto is not None:
        snap = (spark.read.parquet(f"{snapshot_root(table_path)}/upto={upto}")
                     .select(*fields, F.lit(upto).alias(BATCH_COLUMN)))
        rows = rows.where(F.col(BATCH_COLUMN) > upto).unionByName(snap)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (rows.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") == 1)
                .select(*fields))


def all_rows(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Every row of an append-only result table."""
    fields = [f.split()[0] for f in schema.split(",")]
    try:
        return spark.read.parquet(table_path).select(*fields)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
