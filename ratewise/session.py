"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for.  ANSI mode makes bad casts fail
# the job instead of producing NULLs; AQE re-plans joins and partition counts
# at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplication ids, running aggregates) lives in
    # RocksDB on local disk with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ratewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  It must
    be visible to every executor (HDFS, object store, shared mount), because
    checkpoints and streaming state written there must survive executor loss.
    Only a local-mode session without the setting gets a private temporary
    folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors before running jobs that checkpoint or stream")
    folder = tempfile.mkdtemp(prefix="ratewise-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, purpose: str = "table"):
    """Write ``df`` once as Parquet into the shared work folder and read it back.

    Used where a plan is read more than once or where its lineage is long.
    This cuts the lineage like a reliable checkpoint (lost executors re-read
    files instead of recomputing), costs a single job (an eager
    ``Dataset.checkpoint`` computes its plan twice unless cached), and the
    read-back is columnar with real size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
