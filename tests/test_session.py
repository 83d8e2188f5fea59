"""The shared work folder: read from the session, a fresh folder per run."""

from __future__ import annotations

from ratewise.session import checkpointed, new_run_dir, work_dir


def test_work_dir_is_the_sessions_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(folder) and b.startswith(folder)


def test_checkpointed_frame_reads_back_the_same_rows(spark):
    df = spark.range(0, 100).selectExpr("id", "id * 2 AS twice")
    again = checkpointed(df, "test")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Scan parquet" in again._jdf.queryExecution().executedPlan().toString()
