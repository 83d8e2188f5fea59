"""Writers of the job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write a new output and let it take the place of an earlier one at ``path``.

    ``write`` gets a fresh path beside ``path``.  Only when it has succeeded does the
    earlier output move aside, to ``<path>.before-<id>``, where it stays until its
    owner removes it; so a failing rerun changes nothing.
    """
    run = uuid.uuid4().hex[:12]
    path = path.rstrip("/")
    fresh = f"{path}.new-{run}"
    write(fresh)
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    earlier = files.exists(hadoop.Path(path))
    if earlier and not files.rename(hadoop.Path(path), hadoop.Path(f"{path}.before-{run}")):
        raise OSError(f"the earlier output at {path} can't be moved aside; the new one is at {fresh}")
    if not files.rename(hadoop.Path(fresh), hadoop.Path(path)):
        raise OSError(f"the new output can't be moved to {path}; it is at {fresh}")


def join_parts(spark: SparkSession, folder: str, path: str) -> None:
    """Copy the part files of ``folder``, in name order, into the one file ``path``, as a stream."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    files = hadoop.fs.Path(folder).getFileSystem(conf)
    parts = sorted(s.getPath().toString() for s in files.listStatus(hadoop.fs.Path(folder))
                   if s.getPath().getName().startswith("part-"))
    out = files.create(hadoop.fs.Path(path), False)
    try:
        for part in parts:
            source = files.open(hadoop.fs.Path(part))
            try:
                hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column ``value`` frame as text, replacing earlier output once it is complete.

    Part files keep the frame's partition order, so reading them in name
    order gives the lines in that order (a header placed in the first
    partition comes first).  With ``single_file`` the finished parts are also joined, and
    ``path`` is that one file.
    """
    spark = lines.sparkSession

    def write(fresh: str) -> None:
        if not single_file:
            lines.select("value").write.text(fresh)
            return
        from ratewise.session import new_run_dir
        parts = new_run_dir(spark, "lines")
        lines.select("value").write.text(parts)
        join_parts(spark, parts, fresh)

    replace_output(spark, path, write)


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """Write user_id, business_id, prediction as CSV lines under a header line.

    The header is 'user_id, business_id, prediction' (a space after each
    comma); rows are unquoted, without spaces, predictions unclipped and in
    their shortest decimal form.
    """
    from ratewise.plans.baselines import prediction_lines
    write_lines(prediction_lines(predictions), path, single_file)
