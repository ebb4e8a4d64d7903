"""Replay a stored table as a stream: write it as ordered file slices that a file
stream source picks up one (or a few) per micro-batch, in arrival order."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame

from tidepool.session import is_local, local_path, path_exists


def _set_times(spark, files: list[str], start_ms: int) -> None:
    """Give the files increasing modification times, in the given order."""
    for i, f in enumerate(files):
        ms = start_ms + i * 1000
        if is_local(f):
            os.utime(local_path(f), (ms / 1000, ms / 1000))
        else:
            jvm = spark.sparkContext._jvm
            jpath = jvm.org.apache.hadoop.fs.Path(f)
            fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            fs.setTimes(jpath, ms, -1)


def _list_parts(spark, folder: str) -> list[str]:
    if is_local(folder):
        p = local_path(folder)
        return sorted(os.path.join(p, n) for n in os.listdir(p)
                      if n.startswith("part-") and n.endswith(".parquet"))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath()) for s in fs.listStatus(jpath)
                  if s.getPath().getName().startswith("part-"))


def stage_slices(df: DataFrame, order: list[str], dest: str, slices: int,
                 start_ms: int | None = None) -> int:
    """Append ``df`` to ``dest`` as ``slices`` files, each a contiguous range of
    ``order``, with modification times rising in that order (range partitioning, so no
    task sees the whole table). Returns the next free modification time, in ms."""
    spark = df.sparkSession
    before = set(_list_parts(spark, dest)) if path_exists(spark, dest) else set()
    (df.repartitionByRange(slices, *order).sortWithinPartitions(*order)
       .write.mode("append").parquet(dest))
    staged = sorted(f for f in _list_parts(spark, dest) if f not in before)
    start = start_ms if start_ms is not None else int(time.time() * 1000) - 10_000_000
    _set_times(spark, staged, start)
    return start + len(staged) * 1000
