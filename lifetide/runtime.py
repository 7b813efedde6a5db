"""Session-level helpers: caching intermediate tables and the shared work folder."""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: The tables cached within the innermost ``releasing`` block.
_cached: ContextVar[list[DataFrame] | None] = ContextVar("cached", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Cache a table that several later jobs read (memory, spilling to disk).

    A lost executor's blocks are rebuilt from lineage; the inputs of every kept
    table are deterministic, so a rebuild gives the same rows.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (cached := _cached.get()) is not None:
        cached.append(df)
    return df


@contextmanager
def releasing():
    """Tables that ``keep`` caches within the block leave the cache at its end. For steps
    that a long-lived session repeats; their results must be written within the block."""
    token = _cached.set([])
    try:
        yield
    finally:
        for df in _cached.get():
            df.unpersist()
        _cached.reset(token)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the cluster's
    ``spark.checkpoint.dir`` (or the context's checkpoint folder), else a folder
    under the session's warehouse, where Spark keeps its own managed tables."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "lifetide_work")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one job's outputs."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table of an earlier run on any file system, or None if nothing was
    written yet. Every other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def in_parallel(*tasks):
    """Run independent driver-side steps (each submitting its own small Spark
    jobs) from separate threads, so their jobs share the cluster instead of
    queueing one after another. Returns the results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]
