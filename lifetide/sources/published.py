"""A table that others read while it is replaced.

Every run writes a new version beside the old ones. A log then names it as the current
one, in a single small file, so readers see the old table or the new one and never a part.
A run that fails before that leaves the table as it was. Versions are kept, and take
space until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.runtime import written_table


def current_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the version that readers see; None before the first one."""
    log = written_table(spark, f"{path}/log")
    # One row for each run.
    last = None if log is None else log.agg(F.max(F.struct("number", "version"))).first()[0]
    return None if last is None else (last.number, f"{path}/versions/{last.version}")


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as last published under ``path``; None if it never was."""
    current = current_version(spark, path)
    return None if current is None else spark.read.parquet(current[1])


def publish(table: DataFrame, path: str) -> DataFrame:
    """Replace the table under ``path`` in one step and return it as readers see it. Of two runs
    at the same time one wins."""
    spark, version = table.sparkSession, uuid.uuid4().hex
    table.write.parquet(f"{path}/versions/{version}")
    current = current_version(spark, path)
    number = current[0] + 1 if current else 1
    spark.createDataFrame([(number, version)], "number long, version string").coalesce(1).write.mode("append").parquet(f"{path}/log")
    return published(spark, path)
