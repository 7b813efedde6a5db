"""Streaming merge of the change feed into a lines table and its derived tables.

The feed is read with Structured Streaming from a folder (or file pattern) of
Parquet files. Each micro-batch, handled in ``foreachBatch``:

1. writes its distinct events to ``events/batch_id=N``;
2. writes each line's winning event of the batch (highest event_id, deletes
   kept as tombstones) to ``changes/batch_id=N`` -- the upsert log of the lines
   table, whose current state is the highest event_id per line over all batches;
3. makes anew the rows of derived tables (customer totals, daily revenue) for the
   customers or days that the batch touched, into ``derived/<name>/batch_id=N``. The
   table is the latest row of each key. The log is searched for the lines of touched keys,
   but only these are merged and added up.

Every write replaces the folder of its batch id, and the stream's checkpoint
records which batches are done, so a restart after a stop re-runs an unfinished
batch over the same files and neither loses nor double-applies events. No
streaming state is kept: lateness never drops an event.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.operators import feed as feed_ops
from lifetide.runtime import releasing

FEED_SCHEMA = (
    "event_id bigint, arrived_at timestamp_ntz, op string, invoice string, line_no bigint, "
    "stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "price double, customer_id bigint, country string"
)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_path(root: str, part: str, batch_id: int) -> str:
    return os.path.join(root, part, f"batch_id={batch_id}")


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of the merged feed under ``root`` (merge on read)."""
    changes = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(root, "changes"))
    return feed_ops.current_lines(changes.select(*feed_ops.EVENT_COLUMNS))


def latest_derived(spark: SparkSession, root: str, name: str, key: str) -> DataFrame:
    """The derived table as of the latest finished micro-batch: each key's latest row."""
    last = spark.read.parquet(os.path.join(root, "refreshed")).agg(F.max("batch")).first()[0]
    rows = spark.read.parquet(os.path.join(root, "derived", name)).filter(F.col("batch_id") <= last)
    columns = [c for c in rows.columns if c not in ("_live", "batch_id")]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*columns, "_live"), "batch_id").alias("_row"))
    return latest.filter("_row._live").select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def run_feed(spark: SparkSession, source: str, root: str,
             derived: dict[str, feed_ops.PerKey] | None = None,
             max_files_per_trigger: int | None = None) -> None:
    """Process every feed file present now (availableNow trigger), resuming
    from the checkpoint under ``root`` if an earlier run stopped."""
    derived = derived or {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            feed_ops.distinct_events(batch).write.mode("overwrite").parquet(
                _batch_path(root, "events", batch_id))
            feed_ops.latest_per_line(batch).write.mode("overwrite").parquet(
                _batch_path(root, "changes", batch_id))
        finally:
            batch.unpersist()
        if derived:
            spark = batch.sparkSession
            log = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(root, "changes"))
            changed = spark.read.schema(FEED_SCHEMA).parquet(_batch_path(root, "changes", batch_id))
            for name, table in derived.items():
                with releasing():
                    # Everything is new in the first batch.
                    rows = feed_ops.changed_rows(table, log, changed) if batch_id else table(
                        feed_ops.current_lines(changed)).filter(F.col(table.key).isNotNull()).withColumn("_live", F.lit(True))
                    rows.write.mode("overwrite").parquet(_batch_path(root, os.path.join("derived", name), batch_id))
            spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(
                _batch_path(root, "refreshed", batch_id))

    query = (
        read_feed_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
