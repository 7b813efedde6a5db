"""Reading the invoice tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; filters and projections push down."""
    return spark.read.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def model_params(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_params")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")
