"""Readers for the stored input tables.

Each reader selects only the columns the pipeline uses, so the Parquet scan
prunes everything else, and turns zone-less timestamps into session
timestamps (the session zone is UTC, see :mod:`berthwise.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _ts(name: str):
    return F.col(name).cast("timestamp").alias(name)


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged source rows: one row of one staged snapshot file."""
    df = read_table(spark, data_dir, "schedule_rows")
    return df.select("file_name", F.col("row_no").cast("int").alias("row_no"), "fields", _ts("staged_at"))


def landing_files(spark: SparkSession, data_dir: str, name: str = "landing_files") -> DataFrame:
    """Raw landed files, shaped like a binary-file listing."""
    df = read_table(spark, data_dir, name)
    return df.select("path", _ts("modification_time"), "length", "content")


def terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal registry: layout and header rule per terminal."""
    return read_table(spark, data_dir, "terminals").select(
        "terminal_no", "terminal_id", "terminal_name", "layout_no", "file_format", "header_mode", "header_row"
    )


def layout_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column layout of each file layout."""
    return read_table(spark, data_dir, "layout_columns").select(
        "layout_no", "position", "source_column", "standard_field"
    )


def throughput_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported container volume per terminal and period, with restatements."""
    df = read_table(spark, data_dir, "throughput_history")
    return df.select("terminal_no", "period_start", "period_end", "teu", _ts("loaded_at"), "source")


def market_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly external series (freight index, transshipment share, bunker price)."""
    df = read_table(spark, data_dir, "market_indicators")
    return df.select("month", "indicator", "value", _ts("published_at"))
