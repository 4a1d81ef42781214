"""Stored tables stay right when deliveries are split, runs stop and the clock moves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthwise.operators import bronze as bronze_ops
from berthwise import session
from berthwise.operators import bronze, silver
from berthwise.plans import refresh
from berthwise.sinks import tables as sink
from tests.test_landing_and_refresh import HTML, STAMP, _terminals

NOON = dt.datetime(2026, 7, 1, 12)
SILVER = ["snapshot_id", "bronze_row_id", "row_hash", "is_valid"]


def _sorted(df, columns):
    return sorted(df.select(*columns).collect(), key=str)


def test_failed_publish_leaves_the_old_table(spark):
    path = session.work_folder(spark, "published") + "/table"
    sink.publish(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        sink.publish(spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), path)
    assert sorted(r.id for r in sink.read_or_none(spark, path).collect()) == [0, 1, 2]
    sink.publish(spark.range(1), path)
    assert sink.read_or_none(spark, path).collect() == [(0,)]


def test_empty_tables_and_days_replace_full_ones(spark):
    """Made-up rows of two days, of which one becomes empty and fills up again."""
    root = session.work_folder(spark, "emptied")
    for size in (0, 3, 0):
        old = sink.read_or_none(spark, f"{root}/table")
        before = None if old is None else old.count()
        sink.publish(spark.range(size), f"{root}/table")
        assert sink.read_or_none(spark, f"{root}/table").count() == size
        assert old is None or old.count() == before  # a reader that began before keeps its version
    rows = spark.createDataFrame([(1, "mon"), (2, "tue")], "id long, day string")
    for kept, left in (("true", {1, 2}), ("day = 'mon'", {1}), ("day = 'tue'", {2}), ("false", set())):
        sink.replace_partitions(rows.filter(kept), f"{root}/days", ["day"], rows.select("day"))
        assert {r.id for r in sink.read_or_none(spark, f"{root}/days").collect()} == left


def test_readable_redelivery_clears_the_file_error(spark):
    wh = refresh.Warehouse(spark, session.work_folder(spark, "errors"))
    schema = "path string, modification_time timestamp, length long, content binary"
    for content, n_errors in ((b"", 1), (HTML, 0)):
        file = ("/landing/terminal_1_schedule_20260630_08.xls", STAMP, len(content), bytearray(content))
        staged = refresh.stage_landing(wh, spark.createDataFrame([file], schema), _terminals(spark))
        assert refresh.file_errors(wh).count() == n_errors
        assert (staged.count() > 0) == (n_errors == 0)


def test_older_deliveries_are_left_out_of_bronze(spark):
    rows = "snapshot_id string, ingested_at timestamp, source_file_name string, file_hash string"
    day = dt.datetime(2026, 6, 1)
    bronze = spark.createDataFrame([("1", None, "a", "x"), ("1", day, "a", "y"), ("1", day, "a", "y"), ("2", None, "b", "z")], rows)
    kept = bronze_ops.without_deliveries(bronze, bronze_ops.older_deliveries(bronze))
    assert sorted(r["file_hash"] for r in kept.collect()) == ["y", "y", "z"]
