"""Tasks, shuffles and waits stay small however large the tables are."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from berthwise import session
from berthwise.operators import bronze
from berthwise.plans import refresh


def _staged(spark, hours=240, rows=5):
    """Made-up deliveries of one terminal, one file an hour."""
    hour = F.timestamp_seconds(F.lit(1_772_323_200) + F.floor(F.col("id") / rows) * 3600)
    name = F.concat(F.lit("terminal_1_schedule_"), F.date_format(hour, "yyyyMMdd_HH"), F.lit(".xls"))
    return spark.range(hours * rows).select(
        name.alias("file_name"), (F.col("id") % rows + 1).cast("int").alias("row_no"),
        F.create_map(F.lit("berth"), F.col("id").cast("string")).alias("fields"),
        (hour + F.expr("INTERVAL 5 HOURS")).alias("staged_at"),
    )


def test_bronze_tasks_hold_few_rows_and_days(spark, monkeypatch):
    monkeypatch.setattr(bronze, "ROWS_PER_TASK", 120)
    parts = bronze.co_located(_staged(spark)).groupBy(F.spark_partition_id()).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.substring("snapshot_id", 1, 10)).alias("days")
    ).collect()
    assert sum(p["rows"] for p in parts) == 1200
    assert max(p["rows"] for p in parts) <= 240 and max(p["days"] for p in parts) <= 3


def test_snapshot_lists_join_without_a_shuffle_of_the_table(spark):
    rows = _staged(spark)
    names = refresh.listed(rows.select("file_name").distinct(), "names")
    plan = rows.join(names, "file_name", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_published_tables_are_written_side_by_side(spark, monkeypatch):
    together = threading.Barrier(3, timeout=20)
    wh = refresh.Warehouse(spark, session.work_folder(spark, "side-by-side"))
    publish = refresh.sink.publish

    def waiting(table, path):
        if not path.endswith("integrated_schedule"):
            together.wait()
        return publish(table, path)

    config = [(1, "terminal_1", "one", 1)], "terminal_no long, terminal_id string, terminal_name string, layout_no int"
    layout = [(1, 1, "berth", "berth")], "layout_no int, position int, source_column string, standard_field string"
    refresh.load_history(wh, _staged(spark, hours=2), spark.createDataFrame(*config), spark.createDataFrame(*layout))
    monkeypatch.setattr(refresh.sink, "publish", waiting)
    refresh.publish_gold(wh, dt.date(2026, 3, 1))
    assert wh.table("change_history").count() == 10


def test_stored_tables_are_read_in_parts_that_fit_in_memory(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.prepare(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
