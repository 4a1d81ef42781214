"""The schedule pipeline over one folder of input tables.

:class:`ScheduleTables` wires the operators together lazily: asking for
``hourly`` builds the plan scan -> bronze -> silver -> integrated -> hourly
workload, and Spark optimises it as one query.  Nothing is computed until a
caller runs an action on the returned DataFrame.

Layers are not cached, so a report computes only the rows and columns it asks
for.  The exception is work that reads the integrated schedule several times,
such as the change history, which compares each version with the one before; it
uses a copy stored in the work folder, of which each read takes only its columns.  A
deployment that stores gold tables (:mod:`berthwise.plans.refresh`) reads those
instead.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from berthwise import session, settings
from berthwise.operators import bronze as bronze_ops
from berthwise.operators import gold, silver as silver_ops
from berthwise.sources import tables


class ScheduleTables:
    """Lazily built layers of the schedule pipeline for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 run_clock: dt.datetime = settings.DEFAULT_RUN_CLOCK) -> None:
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self.run_clock = run_clock

    @cached_property
    def rows(self) -> DataFrame:
        return tables.schedule_rows(self.spark, self.data_dir)

    @cached_property
    def terminals(self) -> DataFrame:
        return tables.terminals(self.spark, self.data_dir)

    @cached_property
    def layouts(self) -> DataFrame:
        return tables.layout_columns(self.spark, self.data_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_ops.bronze_rows(self.rows)

    @cached_property
    def silver(self) -> DataFrame:
        return silver_ops.build_silver(self.bronze, self.terminals, self.layouts, self.run_clock)

    @cached_property
    def errors(self) -> DataFrame:
        return silver_ops.error_log(self.silver)

    @cached_property
    def integrated(self) -> DataFrame:
        return gold.integrated_schedule(self.silver, self.run_clock)

    @cached_property
    def stored_integrated(self) -> DataFrame:
        """A copy of the integrated schedule in the work folder, for jobs that read it several times."""
        stored = session.work_folder(self.spark, "versions") + "/integrated"
        self.integrated.write.parquet(stored)
        return self.spark.read.parquet(stored)

    @cached_property
    def history(self) -> DataFrame:
        """Change history with ``snapshot_time`` kept for reports."""
        return gold.change_history_rows(self.stored_integrated, self.run_clock)

    @cached_property
    def latest(self) -> DataFrame:
        return gold.latest_versions(self.integrated)

    @cached_property
    def workable(self) -> DataFrame:
        return gold.workable(self.latest)

    @cached_property
    def hourly(self) -> DataFrame:
        return gold.hourly_workload(self.integrated, self.run_clock)
