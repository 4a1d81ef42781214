"""How far workload plans can be trusted: each morning's plan against the final schedule.

The plan for a date is the hourly workload of the calls as they were known at a cut on
the day before.  Rather than building the workload once per date, every version of a call
gets the range of dates whose cut it was current at; it is then spread over its hours in
that range only.  One pass serves any number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise.operators import gold
from berthwise.operators.versions import latest_per_key

#: Plans for a date are made at this hour of the day before.
CUT_HOUR = 9


def _first_planned_day(moment: F.Column) -> F.Column:
    """The first date whose cut is not before ``moment``."""
    return F.date_add(F.to_date(moment + F.make_interval(hours=F.lit(24 - CUT_HOUR)) - F.expr("INTERVAL 1 MICROSECOND")), 1)


def planned_versions(integrated: DataFrame) -> DataFrame:
    """Each call's version at every cut, with the dates planned from it as ``first_day`` to ``last_day``.

    Of the versions between two cuts only the last one is ever planned from, so a call has
    at most one row per day here, however often it was published.
    """
    dated = integrated.filter("snapshot_time IS NOT NULL").withColumn("first_day", _first_planned_day(F.col("snapshot_time")))
    at_cuts = latest_per_key(dated, ["gold_key", "first_day"])
    following = F.lead("first_day").over(Window.partitionBy("gold_key").orderBy("first_day"))
    return at_cuts.withColumn("last_day", F.date_sub(following, 1))


def _hourly_rate(hours: DataFrame, name: str) -> DataFrame:
    return hours.groupBy("terminal_id", "work_hour").agg(F.round(F.sum(F.col("total_workload") / F.col("stay_hours")), 2).alias(name))


def workload_plan_accuracy(integrated: DataFrame) -> DataFrame:
    """Planned and final workload per terminal and date, and the mean hourly difference.

    Dates run from the first one with a plan to that of the newest snapshot.  A date
    appears for a terminal if either side has an hour on it; missing hours count as 0.
    """
    needed = integrated.select(
        "gold_key", "snapshot_time", "snapshot_id", "source_row_number", "terminal_id", "eta", "etd", "total_workload", "stay_hours"
    )
    range_ = needed.agg(
        _first_planned_day(F.min("snapshot_time")).alias("from_day"), F.to_date(F.max("snapshot_time")).alias("to_day")
    )
    bounds = F.broadcast(range_)  # one row
    planned = gold.workable(planned_versions(needed)).join(bounds).withColumns(
        {
            "_start": F.greatest("eta", F.col("first_day").cast("timestamp")),
            "_end": F.least("etd", F.date_add(F.least("last_day", "to_day"), 1).cast("timestamp") - F.expr("INTERVAL 1 HOUR")),
        }
    ).filter(gold.hour_floor(F.col("_start")) <= gold.hour_floor(F.col("_end")))
    plan = _hourly_rate(gold.expand_hours(planned, "_start", "_end"), "planned")
    final = _hourly_rate(gold.expand_hours(gold.workable_calls(needed)), "final")
    inside = final.join(bounds).filter(F.to_date("work_hour").between(F.col("from_day"), F.col("to_day"))).drop("from_day", "to_day")
    both = plan.join(inside, ["terminal_id", "work_hour"], "full_outer").fillna(0.0, ["planned", "final"])
    return both.groupBy("terminal_id", F.to_date("work_hour").alias("work_date")).agg(
        F.sum("planned").alias("planned_workload"),
        F.sum("final").alias("final_workload"),
        (F.sum(F.abs(F.col("planned") - F.col("final"))) / 24).alias("hourly_error"),
    )
