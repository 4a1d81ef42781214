"""Gold: the serving tables built from silver.

* integrated schedule - every silver row (every version of every call) with
  durations and the call identity ``gold_key``;
* change history      - new and changed versions with previous values and
  one change label;
* hourly workload     - estimated moves per terminal and clock hour from the
  newest version of every workable call;
* day schedule        - newest version of each call of one operating day.

The call identity deliberately leaves out the terminal, so a call that moves
to another terminal keeps its key and the move shows up as a change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise import settings
from berthwise.functions import keys
from berthwise.functions.times import days_between, hour_floor, hours_between
from berthwise.operators.versions import latest_per_key, with_neighbor

INTEGRATED_COLUMNS = (
    "terminal_id",
    "berth",
    "vessel_name",
    "eta",
    "etd",
    "closing",
    "eta_date",
    "eta_work_date",
    "discharge",
    "loading",
    "shift",
    "total_workload",
    "stay_hours",
    "stay_days",
    "closing_to_eta_hours",
    "business_key",
    "source_file_name",
    "source_row_number",
    "row_hash",
    "snapshot_id",
    "snapshot_time",
    "bronze_row_id",
    "parsed_at",
    "mother_vessel",
    "sun_vessel",
    "carrier",
    "route",
    "is_valid",
    "error_msg",
    "gold_key",
    "gold_key_type",
    "created_at",
)

CHANGE_HISTORY_COLUMNS = (
    "gold_key",
    "current_snapshot_id",
    "source_row_number",
    "bronze_row_id",
    "terminal_id",
    "prev_terminal_id",
    "berth",
    "prev_berth",
    "vessel_name",
    "eta",
    "prev_eta",
    "etd",
    "prev_etd",
    "closing",
    "prev_closing",
    "eta_date",
    "eta_work_date",
    "discharge",
    "prev_discharge",
    "loading",
    "prev_loading",
    "shift",
    "prev_shift",
    "total_workload",
    "stay_hours",
    "stay_days",
    "closing_to_eta_hours",
    "is_valid",
    "error_msg",
    "prev_snapshot_id",
    "prev_parsed_at",
    "current_parsed_at",
    "source_file_name",
    "business_key",
    "gold_key_type",
    "change_type",
    "change_detail",
    "created_at",
)

HOURLY_COLUMNS = (
    "terminal_id",
    "work_date",
    "work_hour",
    "work_hour_of_day",
    "vessel_count",
    "estimated_hourly_workload",
    "estimated_hourly_discharge",
    "estimated_hourly_loading",
    "estimated_hourly_shift",
    "berth_list",
    "vessel_list",
    "latest_parsed_at",
    "created_at",
)

DAY_SCHEDULE_COLUMNS = (
    "gold_key",
    "terminal_id",
    "berth",
    "vessel_name",
    "vessel_display_name",
    "carrier",
    "eta",
    "etd",
    "closing",
    "eta_date",
    "eta_work_date",
    "discharge",
    "loading",
    "shift",
    "total_workload",
    "stay_hours",
    "stay_days",
    "closing_to_eta_hours",
    "is_valid",
    "error_msg",
    "snapshot_id",
    "source_file_name",
    "parsed_at",
    "business_key",
    "gold_key_type",
    "created_at",
)

LATEST_COLUMNS = (
    "gold_key",
    "gold_key_type",
    "bronze_row_id",
    "snapshot_id",
    "snapshot_time",
    "terminal_id",
    "berth",
    "vessel_name",
    "eta",
    "etd",
    "closing",
    "total_workload",
    "stay_hours",
    "is_valid",
    "error_msg",
)


def _clock(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def with_gold_keys(silver: DataFrame) -> DataFrame:
    """Add ``gold_key`` and ``gold_key_type`` to silver rows."""
    identity, kind = keys.gold_identity(
        F.col("mother_vessel"), F.col("vessel_name"), F.col("sun_vessel"), F.col("route"),
        F.col("carrier"), F.col("discharge"), F.col("loading"),
    )
    return silver.withColumns({"gold_key": keys.gold_key(identity, F.col("eta_work_date")), "gold_key_type": kind})


def assign_gold_keys(silver: DataFrame) -> DataFrame:
    return with_gold_keys(silver).select("bronze_row_id", "gold_key", "gold_key_type")


def integrated_schedule(silver: DataFrame, created_at: dt.datetime | Column = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Every silver row with durations, identity and the publish time.

    No filter and no de-duplication: invalid rows are published too (the
    ``is_valid`` flag travels along for callers that want to filter).
    """
    eta, etd, closing = F.col("eta"), F.col("etd"), F.col("closing")
    total = sum(F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in settings.COUNT_FIELDS).try_cast("int")
    df = with_gold_keys(silver).withColumns(
        {
            "total_workload": total,
            "eta_date": F.to_date(eta),
            "stay_hours": hours_between(eta, etd),
            "stay_days": days_between(eta, etd),
            "closing_to_eta_hours": hours_between(closing, eta),
            "created_at": _clock(created_at),
        }
    )
    return df.select(*INTEGRATED_COLUMNS)


def _differs(col: str) -> Column:
    return ~F.col(col).eqNullSafe(F.col("prev_" + col))


def change_detail() -> Column:
    """The single change label: the first changed field in priority order."""
    labelled = [
        ("terminal_id", "terminal_change"),
        ("berth", "berth_change"),
        ("eta", "ETA_change"),
        ("etd", "ETD_change"),
        ("closing", "closing_change"),
        ("discharge", "discharge_change"),
        ("loading", "loading_change"),
        ("shift", "shift_change"),
    ]
    expr = F.when(F.col("change_type") == "NEW", F.lit("new_schedule"))
    for col, label in labelled:
        expr = expr.when(_differs(col), F.lit(label))
    return expr.otherwise(F.lit("else_change"))


def versions_with_previous(integrated: DataFrame) -> DataFrame:
    """Integrated rows with ``prev_`` copies of the preceding observation."""
    return with_neighbor(integrated, settings.VERSION_COLUMNS, prefix="prev_")


def change_history_rows(integrated: DataFrame, created_at: dt.datetime | Column = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Change history with ``snapshot_time`` kept for downstream reports."""
    prev = versions_with_previous(integrated)
    typed = prev.withColumn(
        "change_type",
        F.when(F.col("prev_row_hash").isNull(), F.lit("NEW"))
        .when(F.col("row_hash") != F.col("prev_row_hash"), F.lit("CHANGED")),
    ).filter(F.col("change_type").isNotNull())
    return typed.withColumns(
        {
            "change_detail": change_detail(),
            "current_snapshot_id": F.col("snapshot_id"),
            "current_parsed_at": F.col("parsed_at"),
            "created_at": _clock(created_at),
        }
    ).select(*CHANGE_HISTORY_COLUMNS, "snapshot_time")


def change_history(integrated: DataFrame, created_at: dt.datetime | Column = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """New and changed versions of each call between successive snapshots.

    Versions of one ``gold_key`` follow ``snapshot_time, snapshot_id,
    source_row_number``.  Unchanged versions are dropped after the previous
    one is found, so ``prev_`` columns describe the preceding observation.
    """
    return change_history_rows(integrated, created_at).select(*CHANGE_HISTORY_COLUMNS)


def latest_versions(integrated: DataFrame) -> DataFrame:
    """The newest version of every call (all integrated columns)."""
    return latest_per_key(integrated)


def workable(latest: DataFrame) -> DataFrame:
    """Calls that can carry workload: both times, positive stay and moves.

    Applied after choosing the newest version, so a bad newest version
    removes the call; an older version does not stand in for it.
    """
    return latest.filter(
        F.col("eta").isNotNull()
        & F.col("etd").isNotNull()
        & (F.col("etd") > F.col("eta"))
        & (F.col("total_workload") > 0)
        & (F.col("stay_hours") > 0)
    )


def workable_calls(integrated: DataFrame) -> DataFrame:
    return workable(latest_versions(integrated))


def expand_hours(calls: DataFrame, start: str = "eta", end: str = "etd") -> DataFrame:
    """One row per clock hour touched, from the hour of start to that of end.

    Days are expanded before hours, so no row ever holds all hours of a stay;
    a departure mistyped by centuries has very many.
    """
    first, last = hour_floor(F.col(start)), hour_floor(F.col(end))
    days = calls.withColumn("_day", F.explode(F.sequence(F.to_date(first), F.to_date(last))))
    midnight = F.col("_day").cast("timestamp")
    hours = F.sequence(
        F.greatest(first, midnight), F.least(last, midnight + F.expr("INTERVAL 23 HOURS")), F.expr("INTERVAL 1 HOUR")
    )
    return days.withColumn("work_hour", F.explode(hours)).drop("_day")


def _sorted_list(col: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.col(col))), ", ")


def hourly_workload(integrated: DataFrame, created_at: dt.datetime | Column = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Estimated moves per terminal and clock hour.

    Each workable call spreads its moves evenly over its stay, and every hour
    it touches gets the full hourly rate (so hourly values can add up to more
    than the call's total).  After choosing the newest version a key occurs
    once, so ``vessel_count`` is a plain count.
    """
    hours = expand_hours(workable_calls(integrated))

    def rate(c: str) -> Column:
        return F.col(c) / F.col("stay_hours")

    agg = hours.groupBy("terminal_id", "work_hour").agg(
        F.count(F.lit(1)).alias("vessel_count"),
        F.round(F.sum(rate("total_workload")), 2).alias("estimated_hourly_workload"),
        F.round(F.sum(rate("discharge")), 2).alias("estimated_hourly_discharge"),
        F.round(F.sum(rate("loading")), 2).alias("estimated_hourly_loading"),
        F.round(F.sum(rate("shift")), 2).alias("estimated_hourly_shift"),
        _sorted_list("berth").alias("berth_list"),
        _sorted_list("vessel_name").alias("vessel_list"),
        F.max("parsed_at").alias("latest_parsed_at"),
    )
    return agg.withColumns(
        {
            "work_date": F.to_date("work_hour"),
            "work_hour_of_day": F.hour("work_hour"),
            "created_at": _clock(created_at),
        }
    ).select(*HOURLY_COLUMNS)


def display_name() -> Column:
    """First non-blank of vessel name and voyage codes, else a placeholder."""
    def nonblank(c: str) -> Column:
        t = F.trim(F.col(c))
        return F.when(t != "", t)

    placeholder = F.concat(
        F.lit(settings.UNKNOWN_VESSEL_PREFIX), F.coalesce(F.col("carrier"), F.lit(settings.UNKNOWN_CARRIER)), F.lit(")")
    )
    return F.coalesce(nonblank("vessel_name"), nonblank("mother_vessel"), nonblank("sun_vessel"), placeholder)


def day_schedule(integrated: DataFrame, as_of: dt.date | Column,
                 created_at: dt.datetime | Column = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Operating schedule of one work day (06:00 to 06:00).

    Versions of that operating day are filtered first (the filter reaches the
    scan), then the newest of each call is kept; invalid versions stay.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    todays = integrated.filter(F.col("eta_work_date") == day)
    latest = latest_per_key(todays)
    return latest.withColumns(
        {"vessel_display_name": display_name(), "created_at": _clock(created_at)}
    ).select(*DAY_SCHEDULE_COLUMNS)


def daily_workload(hourly: DataFrame) -> DataFrame:
    """Per terminal and calendar date: busy hours, vessel-hours, summed estimate."""
    return hourly.groupBy("terminal_id", "work_date").agg(
        F.count(F.lit(1)).alias("hour_rows"),
        F.sum("vessel_count").alias("vessel_hours"),
        F.round(F.sum("estimated_hourly_workload"), 2).alias("daily_workload"),
    )


def change_summary(history: DataFrame) -> DataFrame:
    """Row count per change type and change label."""
    return history.groupBy("change_type", "change_detail").agg(F.count(F.lit(1)).alias("rows"))


def gold_completeness(integrated: DataFrame) -> DataFrame:
    """Per terminal: rows, and rows carrying times, a vessel name, positive work."""
    return integrated.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("eta").alias("eta_rows"),
        F.count("etd").alias("etd_rows"),
        F.count("vessel_name").alias("vessel_name_rows"),
        F.count_if(F.col("total_workload") > 0).alias("workload_rows"),
    )


VIEW_ORDERS = {
    "schedule": [("terminal_id", "asc"), ("eta", "asc"), ("snapshot_time", "asc"), ("source_row_number", "asc")],
    "history": [("current_parsed_at", "desc"), ("terminal_id", "asc"), ("eta", "asc")],
    "hourly": [("terminal_id", "asc"), ("work_hour", "asc")],
    "daily": [("terminal_id", "asc"), ("work_date", "asc")],
    "summary": [("change_type", "asc"), ("rows", "desc")],
    "audit": [("terminal_id", "asc")],
}


def ordered_view(df: DataFrame, view: str) -> DataFrame:
    """Sort a published table for display; ascending keys put nulls first.

    Tables themselves are stored unordered; order is applied when reading.
    """
    keys_ = []
    for col, direction in VIEW_ORDERS[view]:
        c = F.col(col)
        keys_.append(c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last())
    return df.orderBy(*keys_)


def ordered_schedule_view(integrated: DataFrame) -> DataFrame:
    """The integrated schedule sorted for display (terminal, then arrival)."""
    return integrated.select(
        "terminal_id", "eta", "snapshot_time", "source_row_number", "bronze_row_id", "gold_key"
    ).orderBy(
        F.col("terminal_id").asc_nulls_first(),
        F.col("eta").asc_nulls_first(),
        F.col("snapshot_time").asc_nulls_first(),
        F.col("source_row_number").asc_nulls_first(),
    )
