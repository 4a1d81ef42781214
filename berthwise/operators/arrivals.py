"""Which announced calls still come, and when they will most likely arrive.

A terminal republishes its whole schedule every hour.  A call that a later schedule leaves
out before the ship was due is a ghost: it was cancelled, or goes on under another identity.
Calls that did arrive show how far published arrival times tend to move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise import settings
from berthwise.operators import gold
from berthwise.operators.versions import latest_per_key

#: Arrivals announced at least so many days ahead are taken together.
MOST_LEAD_DAYS = 10
#: With fewer past moves at its lead time, a call gets the window of all lead times.
LEAST_MOVES = 100


def with_ghosts(calls: DataFrame, integrated: DataFrame) -> DataFrame:
    """Newest call versions with ``is_ghost``: the terminal published again, without the call, before it was due.

    ``calls`` hold each call's last version, so any later schedule of the terminal lacks the
    call, and only the first one after it has to be known.
    """
    published = integrated.select("terminal_id", "snapshot_time").distinct()
    following = F.lead("snapshot_time").over(Window.partitionBy("terminal_id").orderBy("snapshot_time"))
    schedules = published.withColumn("_next", following)
    joined = calls.join(schedules, ["terminal_id", "snapshot_time"], "left")
    return joined.withColumn("is_ghost", F.coalesce(F.col("_next") <= F.col("eta"), F.lit(False))).drop("_next")


def workload_without_ghosts(integrated: DataFrame) -> DataFrame:
    """Estimated workload per terminal and hour from calls that are still expected.

    Hours that only ghosts cover stay, with no vessels and no workload.
    """
    needed = integrated.select("gold_key", *settings.VERSION_ORDER, "terminal_id", "eta", "etd", "total_workload", "stay_hours")
    hours = gold.expand_hours(with_ghosts(gold.workable_calls(needed), integrated))
    rate = F.when(~F.col("is_ghost"), F.col("total_workload") / F.col("stay_hours"))
    return hours.groupBy("terminal_id", "work_hour").agg(
        F.count_if(~F.col("is_ghost")).alias("vessel_count"),
        F.coalesce(F.sum(rate), F.lit(0.0)).alias("estimated_hourly_workload"),
        F.count_if("is_ghost").alias("ghost_calls"),
    )


def _lead_days() -> Column:
    """Whole days from a version's publication to the arrival it announces."""
    seconds = F.unix_timestamp("eta") - F.unix_timestamp("snapshot_time")
    return F.least(F.floor(seconds / 86400), F.lit(MOST_LEAD_DAYS))


def _window(share: float) -> Column:
    """The middle ``share`` of all moves, in seconds."""
    tail = (1 - share) / 2
    return F.percentile_approx("move", [tail, 1 - tail])


def arrival_windows(integrated: DataFrame, now: dt.datetime, share: float = 0.9) -> DataFrame:
    """For each call due after ``now``, the window that holds its arrival with probability ``share``.

    A call is one voyage code, since its key changes with the arrival date.  Every version of a
    call that has arrived by ``now`` tells how far the arrival moved after it; versions
    published equally long before the arrival share a window.  Without any past arrival the
    window is the announced time itself.
    """
    known = integrated.filter(
        (F.col("gold_key_type") == "mother_vessel") & F.col("eta").isNotNull() & (F.col("snapshot_time") <= F.lit(now))
    ).select("mother_vessel", *settings.VERSION_ORDER, "terminal_id", "eta")
    newest = latest_per_key(known, "mother_vessel")
    arrived = newest.filter("snapshot_time >= eta").select("mother_vessel", F.col("eta").alias("arrival"))
    moves = known.filter("eta > snapshot_time").join(arrived, "mother_vessel").select(
        _lead_days().alias("lead_days"), (F.unix_timestamp("arrival") - F.unix_timestamp("eta")).alias("move")
    )
    by_lead = moves.groupBy("lead_days").agg(_window(share).alias("own"), F.count(F.lit(1)).alias("moves")).filter(F.col("moves") >= LEAST_MOVES)
    overall = moves.agg(_window(share).alias("common"))
    due = newest.filter(F.col("eta") > F.lit(now)).withColumn("lead_days", _lead_days())
    # one row for each lead time, and one row in all
    windows = due.join(F.broadcast(by_lead), "lead_days", "left").join(F.broadcast(overall))
    move = F.coalesce("own", "common", F.array(F.lit(0).cast("long"), F.lit(0).cast("long")))

    def moved(place: int) -> Column:
        return F.col("eta") + F.make_dt_interval(secs=move[place])

    return windows.select("mother_vessel", "terminal_id", "eta", moved(0).alias("earliest"), moved(1).alias("latest"))
