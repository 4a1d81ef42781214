"""Operational reports on the gold tables.

Berth use, conflicts, reliability and workload concentration for the
operations board.  Each report is a DataFrame expression; the interval
reports (occupancy, overlaps) split calls into calendar-day buckets so that
only calls sharing a berth on the same day are ever compared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise import settings
from berthwise.functions.times import hours_between, raw_hours, round_div
from berthwise.operators import gold
from berthwise.operators.versions import latest_per_key, with_neighbor

_ORDER = settings.VERSION_ORDER


def _order() -> Column:
    return F.struct(*[F.col(c) for c in _ORDER])


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _one_row_total(df: DataFrame, value: Column, name: str) -> DataFrame:
    """A single-row aggregate with a constant join key (size bound: one row)."""
    return F.broadcast(df.agg(value.alias(name)).withColumn("_one", F.lit(1)))


# --- berths -----------------------------------------------------------------

def call_days(calls: DataFrame) -> DataFrame:
    """One row per call and calendar day its [eta, etd) interval overlaps."""
    days = F.sequence(F.to_date("eta"), F.to_date("etd"))
    exploded = calls.withColumn("date", F.explode(days))
    day_start = F.col("date").cast("timestamp")
    day_end = F.date_add(F.col("date"), 1).cast("timestamp")
    start = F.greatest(F.col("eta"), day_start)
    end = F.least(F.col("etd"), day_end)
    return exploded.withColumn("overlap_hours", raw_hours(start, end)).filter(F.col("overlap_hours") > 0)


def berth_occupancy_daily(workable: DataFrame) -> DataFrame:
    """Hours each berth is occupied per calendar day by the newest workable calls."""
    days = call_days(workable.filter(F.col("berth").isNotNull()))
    per = days.groupBy("terminal_id", "berth", "date").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("overlap_hours").alias("occupied_hours")
    )
    return per.withColumn("occupancy", F.col("occupied_hours") / F.lit(24.0))


def berth_overlaps(workable: DataFrame) -> DataFrame:
    """Pairs of calls planned at the same berth at overlapping times.

    Calls meet only inside (terminal, berth, day) buckets, and a pair is
    emitted in the one bucket holding its overlap start (the later eta),
    which both calls cover, so each pair appears exactly once.
    """
    cols = ["terminal_id", "berth", "gold_key", "eta", "etd"]
    days = call_days(workable.filter(F.col("berth").isNotNull()).select(*cols)).select(*cols, "date")
    a = days.select(*[F.col(c).alias(f"a_{c}") for c in days.columns])
    b = days.select(*[F.col(c).alias(f"b_{c}") for c in days.columns])
    cond = (
        (F.col("a_terminal_id") == F.col("b_terminal_id"))
        & (F.col("a_berth") == F.col("b_berth"))
        & (F.col("a_date") == F.col("b_date"))
        & (F.col("a_gold_key") < F.col("b_gold_key"))
        & (F.col("a_eta") < F.col("b_etd"))
        & (F.col("b_eta") < F.col("a_etd"))
    )
    pairs = a.join(b, cond, "inner")
    start = F.greatest("a_eta", "b_eta")
    end = F.least("a_etd", "b_etd")
    pairs = pairs.filter(F.to_date(start) == F.col("a_date"))
    return pairs.select(
        F.col("a_terminal_id").alias("terminal_id"),
        F.col("a_berth").alias("berth"),
        F.col("a_gold_key").alias("gold_key_a"),
        F.col("b_gold_key").alias("gold_key_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        raw_hours(start, end).alias("overlap_hours"),
    )


# --- workload -----------------------------------------------------------------

def carrier_monthly_workload(latest: DataFrame) -> DataFrame:
    """Moves per carrier and arrival month from the newest version of every call."""
    calls = latest.filter(F.col("eta").isNotNull()).withColumn("month", F.trunc("eta", "month"))
    return calls.groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("total_workload").cast("bigint").alias("total_workload"),
        F.sum("discharge").cast("bigint").alias("discharge"),
        F.sum("loading").cast("bigint").alias("loading"),
        F.sum("shift").cast("bigint").alias("shift"),
    )


def peak_hours_per_terminal(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest hours of each terminal and date."""
    w = Window.partitionBy("terminal_id", "work_date").orderBy(
        F.col("estimated_hourly_workload").desc(), F.col("work_hour").asc()
    )
    ranked = hourly.filter(F.col("estimated_hourly_workload").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "terminal_id", "work_date", "rank", "work_hour", "estimated_hourly_workload", "vessel_count"
    )


def workload_concentration(hourly: DataFrame) -> DataFrame:
    """Per terminal and day: port share, peak hour and the peak hour's share."""
    peak_order = F.struct(F.col("estimated_hourly_workload"), -F.unix_timestamp("work_hour"))
    per = hourly.groupBy("terminal_id", "work_date").agg(
        F.sum("estimated_hourly_workload").alias("terminal_workload"),
        F.max_by("work_hour", peak_order).alias("peak_hour"),
        F.max_by("estimated_hourly_workload", peak_order).alias("peak_workload"),
    )
    port = per.groupBy("work_date").agg(F.sum("terminal_workload").alias("port_workload"))
    joined = per.join(port, "work_date", "left")

    def share(num: str, den: str) -> Column:
        return F.when(F.col(den).isNotNull() & (F.col(den) != 0), F.col(num) / F.col(den))

    return joined.select(
        "terminal_id",
        "work_date",
        "terminal_workload",
        "port_workload",
        share("terminal_workload", "port_workload").alias("port_share"),
        "peak_hour",
        "peak_workload",
        share("peak_workload", "terminal_workload").alias("peak_share"),
    )


def top_vessels_by_workload(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` calls with the most moves per terminal (newest versions)."""
    w = Window.partitionBy("terminal_id").orderBy(F.col("total_workload").desc(), F.col("gold_key").asc())
    ranked = latest.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "terminal_id", "rank", "gold_key", "vessel_name", "carrier", "eta", "total_workload"
    )


# --- keys and versions --------------------------------------------------------

def gold_key_skew_profile(integrated: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` call identities holding the most integrated rows."""
    per = integrated.groupBy("gold_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("gold_key_type").alias("gold_key_type"),
        F.count_distinct("terminal_id").alias("terminals"),
    )
    top = per.orderBy(F.col("rows").desc(), F.col("gold_key").asc()).limit(k)
    total = _one_row_total(integrated, F.count(F.lit(1)), "_all")
    ranked = top.withColumn("_one", F.lit(1)).join(total, "_one").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("gold_key").asc()))
    )
    return ranked.select(
        "rank", "gold_key", "gold_key_type", "rows", (F.col("rows") / F.col("_all")).alias("share"), "terminals"
    )


def change_rate_by_snapshot_hour(integrated: DataFrame, history: DataFrame) -> DataFrame:
    """How often calls change, by terminal and hour of day of the snapshot."""
    obs = integrated.groupBy("terminal_id", F.hour("snapshot_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("observations")
    )
    changes = (
        history.filter(F.col("change_type") == "CHANGED")
        .groupBy("terminal_id", F.hour("snapshot_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    joined = obs.join(changes, ["terminal_id", "hour_of_day"], "left").fillna(0, ["changes"])
    return joined.withColumn("change_rate", F.col("changes") / F.col("observations"))


def exact_quantiles(values: DataFrame, group: str, value: str,
                    quantiles: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Exact lower quantiles per group: the smallest v with >= p of values <= v.

    Values are first counted per distinct value (a map-side combined
    aggregate), so the running count only walks each group's histogram,
    never its raw rows.  ``quantiles`` lists (name, numerator, denominator).
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(Window.partitionBy(group))})
    aggs = [
        F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value))).alias(name)
        for name, num, den in quantiles
    ]
    return cum.groupBy(group).agg(*aggs)


def closing_lead_time_by_terminal(latest: DataFrame) -> DataFrame:
    """Distribution of cargo cut-off lead time per terminal (newest versions)."""
    calls = latest.filter(F.col("closing_to_eta_hours").isNotNull())
    stats = calls.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("closing_to_eta_hours").alias("min_hours"),
        F.max("closing_to_eta_hours").alias("max_hours"),
        F.avg("closing_to_eta_hours").alias("mean_hours"),
    )
    q = exact_quantiles(calls, "terminal_id", "closing_to_eta_hours", [("median_hours", 1, 2), ("p90_hours", 9, 10)])
    return stats.join(q, "terminal_id", "left").select(
        "terminal_id", "calls", "min_hours", "max_hours", "mean_hours", "median_hours", "p90_hours"
    )


def call_version_intervals(history: DataFrame) -> DataFrame:
    """Every published version with the time range during which it was current."""
    rows = history.withColumnRenamed("current_snapshot_id", "snapshot_id")
    nxt = with_neighbor(rows, ["snapshot_time"], prefix="next_", following=True)
    return nxt.select(
        "gold_key",
        "bronze_row_id",
        F.col("snapshot_time").alias("valid_from"),
        F.col("next_snapshot_time").alias("valid_to"),
        F.col("next_snapshot_time").isNull().alias("is_current"),
        "terminal_id",
        "berth",
        "eta",
        "etd",
        "total_workload",
        "change_detail",
    )


def operations_kpis(integrated: DataFrame, now: dt.datetime, today: dt.date | None = None) -> DataFrame:
    """Board counts per terminal at ``now`` from what was published by then."""
    at = _ts(now)
    day = F.lit(today or now.date()).cast("date")
    known = integrated.filter(F.col("snapshot_time") <= at)
    latest = latest_per_key(known)
    counts = latest.groupBy("terminal_id").agg(
        F.count_if(F.col("eta_work_date") == day).alias("today_arrivals"),
        F.count_if((F.col("eta") <= at) & (at < F.col("etd"))).alias("at_berth"),
        F.count_if((at < F.col("eta")) & (F.col("eta") <= at + F.expr("INTERVAL 2 HOURS"))).alias("arriving_2h"),
    )
    history = gold.change_history_rows(known)
    changes = (
        history.filter((F.col("change_type") == "CHANGED") & (F.to_date("snapshot_time") == day))
        .groupBy("terminal_id")
        .agg(F.count(F.lit(1)).alias("today_changes"))
    )
    return counts.join(changes, "terminal_id", "left").fillna(0, ["today_changes"])


def prioritized_changes(history: DataFrame) -> DataFrame:
    """Changed versions ranked by how disruptive their label is, newest first."""
    labels = F.array(*[F.lit(x) for x in settings.CHANGE_LABELS])
    changed = history.filter(F.col("change_type") == "CHANGED").withColumn(
        "priority", F.array_position(labels, F.col("change_detail")).cast("int")
    )
    return changed.orderBy(
        F.col("priority").asc(), F.col("snapshot_time").desc(), F.col("gold_key").asc()
    ).select("bronze_row_id", "gold_key", "terminal_id", "current_snapshot_id", "change_detail", "priority", "eta", "prev_eta")


def terminal_moves(integrated: DataFrame) -> DataFrame:
    """Calls published by more than one terminal, with first and last terminal.

    Keys seen at a single terminal are dropped first (one aggregate), so the
    ordered pass only touches calls that actually moved.
    """
    multi = integrated.groupBy("gold_key").agg(F.count_distinct("terminal_id").alias("_terms")).filter("_terms > 1")
    rows = integrated.join(multi.select("gold_key"), "gold_key", "left_semi")
    prev = with_neighbor(rows.select("gold_key", "gold_key_type", "terminal_id", *_ORDER), ["terminal_id"], prefix="prev_")
    moved = F.col("prev_terminal_id").isNotNull() & (F.col("prev_terminal_id") != F.col("terminal_id"))
    return prev.groupBy("gold_key").agg(
        F.first("gold_key_type").alias("gold_key_type"),
        F.min_by("terminal_id", _order()).alias("first_terminal_id"),
        F.max_by("terminal_id", _order()).alias("last_terminal_id"),
        F.count_if(moved).alias("moves"),
        F.min_by(F.when(moved, F.col("snapshot_id")), F.when(moved, _order())).alias("first_move_snapshot_id"),
    )


def vanished_calls(integrated: DataFrame) -> DataFrame:
    """Calls that dropped out of their terminal's schedule before departing."""
    latest = latest_per_key(integrated.select("gold_key", "terminal_id", "eta", "etd", *_ORDER))
    last_snap = integrated.groupBy("terminal_id").agg(F.max("snapshot_time").alias("terminal_last_snapshot_time"))
    joined = latest.join(last_snap, "terminal_id", "inner")
    gone = joined.filter(
        (F.col("snapshot_time") < F.col("terminal_last_snapshot_time"))
        & (F.col("etd").isNull() | (F.col("etd") > F.col("terminal_last_snapshot_time")))
    )
    return gone.select(
        "gold_key", "terminal_id", F.col("snapshot_time").alias("last_seen_snapshot_time"),
        "terminal_last_snapshot_time", "eta", "etd",
    )


def eta_slip_per_call(integrated: DataFrame) -> DataFrame:
    """How far each call's arrival moved between its first and last version."""
    rows = integrated.filter(F.col("eta").isNotNull())
    per = rows.groupBy("gold_key").agg(
        F.min_by("eta", _order()).alias("first_eta"),
        F.max_by("eta", _order()).alias("last_eta"),
        F.max_by("carrier", _order()).alias("carrier"),
        F.max_by("terminal_id", _order()).alias("terminal_id"),
        F.count_distinct("eta").alias("eta_values"),
        F.count(F.lit(1)).alias("observations"),
    )
    slip = round_div(F.unix_timestamp("last_eta") - F.unix_timestamp("first_eta"), 3600)
    return per.select(
        "gold_key", "terminal_id", "carrier", "first_eta", "last_eta", slip.alias("slip_hours"), "eta_values", "observations"
    )


def schedule_reliability_by_carrier(slips: DataFrame, tolerance_hours: float = 2.0) -> DataFrame:
    """Per carrier, calls that kept their first announced arrival within tolerance."""
    per = slips.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.abs("slip_hours") > tolerance_hours).alias("slipped"),
        F.avg(F.abs("slip_hours")).alias("mean_abs_slip_hours"),
    )
    return per.select(
        "carrier", "calls", "slipped",
        ((F.col("calls") - F.col("slipped")) / F.col("calls")).alias("reliable_share"),
        "mean_abs_slip_hours",
    )


def versions_per_call(integrated: DataFrame, history: DataFrame) -> DataFrame:
    """Per call: observations, distinct contents, history rows, first/last seen."""
    per = integrated.groupBy("gold_key").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("row_hash").alias("distinct_hashes"),
        F.min("snapshot_time").alias("first_snapshot_time"),
        F.max("snapshot_time").alias("last_snapshot_time"),
        F.count_distinct("terminal_id").alias("terminals"),
    )
    hist = history.groupBy("gold_key").agg(F.count(F.lit(1)).alias("history_rows"))
    joined = per.join(hist, "gold_key", "left").fillna(0, ["history_rows"])
    return joined.select(
        "gold_key", "observations", "distinct_hashes", "history_rows", "first_snapshot_time", "last_snapshot_time", "terminals"
    )


def work_date_rollover_keys(integrated: DataFrame, workable: DataFrame) -> DataFrame:
    """Calls split into two keys because their arrival crossed 06:00.

    Each key is summarised once; pairs are found with two equi-joins on
    (identity, neighbouring operating day), one per direction.
    """
    strong = ("mother_vessel", "vessel_name", "sun_vessel", "route")
    rows = integrated.filter(F.col("gold_key_type").isin(*strong) & F.col("eta_work_date").isNotNull())
    keys = rows.groupBy("gold_key").agg(
        F.first("eta_work_date").alias("work_date"),
        F.min("snapshot_time").alias("first_time"),
        F.max("snapshot_time").alias("last_time"),
    ).withColumn("identity", F.regexp_extract("gold_key", r"(?s)^(.*)_[^_]*$", 1))
    old = keys.select(
        "identity", F.col("gold_key").alias("old_key"), F.col("work_date").alias("old_date"),
        F.col("last_time").alias("old_last_snapshot_time"),
    )
    new = keys.select(
        "identity", F.col("gold_key").alias("new_key"), F.col("work_date").alias("new_date"),
        F.col("first_time").alias("new_first_snapshot_time"),
    )
    pairs = None
    for shift in (1, -1):
        shifted = old.withColumn("new_date", F.date_add("old_date", shift))
        part = shifted.join(new, ["identity", "new_date"], "inner")
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.filter(F.col("old_last_snapshot_time") < F.col("new_first_snapshot_time"))
    in_work = workable.select(F.col("gold_key").alias("old_key"), F.lit(True).alias("old_in_workload"))
    out = pairs.join(in_work, "old_key", "left").fillna(False, ["old_in_workload"])
    return out.select(
        "identity", "old_key", "new_key", "old_last_snapshot_time", "new_first_snapshot_time", "old_in_workload"
    )


def berth_idle_gaps(workable: DataFrame) -> DataFrame:
    """Idle stretches of each berth between consecutive workable calls.

    Calls at a berth are ordered by arrival; the berth is busy until the
    latest departure seen so far, and a gap opens when the next call arrives
    after that.  Overlapping calls therefore never create a gap.  One window
    per (terminal, berth), which holds only that berth's calls.
    """
    calls = workable.filter(F.col("berth").isNotNull())
    order = Window.partitionBy("terminal_id", "berth").orderBy("eta", "etd", "gold_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = calls.withColumns(
        {"idle_from": F.max("etd").over(before), "prev_gold_key": F.lag("gold_key").over(order)}
    )
    gaps = marked.filter(F.col("idle_from").isNotNull() & (F.col("eta") > F.col("idle_from")))
    return gaps.select(
        "terminal_id",
        "berth",
        "idle_from",
        F.col("eta").alias("idle_to"),
        raw_hours(F.col("idle_from"), F.col("eta")).alias("idle_hours"),
        F.col("gold_key").alias("next_gold_key"),
    )


def daily_change_digest(integrated: DataFrame, history: DataFrame) -> DataFrame:
    """Changes of each kind per terminal and operating day of the reporting snapshot.

    ``history`` needs ``snapshot_time``.  Days with snapshots but no changes show zeros.
    """
    day = F.to_date(F.col("snapshot_time") - F.make_interval(hours=F.lit(settings.WORK_DAY_START_HOUR))).alias("operating_day")
    counts = history.groupBy("terminal_id", day).agg(
        *[F.count_if(F.col("change_detail") == label).alias(label.lower()) for label in settings.CHANGE_LABELS]
    )
    days = integrated.select("terminal_id", day).distinct()
    return days.join(counts, ["terminal_id", "operating_day"], "left").fillna(0)


#: An arrival counts as announced early from this many hours ahead.
EARLY_HOURS = 48


def carrier_delivery_punctuality(integrated: DataFrame) -> DataFrame:
    """Per carrier, the share of its calls whose first published arrival came early enough.

    A call belongs to the carrier of its last version; only versions with an arrival count.
    First and last version come from one aggregate, which combines before the shuffle.
    """
    order = F.struct(*settings.VERSION_ORDER)
    ahead = F.col("eta") >= F.col("snapshot_time") + F.make_interval(hours=F.lit(EARLY_HOURS))
    calls = integrated.filter(F.col("eta").isNotNull()).groupBy("gold_key").agg(
        F.min_by(F.struct(ahead.alias("early")), order)["early"].alias("early"),
        F.max_by(F.struct("carrier"), order)["carrier"].alias("carrier"),
    )
    return calls.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("early").alias("early_calls"),
        (F.count_if("early") / F.count(F.lit(1))).alias("early_share"),
    )


def change_workload_impact(history: DataFrame) -> DataFrame:
    """Work that each changed version moves between terminals and clock hours.

    A version puts the same hourly rate on every clock hour it touches, so sums and
    differences follow from the number of hours and of common hours; no hour becomes a row.
    """
    def side(prefix: str) -> dict[str, Column]:
        eta, etd = F.col(f"{prefix}eta"), F.col(f"{prefix}etd")
        total = sum(F.coalesce(F.col(prefix + c).cast("long"), F.lit(0)) for c in settings.COUNT_FIELDS)
        stay = hours_between(eta, etd)
        works = F.coalesce((etd > eta) & (total > 0) & (stay > 0), F.lit(False))
        return {
            f"_{prefix}rate": F.when(works, total / stay).otherwise(0.0),
            f"_{prefix}first": F.when(works, F.floor(F.unix_timestamp(eta) / 3600)),
            f"_{prefix}last": F.when(works, F.floor(F.unix_timestamp(etd) / 3600)),
        }

    def hours(first: Column, last: Column) -> Column:
        return F.greatest(F.coalesce(last - first + 1, F.lit(0)), F.lit(0))

    rows = history.filter(F.col("change_type") == "CHANGED").withColumns(side("") | side("prev_"))
    after, before = F.col("_rate") * hours(F.col("_first"), F.col("_last")), F.col("_prev_rate") * hours(F.col("_prev_first"), F.col("_prev_last"))
    both_work = F.col("_first").isNotNull() & F.col("_prev_first").isNotNull() & F.col("terminal_id").eqNullSafe(F.col("prev_terminal_id"))
    common = F.when(both_work, hours(F.greatest("_first", "_prev_first"), F.least("_last", "_prev_last"))).otherwise(0)
    only = F.col("_rate") * (hours(F.col("_first"), F.col("_last")) - common) + F.col("_prev_rate") * (hours(F.col("_prev_first"), F.col("_prev_last")) - common)
    return rows.select(
        "bronze_row_id", "gold_key", "terminal_id", "prev_terminal_id", "change_detail",
        before.alias("workload_before"), after.alias("workload_after"),
        (only + common * F.abs(F.col("_rate") - F.col("_prev_rate"))).alias("moved_workload"),
    )
