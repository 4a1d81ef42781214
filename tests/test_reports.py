"""Reports, volumes, identities and approximations against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from berthwise.operators import approx, identity, reports
from berthwise.plans import jobs
from berthwise.plans.tables import ScheduleTables
from berthwise.sources import tables


@pytest.fixture(scope="module")
def small(spark, small_dir):
    t = ScheduleTables(spark, small_dir)
    workable = t.workable.cache()
    return t, workable, [r.asDict() for r in workable.collect()]


def test_berth_overlaps_equal_all_pairs(small):
    t, workable, calls = small
    want = set()
    by_berth = collections.defaultdict(list)
    for c in calls:
        if c["berth"] is not None:
            by_berth[(c["terminal_id"], c["berth"])].append(c)
    for group in by_berth.values():
        for a in group:
            for b in group:
                if a["gold_key"] < b["gold_key"] and a["eta"] < b["etd"] and b["eta"] < a["etd"]:
                    want.add((a["gold_key"], b["gold_key"], max(a["eta"], b["eta"]), min(a["etd"], b["etd"])))
    got = {(r.gold_key_a, r.gold_key_b, r.overlap_start, r.overlap_end) for r in reports.berth_overlaps(workable).collect()}
    assert got == want


def test_berth_occupancy_sums_stays(small):
    t, workable, calls = small
    occ = reports.berth_occupancy_daily(workable).groupBy("terminal_id", "berth").agg(F.sum("occupied_hours").alias("h"))
    got = {(r.terminal_id, r.berth): r.h for r in occ.collect()}
    want = collections.defaultdict(float)
    for c in calls:
        if c["berth"] is not None:
            want[(c["terminal_id"], c["berth"])] += (c["etd"] - c["eta"]).total_seconds() / 3600
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_exact_quantiles_match_definition(spark):
    values = [5.0, 1.0, 3.0, 3.0, 9.0, 2.0, 8.0]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    row = reports.exact_quantiles(df, "g", "v", [("p50", 1, 2), ("p90", 9, 10)]).first()
    ordered = sorted(values)
    assert row.p50 == ordered[math.ceil(0.5 * len(values)) - 1]
    assert row.p90 == ordered[math.ceil(0.9 * len(values)) - 1]


def test_vessel_identities_match_union_find(spark, small_dir):
    silver = ScheduleTables(spark, small_dir).silver
    rows = identity.identity_nodes(silver).collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        for n in r.nodes:
            find(n)
        for n in r.nodes[1:]:
            a, b = find(r.nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {n: (min(members), len(members)) for members in groups.values() for n in members}
    got = {r.node: (r.group_id, r.group_size) for r in identity.resolve_vessel_identities(silver).collect()}
    assert got == want


def test_approximations_within_bounds(spark, small_dir):
    t = ScheduleTables(spark, small_dir)
    integ = t.integrated.cache()
    exact = integ.filter(F.col("eta_date").isNotNull()).groupBy("terminal_id", "eta_date").agg(
        F.count_distinct("gold_key").alias("n")
    )
    joined = approx.approx_distinct_calls_per_day(integ).join(exact, ["terminal_id", "eta_date"], "full")
    assert joined.filter(F.col("n").isNull() | F.col("approx_calls").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("approx_calls") - F.col("n")) > 0.05 * F.col("n")).count() == 0

    silver = t.silver
    total = silver.count()
    shares = {r.carrier: r["count"] / total for r in silver.groupBy("carrier").count().collect()}
    got = {r.carrier: r.approx_share for r in approx.approx_heavy_carriers(silver).collect()}
    for carrier, share in shares.items():
        if share >= 0.055:
            assert carrier in got
        if share < 0.045:
            assert carrier not in got
    for carrier, a in got.items():
        assert abs(a - shares[carrier]) <= 0.005

    workable = [r.asDict() for r in t.workable.collect()]
    per_term = collections.defaultdict(list)
    for c in workable:
        per_term[c["terminal_id"]].append(c["stay_hours"])
    for r in approx.approx_stay_hours_quantiles(t.workable).collect():
        values = sorted(per_term[r.terminal_id])
        n = len(values)
        assert r.calls == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n + 1


def test_distinct_calls_of_large_groups_are_close(spark):
    rows = spark.range(300_000).select(
        F.lit("t").alias("terminal_id"), F.current_date().alias("eta_date"), (F.col("id") % 150_000).cast("string").alias("gold_key")
    )
    assert abs(approx.approx_distinct_calls_per_day(rows).first().approx_calls - 150_000) < 0.05 * 150_000


def test_change_labels_and_priorities(spark, small_dir):
    history = ScheduleTables(spark, small_dir).history
    pri = reports.prioritized_changes(history)
    assert pri.filter(F.col("priority").isNull() | (F.col("priority") < 2)).count() == 0
    intervals = reports.call_version_intervals(history)
    assert intervals.groupBy("gold_key").agg(F.count_if("is_current").alias("c")).filter("c != 1").count() == 0


def test_jobs_keep_whole_tables(spark, small_dir):
    rows = tables.schedule_rows(spark, small_dir).count()
    inventory = jobs.bronze_snapshot_inventory(spark, small_dir)
    assert inventory.agg(F.sum("rows_latest")).first()[0] <= rows
    assert jobs.build_silver(spark, small_dir).count() == jobs.validity_summary(spark, small_dir).first().total_rows


def test_berth_idle_gaps_brute_force(small):
    t, workable, calls = small
    by_berth = collections.defaultdict(list)
    for c in calls:
        if c["berth"] is not None:
            by_berth[(c["terminal_id"], c["berth"])].append(c)
    want = set()
    for (term, berth), group in by_berth.items():
        group.sort(key=lambda c: (c["eta"], c["etd"], c["gold_key"]))
        busy_until = None
        for c in group:
            if busy_until is not None and c["eta"] > busy_until:
                want.add((term, berth, busy_until, c["eta"], c["gold_key"]))
            busy_until = c["etd"] if busy_until is None else max(busy_until, c["etd"])
    got = {(r.terminal_id, r.berth, r.idle_from, r.idle_to, r.next_gold_key) for r in reports.berth_idle_gaps(workable).collect()}
    assert got == want


def test_operations_kpis_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    now = dt.datetime(2026, 6, 20, 10, 0)
    today = now.date()
    rows = [r.asDict() for r in ScheduleTables(spark, small_dir).integrated.collect()]
    known = [r for r in rows if r["snapshot_time"] <= now]
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in plain.latest(known):
        k = want[r["terminal_id"]]
        k[0] += r["eta_work_date"] == today
        k[1] += bool(r["eta"] and r["etd"] and r["eta"] <= now < r["etd"])
        k[2] += bool(r["eta"] and now < r["eta"] <= now + dt.timedelta(hours=2))
    for h in plain.change_history(known):
        if h["change_type"] == "CHANGED" and h["snapshot_time"].date() == today and h["terminal_id"] in want:
            want[h["terminal_id"]][3] += 1
    got = {r.terminal_id: [r.today_arrivals, r.at_berth, r.arriving_2h, r.today_changes]
           for r in reports.operations_kpis(ScheduleTables(spark, small_dir).integrated, now).collect()}
    assert got == dict(want)


def test_slips_and_moves_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    integ = ScheduleTables(spark, small_dir).integrated
    rows = [r.asDict() for r in integ.collect()]
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[r["gold_key"]].append(r)
    slips, moves = {}, {}
    for key, versions in by_key.items():
        versions.sort(key=plain.order_key)
        timed = [v for v in versions if v["eta"] is not None]
        if timed:
            secs = int((timed[-1]["eta"] - timed[0]["eta"]).total_seconds())
            slips[key] = (timed[0]["eta"], timed[-1]["eta"], plain.round_half_away(secs, 3600),
                          len({v["eta"] for v in timed}), len(timed), timed[-1]["carrier"], timed[-1]["terminal_id"])
        if len({v["terminal_id"] for v in versions}) > 1:
            pairs = [(a, b) for a, b in zip(versions, versions[1:]) if a["terminal_id"] != b["terminal_id"]]
            moves[key] = (versions[0]["terminal_id"], versions[-1]["terminal_id"], len(pairs), pairs[0][1]["snapshot_id"])
    got_slips = {r.gold_key: (r.first_eta, r.last_eta, r.slip_hours, r.eta_values, r.observations, r.carrier, r.terminal_id)
                 for r in reports.eta_slip_per_call(integ).collect()}
    got_moves = {r.gold_key: (r.first_terminal_id, r.last_terminal_id, r.moves, r.first_move_snapshot_id)
                 for r in reports.terminal_moves(integ).collect()}
    assert got_slips == slips
    assert got_moves == moves


def test_versions_and_vanished_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    t = ScheduleTables(spark, small_dir)
    rows = [r.asDict() for r in t.integrated.collect()]
    history = plain.change_history(rows)
    hist_count = collections.Counter(h["gold_key"] for h in history)
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[r["gold_key"]].append(r)
    want_versions = {
        k: (len(v), len({x["row_hash"] for x in v}), hist_count[k], min(x["snapshot_time"] for x in v),
            max(x["snapshot_time"] for x in v), len({x["terminal_id"] for x in v}))
        for k, v in by_key.items()
    }
    got_versions = {r.gold_key: (r.observations, r.distinct_hashes, r.history_rows, r.first_snapshot_time,
                                 r.last_snapshot_time, r.terminals)
                    for r in reports.versions_per_call(t.integrated, t.history).collect()}
    assert got_versions == want_versions

    terminal_last = collections.defaultdict(lambda: dt.datetime.min)
    for r in rows:
        terminal_last[r["terminal_id"]] = max(terminal_last[r["terminal_id"]], r["snapshot_time"])
    want_gone = set()
    for last in plain.latest(rows):
        end = terminal_last[last["terminal_id"]]
        if last["snapshot_time"] < end and (last["etd"] is None or last["etd"] > end):
            want_gone.add((last["gold_key"], last["terminal_id"], last["snapshot_time"], end))
    got_gone = {(r.gold_key, r.terminal_id, r.last_seen_snapshot_time, r.terminal_last_snapshot_time)
                for r in reports.vanished_calls(t.integrated).collect()}
    assert got_gone == want_gone


def test_rollover_and_change_rate_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    t = ScheduleTables(spark, small_dir)
    rows = [r.asDict() for r in t.integrated.collect()]
    workable = {r.gold_key for r in t.workable.collect()}
    strong = {"mother_vessel", "vessel_name", "sun_vessel", "route"}
    keys = {}
    for r in rows:
        if r["gold_key_type"] in strong and r["eta_work_date"] is not None:
            k = keys.setdefault(r["gold_key"], [r["gold_key"].rsplit("_", 1)[0], r["eta_work_date"], r["snapshot_time"], r["snapshot_time"]])
            k[2], k[3] = min(k[2], r["snapshot_time"]), max(k[3], r["snapshot_time"])
    want = set()
    for old, (ident_o, day_o, _, last_o) in keys.items():
        for new, (ident_n, day_n, first_n, _) in keys.items():
            if ident_o == ident_n and abs((day_n - day_o).days) == 1 and last_o < first_n:
                want.add((ident_o, old, new, old in workable))
    got = {(r.identity, r.old_key, r.new_key, r.old_in_workload)
           for r in reports.work_date_rollover_keys(t.integrated, t.workable).collect()}
    assert got == want

    obs = collections.Counter((r["terminal_id"], r["snapshot_time"].hour) for r in rows)
    changes = collections.Counter((h["terminal_id"], h["snapshot_time"].hour)
                                  for h in plain.change_history(rows) if h["change_type"] == "CHANGED")
    got_rate = {(r.terminal_id, r.hour_of_day): (r.observations, r.changes)
                for r in reports.change_rate_by_snapshot_hour(t.integrated, t.history).collect()}
    assert got_rate == {k: (n, changes.get(k, 0)) for k, n in obs.items()}


def test_hourly_rollups_brute_force(spark, small_dir):
    from berthwise.operators import gold

    hourly = ScheduleTables(spark, small_dir).hourly
    rows = [r.asDict() for r in hourly.collect()]
    per_day = collections.defaultdict(list)
    for r in rows:
        per_day[(r["terminal_id"], r["work_date"])].append(r)
    port = collections.defaultdict(float)
    for (term, day), hours in per_day.items():
        port[day] += sum(h["estimated_hourly_workload"] for h in hours)
    conc = {(r.terminal_id, r.work_date): r for r in reports.workload_concentration(hourly).collect()}
    peaks = collections.defaultdict(list)
    for r in reports.peak_hours_per_terminal(hourly).collect():
        peaks[(r.terminal_id, r.work_date)].append((r.rank, r.work_hour))
    daily = {(r.terminal_id, r.work_date): r for r in gold.daily_workload(hourly).collect()}
    assert conc.keys() == per_day.keys() == daily.keys()
    for key, hours in per_day.items():
        total = sum(h["estimated_hourly_workload"] for h in hours)
        best = sorted(hours, key=lambda h: (-h["estimated_hourly_workload"], h["work_hour"]))
        c = conc[key]
        assert c.terminal_workload == pytest.approx(total)
        assert c.port_share == pytest.approx(total / port[key[1]])
        assert c.peak_hour == best[0]["work_hour"]
        assert sorted(peaks[key]) == [(i + 1, h["work_hour"]) for i, h in enumerate(best[:3])]
        assert daily[key].hour_rows == len(hours)
        assert daily[key].vessel_hours == sum(h["vessel_count"] for h in hours)


def test_latest_version_reports_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    t = ScheduleTables(spark, small_dir)
    latest = plain.latest([r.asDict() for r in t.integrated.collect()])
    lead = collections.defaultdict(list)
    for r in latest:
        if r["closing_to_eta_hours"] is not None:
            lead[r["terminal_id"]].append(r["closing_to_eta_hours"])
    got = {r.terminal_id: r for r in reports.closing_lead_time_by_terminal(t.latest).collect()}
    assert got.keys() == lead.keys()
    for term, values in lead.items():
        values.sort()
        n = len(values)
        g = got[term]
        assert (g.calls, g.min_hours, g.max_hours) == (n, values[0], values[-1])
        assert g.median_hours == values[math.ceil(0.5 * n) - 1]
        assert g.p90_hours == values[math.ceil(0.9 * n) - 1]

    by_term = collections.defaultdict(list)
    for r in latest:
        by_term[r["terminal_id"]].append(r)
    want_top = {(term, i + 1, r["gold_key"]) for term, calls in by_term.items()
                for i, r in enumerate(sorted(calls, key=lambda c: (-c["total_workload"], c["gold_key"]))[:5])}
    got_top = {(r.terminal_id, r.rank, r.gold_key) for r in reports.top_vessels_by_workload(t.latest).collect()}
    assert got_top == want_top

    months = collections.defaultdict(lambda: [0, 0])
    for r in latest:
        if r["eta"] is not None:
            m = months[(r["carrier"], r["eta"].date().replace(day=1))]
            m[0] += 1
            m[1] += r["total_workload"]
    got_months = {(r.carrier, r.month): [r.calls, r.total_workload] for r in reports.carrier_monthly_workload(t.latest).collect()}
    assert got_months == dict(months)


def test_skew_profile_and_intervals_brute_force(spark, small_dir):
    from tests import plain_pipeline as plain

    t = ScheduleTables(spark, small_dir)
    rows = [r.asDict() for r in t.integrated.collect()]
    counts = collections.Counter(r["gold_key"] for r in rows)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.gold_key, r.rows) for r in reports.gold_key_skew_profile(t.integrated).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(top)]

    history = collections.defaultdict(list)
    for h in plain.change_history(rows):
        history[h["gold_key"]].append(h)
    want = {}
    for versions in history.values():
        versions.sort(key=plain.order_key)
        for a, b in zip(versions, versions[1:] + [None]):
            want[a["bronze_row_id"]] = (a["snapshot_time"], b["snapshot_time"] if b else None)
    got_iv = {r.bronze_row_id: (r.valid_from, r.valid_to) for r in reports.call_version_intervals(t.history).collect()}
    assert got_iv == want


def test_prioritized_changes_brute_force(spark, small_dir):
    from berthwise import settings
    from tests import plain_pipeline as plain

    t = ScheduleTables(spark, small_dir)
    rows = [r.asDict() for r in t.integrated.collect()]
    want = {h["bronze_row_id"]: settings.CHANGE_LABELS.index(h["change_detail"]) + 1
            for h in plain.change_history(rows) if h["change_type"] == "CHANGED"}
    got = {r.bronze_row_id: r.priority for r in reports.prioritized_changes(t.history).collect()}
    assert got == want
