"""Landing folders, alerts about changes, renamed columns and plan accuracy."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from berthwise import session
from berthwise.operators import bronze, gold, planning, reports, silver
from berthwise.plans import jobs, refresh
from berthwise.plans.tables import ScheduleTables
from tests.test_landing_and_refresh import HTML, _terminals

CLOCK = dt.datetime(2026, 7, 1, 12)


def _deliver(folder: str, name: str, content: bytes, hour: int) -> None:
    path = Path(folder.removeprefix("file:")) / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content)
    stamp = dt.datetime(2026, 6, 30, hour, tzinfo=dt.UTC).timestamp()
    os.utime(path, (stamp, stamp))


def test_folder_refresh_reports_each_change_once(spark, small_dir):
    """Made-up files: a schedule, an empty file, other names and a corrected delivery."""
    layouts = ScheduleTables(spark, small_dir).layouts
    wh = refresh.Warehouse(spark, session.work_folder(spark, "folder"))
    folder = session.work_folder(spark, "landing")

    def run() -> tuple[int, dict]:
        found = refresh.refresh_from_folder(wh, folder, _terminals(spark), layouts, dt.date(2026, 6, 30), CLOCK)
        return found, {(r.bronze_row_id, r.alert) for r in refresh.report_new_alerts(wh).collect()}

    _deliver(folder, "terminal_1_schedule_20260630_08.XLS", HTML, 8)
    _deliver(folder, "terminal_6_schedule_20260630_08.xml", b"", 8)
    _deliver(folder, "notes.txt", b"not a schedule", 8)
    _deliver(folder, "archive/terminal_1_schedule_20260630_07.xls", HTML, 8)
    found, alerts = run()
    assert found == 3 and len(alerts) > 1 and {alert for _, alert in alerts} == {"added"}
    assert [r.file_name for r in refresh.file_errors(wh).collect()] == ["terminal_6_schedule_20260630_08.xml"]
    stored = {name: wh.table(name).count() for name in ("bronze", "silver", "error_log", "change_history")}
    assert run() == (0, set())
    assert stored == {name: wh.table(name).count() for name in stored}

    _deliver(folder, "terminal_1_schedule_20260630_08.XLS", HTML.replace(b"<tr><td>B2</td><td> 20 </td></tr>", b""), 9)
    found, alerts = run()
    assert found == 1 and "withdrawn" in {alert for _, alert in alerts} and run() == (0, set())


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return ScheduleTables(spark, small_dir)


def test_repaired_history_equals_a_full_build(spark, data_root):
    tables = ScheduleTables(spark, f"{data_root}/sf0.01")
    renamed = spark.createDataFrame(jobs.RENAMED_COLUMNS, "layout_no int, source_column string, standard_field string")
    rows = tables.rows.filter(F.col("file_name").rlike("terminal_[37]_schedule_202606(1[4-9]|2)")).cache()
    wh = refresh.Warehouse(spark, session.work_folder(spark, "renamed"))
    refresh.load_history(wh, rows, tables.terminals, tables.layouts, CLOCK)
    refresh.publish_gold(wh, dt.date(2026, 6, 20), CLOCK)
    old = {r.bronze_row_id: (r.carrier, r.gold_key) for r in wh.table("integrated_schedule").collect()}

    def repair():
        return refresh.repair_renamed_columns(wh, tables.terminals, tables.layouts, renamed, dt.date(2026, 6, 20), CLOCK).collect()

    changed = repair()
    # a plain restatement: the new column's cell goes under the old name before anything is built
    cells = F.when(
        F.map_contains_key("fields", "선사 코드") & ~F.map_contains_key("fields", "선사코드"),
        F.map_concat("fields", F.create_map(F.lit("선사코드"), F.col("fields")["선사 코드"])),
    ).otherwise(F.col("fields"))
    whole = silver.build_silver(bronze.bronze_rows(rows.withColumn("fields", cells)), tables.terminals, tables.layouts, CLOCK)
    new = {r.bronze_row_id: (r.carrier, r.gold_key) for r in gold.integrated_schedule(whole, CLOCK).collect()}
    assert {r.bronze_row_id: (r.carrier, r.gold_key) for r in wh.table("integrated_schedule").collect()} == new
    assert {(r.bronze_row_id, r.old_carrier, r.old_gold_key, r.carrier, r.gold_key) for r in changed} == {
        (i, *old[i], *new[i]) for i in new if old[i] != new[i]
    }
    assert changed and repair() == []


def test_plan_accuracy_equals_one_build_per_day(tables):
    integrated = tables.integrated.cache()
    found = {(r.terminal_id, r.work_date): r[2:] for r in planning.workload_plan_accuracy(integrated).collect()}
    rows = [r for r in integrated.collect() if r.snapshot_time]
    first, last = min(r.snapshot_time for r in rows), max(r.snapshot_time for r in rows).date()

    def hourly(versions):
        newest, totals = {}, defaultdict(float)
        for r in sorted(versions, key=lambda r: (r.snapshot_time, r.snapshot_id, r.source_row_number)):
            newest[r.gold_key] = r
        for r in newest.values():
            if r.eta and r.etd and r.etd > r.eta and r.total_workload > 0 and r.stay_hours > 0:
                hour = r.eta.replace(minute=0, second=0)
                while hour <= min(r.etd, dt.datetime.combine(last, dt.time(23))):
                    totals[r.terminal_id, hour] += r.total_workload / r.stay_hours
                    hour += dt.timedelta(hours=1)
        return totals

    final, expected = hourly(rows), {}
    day = first.date()
    while day <= last:
        cut = dt.datetime.combine(day, dt.time(9)) - dt.timedelta(days=1)
        if cut >= first:
            plan = hourly([r for r in rows if r.snapshot_time <= cut])
            for terminal in {t for t, hour in [*plan, *final] if hour.date() == day}:
                hours = [(terminal, dt.datetime.combine(day, dt.time(h))) for h in range(24)]
                pairs = [(plan.get(h, 0.0), final.get(h, 0.0)) for h in hours]
                expected[terminal, day] = sum(p for p, _ in pairs), sum(f for _, f in pairs), sum(abs(p - f) for p, f in pairs) / 24
        day += dt.timedelta(days=1)
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(a == pytest.approx(b, abs=0.13) for key in found for a, b in zip(found[key], expected[key]))


def test_digest_and_punctuality_equal_plain_counts(tables):
    integrated, history = tables.integrated.cache(), tables.history.cache()
    rows, changes = integrated.collect(), history.collect()
    shift = dt.timedelta(hours=6)
    expected = {(r.terminal_id, (r.snapshot_time - shift).date()): defaultdict(int) for r in rows}
    for r in changes:
        expected[r.terminal_id, (r.snapshot_time - shift).date()][r.change_detail.lower()] += 1
    digest = reports.daily_change_digest(integrated, history).collect()
    assert len(digest) == len(expected)
    for r in digest:
        counts = r.asDict()
        wanted = expected[counts.pop("terminal_id"), counts.pop("operating_day")]
        assert counts == {label: wanted[label] for label in counts}
    assert sum(sum(r[2:]) for r in digest) == len(changes)

    calls = defaultdict(list)
    for r in rows:
        if r.eta:
            calls[r.gold_key].append(r)
    shares = defaultdict(list)
    for versions in calls.values():
        versions.sort(key=lambda r: (r.snapshot_time, r.snapshot_id, r.source_row_number))
        shares[versions[-1].carrier].append(versions[0].eta - versions[0].snapshot_time >= dt.timedelta(hours=48))
    found = {r.carrier: (r.calls, r.early_calls, r.early_share) for r in reports.carrier_delivery_punctuality(integrated).collect()}
    assert found == {carrier: (len(early), sum(early), sum(early) / len(early)) for carrier, early in shares.items()}


def test_change_impact_equals_comparing_hour_by_hour(tables):
    history = tables.history.filter("change_type = 'CHANGED'").cache()

    def spread(terminal, eta, etd, total, stay):
        if not (eta and etd and etd > eta and total > 0 and stay > 0):
            return {}
        first, last = (int(t.replace(tzinfo=dt.UTC).timestamp()) // 3600 for t in (eta, etd))
        return {(terminal, hour): total / stay for hour in range(first, last + 1)}

    found = {r.bronze_row_id: r for r in reports.change_workload_impact(history).collect()}
    changes = history.collect()
    assert len(found) == len(changes) > 10
    for r in changes:
        new = spread(r.terminal_id, r.eta, r.etd, r.total_workload, r.stay_hours)
        stay = round((r.prev_etd - r.prev_eta).total_seconds() / 3600, 2) if r.prev_eta and r.prev_etd else None
        old = spread(r.prev_terminal_id, r.prev_eta, r.prev_etd, sum(x or 0 for x in (r.prev_discharge, r.prev_loading, r.prev_shift)), stay)
        moved = sum(abs(new.get(k, 0) - old.get(k, 0)) for k in new.keys() | old.keys())
        got = found[r.bronze_row_id]
        assert (got.workload_before, got.workload_after, got.moved_workload) == pytest.approx((sum(old.values()), sum(new.values()), moved), rel=1e-6, abs=1e-6)
