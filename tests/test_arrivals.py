"""Ghost calls and arrival windows against plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from berthwise.operators import arrivals, gold
from berthwise.plans.tables import ScheduleTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def integrated(request, spark, data_root):
    table = ScheduleTables(spark, f"{data_root}/{request.param}").stored_integrated
    # a departure mistyped by centuries covers too many hours for the plain loop below
    return table.filter("etd IS NULL OR eta IS NULL OR etd < eta + INTERVAL 60 DAYS")


def _order(row):
    return row.snapshot_time, row.snapshot_id, row.source_row_number


def test_workload_without_ghosts_equals_a_scan_of_all_schedules(integrated):
    rows = integrated.collect()
    newest, expected = {}, defaultdict(lambda: [0, 0.0, 0])
    schedules = {(r.terminal_id, r.snapshot_time) for r in rows}
    for row in sorted(rows, key=_order):
        newest[row.gold_key] = row
    for call in newest.values():
        if not (call.eta and call.etd and call.etd > call.eta and call.total_workload > 0 and call.stay_hours > 0):
            continue
        ghost = any(t == call.terminal_id and call.snapshot_time < s <= call.eta for t, s in schedules)
        hour = call.eta.replace(minute=0, second=0)
        while hour <= call.etd:
            entry = expected[call.terminal_id, hour]
            entry[0] += not ghost
            entry[1] += 0 if ghost else call.total_workload / call.stay_hours
            entry[2] += ghost
            hour += dt.timedelta(hours=1)
    found = {(r.terminal_id, r.work_hour): list(r[2:]) for r in arrivals.workload_without_ghosts(integrated).collect()}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}
    assert any(value[2] for value in expected.values())
    totals = {(r.terminal_id, r.work_hour): r.vessel_count for r in gold.hourly_workload(integrated).collect()}
    assert totals == {key: value[0] + value[2] for key, value in found.items()}


def _versions(spark, rows):
    schema = "mother_vessel string, snapshot_time timestamp, eta timestamp"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "'T1' AS terminal_id", "'mother_vessel' AS gold_key_type", "CAST(snapshot_time AS string) AS snapshot_id", "1 AS source_row_number"
    )


def test_windows_hold_most_later_arrivals(spark):
    """Made-up calls, each announced two days ahead and arriving up to ten hours late."""
    now, rows = dt.datetime(2026, 3, 1), []
    for i in range(400):
        announced = dt.datetime(2026, 1, 1) + dt.timedelta(hours=2 * i)
        arrival = announced + dt.timedelta(minutes=i * 37 % 600)
        rows += [(f"past{i}", announced - dt.timedelta(hours=50), announced), (f"past{i}", arrival, arrival)]
    due = now + dt.timedelta(hours=45)
    rows += [("next", now - dt.timedelta(hours=5), due), ("next", now + dt.timedelta(hours=1), now), ("gone", now - dt.timedelta(days=9), now)]
    [window] = arrivals.arrival_windows(_versions(spark, rows), now).collect()
    assert (window.mother_vessel, window.eta) == ("next", due)
    assert (window.earliest - due).total_seconds() / 60 == pytest.approx(30, abs=5)
    assert (window.latest - due).total_seconds() / 60 == pytest.approx(570, abs=5)


def test_window_without_past_arrivals_is_the_announced_time(spark):
    now = dt.datetime(2026, 3, 1)
    due = now + dt.timedelta(days=3)
    [window] = arrivals.arrival_windows(_versions(spark, [("first", now, due)]), now).collect()
    assert window.earliest == window.latest == due
