"""Bronze, silver and gold against a plain-Python restatement of the rules."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from berthwise.plans import jobs
from tests import plain_pipeline as plain

RUN = dt.datetime(2026, 7, 1)


def _plain_inputs(folder):
    rows = pq.read_table(f"{folder}/schedule_rows.parquet").to_pylist()
    for r in rows:
        r["fields"] = list(r["fields"])
    terms = {r["terminal_no"]: r["layout_no"] for r in pq.read_table(f"{folder}/terminals.parquet").to_pylist()}
    lays = [(r["layout_no"], r["position"], r["source_column"], r["standard_field"])
            for r in pq.read_table(f"{folder}/layout_columns.parquet").to_pylist()]
    return rows, terms, lays


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows, terms, lays = _plain_inputs(folder)
    b = plain.bronze(rows)
    s = plain.silver(b, terms, lays, RUN)
    g = plain.integrated(s)
    return folder, b, s, g


def test_bronze_matches(spark, case):
    folder, b, _, _ = case
    got = {(r.snapshot_id, r.file_hash, r.source_row_number): r for r in jobs.load_bronze(spark, folder).collect()}
    want = {(r["snapshot_id"], r["file_hash"], r["source_row_number"]): r for r in b}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert r.row_hash == w["row_hash"]
        assert r.bronze_row_id == w["bronze_row_id"]
        assert r.ingested_at == w["ingested_at"]
        assert r.fields == dict(w["fields"])


SILVER_COMPARED = (
    "terminal_id", "snapshot_id", "snapshot_time", "source_file_name", "source_file_path", "source_row_number",
    "row_hash", "parsed_at", "eta_work_date", "business_key", *plain.FIELDS, "is_valid", "error_msg",
    "eta_date", "total_workload", "eta_hour", "eta_dayofweek", "is_amp",
)


def test_silver_matches(spark, case):
    folder, _, s, _ = case
    got = {r.bronze_row_id: r.asDict() for r in jobs.build_silver(spark, folder).collect()}
    want = {r["bronze_row_id"]: r for r in s}
    assert len(got) == len(want) == len(s)
    for k, w in want.items():
        for c in SILVER_COMPARED:
            assert got[k][c] == w[c], (k, c, got[k][c], w[c])


def test_integrated_keys_and_durations(spark, case):
    folder, _, _, g = case
    got = {r.bronze_row_id: r for r in jobs.build_integrated_schedule(spark, folder).collect()}
    for w in g:
        r = got[w["bronze_row_id"]]
        assert (r.gold_key, r.gold_key_type) == (w["gold_key"], w["gold_key_type"])
        assert r.stay_hours == w["stay_hours"]
        assert r.stay_days == w["stay_days"]
        assert r.closing_to_eta_hours == w["closing_to_eta_hours"]


def test_change_history_matches(spark, case):
    folder, _, _, g = case
    got = {r.bronze_row_id: r for r in jobs.build_change_history(spark, folder).collect()}
    want = {r["bronze_row_id"]: r for r in plain.change_history(g)}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert (r.change_type, r.change_detail, r.prev_snapshot_id) == (
            w["change_type"], w["change_detail"], w["prev_snapshot_id"]), k
    news = sum(1 for r in got.values() if r.change_type == "NEW")
    assert news == len({r["gold_key"] for r in g})


def test_hourly_workload_matches(spark, case):
    folder, _, _, g = case
    got = {(r.terminal_id, r.work_hour): r for r in jobs.build_hourly_workload(spark, folder).collect()}
    want = plain.hourly(g)
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert r.vessel_count == w["vessel_count"]
        assert r.berth_list == w["berth_list"]
        assert r.estimated_hourly_workload == pytest.approx(round(w["estimated_hourly_workload"], 2), abs=0.011)
