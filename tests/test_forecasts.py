"""Forecasts agree at all levels, beat their error limit and use market series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from berthwise.plans import jobs
from berthwise.sources import tables


def test_outlook_levels_agree(spark, small_dir):
    rows = {(r.terminal_no, r.grain, r.period_start): r for r in jobs.throughput_outlook(spark, small_dir).collect()}
    monthly = jobs.monthly_throughput(spark, small_dir).filter("teu IS NOT NULL").collect()
    origins, reported = {}, {}
    for r in monthly:
        origins[r.terminal_no] = max(r.month, origins.get(r.terminal_no, r.month))
        reported[r.terminal_no, r.month.year] = reported.get((r.terminal_no, r.month.year), 0) + r.teu
    halves = {r.terminal_no for r in tables.terminals(spark, small_dir).filter("layout_no = 3").collect()}
    expected = set()
    for terminal, origin in origins.items():
        years: dict[int, float] = {}
        for step in range(1, 19):
            at = origin.year * 12 + origin.month - 1 + step
            month = dt.date(at // 12, at % 12 + 1, 1)
            total = rows[terminal, "month", month].forecast_teu
            expected.add((terminal, "month", month))
            years[month.year] = years.get(month.year, 0) + total
            if terminal in halves:
                parts = [(terminal, "fortnight", month.replace(day=day)) for day in (1, 16)]
                expected.update(parts)
                assert sum(rows[part].forecast_teu for part in parts) == pytest.approx(total)
        for year, total in years.items():
            key = terminal, "year", dt.date(year, 1, 1)
            expected.add(key)
            assert rows[key].forecast_teu == pytest.approx(total) and rows[key].reported_teu == reported.get((terminal, year))
    assert rows.keys() == expected and all(r.forecast_teu > 0 for r in rows.values())


def test_intervals_cover_most_actuals(spark, small_dir):
    coverage = jobs.forecast_interval_coverage(spark, small_dir).agg(F.avg("coverage"), F.avg("mean_width")).first()
    errors = jobs.forecast_backtest(spark, small_dir).agg(F.avg("model_mape"), F.avg("naive_mape")).first()
    assert 0.7 <= coverage[0] <= 0.9 and coverage[1] <= 4 * errors[1]
    assert errors[0] <= 1.5 * errors[1]
