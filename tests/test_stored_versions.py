"""Reports that read the versions of all calls several times work them out once."""

from __future__ import annotations

import pytest

from berthwise.plans import jobs


@pytest.mark.parametrize("name", [
    "operations_kpis",
    "terminal_moves",
    "work_date_rollover_keys",
    "change_rate_by_snapshot_hour",
    "versions_per_call",
    "daily_change_digest",
])
def test_staged_rows_are_not_read_again(spark, small_dir, name):
    report = getattr(jobs, name)(spark, small_dir)
    assert not [file for file in report.inputFiles() if "schedule_rows" in file]
