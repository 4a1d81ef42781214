"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every job reads the whole input tables in ``data_dir`` and returns a lazy
DataFrame with the published column set.  The fixed parameters (run clock,
operating day, reference moments) are the defaults of the published
reports; the operators underneath take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from berthwise.operators import bronze as bronze_ops
from berthwise import session
from berthwise.operators import approx, arrivals, forecast, gold, identity, planning, quality, reports, volumes
from berthwise.operators import runs as reports_runs
from berthwise.operators import silver as silver_ops
from berthwise.plans import refresh
from berthwise.plans.tables import ScheduleTables
from berthwise.sinks import tables as sink
from berthwise.sources import landing, tables
from berthwise.sources.landing import LandingBatch

DAY_SCHEDULE_DATE = dt.date(2026, 6, 20)
FRESHNESS_MOMENT = dt.datetime(2026, 6, 29, 0, 0, 0)
WINDOW_MOMENT = dt.datetime(2026, 6, 1, 0, 0, 0)


# --- bronze ---------------------------------------------------------------

def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows as bronze: lineage ids, row and file hashes, once per distinct delivered content."""
    wh = _warehouse(spark, "bronze")
    refresh.append_bronze(wh, ScheduleTables(spark, data_dir).rows)
    return wh.table("bronze").select(*bronze_ops.BRONZE_COLUMNS)


def bronze_snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: deliveries, distinct contents, rows of the newest delivery and first-delivery delay."""
    return quality.bronze_snapshot_inventory(ScheduleTables(spark, data_dir).rows)


def sample_rows_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two staged rows of each terminal, to check its layout by eye."""
    return quality.sample_rows_per_terminal(ScheduleTables(spark, data_dir).rows, n=2)


def duplicate_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged (file, row) pairs delivered more than once, identical or changed."""
    return quality.duplicate_staged_rows(ScheduleTables(spark, data_dir).rows)


def snapshot_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of missing hourly snapshots per terminal."""
    return quality.snapshot_delivery_gaps(ScheduleTables(spark, data_dir).rows)


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, the newest snapshot and delivery and their age at the reference moment."""
    return quality.snapshot_freshness(ScheduleTables(spark, data_dir).rows, FRESHNESS_MOMENT)


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns found in files but not in the terminal's layout, and layout columns missing from files."""
    t = ScheduleTables(spark, data_dir)
    return quality.layout_drift_report(t.rows, t.terminals, t.layouts)


# --- silver ---------------------------------------------------------------

def map_standard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bronze row's source columns mapped onto the fifteen standard fields as cleaned text."""
    t = ScheduleTables(spark, data_dir)
    return silver_ops.map_standard_fields(t.bronze, t.terminals, t.layouts)


def split_packed_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed 'discharge / loading / shift' cells split into three integer counts."""
    t = ScheduleTables(spark, data_dir)
    return silver_ops.split_packed_workload(t.bronze, t.terminals, t.layouts)


def parse_schedule_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and parsed eta, etd and closing of every bronze row."""
    t = ScheduleTables(spark, data_dir)
    return silver_ops.parse_schedule_times(t.bronze, t.terminals, t.layouts)


def validate_schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and joined error message of every mapped bronze row."""
    t = ScheduleTables(spark, data_dir)
    return silver_ops.validate_schedule_rows(t.bronze, t.terminals, t.layouts)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, validated silver schedule from each snapshot's newest delivery, stored with its error log."""
    return _loaded(spark, data_dir, "silver")[1].table("silver").select(*silver_ops.SILVER_COLUMNS)


def silver_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid silver rows with lineage and error message, from the stored error log."""
    return _loaded(spark, data_dir, "errors")[1].table("error_log").select(*silver_ops.ERROR_LOG_COLUMNS)


def validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of silver rows, valid and invalid rows, and logged errors."""
    t = ScheduleTables(spark, data_dir)
    return quality.validity_summary(t.silver, t.errors)


def error_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid silver rows per whole error message, most frequent first."""
    return quality.error_frequency(ScheduleTables(spark, data_dir).silver)


def missing_identity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, rows whose only failure is a missing berth and vessel name."""
    return quality.missing_identity_counts(ScheduleTables(spark, data_dir).silver)


def timestamp_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, silver rows without a parsed eta, etd or closing."""
    return quality.timestamp_null_audit(ScheduleTables(spark, data_dir).silver)


def silver_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, silver rows and non-null counts of the key columns."""
    return quality.silver_completeness(ScheduleTables(spark, data_dir).silver)


# --- gold -----------------------------------------------------------------

def assign_gold_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call identity (gold_key) of every silver row."""
    return gold.assign_gold_keys(ScheduleTables(spark, data_dir).silver)


def _published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """``table`` as readers find it once it is published."""
    wh = _warehouse(spark, name)
    sink.publish(table, wh.path(name))
    return wh.table(name)


def build_integrated_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every call with durations and the call identity."""
    return _published(spark, "integrated_schedule", ScheduleTables(spark, data_dir).integrated)


def build_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed versions of each call with previous values and one change label."""
    return _published(spark, "change_history", ScheduleTables(spark, data_dir).history.select(*gold.CHANGE_HISTORY_COLUMNS))


def build_hourly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated workload per terminal and clock hour from the newest workable versions."""
    return _published(spark, "hourly_workload", ScheduleTables(spark, data_dir).hourly)


def build_day_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each call whose operating day is the report day."""
    t = ScheduleTables(spark, data_dir)
    return _published(spark, "day_schedule", gold.day_schedule(t.integrated, DAY_SCHEDULE_DATE, t.run_clock))


def daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and date: busy hours, vessel-hours and summed hourly estimate."""
    return gold.daily_workload(ScheduleTables(spark, data_dir).hourly)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-history rows per change type and label."""
    return gold.change_summary(ScheduleTables(spark, data_dir).history)


def gold_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, integrated rows and rows with times, a vessel name and positive workload."""
    return gold.gold_completeness(ScheduleTables(spark, data_dir).integrated)


def ordered_schedule_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrated schedule sorted for display by terminal and arrival."""
    return gold.ordered_schedule_view(ScheduleTables(spark, data_dir).integrated)


def latest_call_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published version of every call across snapshots and terminals."""
    return ScheduleTables(spark, data_dir).latest.select(*gold.LATEST_COLUMNS)


# --- reports --------------------------------------------------------------

KPI_MOMENT = dt.datetime(2026, 6, 20, 10, 0, 0)


def berth_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each berth is occupied per calendar day by the newest workable calls."""
    return reports.berth_occupancy_daily(ScheduleTables(spark, data_dir).workable)


def berth_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of calls planned at the same berth at overlapping times."""
    return reports.berth_overlaps(ScheduleTables(spark, data_dir).workable)


def carrier_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container moves per carrier and arrival month from the newest versions."""
    return reports.carrier_monthly_workload(ScheduleTables(spark, data_dir).latest)


def peak_hours_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of each terminal and date."""
    return reports.peak_hours_per_terminal(ScheduleTables(spark, data_dir).hourly, k=3)


def gold_key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty call identities holding the most integrated rows."""
    return reports.gold_key_skew_profile(ScheduleTables(spark, data_dir).integrated, k=20)


def change_rate_by_snapshot_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often calls change, by terminal and hour of day of the snapshot."""
    t = ScheduleTables(spark, data_dir)
    return reports.change_rate_by_snapshot_hour(t.stored_integrated, t.history)


def closing_lead_time_by_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of cargo cut-off lead time before arrival per terminal."""
    return reports.closing_lead_time_by_terminal(ScheduleTables(spark, data_dir).latest)


def call_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of a call with the time range it was current."""
    return reports.call_version_intervals(ScheduleTables(spark, data_dir).history)


def operations_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations board counts per terminal at the reference moment."""
    return reports.operations_kpis(ScheduleTables(spark, data_dir).stored_integrated, KPI_MOMENT)


def prioritized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed versions ranked by how disruptive their label is, newest first."""
    return reports.prioritized_changes(ScheduleTables(spark, data_dir).history)


def workload_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and day: port share, peak hour and its share of the day."""
    return reports.workload_concentration(ScheduleTables(spark, data_dir).hourly)


def top_vessels_by_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five calls with the most moves per terminal."""
    return reports.top_vessels_by_workload(ScheduleTables(spark, data_dir).latest, k=5)


def terminal_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls published by more than one terminal, with first and last terminal."""
    return reports.terminal_moves(ScheduleTables(spark, data_dir).stored_integrated)


def vanished_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that dropped out of their terminal's schedule before departing."""
    return reports.vanished_calls(ScheduleTables(spark, data_dir).stored_integrated)


def eta_slip_per_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each call's arrival moved between its first and last version."""
    return reports.eta_slip_per_call(ScheduleTables(spark, data_dir).integrated)


def schedule_reliability_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, calls that kept their first announced arrival within two hours."""
    return reports.schedule_reliability_by_carrier(reports.eta_slip_per_call(ScheduleTables(spark, data_dir).integrated))


def versions_per_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call: observations, distinct contents, history rows, first and last seen."""
    t = ScheduleTables(spark, data_dir)
    return reports.versions_per_call(t.stored_integrated, t.history)


def daily_change_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each kind per terminal and operating day, for the morning briefing."""
    t = ScheduleTables(spark, data_dir)
    return reports.daily_change_digest(t.stored_integrated, t.history)


def carrier_delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, how many calls were announced at least 48 hours before they arrive."""
    return reports.carrier_delivery_punctuality(ScheduleTables(spark, data_dir).integrated)


def change_workload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changed version, the work it moves between terminals and hours."""
    return reports.change_workload_impact(ScheduleTables(spark, data_dir).history)


def work_date_rollover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls split into two keys because their arrival crossed the 06:00 day boundary."""
    t = ScheduleTables(spark, data_dir)
    return reports.work_date_rollover_keys(t.stored_integrated, gold.workable_calls(t.stored_integrated))


# --- landing files and stored refreshes -------------------------------------

REFRESH_DAY = dt.date(2026, 6, 30)
REPLACED_COLUMNS = ("snapshot_id", "bronze_row_id", "terminal_id", "row_hash", "eta", "etd", "is_valid", "error_msg")


def _landing(spark: SparkSession, data_dir: str) -> tuple[ScheduleTables, LandingBatch]:
    t = ScheduleTables(spark, data_dir)
    return t, LandingBatch(tables.landing_files(spark, data_dir), t.terminals)


def _warehouse(spark: SparkSession, name: str) -> refresh.Warehouse:
    return refresh.Warehouse(spark, session.work_folder(spark, name))


def stage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landing folder into staged rows, writing staging, manifest and file errors."""
    t = ScheduleTables(spark, data_dir)
    wh = _warehouse(spark, "staging")
    staged = refresh.stage_landing(wh, tables.landing_files(spark, data_dir), t.terminals)
    return staged.select("file_name", "row_no", "fields")


def landing_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that should be schedules but cannot be staged, with the reason."""
    return _landing(spark, data_dir)[1].errors


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted landing file: terminal, snapshot, row and column counts, names."""
    return _landing(spark, data_dir)[1].manifest


def landing_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cell grid of every readable landing workbook and HTML file."""
    return landing.cell_grid(tables.landing_files(spark, data_dir))


def _loaded(spark: SparkSession, data_dir: str, name: str) -> tuple[ScheduleTables, refresh.Warehouse]:
    t = ScheduleTables(spark, data_dir)
    wh = _warehouse(spark, name)
    refresh.load_history(wh, t.rows, t.terminals, t.layouts, t.run_clock)
    return t, wh


def replace_corrected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after a landing batch: batch snapshots replaced by their newest delivery."""
    t, wh = _loaded(spark, data_dir, "replace")
    staged = refresh.stage_landing(wh, tables.landing_files(spark, data_dir), t.terminals)
    refresh.apply_batch(wh, staged, t.terminals, t.layouts, t.run_clock)
    return wh.table("silver").select(*REPLACED_COLUMNS)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed per snapshot by one landing batch."""
    t, wh = _loaded(spark, data_dir, "compare")
    wh.table("silver").select("snapshot_id", "bronze_row_id", "row_hash").write.parquet(wh.path("silver_before"))
    staged = refresh.stage_landing(wh, tables.landing_files(spark, data_dir), t.terminals)
    refresh.apply_batch(wh, staged, t.terminals, t.layouts, t.run_clock)
    return reports_runs.compare_runs(wh.table("silver_before"), wh.table("silver"))


#: Layout 7 renamed its carrier column; the configured layout has only the old name.
RENAMED_COLUMNS = [(7, "선사 코드", "carrier")]


def repair_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history repaired after a renamed carrier column: rows whose carrier or call key changed."""
    t, wh = _loaded(spark, data_dir, "repair")
    refresh.publish_gold(wh, REFRESH_DAY, t.run_clock)
    renamed = spark.createDataFrame(RENAMED_COLUMNS, "layout_no int, source_column string, standard_field string")
    return refresh.repair_renamed_columns(wh, t.terminals, t.layouts, renamed, REFRESH_DAY, t.run_clock)


def workload_plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal and date, the workload planned the morning before against the final one."""
    return planning.workload_plan_accuracy(ScheduleTables(spark, data_dir).integrated)


def workload_without_ghost_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly workload without calls that a later schedule left out before they were due."""
    return arrivals.workload_without_ghosts(ScheduleTables(spark, data_dir).stored_integrated)


def arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upcoming call, the time window in which the vessel will most likely arrive."""
    return arrivals.arrival_windows(ScheduleTables(spark, data_dir).stored_integrated, WINDOW_MOMENT)


def upsert_current_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table of calls, merged with a landing batch instead of rebuilt."""
    t, wh = _loaded(spark, data_dir, "upsert")
    none = spark.createDataFrame([], "snapshot_id string")
    refresh.upsert_current_calls(wh, none, None, "current_calls_0", gold.integrated_schedule(wh.table("silver"), t.run_clock))
    staged = refresh.stage_landing(wh, tables.landing_files(spark, data_dir), t.terminals)
    snaps = refresh.apply_batch(wh, staged, t.terminals, t.layouts, t.run_clock)
    versions = gold.integrated_schedule(wh.table("silver"), t.run_clock)
    state = refresh.upsert_current_calls(wh, snaps, "current_calls_0", "current_calls_1", versions)
    return state.select("gold_key", "bronze_row_id", "snapshot_id", "terminal_id", "eta", "etd", "total_workload", "row_hash")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly refresh from landed files to the four gold tables; returns the hourly workload."""
    t, wh = _loaded(spark, data_dir, "refresh")
    files = tables.landing_files(spark, data_dir)
    return refresh.full_refresh(wh, files, t.terminals, t.layouts, REFRESH_DAY, t.run_clock).select(*gold.HOURLY_COLUMNS)


# --- volumes and forecasts ----------------------------------------------------

ACCURACY_START = dt.date(2025, 6, 1)
ACCURACY_END = dt.date(2026, 5, 1)
BACKTEST_ORIGIN = dt.date(2025, 5, 1)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return volumes.monthly_throughput(tables.throughput_history(spark, data_dir))


def monthly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly TEU per terminal from reported periods, latest restatement kept."""
    return _monthly(spark, data_dir)


def rollup_fortnight_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported periods spread over months by days, summed to months and years."""
    return volumes.rollup_periods(tables.throughput_history(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feature table for forecasting: lags, seasonality, indicators, schedule activity."""
    t = ScheduleTables(spark, data_dir)
    return volumes.forecast_features(
        _monthly(spark, data_dir), tables.market_indicators(spark, data_dir), t.latest, t.integrated
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast repeating the same month of the latest year with data."""
    return volumes.seasonal_naive(_monthly(spark, data_dir), horizon=18).drop("origin")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal accuracy of the seasonal baseline over the last twelve months."""
    return volumes.seasonal_accuracy(_monthly(spark, data_dir), ACCURACY_START, ACCURACY_END)


def forecast_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble forecast 18 months ahead; also writes the forecast and backtest tables."""
    wh = _warehouse(spark, "forecast")
    sink.publish(forecast.by_month(_series_forecast(spark, data_dir)), wh.path("forecast_output"))
    sink.publish(forecast_backtest(spark, data_dir), wh.path("forecast_backtest"))
    return wh.table("forecast_output")


def _series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    history = tables.throughput_history(spark, data_dir)
    series = volumes.reported_series(history, tables.terminals(spark, data_dir))
    return forecast.forecast_series(series, tables.market_indicators(spark, data_dir))


def throughput_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts by reporting period, month and year, beside the volume already reported."""
    wh = _warehouse(spark, "outlook")
    sink.publish(_series_forecast(spark, data_dir), wh.path("series_forecast"))
    sink.publish(forecast.outlook(wh.table("series_forecast"), _monthly(spark, data_dir)), wh.path("outlook"))
    return wh.table("outlook")


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per terminal, how often actual volumes fell inside the backtest's prediction intervals."""
    wh = _warehouse(spark, "intervals")
    intervals = forecast.forecast_intervals(_monthly(spark, data_dir), tables.market_indicators(spark, data_dir), BACKTEST_ORIGIN)
    sink.publish(intervals, wh.path("forecast_intervals"))
    return forecast.interval_coverage(wh.table("forecast_intervals"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-split backtest of the ensemble against the seasonal baseline per terminal."""
    monthly = _monthly(spark, data_dir).cache()
    return forecast.backtest(monthly, tables.market_indicators(spark, data_dir), BACKTEST_ORIGIN)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-step forecast feeding each predicted month back as the next lag."""
    session.ensure_checkpoint_dir(spark)
    return forecast.recursive_forecast(_monthly(spark, data_dir), tables.market_indicators(spark, data_dir))


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances, coefficients and per-terminal contributions of the models."""
    monthly = _monthly(spark, data_dir).cache()
    indicators = tables.market_indicators(spark, data_dir)
    train = forecast.training_set(monthly, indicators).cache()
    return forecast.explanations(forecast.fit(train), train)


# --- approximate summaries and identities ---------------------------------------

def approx_distinct_calls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct calls per terminal and arrival date (theta sketch)."""
    return approx.approx_distinct_calls_per_day(ScheduleTables(spark, data_dir).integrated)


def approx_stay_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate stay quantiles per terminal from the newest workable calls."""
    return approx.approx_stay_hours_quantiles(ScheduleTables(spark, data_dir).workable)


def approx_heavy_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers holding a large share of silver rows, found in one pass."""
    return approx.approx_heavy_carriers(ScheduleTables(spark, data_dir).silver)


def resolve_vessel_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voyage codes and vessel names linked into vessel identity groups."""
    return identity.resolve_vessel_identities(ScheduleTables(spark, data_dir).silver)


def berth_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle stretches of each berth between consecutive workable calls."""
    return reports.berth_idle_gaps(ScheduleTables(spark, data_dir).workable)
