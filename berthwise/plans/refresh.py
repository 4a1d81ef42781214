"""The hourly refresh: landed files to gold, against stored tables.

A :class:`Warehouse` is a folder of Parquet tables on shared storage.
Bronze and silver are partitioned by ``snapshot_date`` (the calendar day of
the snapshot hour), so a batch rewrites only the days it touches.  Within them
the silver of the batch's snapshots is rebuilt from bronze, which holds every
delivery ever received, and the rows of other snapshots are carried over as
they are.  A snapshot's silver is a pure function of its bronze, so reruns and
restarts converge to the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwise import session, settings
from berthwise.functions import keys
from berthwise.operators import bronze as bronze_ops
from berthwise.operators import gold, runs
from berthwise.operators import silver as silver_ops
from berthwise.sinks import tables as sink
from berthwise.sources import files as file_tools
from berthwise.sources import landing
from berthwise.sources.landing import LandingBatch

PARTITION = "snapshot_date"


class Warehouse:
    """Paths of the pipeline's stored tables below one root folder.

    ``TABLES`` names the tables the batch refresh writes; the streaming
    handlers add their own (raw batches, day-partitioned integrated rows,
    alert and late-file revisions, current-call states).
    """

    TABLES = (
        "staging", "file_manifest", "file_errors", "bronze", "silver", "error_log",
        "integrated_schedule", "change_history", "hourly_workload", "day_schedule",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        return sink.read_or_none(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise FileNotFoundError(f"table {name} has not been written under {self.root}")
        return df


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.to_date("snapshot_time"))


def listed(rows: DataFrame, name: str) -> DataFrame:
    """A short list, stored in the work folder.

    It is worked out once, and Spark knows its size, so it can join a large table with it
    without a shuffle of that table.
    """
    path = session.work_folder(rows.sparkSession, name) + "/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _newest(bronze: DataFrame) -> DataFrame:
    """The rows of each snapshot's newest delivery.

    Few deliveries are ever replaced by newer ones.  They are listed first, so that
    bronze needs no shuffle on its way to silver.
    """
    return bronze_ops.without_deliveries(bronze, listed(bronze_ops.older_deliveries(bronze), "older-deliveries"))


def append_bronze(wh: Warehouse, rows: DataFrame) -> int:
    """Append deliveries whose (snapshot, content) is not stored yet."""
    fresh = _with_day(bronze_ops.bronze_rows(rows))
    return sink.append_new(fresh, wh.path("bronze"), ["snapshot_id", "file_hash"], [PARTITION])


def rebuild_bronze(wh: Warehouse, rows: DataFrame) -> None:
    """Replace the bronze of whole snapshots by what ``rows`` make of it.

    ``rows`` are all staged rows received so far for these snapshots, in any
    number of parts.  Deliveries that reached bronze in another way stay.
    """
    fresh = _with_day(bronze_ops.bronze_rows(rows)).filter(F.col(PARTITION).isNotNull())
    stored = wh.read("bronze")
    if stored is not None:
        name = F.col("file_name")
        deliveries = rows.select(name.alias("source_file_name"), F.col("staged_at").alias("ingested_at")).distinct()
        received = listed(deliveries.withColumn(PARTITION, F.to_date(keys.snapshot_time(F.col("source_file_name")))), "received")
        days = received.select(PARTITION).distinct()
        others = stored.join(days, PARTITION, "left_semi").join(
            received.drop(PARTITION), ["source_file_name", "ingested_at"], "left_anti"
        )
        if not others.isEmpty():
            fresh = bronze_ops.earliest_of_equal(others.unionByName(fresh))
    sink.replace_partitions(fresh, wh.path("bronze"), [PARTITION])


def rebuild_silver(wh: Warehouse, snapshots: DataFrame, terminals: DataFrame, layouts: DataFrame,
                   parsed_at: dt.datetime, renamed: DataFrame | None = None) -> None:
    """Rebuild silver for the given snapshots (snapshot_id, snapshot_date) from bronze."""
    days = snapshots.select(PARTITION).distinct()

    def of_snapshots(table: DataFrame) -> DataFrame:
        return table.join(days, PARTITION, "left_semi").join(snapshots.select("snapshot_id"), "snapshot_id", "left_semi")

    rebuilt = _with_day(silver_ops.silver_of_newest(_newest(of_snapshots(wh.table("bronze"))), terminals, layouts, parsed_at, renamed))
    stored = wh.read("silver")
    if stored is not None:
        others = stored.join(days, PARTITION, "left_semi").join(snapshots.select("snapshot_id"), "snapshot_id", "left_anti")
        rebuilt = rebuilt.unionByName(others)
    sink.replace_partitions(rebuilt, wh.path("silver"), [PARTITION], days)
    invalid = of_snapshots(wh.table("silver")).filter(~F.col("is_valid"))
    errors = invalid.select(*silver_ops.ERROR_LOG_COLUMNS, PARTITION)
    sink.append_new(errors, wh.path("error_log"), ["bronze_row_id", "row_hash"], [PARTITION])


def load_history(wh: Warehouse, rows: DataFrame, terminals: DataFrame, layouts: DataFrame,
                 parsed_at: dt.datetime = settings.DEFAULT_RUN_CLOCK) -> None:
    """Initial load of already staged rows into bronze, silver and the error log."""
    append_bronze(wh, rows)
    bronze = wh.table("bronze").filter(F.col(PARTITION).isNotNull())
    silver = _with_day(silver_ops.silver_of_newest(_newest(bronze), terminals, layouts, parsed_at))
    sink.replace_partitions(silver, wh.path("silver"), [PARTITION])
    errors = wh.table("silver").filter(~F.col("is_valid")).select(*silver_ops.ERROR_LOG_COLUMNS, PARTITION)
    sink.append_new(errors, wh.path("error_log"), ["bronze_row_id", "row_hash"], [PARTITION])


def stage_landing(wh: Warehouse, files: DataFrame, terminals: DataFrame, folder: str = "/landing") -> DataFrame:
    """Decode landed files into the staging table, manifest and file errors.

    Staged rows are written per file (a re-staged file replaces its earlier
    rows); the decoded output is written once and read back, which cuts the
    lineage to the file bytes.  Returns the staged rows of this batch.
    """
    batch = LandingBatch(files, terminals, folder)
    decoded_path = wh.path("_decoded")
    batch.decoded.write.mode("overwrite").parquet(decoded_path)
    batch.decoded = wh.spark.read.parquet(decoded_path)
    staged = batch.rows.select("file_name", "row_no", "fields", "staged_at")
    names = batch.manifest.select("file_name")
    # a readable file replaces the error of its earlier delivery by an empty entry
    errors = batch.errors.unionByName(names, allowMissingColumns=True)
    written = {"staging": staged, "file_manifest": batch.manifest, "file_errors": errors}
    session.at_once(
        wh.spark, *[partial(sink.replace_partitions, rows, wh.path(name), ["file_name"]) for name, rows in written.items()]
    )
    staging = wh.read("staging")
    if staging is None:  # no file was readable, in this batch or before
        return staged.select("file_name", F.col("row_no").cast("int").alias("row_no"), "fields", "staged_at")
    stored = staging.join(names, "file_name", "left_semi")
    return stored.select("file_name", F.col("row_no").cast("int").alias("row_no"), "fields", "staged_at")


def file_errors(wh: Warehouse) -> DataFrame:
    """Files whose newest delivery could not be staged, with the reason."""
    return wh.table("file_errors").filter(F.col("reason").isNotNull())


def apply_batch(wh: Warehouse, rows: DataFrame, terminals: DataFrame, layouts: DataFrame,
                parsed_at: dt.datetime = settings.DEFAULT_RUN_CLOCK, in_parts: bool = False) -> DataFrame:
    """Bring a batch of staged rows into bronze and replace its snapshots in silver.

    With ``in_parts`` deliveries may arrive over several batches; ``rows`` must
    then be all rows received so far for the snapshots of the batch.  Returns
    the ids of the snapshots present in the batch.
    """
    (rebuild_bronze if in_parts else append_bronze)(wh, rows)
    batch_snaps = listed(_with_day(bronze_ops.with_lineage(rows)).select("snapshot_id", PARTITION).distinct(), "snapshots")
    if wh.read("bronze") is not None:  # else nothing has ever been readable
        rebuild_silver(wh, batch_snaps, terminals, layouts, parsed_at)
    return batch_snaps.select("snapshot_id")


def publish_gold(wh: Warehouse, as_of: dt.date, created_at: dt.datetime = settings.DEFAULT_RUN_CLOCK) -> None:
    """Rebuild the four gold tables from stored silver.

    The integrated schedule is sorted by operating day inside each file, so
    the Parquet row-group statistics let a reader of one day (the daily
    schedule) skip the other days' row groups, without the many small files
    a per-day partitioning would write from every task.
    """
    silver = wh.table("silver").drop(PARTITION)
    integrated = gold.integrated_schedule(silver, created_at).sortWithinPartitions("eta_work_date")
    sink.publish(integrated, wh.path("integrated_schedule"))
    integrated = wh.table("integrated_schedule").select(*gold.INTEGRATED_COLUMNS)
    tables = {
        "change_history": gold.change_history(integrated, created_at),
        "hourly_workload": gold.hourly_workload(integrated, created_at),
        "day_schedule": gold.day_schedule(integrated, as_of, created_at),
    }
    session.at_once(wh.spark, *[partial(sink.publish, table, wh.path(name)) for name, table in tables.items()])


def full_refresh(wh: Warehouse, files: DataFrame, terminals: DataFrame, layouts: DataFrame,
                 as_of: dt.date, run_clock: dt.datetime = settings.DEFAULT_RUN_CLOCK,
                 folder: str = "/landing") -> DataFrame:
    """One refresh: stage landed files, update bronze and silver, rebuild gold.

    Returns the stored hourly workload.
    """
    staged = stage_landing(wh, files, terminals, folder)
    apply_batch(wh, staged, terminals, layouts, run_clock)
    publish_gold(wh, as_of, run_clock)
    return wh.table("hourly_workload")


def repair_renamed_columns(wh: Warehouse, terminals: DataFrame, layouts: DataFrame, renamed: DataFrame, as_of: dt.date,
                           run_clock: dt.datetime = settings.DEFAULT_RUN_CLOCK) -> DataFrame:
    """Bring stored history in line after terminals renamed source columns.

    Only snapshots with rows that a renamed column gives a value are rebuilt in silver and
    the error log; gold is published anew.  Returns integrated rows whose carrier or call
    key changed, with both values.
    """
    before = wh.table("integrated_schedule")
    affected = silver_ops.uses_renamed_columns(wh.table("bronze"), terminals, layouts, renamed)
    snapshots = listed(affected.select("snapshot_id", PARTITION).distinct(), "snapshots")
    days = snapshots.select(PARTITION).distinct()
    rebuild_silver(wh, snapshots, terminals, layouts, run_clock, renamed)
    invalid = wh.table("silver").join(days, PARTITION, "left_semi").filter(~F.col("is_valid"))
    sink.replace_partitions(invalid.select(*silver_ops.ERROR_LOG_COLUMNS, PARTITION), wh.path("error_log"), [PARTITION], days)
    publish_gold(wh, as_of, run_clock)
    return runs.changed_identities(before, wh.table("integrated_schedule"))


def refresh_from_folder(wh: Warehouse, folder: str, terminals: DataFrame, layouts: DataFrame, as_of: dt.date,
                        run_clock: dt.datetime = settings.DEFAULT_RUN_CLOCK) -> int:
    """One refresh with the files that are new or changed in a landing folder.

    Returns how many there were.  Files are noted as done at the very end, so a run that
    stopped takes them up again; a run without new files changes nothing.
    """
    folder = file_tools.qualified(wh.spark, folder)
    listing = landing.list_landing_folder(wh.spark, folder)
    done = wh.read("landed_files")
    fresh = listing if done is None else listing.join(done, landing.LISTING, "left_anti")
    found = fresh.count()
    if found:
        files = landing.read_landing_folder(wh.spark, folder, fresh)
        full_refresh(wh, files, terminals, layouts, as_of, run_clock, folder)
        sink.append_new(fresh, wh.path("landed_files"), landing.LISTING)
    return found


def report_new_alerts(wh: Warehouse) -> DataFrame:
    """What changed in the change history since it was last reported, as the table ``new_alerts``.

    The first report of a warehouse holds its whole history.  The reported version is noted
    after the alerts are stored, so a run that stopped reports the same changes again.
    """
    reported = file_tools.read_text(wh.spark, wh.path("reported_history"))
    current = sink.current_version(wh.spark, wh.path("change_history"))
    after = sink.read_version(wh.spark, wh.path("change_history"), current)
    before = sink.read_version(wh.spark, wh.path("change_history"), reported) if reported else after.limit(0)
    sink.publish(runs.history_alerts(before, after), wh.path("new_alerts"))
    file_tools.replace_text(wh.spark, wh.path("reported_history"), current)
    return wh.table("new_alerts")


def upsert_current_calls(wh: Warehouse, batch_snapshots: DataFrame, state_in: str | None, state_out: str,
                         versions: DataFrame) -> DataFrame:
    """Merge the newest version of every call into a current-state table.

    ``state_in`` names the stored state (or None for the first run) and
    ``state_out`` the table the merged state is written to; writing to a
    new table keeps the old state readable until the merge has committed.
    Keys touched by the batch (present in a batch snapshot, or whose stored
    version came from a replaced snapshot) are recomputed from ``versions``, the
    integrated schedule after the batch, which may be stored or still a plan over
    silver; all other stored keys are carried over unchanged.
    """
    integrated = versions.select(*gold.INTEGRATED_COLUMNS)
    state = wh.read(state_in) if state_in else None
    if state is None:
        merged = gold.latest_versions(integrated)
    else:
        snaps = batch_snapshots.select("snapshot_id").distinct()
        touched = integrated.join(snaps, "snapshot_id", "left_semi").select("gold_key")
        touched = touched.unionByName(state.join(snaps, "snapshot_id", "left_semi").select("gold_key")).distinct()
        refreshed = gold.latest_versions(integrated.join(touched, "gold_key", "left_semi"))
        kept = state.join(touched, "gold_key", "left_anti")
        merged = kept.unionByName(refreshed.select(*state.columns))
    merged.write.mode("overwrite").parquet(wh.path(state_out))
    return wh.table(state_out)
