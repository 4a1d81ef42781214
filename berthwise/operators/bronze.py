"""Bronze: staged source rows with lineage ids and content hashes.

Bronze keeps each source row as received (a map of source column to cell
text) and adds the ids that later layers use to trace a value back to its
file.  A file delivery is one ``(file_name, staged_at)``; re-deliveries with
unchanged content are stored once.

Scale: every step is keyed by ``snapshot_id`` (one terminal's file for one
hour), so the table is shuffled once on that key and the de-duplication,
the per-delivery hash and the choice of deliveries all reuse that
partitioning.  A snapshot holds one file's rows, which bounds every group, and
the number of tasks follows the number of rows, so that their sorts fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise.functions import keys
from berthwise.functions.text import sanitize_keys

BRONZE_COLUMNS = (
    "terminal_id",
    "snapshot_id",
    "snapshot_time",
    "source_file_name",
    "source_row_number",
    "fields",
    "row_hash",
    "file_hash",
    "ingested_at",
    "bronze_row_id",
)


#: Staged rows that one task sorts; each takes a few kilobytes of memory.
ROWS_PER_TASK = 50_000


def with_lineage(rows: DataFrame) -> DataFrame:
    """Add terminal and snapshot ids, sanitized field names and the row hash.

    ``rows`` has ``file_name, row_no, fields, staged_at``.  The row hash is
    the MD5 of the compact JSON of the sanitized fields in file order, nulls
    included.
    """
    name = F.col("file_name")
    no = keys.terminal_no(name)
    # Keep a snapshot id computed before a shuffle: Spark then knows the rows
    # are already partitioned by it.
    snapshot = F.col("snapshot_id") if "snapshot_id" in rows.columns else keys.snapshot_id(no, name)
    staged = rows.select(
        name,
        F.col("row_no").cast("int").alias("row_no"),
        F.col("staged_at").cast("timestamp").alias("staged_at"),
        no.alias("terminal_no"),
        keys.terminal_id(no).alias("terminal_id"),
        snapshot.alias("snapshot_id"),
        keys.snapshot_time(name).alias("snapshot_time"),
        keys.bronze_row_id(no, name, F.col("row_no")).alias("bronze_row_id"),
        sanitize_keys(F.col("fields")).alias("fields"),
    )
    return staged.withColumn("row_hash", F.md5(F.to_json("fields")))


def co_located(rows: DataFrame) -> DataFrame:
    """Shuffle staged rows once by snapshot, before any costly expression.

    Only the snapshot id is computed before the shuffle, so hashing and JSON
    rendering run in parallel after it even when the input is one large file.
    A task gets neighbouring snapshots of a terminal, hence few days, and writes
    few files into a table that is partitioned by day.
    """
    tasks = max(1, math.ceil(rows.count() / ROWS_PER_TASK))
    name = F.col("file_name")
    keyed = rows.withColumn("snapshot_id", keys.snapshot_id(keys.terminal_no(name), name))
    return keyed.repartitionByRange(tasks, "snapshot_id")


def delivery_rows(rows: DataFrame) -> DataFrame:
    """Distinct staged rows with lineage, each carrying its delivery's file hash.

    Rows equal in ``(file_name, row_no, staged_at)`` are copies of one row
    and are kept once.  The file hash is the MD5 of the delivery's row hashes
    in row order, joined by ','; it identifies a delivery by parsed content,
    not bytes.  All windows here are partitioned by ``snapshot_id`` first, so
    they reuse the single shuffle of :func:`co_located` and one sort.
    """
    lineage = with_lineage(co_located(rows))
    copies = Window.partitionBy("snapshot_id", "file_name", "staged_at", "row_no").orderBy("row_hash")
    distinct = lineage.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    in_file = Window.partitionBy("snapshot_id", "file_name", "staged_at").orderBy("row_no")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = distinct.withColumns(
        {
            "_pos": F.row_number().over(in_file),
            "_hashes": F.collect_list(F.struct("row_no", "row_hash")).over(whole_file),
        }
    )
    ordered = F.transform(F.array_sort(F.col("_hashes")), lambda r: r["row_hash"])
    first_hash = F.when(F.col("_pos") == 1, F.md5(F.array_join(ordered, ",")))
    delivery = Window.partitionBy("snapshot_id", "file_name", "staged_at")
    return listed.withColumns(
        {"file_hash": F.max(first_hash).over(delivery), "delivery_rows": F.count(F.lit(1)).over(delivery)}
    ).drop("_pos", "_hashes")


def bronze_rows(rows: DataFrame) -> DataFrame:
    """Bronze with internal helper columns (``terminal_no``).

    Of the deliveries of one snapshot with equal content, only the earliest
    is kept.
    """
    named = delivery_rows(rows).select(
        "terminal_no",
        "terminal_id",
        "snapshot_id",
        "snapshot_time",
        F.col("file_name").alias("source_file_name"),
        F.col("row_no").alias("source_row_number"),
        "fields",
        "row_hash",
        "file_hash",
        F.col("staged_at").alias("ingested_at"),
        "bronze_row_id",
    )
    return earliest_of_equal(named)


def earliest_of_equal(bronze: DataFrame) -> DataFrame:
    """Of each snapshot's deliveries with equal content, only the earliest."""
    stamp = F.struct("ingested_at", "source_file_name")
    earliest = F.min(stamp).over(Window.partitionBy("snapshot_id", "file_hash"))
    return bronze.withColumn("_earliest", earliest).filter(stamp == F.col("_earliest")).drop("_earliest")


def load_bronze(rows: DataFrame) -> DataFrame:
    """Staged rows as bronze, once per distinct delivered file content.

    Deliveries of one snapshot with an equal file hash count once, with the
    earliest ``staged_at``; identical repeated rows count once.
    """
    return bronze_rows(rows).select(*BRONZE_COLUMNS)


def _delivery() -> Column:
    return F.struct("ingested_at", "source_file_name", "file_hash")


def latest_delivery(bronze: DataFrame) -> DataFrame:
    """Keep only the rows of each snapshot's newest delivery.

    Ties on ``ingested_at`` are broken by file name and file hash so exactly
    one delivery survives.
    """
    stamp = _delivery()
    newest = F.max(stamp).over(Window.partitionBy("snapshot_id"))
    return bronze.withColumn("_newest", newest).filter(stamp == F.col("_newest")).drop("_newest")


def older_deliveries(bronze: DataFrame) -> DataFrame:
    """The deliveries that :func:`latest_delivery` leaves out, as (snapshot_id, delivery)."""
    deliveries = bronze.select("snapshot_id", _delivery().alias("delivery")).distinct()
    newest = F.max("delivery").over(Window.partitionBy("snapshot_id"))
    return deliveries.withColumn("_newest", newest).filter(F.col("delivery") != F.col("_newest")).drop("_newest")


def without_deliveries(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bronze without the rows of ``deliveries`` (snapshot_id, delivery)."""
    return bronze.withColumn("delivery", _delivery()).join(deliveries, ["snapshot_id", "delivery"], "left_anti").drop("delivery")


def unique_deliveries(rows: DataFrame) -> DataFrame:
    """Delivery summary used by snapshot audits: one row per delivery."""
    return delivery_rows(rows).groupBy("snapshot_id", "file_name", "staged_at").agg(
        F.first("file_hash").alias("file_hash"), F.count(F.lit(1)).alias("delivery_rows")
    )


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables with different columns by name, padding gaps with nulls.

    Duplicates are kept; this is the wide-table counterpart of the field
    map, for sources that arrive as one column per source column.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def wide_fields(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bronze with one text column per requested source column (null if absent)."""
    return bronze.select(
        *[c for c in bronze.columns if c != "fields"],
        *[F.try_element_at(F.col("fields"), F.lit(c)).alias(c) for c in columns],
    )


def batch_snapshots(df: DataFrame) -> DataFrame:
    """Distinct non-null snapshot ids of a batch, left as a DataFrame."""
    return df.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
