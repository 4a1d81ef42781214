"""Idempotent table writes.

No transaction log is assumed (plain Parquet folders), so every write is
made safe to repeat:

* appends first drop rows whose key is already stored (``left_anti``);
* replacements overwrite whole partitions with Spark's dynamic partition
  overwrite; a partition that ends up empty keeps a placeholder row, which
  readers don't see, so it is overwritten like the others;
* a published table is a folder of versions.  Each publish writes a new one and
  then moves a small pointer file to it, so readers see the old table or the new
  one, also when either is empty, and never a mix.  Old versions stay for readers
  that still use them and for comparisons; delete them by age, as the store allows.

Spark commits a write only when all its tasks finish, and a rerun converges.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from berthwise.sources import files

#: Names the version of a published table that readers get.
POINTER = "CURRENT"
#: Marks rows that only keep their partition in place.
PLACEHOLDER = "_placeholder"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The version of a published table that readers get now."""
    return files.read_text(spark, f"{path}/{POINTER}")


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{version}")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, published or not; None if it was never written."""
    version = current_version(spark, path)
    if version:
        return read_version(spark, path, version)
    try:
        table = spark.read.parquet(path)  # lists all its files, so only once
    except AnalysisException:
        return None
    if PLACEHOLDER not in table.columns:
        return table
    return table.filter(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)


def append_new(df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()) -> int:
    """Append rows whose ``key`` is not stored yet; returns the rows appended.

    Only the partitions that ``df`` falls into are compared, so the partition
    columns must follow from the key.
    """
    spark = df.sparkSession
    stored = read_or_none(spark, path)
    fresh = df
    if stored is not None:
        known = stored.select(*{*key, *partition_by})
        for column in partition_by:
            same = known.join(df.select(column).distinct(), column, "left_semi")
            known = same.unionByName(known.filter(F.col(column).isNull()))
        fresh = df.join(known.select(*key).distinct(), list(key), "left_anti")
    appended = Observation()
    counted = fresh.withColumn(PLACEHOLDER, F.lit(False)).observe(appended, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").partitionBy(*partition_by).parquet(path)
    return appended.get["rows"]


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], partitions: DataFrame | None = None) -> None:
    """Overwrite the partitions present in ``df``; others stay untouched.

    ``partitions`` (with the partition columns) names partitions to overwrite even
    where ``df`` has no rows for them; those become empty.
    """
    rows = df.withColumn(PLACEHOLDER, F.lit(False))
    if partitions is not None:
        kept = partitions.select(*partition_by).distinct().withColumn(PLACEHOLDER, F.lit(True))
        rows = rows.unionByName(kept, allowMissingColumns=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish(df: DataFrame, path: str) -> str:
    """Rebuild a serving table in full and return its version; a run that fails leaves the old one."""
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    files.replace_text(df.sparkSession, f"{path}/{POINTER}", version)
    return version


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite") -> None:
    """Copy a table to an external SQL database through Spark's JDBC writer."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
