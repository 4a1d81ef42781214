"""Session settings and the shared work folder.

All schedule times are port wall-clock times without a zone.  They are kept
as Spark timestamps with the session zone pinned to UTC, so a value written
as ``2026-06-20 10:00`` reads back as exactly that.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Generated methods above the JVM's 8000-byte JIT limit run interpreted;
    # falling back to per-expression code for them is much faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Stored tables compress to about ten bytes a row, so a task that reads the usual
    # 128 MB would sort millions of rows, which don't fit in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(master: str = "local[*]", app_name: str = "berthwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the pipeline relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", **SESSION_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job needs on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.files.maxPartitionBytes", SESSION_CONF["spark.sql.files.maxPartitionBytes"])
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python code that runs inside tasks (file decoders, grouped pandas
    functions) is imported by the executors, so the package is zipped and
    added with ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="berthwise-py-")) / "berthwise.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for file in package_dir.rglob("*.py"):
            zf.write(file, str(Path("berthwise") / file.relative_to(package_dir)))
    sc.addPyFile(str(target))
    _SHIPPED.add(app)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (to a folder every executor can reach).  In
    local mode, where it is often unset, a fresh folder under the system
    temporary directory is created and registered once.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="berthwise-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's tables below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't need each other side by side; returns their results in order.

    Spark shares its task slots among their jobs, so short jobs don't wait for each other.
    """
    with ThreadPool(len(steps)) as pool:
        return pool.map(lambda step: step(), [inheritable_thread_target(spark)(step) for step in steps], chunksize=1)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
