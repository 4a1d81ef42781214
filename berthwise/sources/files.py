"""Small files and folder listings on any file system that Spark can reach.

Everything goes through Hadoop's file-system classes in Spark's driver, so a
local folder, HDFS and an object store are handled alike.  Only names and a few
bytes pass through here; table data never does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path``, and the path as that system writes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(target)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as listings and scans show it."""
    return _open(spark, path)[1].toString()


def list_folder(spark: SparkSession, folder: str) -> Iterator[tuple[str, dt.datetime, int]]:
    """Path, modification time and length of every file directly in ``folder``, empty ones included."""
    system, root = _open(spark, folder)
    if not system.exists(root):
        return
    files = system.listStatusIterator(root)
    while files.hasNext():
        status = files.next()
        if status.isFile():
            changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.UTC)
            yield status.getPath().toString(), changed, status.getLen()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None if there is none."""
    system, target = _open(spark, path)
    if not system.exists(target):
        return None
    stream = system.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the old or the new one, never a part.

    The text goes to a new file, which is then renamed over the old one.
    """
    system, target = _open(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    kind = getattr(spark._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(draft, target, options)
