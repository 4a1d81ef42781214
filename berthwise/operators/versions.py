"""Ordering the versions of one call.

A call (``gold_key``) is published again in every hourly snapshot, so one
key can hold many rows, and a catch-all key (no identity, no date) can hold
a large share of the table.  These helpers avoid putting a whole key into
one task:

* :func:`latest_per_key` / :func:`first_per_key` are hash aggregates
  (``max_by`` / ``min_by``) that combine partially on the map side, so a hot
  key costs one row per map task before the shuffle.
* :func:`with_neighbor` finds each row's previous (or next) version in two
  levels: inside one day of a key, and across its days.  A day hands one row
  to the second level, so the table is shuffled once, and the largest task
  holds a key's rows of one day or one row for each of its days, never its
  history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwise import settings


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(df: DataFrame, key: str | Sequence[str] = "gold_key",
                   order: Sequence[str] = settings.VERSION_ORDER) -> DataFrame:
    """The last row of each key in ``order``, all columns kept."""
    cols = [c for c in df.columns]
    keys = [key] if isinstance(key, str) else list(key)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), _order_struct(order)).alias("_v"))
    return picked.select(*[F.col("_v")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, key: str = "gold_key",
                  order: Sequence[str] = settings.VERSION_ORDER) -> DataFrame:
    """The first row of each key in ``order``, all columns kept."""
    cols = [c for c in df.columns]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), _order_struct(order)).alias("_v"))
    return picked.select(*[F.col("_v")[c].alias(c) for c in cols])


def with_neighbor(
    df: DataFrame,
    cols: Sequence[str],
    prefix: str = "prev_",
    key: str = "gold_key",
    block: Sequence[str] = ("snapshot_time", "snapshot_id"),
    inner: Sequence[str] = ("source_row_number",),
    following: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value of the neighbouring row.

    Rows of one ``key`` are ordered by ``block``, which starts with a time, then ``inner``.  With
    ``following=False`` the neighbour is the row just before, otherwise the
    row just after; the first (last) row gets nulls.
    """
    values = F.struct(*[F.col(c) for c in cols])
    direction = (lambda c: F.col(c).desc()) if following else (lambda c: F.col(c).asc())
    dated = df.withColumn("_day", F.to_date(block[0]))
    in_day = Window.partitionBy(key, "_day").orderBy(*[direction(c) for c in (*block, *inner)])

    edge = F.min_by if following else F.max_by
    days = dated.groupBy(key, "_day").agg(edge(values, _order_struct([*block, *inner])).alias("_edge"))
    across = Window.partitionBy(key).orderBy(direction("_day"))
    days = days.select(key, "_day", F.lag("_edge").over(across).alias("_nb_day"))

    joined = dated.withColumn("_nb_row", F.lag(values).over(in_day)).join(days, [key, "_day"], "left")
    neighbor = F.coalesce("_nb_row", "_nb_day")
    return joined.select(*df.columns, *[neighbor[c].alias(prefix + c) for c in cols])
