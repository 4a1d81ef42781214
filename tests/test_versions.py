"""Ordering versions of a call: two-level neighbour search and top-1 per key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from berthwise.operators.versions import first_per_key, latest_per_key, with_neighbor


def _versions(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(3000):
        # One catch-all key holds about a third of all rows, as a hot key would.
        key = "HOT" if i % 3 == 0 else f"K{rng.randrange(200)}"
        hour = rng.randrange(40)
        terminal = rng.randrange(1, 4)
        rows.append((key, base + dt.timedelta(hours=hour), f"{terminal}_{hour:02d}", rng.randrange(1, 60), f"v{i}"))
    df = spark.createDataFrame(rows, "gold_key string, snapshot_time timestamp, snapshot_id string, source_row_number int, value string")
    return df.dropDuplicates(["gold_key", "snapshot_time", "snapshot_id", "source_row_number"])


def test_previous_and_next_equal_plain_window(spark):
    df = _versions(spark)
    order = Window.partitionBy("gold_key").orderBy("snapshot_time", "snapshot_id", "source_row_number")
    want = df.select("value", F.lag("value").over(order).alias("p"), F.lead("value").over(order).alias("n"))
    prev = with_neighbor(df, ["value"], prefix="prev_")
    nxt = with_neighbor(df, ["value"], prefix="next_", following=True)
    got = prev.join(nxt.select("value", "next_value"), "value").select("value", "prev_value", "next_value")
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_and_first_per_key(spark):
    df = _versions(spark)
    order = Window.partitionBy("gold_key").orderBy("snapshot_time", "snapshot_id", "source_row_number")
    ranked = df.withColumn("_r", F.row_number().over(order)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("gold_key")))
    want_last = sorted(r.value for r in ranked.filter("_r = _n").collect())
    want_first = sorted(r.value for r in ranked.filter("_r = 1").collect())
    assert sorted(r.value for r in latest_per_key(df).collect()) == want_last
    assert sorted(r.value for r in first_per_key(df).collect()) == want_first
