"""Approximate summaries that stay cheap at very large scale.

* distinct calls per terminal and day with a theta sketch, which combines
  before the shuffle;
* stay-length quantiles with Spark's Greenwald-Khanna summaries
  (``percentile_approx``), which return values that occur in the data;
* heavy carriers by their counts, which combine before the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches hold 2^15 hashes: exact below that, about 0.6 % off beyond.
SKETCH_BITS = 15


def approx_distinct_calls_per_day(integrated: DataFrame) -> DataFrame:
    """Estimated distinct calls per terminal and arrival date."""
    sketch = F.theta_sketch_agg("gold_key", SKETCH_BITS)
    return integrated.filter(F.col("eta_date").isNotNull()).groupBy("terminal_id", "eta_date").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_calls")
    )


def approx_stay_hours_quantiles(workable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of planned stay per terminal.

    The rank error is at most ``1 / accuracy`` of each terminal's calls.
    """
    q = F.percentile_approx("stay_hours", [0.5, 0.9, 0.99], accuracy)
    per = workable.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
    return per.select("terminal_id", "calls", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_carriers(silver: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Carriers holding at least ``min_share`` of all rows; null is a carrier of its own."""
    counts = silver.groupBy("carrier").count()
    total = F.broadcast(counts.agg(F.sum("count").alias("_all")))  # one row
    shares = counts.join(total).withColumn("approx_share", F.col("count") / F.col("_all"))
    return shares.filter(F.col("approx_share") >= min_share).select("carrier", "approx_share")
