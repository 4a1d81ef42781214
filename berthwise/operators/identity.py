"""Vessel identity groups: connected components of co-occurring identifiers.

Voyage codes and vessel names that appear in the same schedule row belong
to the same vessel.  Linking them across all rows gives a graph whose
connected components are vessel identities.  Components are found with the
alternating large-star / small-star algorithm (Kiveris et al., 2014): every
round is a pair of aggregates and joins over the edge list, and it needs
O(log^2 n) rounds, independent of component diameter.  The edge list is
checkpointed to the reliable checkpoint folder each round, so lineage stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwise import session

#: Edges per partition; short lists in few partitions make few files in every round.
PARTITION_EDGES = 500_000


def identity_nodes(silver: DataFrame) -> DataFrame:
    """Per silver row, its identifier nodes ('MV:', 'VN:', 'SV:' + trimmed text)."""
    def node(prefix: str, col: str) -> F.Column:
        t = F.trim(F.col(col))
        return F.when(t != "", F.concat(F.lit(prefix), t))

    nodes = F.array_compact(F.array(node("MV:", "mother_vessel"), node("VN:", "vessel_name"), node("SV:", "sun_vessel")))
    return silver.select(nodes.alias("nodes")).filter(F.size("nodes") > 0).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.withColumn("_m", F.least("_m", "src"))
    bigger = edges.filter(F.col("dst") > F.col("src")).join(mins, "src")
    return bigger.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = edges.filter(F.col("dst") <= F.col("src"))
    mins = smaller.groupBy("src").agg(F.min("dst").alias("_m"))
    mins = mins.withColumn("_m", F.least("_m", "src"))
    linked = smaller.join(mins, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return linked.unionByName(mins.select("src", F.col("_m").alias("dst")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge lists, and all but certain to differ for others."""
    mixed = F.xxhash64("src", "dst")
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (src, dst): (node, component min)."""
    session.ensure_checkpoint_dir(edges.sparkSession)
    current = _undirected(edges).checkpoint()
    before, after = None, _fingerprint(current)
    while after != before:
        current = current.coalesce(1 + after[0] // PARTITION_EDGES)
        current = _undirected(_small_star(_undirected(_large_star(current)).checkpoint())).checkpoint()
        before, after = after, _fingerprint(current)
    labels = current.groupBy("src").agg(F.min("dst").alias("_m"))
    return labels.select(F.col("src").alias("node"), F.least("src", "_m").alias("group_id"))


def resolve_vessel_identities(silver: DataFrame) -> DataFrame:
    """Every identifier node with its group (smallest node text) and group size."""
    rows = identity_nodes(silver)
    nodes = rows.select(F.explode("nodes").alias("node")).distinct()
    first = F.col("nodes")[0]
    edges = rows.select(first.alias("src"), F.explode("nodes").alias("dst")).filter(F.col("src") != F.col("dst"))
    labels = connected_components(edges.distinct())
    grouped = nodes.join(labels, "node", "left").withColumn("group_id", F.coalesce("group_id", "node"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("node", "group_id", "group_size")
