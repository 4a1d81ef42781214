"""Exact search for the vectors with the highest inner product, block at a time.

Vectors are held as integers.  They are grouped by the pivot that suits them
best and cut into shards of bounded size, and each shard into blocks.  Of a
block only the largest and smallest value in each dimension are needed to say
how much any of its vectors can score for a query.  A query visits the blocks
of a shard by falling bound and stops where the bound falls below its k-th
best score, so most blocks are never scored; no result can be missed.

Every query first searches the shard of its own pivot.  The k-th score found
there is a floor that all other shards start from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwise import session
from berthwise.llm.arrow_tasks import map_batches, map_stream

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Vectors that serve as pivots, chosen by a hash of their ids.  They only
#: decide which vectors lie together, never what is found.
PIVOTS = 64
SHARD_ROWS = 16_384
BLOCK_ROWS = 128

_HITS = "query_id long, vec_id long, score long"


def as_integers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with integer components, without null or non-finite ones."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select("vec_id", whole.alias("vector"))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class _Shard:
    """The vectors of one shard in blocks, with the bounds of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # neighbours in the strongest direction lie together; ids break ties
        centred = vectors - vectors.mean(0)
        direction = centred.T @ (centred @ centred[np.abs(centred).sum(1).argmax()])
        order = np.lexsort((ids, np.round(centred @ direction, 3)))
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)  # exact up to 2^53
        self.starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.highest = np.maximum.reduceat(self.vectors, self.starts)
        self.lowest = np.minimum.reduceat(self.vectors, self.starts)
        self.first_ids = np.minimum.reduceat(self.ids, self.starts)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """At most k (score, vec_id) with scores from ``floor`` on, best first."""
        bounds = self.highest @ np.maximum(query, 0) + self.lowest @ np.minimum(query, 0)
        best: list[tuple[float, int]] = []  # (-score, vec_id)
        for block in np.lexsort((self.first_ids, -bounds)):
            if bounds[block] < floor:
                break
            if len(best) == k and (-bounds[block], self.first_ids[block]) > best[-1]:
                if bounds[block] < -best[-1][0]:
                    break
                continue
            rows = slice(self.starts[block], self.starts[block] + BLOCK_ROWS)
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            good = (scores >= (max(floor, -best[-1][0]) if len(best) == k else floor)) & (ids != query_id)
            best = sorted([*best, *zip((-scores[good]).tolist(), ids[good].tolist())])[:k]
        return [(int(-score), int(vec_id)) for score, vec_id in best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[dict[str, list]]:
    """Rows come by shard, its vectors before its queries."""
    shard_id, held, shard = None, [], None
    for batch in batches:
        hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        shards = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        ids, vectors, floors = batch["vec_id"].to_numpy(), _rows(batch["vector"]), batch["floor"].to_numpy()
        cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            if end == start:
                continue
            if shards[start] != shard_id:
                shard_id, held, shard = shards[start], [], None
            if not is_query[start]:
                held.append((ids[start:end], vectors[start:end]))
                continue
            if shard is None and held:
                shard = _Shard(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                held = []
            for row in range(start, end) if shard else ():
                for score, vec_id in shard.search(ids[row], vectors[row].astype(np.float64), k, floors[row]):
                    hits["query_id"].append(int(ids[row]))
                    hits["vec_id"].append(vec_id)
                    hits["score"].append(score)
        yield hits


def _best(hits: DataFrame, k: int) -> DataFrame:
    ranked = hits.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
    return ranked.filter(F.col("rank") <= k)


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best other vectors for every vector where ``is_query`` holds.

    ``vectors`` has (vec_id, embedding).  Returns query_id, rank from 1, vec_id
    and score; equal scores are ranked by vec_id.  Vectors that are null, empty
    or hold a null or non-finite component take no part.  A repeated id counts
    once.  All vectors must have the same length.
    """
    session.ensure_checkpoint_dir(vectors.sparkSession)
    whole = as_integers(vectors.filter(F.col("vec_id").isNotNull())).dropDuplicates(["vec_id"])
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([row["vector"] for row in sample], np.float64)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)

    def nearest(batch: pa.RecordBatch) -> dict[str, list]:
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "pivot": (_rows(batch["vector"]) @ pivots.T).argmax(1)}

    placed = map_batches(whole, nearest, "vec_id long, vector array<long>, pivot int").checkpoint()
    sizes = {row["pivot"]: row["count"] for row in placed.groupBy("pivot").count().collect()}  # at most PIVOTS rows
    parts = F.array(*(F.lit(-(-sizes.get(pivot, 0) // SHARD_ROWS) or 1) for pivot in range(PIVOTS)))
    shard = F.struct("pivot", F.pmod(F.xxhash64("vec_id"), parts[F.col("pivot")]).cast("int").alias("part"))
    shard_number = F.shiftleft(F.col("pivot").cast("long"), 32) + shard["part"]
    stored = placed.select(shard_number.alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector", F.lit(0.0).alias("floor"))
    queries = placed.filter(is_query)

    def run(asked: DataFrame) -> DataFrame:
        rows = stored.unionByName(asked.select("shard", F.lit(True).alias("is_query"), "vec_id", "vector", "floor"))
        ordered = rows.repartition("shard").sortWithinPartitions("shard", "is_query")
        return map_stream(ordered, lambda batches: _search(batches, k), _HITS)

    no_floor = F.lit(float("-inf"))
    at_home = run(queries.select(shard_number.alias("shard"), "vec_id", "vector", no_floor.alias("floor")))
    floors = at_home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("found"))
    everywhere = F.explode(
        F.array(*(F.lit((pivot << 32) + part) for pivot, size in sorted(sizes.items()) for part in range(-(-size // SHARD_ROWS))))
    )
    asked = queries.join(floors, queries["vec_id"] == floors["query_id"], "left").select(
        everywhere.alias("shard"), "vec_id", "vector", F.coalesce("found", no_floor).alias("floor")
    )
    return _best(run(asked), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
