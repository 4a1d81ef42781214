"""Pack texts into padded training batches with as little padding as possible.

Texts are counted in tokens of a byte-pair vocabulary.  Those longer than a
sequence are cut into sequences, so no token is lost and lengths are bounded.  The histogram of all
lengths, at most one row per possible length, goes to the driver, where
dynamic programming finds the bucket boundaries with the least padding
overall.  Batches then form inside each bucket up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwise import session
from berthwise.llm import byte_pair_encoding

SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 65_536
BUCKETS = 16
#: Pieces are dealt to groups of about this many batches, and each group fills
#: its own batches; at most one batch in so many is not full.
BATCHES_PER_GROUP = 200
#: Equal pieces under one id go to the groups in lots of at most this many.
LOT = 100


def optimal_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise padding.

    ``counts[n]`` texts have length n.  A bucket from i+1 to j pads its texts
    to j, so with running sums of texts and tokens each choice costs O(1).
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    texts = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts[lengths] * lengths)]).astype(np.float64)
    size = len(lengths)
    padding = np.full(size + 1, np.inf)
    padding[0] = 0
    choices = []
    for _ in range(min(buckets, size)):
        best, choice = np.full(size + 1, np.inf), np.zeros(size + 1, int)
        best[0] = 0
        for end in range(1, size + 1):
            costs = padding[:end] + lengths[end - 1] * (texts[end] - texts[:end]) - (tokens[end] - tokens[:end])
            choice[end] = int(costs.argmin())
            best[end] = costs[choice[end]]
        padding = best
        choices.append(choice)
    boundaries, end = [], size
    for choice in reversed(choices):
        if end:
            boundaries.append(int(lengths[end - 1]))
            end = choice[end]
    return boundaries[::-1]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Place every piece of every row of (doc_id, text) in a batch.

    Returns doc_id, piece (from 0), first_token and n_tokens (the piece's place
    in the text's token ids), padded_tokens (its bucket) and batch_id.  All
    pieces of a batch are padded to the same length, and a batch holds at most
    ``batch_tokens`` with padding.  Null and empty texts have no piece.
    Repeated rows are packed as often as they occur.
    """
    if batch_tokens < sequence_tokens:
        raise ValueError("a batch must hold at least one full sequence")
    session.ensure_checkpoint_dir(documents.sparkSession)
    # Rows with one id and length count together, so no id is too frequent for a
    # task.  Stored, because the histogram and the batches both need the lengths.
    lengths = byte_pair_encoding.count_tokens(documents, tokenizer_file).filter("n_tokens > 0")
    counted = lengths.groupBy("doc_id", F.col("n_tokens").alias("_all")).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    starts = F.sequence(F.lit(0).cast("long"), F.col("_all") - 1, F.lit(sequence_tokens).cast("long"))
    pieces = counted.select("*", F.posexplode(starts).alias("piece", "first_token")).withColumn(
        "n_tokens", F.least(F.col("_all") - F.col("first_token"), F.lit(sequence_tokens)).cast("int")
    )

    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for row in pieces.groupBy("n_tokens").agg(F.sum("_copies").alias("copies")).collect():  # at most sequence_tokens rows
        histogram[row["n_tokens"]] = row["copies"]
    boundaries = optimal_boundaries(histogram, buckets)
    if not boundaries:
        boundaries = [sequence_tokens]

    bucket, groups, capacity = (F.lit(None).cast("int") for _ in range(3))
    below = 0
    for upper in boundaries:
        fits = batch_tokens // upper
        needed = -(-int(histogram[below + 1 : upper + 1].sum()) // (fits * BATCHES_PER_GROUP))
        inside = F.col("n_tokens").between(below + 1, upper)
        bucket = F.when(inside, upper).otherwise(bucket)
        groups = F.when(inside, max(1, needed)).otherwise(groups)
        capacity = F.when(inside, fits).otherwise(capacity)
        below = upper
    lots = pieces.withColumns({"padded_tokens": bucket, "_groups": groups, "_capacity": capacity}).withColumn(
        "_lot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(LOT).cast("long")))
    )
    placed = lots.withColumns(
        {
            "_size": F.least(F.col("_copies") - F.col("_lot"), F.lit(LOT)),
            "_group": F.pmod(F.xxhash64("doc_id", "_all", "piece", "_lot"), "_groups"),
        }
    )
    order = Window.partitionBy("padded_tokens", "_group").orderBy("doc_id", "_all", "piece", "_lot")
    end = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("_end", end).withColumn(
        "_row", F.explode(F.sequence(F.col("_end") - F.col("_size"), F.col("_end") - 1))
    ).select(
        "doc_id", "piece", "first_token", "n_tokens", "padded_tokens",
        F.concat_ws("-", "padded_tokens", "_group", F.floor(F.col("_row") / F.col("_capacity"))).alias("batch_id"),
    )
